"""The nearest station that can stand in for another, by great-circle distance.

Positions are points on the unit sphere, in a cube cut into ever smaller cells. A search starts
with the whole cube and goes down level by level: each cell knows one station in it, so the
nearest of these bounds the distance, and cells that begin farther away are left out. In space
there is no date line and no pole, and a cell's distance holds whichever cell the search is in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.operators.joins import measured

EARTH_RADIUS_KM = 6371.0
# Each level cuts a cell in four along each axis; the last cells are about 12 km wide.
LEVELS, CUT_BITS = 5, 2
AXES = ("x", "y", "z")
# Share by which a bound may be missed through rounding.
SLACK = 1e-9


def station_positions(stg_stations: DataFrame) -> DataFrame:
    """Distinct possible positions of the listed stations."""
    return (
        stg_stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
        .select("station_id", "latitude", "longitude")
        .distinct()
    )


def covered_elements(stg_inventory: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Stations and the elements they report in all years from ``first_year`` to ``last_year``."""
    covers = (F.col("first_year") <= first_year) & (F.col("last_year") >= last_year)
    return stg_inventory.where(covers).select("station_id", "element").distinct()


def _with_point(rows: DataFrame) -> DataFrame:
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return rows.withColumns(
        {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    )


def _cell(axis: str, level: int) -> Column:
    """Number of the cell along ``axis`` that a point is in."""
    cells = 1 << CUT_BITS * level
    return F.least(F.floor((F.col(axis) + 1) / 2 * cells), F.lit(cells - 1)).cast("int")


def _square(columns: list[Column]) -> Column:
    return sum((c * c for c in columns[1:]), columns[0] * columns[0])


def distance_km(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    """Great-circle distance between two positions given in degrees (haversine)."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    across = F.sin((b - a) / 2)
    along = F.sin((F.radians(other_longitude) - F.radians(longitude)) / 2)
    half = across * across + F.cos(a) * F.cos(b) * along * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_with_element(searches: DataFrame, stations: DataFrame) -> DataFrame:
    """The nearest of ``stations`` with the same element, for each position searched from.

    Both have ``station_id``, ``element``, ``latitude`` and ``longitude``. Returns
    ``station_id``, ``element``, ``substitute_id`` and ``distance_km``; the smallest distance
    counts where a station has several positions, then the smallest id.
    """
    # Of stations at one position, only the first can be a result.
    places = stations.groupBy("element", "latitude", "longitude").agg(F.min("station_id").alias("substitute_id"))
    places = measured(_with_point(places))
    cell = [f"cell_{axis}" for axis in AXES]
    open_cells = _with_point(searches).withColumns({c: F.lit(0) for c in cell})
    search = Window.partitionBy("station_id", "element", "latitude", "longitude")
    for level in range(1, LEVELS + 1):
        width = 2.0 / (1 << CUT_BITS * level)
        cells = (
            places.groupBy("element", *[_cell(axis, level).alias(f"cell_{axis}") for axis in AXES])
            .agg(F.min(F.struct(*AXES)).alias("known"))
            .withColumns({f"parent_{axis}": F.shiftright(f"cell_{axis}", CUT_BITS) for axis in AXES})
        )
        parents = open_cells.withColumnsRenamed({f"cell_{axis}": f"parent_{axis}" for axis in AXES})
        lows = {axis: F.col(f"cell_{axis}") * width - 1 for axis in AXES}
        outside = [F.greatest(lows[a] - F.col(a), F.col(a) - lows[a] - width, F.lit(0.0)) for a in AXES]
        open_cells = (
            parents.join(cells, ["element", *[f"parent_{axis}" for axis in AXES]])
            .withColumn("bound", F.min(_square([F.col(a) - F.col(f"known.{a}") for a in AXES])).over(search))
            .where(_square(outside) <= F.col("bound") * (1 + SLACK) + SLACK * SLACK)
            .select("station_id", "element", "latitude", "longitude", *AXES, *cell)
        )
    there = places.select(
        "element",
        "substitute_id",
        F.col("latitude").alias("other_latitude"),
        F.col("longitude").alias("other_longitude"),
        *[_cell(axis, LEVELS).alias(f"cell_{axis}") for axis in AXES],
    )
    distance = distance_km("latitude", "longitude", "other_latitude", "other_longitude").alias("distance_km")
    return (
        open_cells.join(there, ["element", *cell])
        .groupBy("station_id", "element")
        .agg(F.min(F.struct(distance, "substitute_id")).alias("nearest"))
        .select("station_id", "element", "nearest.substitute_id", "nearest.distance_km")
    )


def substitute_stations(
    configured: DataFrame,
    stg_stations: DataFrame,
    stg_inventory: DataFrame,
    element_codes: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """The nearest stations for elements that configured stations do not report in all years.

    One row per configured station with a position and element it lacks; without any station
    that reports the element, ``substitute_id`` and ``distance_km`` are NULL.
    """
    positions = station_positions(stg_stations)
    covered = measured(covered_elements(stg_inventory, first_year, last_year))
    # The lookup has one row per kind of measurement, a handful.
    elements = [F.lit(row["element"]) for row in element_codes.select("element").distinct().collect()]
    wanted = (
        configured.select("station_id")
        .distinct()
        .join(positions, "station_id")
        .withColumn("element", F.explode(F.array(*elements)))
        .join(covered, ["station_id", "element"], "left_anti")
    )
    found = nearest_with_element(wanted, covered.join(positions, "station_id"))
    return wanted.select("station_id", "element").distinct().join(found, ["station_id", "element"], "left")
