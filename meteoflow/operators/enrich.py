"""Intermediate layer: station scope, inventory ranges, units and quality verdicts.

The observation side is the only large input. It meets the station side once: stations
and their inventory ranges are joined and stored first, so that Spark plans the join by
their real size. Where that is a shuffle join, adaptive execution splits the partition of
a hot station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.joins import measured

OBSERVATION_COLUMNS = (
    "station_id",
    "observation_date",
    "element",
    "raw_value",
    "measurement_flag",
    "quality_flag",
    "source_flag",
    "observation_time",
)

WEATHER_OBSERVATION_COLUMNS = (
    "city",
    "station_id",
    "station_name",
    "observation_date",
    "element",
    "raw_value",
    "normalized_value",
    "unit",
    "element_description",
    "measurement_flag",
    "quality_flag",
    "source_flag",
    "observation_time",
    "quality_issue",
    "is_quality_valid",
)


def target_stations(stg_configured_stations: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """Configured stations with their station metadata; unlisted stations drop out.

    An inner join on the exact station id: repeated rows on either side multiply.
    """
    configured = stg_configured_stations.select("city", "station_id")
    stations = stg_stations.select(
        "station_id", "station_name", "latitude", "longitude", "elevation", "province", "wmo_id"
    )
    return configured.join(stations, "station_id").select(
        "city",
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        "elevation",
        "province",
        "wmo_id",
    )


def station_elements(int_target_stations: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """The elements (with inventory year range) that each target station reports."""
    targets = int_target_stations.select("city", "station_id", "station_name")
    inventory = stg_inventory.select("station_id", "element", "first_year", "last_year")
    return targets.join(inventory, "station_id").select(
        "city", "station_id", "station_name", "element", "first_year", "last_year"
    )


def scope_observations(stg_observations: DataFrame, int_target_stations: DataFrame) -> DataFrame:
    """Observations of target stations, with each target's city and station name.

    Every matching pair gives a row, so a station configured under two cities
    yields each observation twice.
    """
    targets = measured(int_target_stations.select("station_id", "city", "station_name"))
    return stg_observations.join(targets, "station_id").select(*OBSERVATION_COLUMNS, "city", "station_name")


def inventory_range_join(scoped: DataFrame, int_station_elements: DataFrame) -> DataFrame:
    """Scoped observations whose year lies in an inventory range of their station and element.

    Equi-join on (station_id, element) with the inclusive year test as residual
    condition; rows with a NULL bound can never match, so they are dropped
    before the join. The match ignores city, so repeated ranges multiply.
    """
    return _in_range(scoped, measured(_range_side(int_station_elements))).select(
        *OBSERVATION_COLUMNS, "city", "station_name", "first_year", "last_year"
    )


def _range_side(int_station_elements: DataFrame) -> DataFrame:
    return int_station_elements.where(
        F.col("first_year").isNotNull() & F.col("last_year").isNotNull()
    ).select(
        F.col("station_id").alias("_r_station_id"),
        F.col("element").alias("_r_element"),
        "first_year",
        "last_year",
    )


def _in_range(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    year = F.year("observation_date")
    condition = (
        (F.col("station_id") == F.col("_r_station_id"))
        & (F.col("element") == F.col("_r_element"))
        & year.between(F.col("first_year"), F.col("last_year"))
    )
    return rows.join(ranges, condition)


def in_reported_range(stg_observations: DataFrame, int_station_elements: DataFrame) -> DataFrame:
    """Observations of target stations in an inventory range of their station and element.

    Unlike :func:`inventory_range_join`, a station configured or listed more than once adds
    nothing, and all columns of the observations stay.
    """
    ranges = measured(_range_side(int_station_elements).distinct())
    return _in_range(stg_observations, ranges).select(*stg_observations.columns)


def station_ranges(int_target_stations: DataFrame, int_station_elements: DataFrame) -> DataFrame:
    """Each target with every inventory range of its station, whatever city the range was listed for."""
    ranges = _range_side(int_station_elements)
    targets = int_target_stations.select("station_id", "city", "station_name")
    return targets.join(ranges, F.col("station_id") == F.col("_r_station_id")).drop("station_id")


def _element_side(element_codes: DataFrame) -> DataFrame:
    return element_codes.select(
        F.col("element").alias("_m_element"),
        "scale_factor",
        "unit",
        F.col("description").alias("element_description"),
    )


def _flag_side(flag_codes: DataFrame) -> DataFrame:
    return flag_codes.select(
        F.col("quality_flag").alias("_q_flag"),
        F.col("description").alias("quality_issue"),
    )


def element_lookup(rows: DataFrame, elements: DataFrame) -> DataFrame:
    """Left join to the element lookup: unit, description and the scaled value.

    ``normalized_value`` is the raw integer times the element's scale factor as
    an unrounded double; unknown elements keep NULL unit, description and value.
    ``elements`` is the lookup with ``element`` named ``_m_element`` and ``description``
    named ``element_description``.
    """
    joined = rows.join(elements, F.col("element") == F.col("_m_element"), "left")
    return joined.withColumn(
        "normalized_value",
        F.col("raw_value").cast("double") * F.col("scale_factor").cast("double"),
    ).drop("_m_element", "scale_factor")


def with_scaled_values(rows: DataFrame, element_codes: DataFrame) -> DataFrame:
    """:func:`element_lookup` with the lookup as it is stored."""
    return element_lookup(rows, _element_side(element_codes))


def quality_lookup(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Left join to the flag lookup, and the quality verdict.

    ``quality_issue`` is NULL for a NULL flag or one no lookup knows;
    ``is_quality_valid`` is true exactly when the quality flag is NULL.
    """
    joined = rows.join(flags, F.col("quality_flag") == F.col("_q_flag"), "left")
    return joined.withColumn("is_quality_valid", F.col("quality_flag").isNull()).drop("_q_flag")


def weather_observations(
    stg_observations: DataFrame,
    ranges: DataFrame,
    element_codes: DataFrame,
    flag_codes: DataFrame,
) -> DataFrame:
    """The intermediate observation table: scope, inventory ranges and lookups in one plan.

    ``ranges`` are the :func:`station_ranges`, stored if the join is to be planned by their size.
    """
    in_range = _in_range(stg_observations, ranges).select(*OBSERVATION_COLUMNS, "city", "station_name")
    looked_up = with_scaled_values(in_range, element_codes)
    return quality_lookup(looked_up, _flag_side(flag_codes)).select(*WEATHER_OBSERVATION_COLUMNS)


def valid_observations(int_weather_observations: DataFrame) -> DataFrame:
    """Rows whose quality flag is NULL; flagged rows never reach the mart."""
    return int_weather_observations.where(F.col("is_quality_valid"))
