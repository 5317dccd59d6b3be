"""Checking the numbers quoted in stored narratives against the mart.

A quoted number is an optional minus sign and digits with an optional
fraction, followed after optional spaces by a unit. It is supported when,
rounded half away from zero to one decimal, it equals the same rounding of a
measure of that unit's kind on a mart row of the same station and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Group 1 is the number, group 2 the unit.
QUOTED_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?) *(°C|degrees|mm|m/s)"

# Unit text -> kind of measure, and the mart columns of each kind.
UNIT_KIND = {"°C": "temperature", "degrees": "temperature", "mm": "depth", "m/s": "wind"}
KIND_COLUMNS = {
    "temperature": ("tmax_c", "tmin_c", "tavg_c"),
    "depth": ("precipitation_mm", "snowfall_mm", "snow_depth_mm"),
    "wind": ("avg_wind_speed_ms",),
}


def one_decimal(value: Column) -> Column:
    """Round half away from zero to one decimal, as an exact decimal."""
    return F.round(value.try_cast("decimal(38,10)"), 1)


def _kind_values(kind: str) -> Column:
    values = [one_decimal(F.col(c)) for c in KIND_COLUMNS[kind]]
    return F.array_compact(F.array(*values))


def narrative_number_check(narratives: DataFrame, mart: DataFrame) -> DataFrame:
    """Per stored non-NULL narrative: quoted numbers and how many no mart value supports."""
    supported_values = (
        mart.select(
            "station_id",
            "observation_date",
            *[_kind_values(kind).alias(f"_{kind}") for kind in KIND_COLUMNS],
        )
        .groupBy("station_id", "observation_date")
        .agg(*[F.array_distinct(F.flatten(F.collect_list(f"_{kind}"))).alias(f"_{kind}") for kind in KIND_COLUMNS])
        .withColumn("_has_mart_row", F.lit(True))
    )
    numbers = F.regexp_extract_all(F.col("narrative"), F.lit(QUOTED_NUMBER), 1)
    units = F.regexp_extract_all(F.col("narrative"), F.lit(QUOTED_NUMBER), 2)
    quoted = narratives.where(F.col("narrative").isNotNull()).select(
        "city",
        "station_id",
        "observation_date",
        "generated_at",
        F.arrays_zip(numbers.alias("number"), units.alias("unit")).alias("_quoted"),
    )
    # Both sides grow with the data; adaptive execution broadcasts the smaller
    # one at run time when it turns out small.
    joined = quoted.join(supported_values, ["station_id", "observation_date"], "left")

    def supported(q: Column) -> Column:
        value = one_decimal(q["number"])
        test = F.lit(False)
        for unit, kind in UNIT_KIND.items():
            test = F.when(q["unit"] == unit, F.coalesce(F.array_contains(F.col(f"_{kind}"), value), F.lit(False))).otherwise(test)
        return test

    return joined.select(
        "city",
        "station_id",
        "observation_date",
        "generated_at",
        F.coalesce("_has_mart_row", F.lit(False)).alias("has_mart_row"),
        F.size("_quoted").cast("int").alias("n_numbers"),
        F.size(F.filter("_quoted", lambda q: ~supported(q))).cast("int").alias("n_unsupported"),
    )
