"""Unflagged mart values that contradict each other or the days around them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATION_DAY = ("station_id", "observation_date")
TEMPERATURES = ("tmax_c", "tmin_c")
WARM_SNOW_C, SPIKE_C, STUCK_VALUES = 7, 25, 20


def _tenths(column: str) -> Column:
    """A temperature in whole tenths of a degree, as it was delivered."""
    return F.round(F.col(column) * 10).cast("long")


def _limit(degrees: float) -> Column:
    return F.lit(float(Decimal(str(degrees)) * 10))


def suspect_measures(
    mart: DataFrame, warm_snow_c: float = WARM_SNOW_C, spike_c: float = SPIKE_C, stuck_values: int = STUCK_VALUES
) -> DataFrame:
    """One row per station day, measure and problem, with the measure's ``value``.

    * ``low_above_high``: the day's low is above its high.
    * ``warm_snow``: snow fell although the low was at least ``warm_snow_c``.
    * ``spike``: a high or low differs by at least ``spike_c`` from both the day before and the
      day after, in the same direction.
    * ``stuck``: a high or low is one of at least ``stuck_values`` equal ones in succession; days
      without a value are skipped.

    A missing value never counts as a problem. Several cities or names of a station give the
    same rows once. All tests share one pass and one shuffle by station day and one by station.
    """
    days = mart.groupBy(*STATION_DAY).agg(*[F.max(c).alias(c) for c in (*TEMPERATURES, "snowfall_mm")])
    low_above_high = F.when(_tenths("tmin_c") > _tenths("tmax_c"), "low_above_high")
    warm_snow = F.when((F.col("snowfall_mm") > 0) & (_tenths("tmin_c") >= _limit(warm_snow_c)), "warm_snow")
    own = {"tmax_c": F.lit(None).cast("string"), "tmin_c": low_above_high, "snowfall_mm": warm_snow}
    values = days.select(
        *STATION_DAY,
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value"), own[c].alias("own_problem")) for c in own])
        ),
    ).where("value is not null").withColumn("tenths", _tenths("value"))

    in_time = Window.partitionBy("station_id", "measure").orderBy("observation_date")
    day = F.col("observation_date")
    above = [
        F.when(F.lag("observation_date").over(in_time) == F.date_sub(day, 1), F.col("tenths") - F.lag("tenths").over(in_time)),
        F.when(F.lead("observation_date").over(in_time) == F.date_add(day, 1), F.col("tenths") - F.lead("tenths").over(in_time)),
    ]
    changed = F.coalesce(F.lag("tenths").over(in_time) != F.col("tenths"), F.lit(True))
    compared = values.select(
        "*", above[0].alias("above_before"), above[1].alias("above_after"), changed.cast("int").alias("changed")
    ).withColumn("stretch", F.sum("changed").over(in_time))
    equal_ones = F.count("*").over(Window.partitionBy("station_id", "measure", "stretch"))

    limit = _limit(spike_c)
    spike = ((F.col("above_before") >= limit) & (F.col("above_after") >= limit)) | (
        (F.col("above_before") <= -limit) & (F.col("above_after") <= -limit)
    )
    is_temperature = F.col("measure").isin(*TEMPERATURES)
    problems = F.array(
        "own_problem",
        F.when(is_temperature & spike, "spike"),
        F.when(is_temperature & (F.col("equal_ones") >= stuck_values), "stuck"),
    )
    return compared.withColumn("equal_ones", equal_ones).select(
        *STATION_DAY, "measure", F.explode(F.array_compact(problems)).alias("problem"), "value"
    )
