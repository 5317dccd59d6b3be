"""Mart layer: the daily pivot and reports about how it settles its input.

The pivot is one hash aggregation with conditional MAX per measure: one shuffle
on the station-day key, with partial aggregation before it, so the many
repeated rows of a hot station collapse inside the map tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow import schemas


def measure_aggregates(measures=schemas.MEASURES) -> list[Column]:
    """``max(normalized_value)`` of each element, NULL when the element is absent."""
    return [
        F.max(F.when(F.col("element") == F.lit(element), F.col("normalized_value"))).alias(column)
        for element, column in measures
    ]


def daily_weather(valid: DataFrame, measures=schemas.MEASURES) -> DataFrame:
    """One row per city, station, name and day with the largest value of each measure.

    Missing stays NULL, never zero; a day with only unknown elements gives a row
    of NULLs; repeated rows change nothing.
    """
    return valid.groupBy(*schemas.MART_KEYS).agg(*measure_aggregates(measures))


def all_measures_null(columns=schemas.MEASURE_COLUMNS) -> Column:
    condition = F.lit(True)
    for column in columns:
        condition = condition & F.col(column).isNull()
    return condition


def empty_mart_days(valid: DataFrame) -> DataFrame:
    """Mart rows whose seven measures are all NULL, with the element codes behind them.

    Computed in the same aggregation as the pivot, so the set of codes is
    gathered per station-day (bounded by the number of distinct codes).
    """
    grouped = valid.groupBy(*schemas.MART_KEYS).agg(
        *measure_aggregates(), F.array_sort(F.collect_set("element")).alias("elements")
    )
    return grouped.where(all_measures_null()).select(*schemas.MART_KEYS, "elements")


def repeated_readings(valid: DataFrame) -> DataFrame:
    """Station, day and element combinations with several valid rows."""
    return (
        valid.groupBy("station_id", "observation_date", "element")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("raw_value").alias("n_values"),
            F.min("raw_value").alias("min_raw_value"),
            F.max("raw_value").alias("max_raw_value"),
        )
        .where(F.col("n_rows") > 1)
    )


def monthly_station_summary(mart: DataFrame) -> DataFrame:
    """Per city, station, name and month: days reported and the month's weather in brief.

    Means and extremes skip missing values (NULL when a measure is missing all
    month); ``wet_days`` counts days with more than zero precipitation.
    """
    month = F.trunc("observation_date", "month").alias("month")
    return mart.groupBy("city", "station_id", "station_name", month).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("tmax_c").alias("mean_tmax_c"),
        F.avg("tmin_c").alias("mean_tmin_c"),
        F.max("tmax_c").alias("highest_c"),
        F.min("tmin_c").alias("lowest_c"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
        F.count_if(F.col("precipitation_mm") > 0).alias("wet_days"),
        F.max("snow_depth_mm").alias("deepest_snow_mm"),
    )
