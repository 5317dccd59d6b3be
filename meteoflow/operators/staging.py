"""Staging layer: typed, cleaned versions of the raw tables.

Each function is a narrow projection (no shuffle) that keeps every row,
duplicates included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.parsing import decimal_or_null, integer_or_null
from meteoflow.functions.text import blank_to_null, trimmed_or_null


def stg_observations(raw_observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean raw observations: trim text, blanks to NULL, value narrowed to 32 bits.

    The station id is trimmed but a blank id stays ``''``; the element keeps its
    case; a value outside the 32-bit range becomes NULL. Columns in ``keep`` pass unchanged.
    """
    return raw_observations.select(
        F.trim("station_id").alias("station_id"),
        F.col("date").alias("observation_date"),
        trimmed_or_null(F.col("element")).alias("element"),
        F.col("value").try_cast("int").alias("raw_value"),
        trimmed_or_null(F.col("mflag")).alias("measurement_flag"),
        trimmed_or_null(F.col("qflag")).alias("quality_flag"),
        trimmed_or_null(F.col("sflag")).alias("source_flag"),
        trimmed_or_null(F.col("obs_time")).alias("observation_time"),
        *keep,
    )


def stg_stations(raw_stations: DataFrame) -> DataFrame:
    """Type the station list: numeric coordinates and elevation, state as province.

    Non-numbers such as ``n/a`` become NULL, sentinels such as ``-999.9`` stay
    numbers, a blank name stays ``''`` and blank codes become NULL.
    """
    return raw_stations.select(
        "station_id",
        decimal_or_null(F.col("latitude")).alias("latitude"),
        decimal_or_null(F.col("longitude")).alias("longitude"),
        decimal_or_null(F.col("elevation")).alias("elevation"),
        blank_to_null(F.col("state")).alias("province"),
        "station_name",
        blank_to_null(F.col("gsn_flag")).alias("gsn_flag"),
        blank_to_null(F.col("hcn_crn_flag")).alias("hcn_crn_flag"),
        blank_to_null(F.col("wmo_id")).alias("wmo_id"),
    )


def stg_inventory(raw_inventory: DataFrame) -> DataFrame:
    """Type the element inventory: numeric coordinates, integer first and last years."""
    return raw_inventory.select(
        "station_id",
        decimal_or_null(F.col("latitude")).alias("latitude"),
        decimal_or_null(F.col("longitude")).alias("longitude"),
        "element",
        integer_or_null(F.col("first_year")).alias("first_year"),
        integer_or_null(F.col("last_year")).alias("last_year"),
    )


def stg_configured_stations(configured_stations: DataFrame) -> DataFrame:
    """The configured (city, station_id) pairs exactly as given."""
    return configured_stations.select("city", "station_id")
