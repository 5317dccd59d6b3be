"""Observation lines of all loads: read together, or taken into the stored tables.

A run takes all loads delivered since the last one into the stored lines and the stored
mart in one pass, and accounts for each of them as if they had come one after another. Loads
are numbered by their time, so a new one has to be later than those already taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas
from meteoflow.operators import enrich, history, marts, observations, staging
from meteoflow.operators.joins import measured
from meteoflow.plans import incremental
from meteoflow.plans.models import load_observation_lines, models_from_inputs
from meteoflow.sinks.observations import PARTITIONS, line_rows, overwrite_lines
from meteoflow.sinks.tables import append_table, ensure_table, read_table
from meteoflow.sources.tables import LandedInputs

LOADED_AT, LOAD_NUMBER = "loaded_at", "load_number"
COUNTS = ("n_lines", "n_rejected_lines", "n_new_rows", "n_changed_rows", "n_mart_rows")
ACCOUNT = T.StructType(
    [
        T.StructField(LOAD_NUMBER, T.IntegerType()),
        T.StructField(LOADED_AT, T.TimestampNTZType()),
        *[T.StructField(c, T.LongType()) for c in COUNTS],
    ]
)


def lines_of_all_loads(inputs: LandedInputs) -> DataFrame:
    """Lines landed first (``loaded_at`` is NULL) and later, with the time of their load."""
    first = observations.in_configured_buckets(inputs.reading_lines, inputs.watch_list)
    return first.withColumn(LOADED_AT, F.lit(None).cast("timestamp_ntz")).unionByName(inputs.later_lines)


def _classified_once(
    inputs: LandedInputs, lines: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Lines with the time of their load, each once however often its station is configured."""
    stations = inputs.watch_list.select("station_id").distinct()
    of_stations = observations.observation_lines(lines, stations, [LOADED_AT])
    return observations.classify_lines(of_stations, start_date, end_date, [LOADED_AT])


def valid_observations_of_loads(
    inputs: LandedInputs,
    lines: DataFrame,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
) -> DataFrame:
    """Cleaned observations that the mart would use, with the time of their load.

    Stations configured or listed more than once give each observation once.
    """
    classified = _classified_once(inputs, lines, start_date, end_date)
    cleaned = staging.stg_observations(observations.type_observations(classified, [LOADED_AT]), [LOADED_AT])
    unflagged = cleaned.where(F.col("quality_flag").isNull())
    return enrich.in_reported_range(unflagged, models_from_inputs(inputs).int_station_elements)


def mart_path(folder: str) -> str:
    return f"{folder}/mart_daily_weather"


def lines_path(folder: str) -> str:
    """Typed and rejected lines, in one folder per load."""
    return f"{folder}/observations"


def read_account(spark: SparkSession, folder: str) -> DataFrame:
    """What each load taken so far brought and changed."""
    return read_table(spark, f"{folder}/load_account", ACCOUNT)


def store_first_load(spark: SparkSession, inputs: LandedInputs, folder: str) -> None:
    """Store the lines landed first and their mart below ``folder``."""
    load = load_observation_lines(inputs.reading_lines, inputs.watch_list)
    overwrite_lines(load.classified, f"{lines_path(folder)}/{LOAD_NUMBER}=0")
    incremental.store_daily_mart(spark, inputs, mart_path(folder))


def _mart_by_load(inputs: LandedInputs, lines: DataFrame, window: tuple[dt.date, dt.date]) -> DataFrame:
    """The mart that each load alone would give."""
    valid = enrich.with_scaled_values(valid_observations_of_loads(inputs, lines, *window), inputs.element_codes)
    days = valid.groupBy(*history.STATION_DAY, LOADED_AT).agg(*marts.measure_aggregates())
    names = models_from_inputs(inputs).int_target_stations.select("city", "station_id", "station_name").distinct()
    return days.join(names, "station_id").select(*schemas.MART_COLUMNS, LOADED_AT)


def _account(
    numbers: DataFrame, classified: DataFrame, by_load: DataFrame, mart: DataFrame
) -> DataFrame:
    """What each of the loads in ``numbers`` brings and changes, given the mart before them."""
    rejected = F.col("status").isin(*observations.REJECT_REASONS)
    lines = classified.groupBy(LOADED_AT).agg(F.count("*").alias("n_lines"), F.count_if(rejected).alias("n_rejected_lines"))
    touched = mart.join(by_load.select(*history.STATION_DAY).distinct(), list(history.STATION_DAY), "left_semi")
    before = touched.withColumn(LOADED_AT, F.lit(None).cast("timestamp_ntz"))
    changes = history.changes_by_load(before.unionByName(by_load), schemas.MART_KEYS)
    rows = changes.groupBy(LOADED_AT).agg(
        F.count_if("created").alias("n_new_rows"), F.count_if(~F.col("created")).alias("n_changed_rows")
    )
    # One row per load from here on.
    so_far = Window.orderBy(LOAD_NUMBER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = numbers.join(lines, LOADED_AT, "left").join(rows, LOADED_AT, "left").na.fill(0)
    return counts.withColumn("n_mart_rows", F.lit(mart.count()) + F.sum("n_new_rows").over(so_far)).select(*ACCOUNT.names)


def take_later_loads(spark: SparkSession, inputs: LandedInputs, folder: str) -> None:
    """Take the loads not taken yet into the lines and the mart stored below ``folder``.

    Each load's lines are stored in a folder of their own, rejected ones as quarantine. The
    account is stored before the mart changes. A stopped run is repeated by the next one from
    there: lines replace those stored before, and merging into the mart twice changes nothing.
    """
    mart = mart_path(folder)
    ensure_table(spark, f"{folder}/load_account", ACCOUNT)
    window = incremental.report_window(spark, mart)
    numbers = measured(history.load_numbers(inputs.later_lines))
    last = numbers.agg(F.coalesce(F.max(LOAD_NUMBER), F.lit(0))).first()[0]
    accounted = read_account(spark, folder).agg(F.coalesce(F.max(LOAD_NUMBER), F.lit(0))).first()[0]
    merged = incremental.last_load(spark, mart)
    # Loads of a stopped run have their account already.
    for low, high in ((merged, accounted), (max(merged, accounted), last)):
        if low >= high:
            continue
        taken = numbers.where(F.col(LOAD_NUMBER).between(low + 1, high))
        lines = inputs.later_lines.join(taken, LOADED_AT)
        kept = [LOAD_NUMBER]
        classified = observations.classify_lines(
            observations.observation_lines(lines, inputs.watch_list, kept), *window, kept
        )
        (
            line_rows(classified, kept)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_NUMBER, *PARTITIONS)
            .parquet(lines_path(folder))
        )
        by_load = measured(_mart_by_load(inputs, lines, window))
        if high > accounted:
            account = _account(
                taken, _classified_once(inputs, lines, *window), by_load, incremental.read_mart(spark, mart)
            )
            append_table(account.coalesce(1), f"{folder}/load_account")
        highest = [F.max(c).alias(c) for c in schemas.MEASURE_COLUMNS]
        incremental.upsert_mart(spark, by_load.groupBy(*schemas.MART_KEYS).agg(*highest), mart)
        incremental.note_load(spark, mart, high)
