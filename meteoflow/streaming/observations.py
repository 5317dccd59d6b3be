"""Continuous ingestion of observation lines as they land.

Landed lines arrive as Parquet files of ``(source_file, line)`` in a landing
folder. Each micro-batch is classified once; typed rows go to the raw
observation table and malformed lines to the quarantine table. Both are
written into a folder per micro-batch id with overwrite, so a micro-batch that
is replayed after a failure replaces its own output instead of adding to it:
together with the checkpoint's offset log this gives exactly-once tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoflow import schemas
from meteoflow.operators import observations
from meteoflow.plans.models import load_observation_lines
from meteoflow.sinks.tables import overwrite_table, read_table

BATCH_COLUMN = "batch_id"


def read_landing_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of ``(source_file, line)`` rows from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schemas.READING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/{BATCH_COLUMN}={batch_id}"


def write_classified_batch(
    lines: DataFrame,
    batch_id: int,
    watch_list: DataFrame,
    raw_dir: str,
    quarantine_dir: str,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
) -> None:
    """Type one micro-batch of lines into the raw table and quarantine its rejects."""
    load = load_observation_lines(lines, watch_list, start_date, end_date)
    kept = load.classified.where(F.col("status") != observations.OUTSIDE_WINDOW).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        overwrite_table(observations.type_observations(kept), batch_folder(raw_dir, batch_id))
        overwrite_table(
            observations.observation_rejects(kept), batch_folder(quarantine_dir, batch_id)
        )
    finally:
        kept.unpersist()


def start_observation_ingest(
    spark: SparkSession,
    landing_dir: str,
    watch_list: DataFrame,
    raw_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start ingesting landed lines; ``available_now`` processes what is there and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_classified_batch(batch, batch_id, watch_list, raw_dir, quarantine_dir, start_date, end_date)

    writer = (
        read_landing_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw observation table written by the stream (all micro-batches)."""
    return read_table(spark, raw_dir, schemas.RAW_OBSERVATIONS)


def read_quarantined(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The quarantine table written by the stream."""
    return read_table(spark, quarantine_dir, schemas.REJECTED_LINES)
