"""Keeping the stored daily mart current as observation lines arrive.

Each micro-batch of landed lines is classified (rejects go to the quarantine
table), enriched against the fixed station, inventory and lookup tables, and
pivoted into a partial mart; that partial mart is merged into the stored mart
with ``greatest`` per measure. Late and re-sent lines for earlier days simply
raise or fill measures of those days. The merge is idempotent, so a replayed
micro-batch cannot double count, and the stream needs no unbounded state
store: the stored mart is the state.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meteoflow.operators import observations
from meteoflow.plans.incremental import DEFAULT_BUCKETS, held_window, upsert_mart
from meteoflow.plans.models import load_observation_lines, models_from_inputs
from meteoflow.sinks.tables import overwrite_table
from meteoflow.sources.tables import LandedInputs
from meteoflow.streaming.observations import batch_folder, read_landing_stream


STATIC_RELATIONS = ("station_ranges",)


def store_static_relations(inputs: LandedInputs, work_dir: str) -> dict[str, DataFrame]:
    """Store the station-side relations once; every micro-batch joins the stored copies."""
    spark = inputs.spark
    models = models_from_inputs(inputs)
    stored = {}
    for name in STATIC_RELATIONS:
        path = f"{work_dir}/static/{name}"
        overwrite_table(getattr(models, name), path)
        stored[name] = spark.read.parquet(path)
    return stored


def merge_lines_into_mart(
    lines: DataFrame,
    batch_id: int,
    inputs: LandedInputs,
    mart_path: str,
    quarantine_dir: str,
    work_dir: str,
    buckets: int = DEFAULT_BUCKETS,
    static: dict[str, DataFrame] | None = None,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
) -> None:
    """Quarantine the batch's rejects and merge its partial mart into the stored mart.

    ``static`` holds the stored station side of the joins (see
    :func:`store_static_relations`); without it they are derived from ``inputs``.
    """
    spark = lines.sparkSession
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        load = load_observation_lines(lines, inputs.watch_list, start_date, end_date)
        overwrite_table(load.rejects, batch_folder(quarantine_dir, batch_id))
        models = models_from_inputs(inputs.with_reading_lines(lines), start_date, end_date)
        if static:
            models = models.with_relations(**static)
        delta = models.mart_daily_weather
        upsert_mart(spark, delta, mart_path, buckets, work_folder=batch_folder(work_dir, batch_id))
    finally:
        lines.unpersist()


def start_daily_weather_stream(
    spark: SparkSession,
    landing_dir: str,
    inputs: LandedInputs,
    mart_path: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    buckets: int = DEFAULT_BUCKETS,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
) -> StreamingQuery:
    """Start maintaining the mart at ``mart_path`` from lines landing in ``landing_dir``.

    ``inputs`` supplies the fixed tables (watch list, station and inventory
    lines, lookups); its observation lines are ignored. The station-side
    relations are stored once when the stream starts.

    A mart that is there already keeps its report window, also when that is moved while the
    stream runs; ``start_date`` and ``end_date`` count for a new one.
    """
    static = store_static_relations(inputs, work_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        window = held_window(spark, mart_path, start_date, end_date)
        merge_lines_into_mart(batch, batch_id, inputs, mart_path, quarantine_dir, work_dir, buckets, static, *window)

    writer = (
        read_landing_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()

