"""Incremental refresh of the stored daily mart.

Adding observation lines can only add rows to the intermediate table, so a
station day's measures over all lines are the larger of its measures over the
earlier lines and over the new lines. A refresh therefore computes the mart of
the new lines alone and merges it into the stored mart with ``greatest``:
untouched rows keep their values, touched ones may rise, new ones appear.
The merge is idempotent, so re-applying the same lines after a stop leaves the
same mart.

The stored mart is partitioned by observation month and a station bucket; a
refresh rewrites only the partitions its new lines touch, through dynamic
partition overwrite. That deletes each partition before its new copy is in place,
so the merged copy is noted beside the mart first; a refresh that finds such
a note puts that copy in place before it does anything else.

The report window is noted beside the mart, too, and holds for all later refreshes.
Moving it computes only the days that come in; the other days keep their rows, and
days outside the new window go.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas
from meteoflow.operators import observations
from meteoflow.plans.models import build_models, load_observation_lines, models_from_inputs, raw_tables_from_inputs
from meteoflow.session import new_work_folder
from meteoflow.sinks.observations import overwrite_lines, read_typed
from meteoflow.sinks.tables import overwrite_table, read_table
from meteoflow.sources.tables import LandedInputs

PARTITION_COLUMNS = ("observation_month", "station_bucket")
DEFAULT_BUCKETS = 16


def _partition_values(buckets: int) -> list[Column]:
    return [
        F.date_format("observation_date", "yyyy-MM").alias("observation_month"),
        F.pmod(F.xxhash64("station_id"), F.lit(buckets)).cast("int").alias("station_bucket"),
    ]


def with_partitions(mart: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    return mart.select(*schemas.MART_COLUMNS, *_partition_values(buckets))


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored mart with its eleven columns."""
    return read_table(spark, path, schemas.DAILY_WEATHER)


PARTITIONED_MART = T.StructType(
    [*schemas.DAILY_WEATHER, T.StructField("observation_month", T.StringType()), T.StructField("station_bucket", T.IntegerType())]
)


def _stored_or_none(spark: SparkSession, path: str, schema: T.StructType | str = PARTITIONED_MART) -> DataFrame | None:
    """The table at ``path``, or None if there is no such path; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _note(spark: SparkSession, path: str, name: str, value: str | None) -> None:
    """Keep one value beside the mart, where it stays when the mart is replaced."""
    overwrite_table(spark.createDataFrame([(value,)], "value string").coalesce(1), f"{path}_notes/{name}")


def _noted(spark: SparkSession, path: str, name: str) -> str | None:
    notes = _stored_or_none(spark, f"{path}_notes/{name}", "value string")
    row = notes.first() if notes is not None else None
    return row["value"] if row else None


def _replace_partitions(merged: DataFrame, path: str) -> None:
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def report_window(spark: SparkSession, path: str) -> tuple[dt.date, dt.date]:
    """First and last day of the window that the mart at ``path`` reports."""
    noted = _noted(spark, path, "window")
    if not noted:
        return observations.DEFAULT_START_DATE, observations.DEFAULT_END_DATE
    start, end = map(dt.date.fromisoformat, json.loads(noted))
    return start, end


def _note_window(spark: SparkSession, path: str, start_date: dt.date, end_date: dt.date) -> None:
    _note(spark, path, "window", json.dumps([start_date.isoformat(), end_date.isoformat()]))


def last_load(spark: SparkSession, path: str) -> int:
    """Number of the last later load that is in the mart at ``path``."""
    return int(_noted(spark, path, "load") or 0)


def note_load(spark: SparkSession, path: str, number: int) -> None:
    """Note that the mart at ``path`` holds all loads up to ``number``."""
    _note(spark, path, "load", str(number))


def held_window(
    spark: SparkSession, path: str, start_date: dt.date, end_date: dt.date
) -> tuple[dt.date, dt.date]:
    """The window of the mart at ``path``; without one yet, the given dates become its window."""
    if not _noted(spark, path, "window"):
        _note_window(spark, path, start_date, end_date)
    return report_window(spark, path)


def _put_in_place(spark: SparkSession, path: str) -> None:
    """Finish what a stopped run noted: a move to another window, or merged partitions."""
    moved = _noted(spark, path, "moved")
    if moved:
        copy, start, end = json.loads(moved)
        overwrite_table(spark.read.schema(PARTITIONED_MART).parquet(copy), path, PARTITION_COLUMNS)
        _note_window(spark, path, dt.date.fromisoformat(start), dt.date.fromisoformat(end))
        _note(spark, path, "moved", None)
    merged_path = _noted(spark, path, "merged")
    if merged_path:
        _replace_partitions(spark.read.schema(PARTITIONED_MART).parquet(merged_path), path)
        _note(spark, path, "merged", None)


def write_mart(mart: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store ``mart`` at ``path``, replacing whatever was there."""
    spread = with_partitions(mart, buckets).hint("rebalance", *PARTITION_COLUMNS)
    overwrite_table(spread, path, PARTITION_COLUMNS)
    _note(mart.sparkSession, path, "buckets", str(buckets))


def merge_marts(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Full outer merge on the mart key; each measure is the larger non-NULL value."""
    s = stored.select(
        *schemas.MART_KEYS,
        *[F.col(c).alias(f"_s_{c}") for c in schemas.MEASURE_COLUMNS],
        *PARTITION_COLUMNS,
    )
    d = delta.select(
        *[F.col(k).alias(f"_d_{k}") for k in schemas.MART_KEYS],
        *[F.col(c).alias(f"_d_{c}") for c in schemas.MEASURE_COLUMNS],
        *[F.col(p).alias(f"_d_{p}") for p in PARTITION_COLUMNS],
    )
    condition = F.lit(True)
    for k in schemas.MART_KEYS:
        condition = condition & F.col(k).eqNullSafe(F.col(f"_d_{k}"))
    joined = s.join(d, condition, "full")
    return joined.select(
        *[F.coalesce(F.col(k), F.col(f"_d_{k}")).alias(k) for k in schemas.MART_KEYS],
        *[F.greatest(F.col(f"_s_{c}"), F.col(f"_d_{c}")).alias(c) for c in schemas.MEASURE_COLUMNS],
        *[F.coalesce(F.col(p), F.col(f"_d_{p}")).alias(p) for p in PARTITION_COLUMNS],
    )


def upsert_mart(
    spark: SparkSession,
    delta_mart: DataFrame,
    path: str,
    buckets: int = DEFAULT_BUCKETS,
    work_folder: str | None = None,
) -> None:
    """Merge ``delta_mart`` (the mart of new lines only) into the mart stored at ``path``.

    A stored mart keeps its number of buckets; ``buckets`` counts where there is none yet.
    """
    stored = _stored_or_none(spark, path)
    if stored is None:
        write_mart(delta_mart, path, buckets)
        return
    _put_in_place(spark, path)
    stored = _stored_or_none(spark, path)
    buckets = int(_noted(spark, path, "buckets") or buckets)
    work = work_folder or new_work_folder(spark, "mart-refresh")
    delta_path = f"{work}/delta"
    overwrite_table(with_partitions(delta_mart, buckets), delta_path)
    delta = spark.read.parquet(delta_path)
    # The touched partitions: at most (months spanned) x (buckets) small values.
    touched = [tuple(r) for r in delta.select(*PARTITION_COLUMNS).distinct().collect()]
    if not touched:
        return
    touched_df = spark.createDataFrame(touched, "observation_month string, station_bucket int")
    months = sorted({m for m, _ in touched})
    bucket_ids = sorted({b for _, b in touched})
    # Filters on partition columns prune folders; the semi join keeps exact pairs.
    existing = stored.where(
        F.col("observation_month").isin(months) & F.col("station_bucket").isin(bucket_ids)
    ).join(F.broadcast(touched_df), list(PARTITION_COLUMNS), "left_semi")
    merged_path = f"{work}/merged"
    merged = merge_marts(existing, delta).select(*PARTITIONED_MART.fieldNames())
    overwrite_table(merged.hint("rebalance", *PARTITION_COLUMNS), merged_path)
    _note(spark, path, "merged", merged_path)
    _put_in_place(spark, path)


def store_daily_mart(
    spark: SparkSession,
    inputs: LandedInputs,
    path: str,
    buckets: int = DEFAULT_BUCKETS,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
) -> None:
    """Build the mart over all landed lines of ``inputs`` and store it at ``path``.

    Later refreshes keep to the window from ``start_date`` to ``end_date``.
    """
    write_mart(models_from_inputs(inputs, start_date, end_date).mart_daily_weather, path, buckets)
    _note_window(spark, path, start_date, end_date)


def refresh_daily_mart(
    spark: SparkSession,
    new_inputs: LandedInputs,
    path: str,
    buckets: int = DEFAULT_BUCKETS,
    work_folder: str | None = None,
) -> None:
    """Merge the station days touched by the new lines of ``new_inputs`` into the stored mart.

    The mart keeps its report window.
    """
    _put_in_place(spark, path)
    delta = models_from_inputs(new_inputs, *report_window(spark, path)).mart_daily_weather
    upsert_mart(spark, delta, path, buckets, work_folder)


def move_report_window(
    spark: SparkSession,
    inputs: LandedInputs,
    path: str,
    lines_path: str,
    start_date: dt.date,
    end_date: dt.date,
) -> None:
    """Let the mart stored at ``path`` report the days from ``start_date`` to ``end_date``.

    ``inputs`` hold all lines landed so far. They are classified for the new window and stored
    at ``lines_path``: typed rows, and the quarantine of the lines it rejects. The mart is
    computed for the days that the old window did not have; days in both windows keep their
    rows, days outside the new one are removed. A second run with the same dates changes
    nothing, and a stopped run is finished by the next one or by a refresh.
    """
    if start_date > end_date:
        raise ValueError(f"the report window ends before it starts: {start_date} to {end_date}")
    _put_in_place(spark, path)
    held = report_window(spark, path)
    overwrite_lines(load_observation_lines(inputs.reading_lines, inputs.watch_list, start_date, end_date).classified, lines_path)
    if held == (start_date, end_date):
        return
    raw = raw_tables_from_inputs(inputs, start_date, end_date)
    raw.raw_observations = read_typed(spark, lines_path).where(~F.col("date").between(*held))
    buckets = int(_noted(spark, path, "buckets") or DEFAULT_BUCKETS)
    stored = spark.read.schema(PARTITIONED_MART).parquet(path)
    kept = stored.where(
        F.col("observation_month").between(f"{start_date:%Y-%m}", f"{end_date:%Y-%m}")
        & F.col("observation_date").between(start_date, end_date)
    )
    added = with_partitions(build_models(raw).mart_daily_weather, buckets)
    copy = new_work_folder(spark, "moved-mart")
    overwrite_table(kept.unionByName(added).hint("rebalance", *PARTITION_COLUMNS), copy)
    _note(spark, path, "moved", json.dumps([copy, start_date.isoformat(), end_date.isoformat()]))
    _put_in_place(spark, path)
