"""Observation lines: selection, field splitting, typing and quarantine.

A landed observation file is headerless comma-separated text with eight fields:
station id, ``yyyyMMdd`` date, element code, integer value, measurement flag,
quality flag, source flag and observation time. Lines are kept as text until
they are classified, so one malformed line never fails a whole load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.functions.parsing import compact_date, padded_integer_or_null
from meteoflow.session import default_parallelism, partition_count

FILE_SUFFIX = ".csv.gz"

# Landed lines may be stored in this many folders, by a hash of their file name.
LINE_BUCKETS = 256
BUCKET = "file_bucket"

# Default inclusive reporting window.
DEFAULT_START_DATE = dt.date(2024, 1, 1)
DEFAULT_END_DATE = dt.date(2025, 12, 31)

# Outcome of classifying one observation line.
TYPED = "typed"
OUTSIDE_WINDOW = "outside_window"
BAD_DATE = "bad_date"
SHORT_LINE = "short_line"
BAD_VALUE = "bad_value"
REJECT_REASONS = (BAD_DATE, SHORT_LINE, BAD_VALUE)


class RejectedLinesError(ValueError):
    """Raised by a strict load when some observation lines cannot be typed."""


def station_file_name(station_id: Column) -> Column:
    """The landed file name of a station: ``<station_id>.csv.gz``."""
    return F.concat(station_id, F.lit(FILE_SUFFIX))


def configured_files(watch_list: DataFrame) -> DataFrame:
    """One file name per watch-list row, repeated when a station is listed twice."""
    return watch_list.select(station_file_name(F.col("station_id")).alias("source_file"))


def file_bucket() -> Column:
    """The folder that lines of ``source_file`` are stored in."""
    return F.pmod(F.xxhash64("source_file"), F.lit(LINE_BUCKETS)).cast("int")


def in_configured_buckets(reading_lines: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Leave out folders of landed lines in which no configured station can be.

    Lines that are not stored by file name pass whole.
    """
    if BUCKET not in reading_lines.columns:
        return reading_lines
    # At most LINE_BUCKETS numbers, however long the watch list is.
    buckets = configured_files(watch_list).select(file_bucket().alias(BUCKET)).distinct().collect()
    return reading_lines.where(F.col(BUCKET).isin([row[BUCKET] for row in buckets])).drop(BUCKET)


def observation_lines(
    reading_lines: DataFrame, watch_list: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Lines of the configured stations' files, once per watch-list row naming the file.

    ``keep`` names further columns of the lines, such as the time of their load; the
    functions below pass them on.

    Lines of unconfigured files are dropped by an equi-join on the file name; a
    station listed twice is read twice, and every duplicate line stays.
    """
    # Decided on the scan itself, before any join adds shuffle stages.
    spread_to = spread_target(reading_lines)
    lines = in_configured_buckets(reading_lines, watch_list).join(configured_files(watch_list), "source_file").select("source_file", "line", *keep)
    return lines.repartition(spread_to) if spread_to else lines


def absent_station_files(reading_lines: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Configured stations whose observation file has no landed line, with the file name."""
    landed = reading_lines.select("source_file").distinct()
    return (
        watch_list.select("city", "station_id", station_file_name(F.col("station_id")).alias("source_file"))
        .join(landed, "source_file", "left_anti")
        .select("city", "station_id", "source_file")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (the line split at every comma) and ``n_fields``."""
    fields = F.split(F.col("line"), ",", -1)
    return lines.withColumn("_fields", fields).withColumn("n_fields", F.size("_fields"))


def _field(index: int) -> Column:
    # 0-based; NULL beyond the end of a short line.
    return F.get(F.col("_fields"), index)


def scan_observations(lines: DataFrame) -> DataFrame:
    """Raw text fields of each observation line; missing trailing fields are NULL."""
    return with_fields(lines).select(
        "source_file",
        *[_field(i).alias(name) for i, name in enumerate(schemas.OBSERVATION_FIELDS)],
        F.col("n_fields").cast("int").alias("n_fields"),
    )


def spread_target(source: DataFrame, min_partitions: int | None = None) -> int | None:
    """How many tasks to spread lines over, or None when the scan is split enough.

    A single large gzip file or Parquet row group is read by one task; parsing
    is CPU-bound, so a round-robin repartition lets every core parse. Inputs
    already split into many partitions (the normal case at scale) pass as is.
    ``source`` should be the scan itself: counting the partitions of a plan
    with shuffles would run those shuffles.
    """
    wanted = min_partitions or default_parallelism(source.sparkSession)
    current = partition_count(source)
    return wanted if current is not None and current < wanted else None


def classify_lines(
    lines: DataFrame,
    start_date: dt.date = DEFAULT_START_DATE,
    end_date: dt.date = DEFAULT_END_DATE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Type every line and label it ``typed``, ``outside_window`` or a reject reason.

    A date must be eight digits forming a real calendar day wherever the line
    lies. Only lines inside the window are further required to have eight
    fields and an integer value that fits 64 bits.

    The parsed fields are produced by a one-row generator per line. Filters on
    the result (such as ``status = 'typed'``) then run on the parsed columns,
    instead of the optimizer copying the whole parse into every predicate.
    """
    fields = with_fields(lines).select(
        "source_file",
        "line",
        *keep,
        F.col("n_fields").cast("int").alias("n_fields"),
        *[_field(i).alias(f"f_{name}") for i, name in enumerate(schemas.OBSERVATION_FIELDS)],
    )
    parsed = F.struct(
        *[F.col(c) for c in fields.columns],
        compact_date(F.col("f_date")).alias("date"),
        padded_integer_or_null(F.col("f_value"), "bigint").alias("value"),
    )
    typed = fields.select(F.inline(F.array(parsed)))
    in_window = F.col("date").between(*(F.lit(day.isoformat()).cast("date") for day in (start_date, end_date)))
    status = (
        F.when(F.col("date").isNull(), F.lit(BAD_DATE))
        .when(~in_window, F.lit(OUTSIDE_WINDOW))
        .when(F.col("n_fields") < len(schemas.OBSERVATION_FIELDS), F.lit(SHORT_LINE))
        .when(F.col("value").isNull(), F.lit(BAD_VALUE))
        .otherwise(F.lit(TYPED))
    )
    return typed.withColumn("status", status)


def date_window(classified: DataFrame) -> DataFrame:
    """Lines whose date is valid and inside the window, with that date."""
    return classified.where(
        F.col("status").isin(TYPED, SHORT_LINE, BAD_VALUE)
    ).select("source_file", "line", F.col("date").alias("observation_date"))


def raw_columns() -> list[Column]:
    """The columns of the raw observation table, given the parsed fields of a typed line."""
    return [
        F.col("f_station_id").alias("station_id"),
        F.col("date"),
        F.col("f_element").alias("element"),
        F.col("value"),
        *[
            F.nullif(F.col(f"f_{name}"), F.lit("")).alias(name)
            for name in ("mflag", "qflag", "sflag", "obs_time")
        ],
    ]


def type_observations(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The raw observation table: typed lines inside the window.

    Station id and element stay exactly as written; empty flag and time fields
    become NULL while a lone space is kept.
    """
    return classified.where(F.col("status") == TYPED).select(*raw_columns(), *keep)


def observation_rejects(classified: DataFrame) -> DataFrame:
    """Lines that cannot be typed, with the reason, for the quarantine table."""
    return classified.where(F.col("status").isin(*REJECT_REASONS)).select(
        "source_file", "line", F.col("status").alias("reason")
    )


def require_no_rejects(rejects: DataFrame) -> None:
    """Strict mode: fail when any line was rejected, with their number and a few examples."""
    sample = rejects.limit(5).collect()
    if sample:
        shown = "; ".join(f"{r.source_file}: {r.reason}: {r.line[:80]!r}" for r in sample)
        raise RejectedLinesError(f"{rejects.count()} observation lines cannot be typed, such as {shown}")


def file_station_mismatch(scanned: DataFrame) -> DataFrame:
    """Lines whose own station id differs from the station their file is named for.

    Grouped by file and (space-trimmed) row station id, with the line count and
    the smallest and largest date text.
    """
    file_station = F.expr(f"left(source_file, length(source_file) - {len(FILE_SUFFIX)})")
    row_station = F.trim(F.col("station_id"))
    return (
        scanned.withColumn("_row_station", row_station)
        .where(F.col("_row_station") != file_station)
        .groupBy("source_file", F.col("_row_station").alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
