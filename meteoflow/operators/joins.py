"""Helpers for joins whose plan depends on the size of a side."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteoflow.session import new_work_folder

# Most file names that a listing is matched against before files are opened.
DEFAULT_LISTED_FILES = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows per partition instead of counting the
    whole relation, so the check stays cheap when the side is large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def measured(df: DataFrame) -> DataFrame:
    """``df`` as a stored table, so that joins with it are planned by its size in bytes.

    The size of a derived relation is only guessed, and badly after joins. Of a stored
    one Spark knows the bytes: it broadcasts a side below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides above it.
    """
    folder = new_work_folder(df.sparkSession, "join-side")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
