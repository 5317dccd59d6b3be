"""Table writers over Parquet folders.

* :func:`overwrite_table` replaces a table whole (a rerun never appends).
* :func:`append_table` adds rows and never touches existing files.
* :func:`ensure_table` creates an empty typed table only when none exists.

Parquet folders have no MERGE, so idempotent appends are built from an anti
join against what is stored, which assumes a single writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace everything stored at ``path`` with the rows of ``df``."""
    # Also where the session replaces only the partitions that get new rows.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add the rows of ``df`` to the table at ``path``; existing rows stay as they are."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with ``schema`` at ``path`` unless a table is already there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema (partition columns dropped)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# Raw observations are stored partitioned by year, so a reader of one year (or
# a window of years) touches only those folders.
OBSERVATION_PARTITION = "year"


def overwrite_observations(raw_observations: DataFrame, path: str) -> None:
    """Replace the stored raw observation table, partitioned by observation year."""
    overwrite_table(
        raw_observations.withColumn(OBSERVATION_PARTITION, F.year("date")),
        path,
        [OBSERVATION_PARTITION],
    )
