"""One stored table for typed observations and rejected lines.

Lines are parsed once and written once, partitioned by outcome and year: typed rows are read
from their own partitions, and the rejects form the quarantine beside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas
from meteoflow.operators import observations
from meteoflow.session import new_work_folder
from meteoflow.sinks.tables import append_table, overwrite_table

PARTITIONS = ("outcome", "year")
_OUTCOME = T.StructField("outcome", T.StringType())
_STORED = T.StructType(
    [*schemas.RAW_OBSERVATIONS, *schemas.READING_LINES, _OUTCOME, T.StructField("year", T.IntegerType())]
)


def line_rows(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Classified lines as they are stored; those outside the report window are left out."""
    typed = F.col("status") == observations.TYPED
    return classified.where(F.col("status") != observations.OUTSIDE_WINDOW).select(
        *[F.when(typed, c).alias(n) for c, n in zip(observations.raw_columns(), schemas.RAW_OBSERVATIONS.names, strict=True)],
        *[F.when(~typed, F.col(c)).alias(c) for c in schemas.READING_LINES.names],
        F.col("status").alias("outcome"),
        F.when(typed, F.year("date")).alias("year"),
        *keep,
    )


def overwrite_lines(classified: DataFrame, path: str) -> bool:
    """Replace the table at ``path`` by the classified lines; tells whether any was rejected."""
    rows = line_rows(classified)
    # The count may be too high where a lost task ran twice, but never wrongly zero.
    seen = Observation()
    rejected = F.count_if(F.col("outcome") != observations.TYPED).alias("rejected")
    overwrite_table(rows.observe(seen, rejected), path, PARTITIONS)
    return bool(seen.get.get("rejected"))


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """The raw observation table stored at ``path``."""
    stored = spark.read.schema(T.StructType([*schemas.RAW_OBSERVATIONS, _OUTCOME])).parquet(path)
    return stored.where(F.col("outcome") == observations.TYPED).select(*schemas.RAW_OBSERVATIONS.names)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine stored at ``path``: rejected lines with the reason."""
    stored = spark.read.schema(T.StructType([*schemas.READING_LINES, _OUTCOME])).parquet(path)
    rejected = stored.where(F.col("outcome") != observations.TYPED)
    return rejected.select(*schemas.READING_LINES.names, F.col("outcome").alias("reason"))


def load_lines(classified: DataFrame, path: str, strict: bool = False) -> None:
    """Store the classified lines at ``path``.

    Lenient mode sets rejected lines aside in the quarantine. Strict mode fails if there is
    any; what ``path`` held before then stays, since the lines are written elsewhere first.
    """
    if not strict:
        overwrite_lines(classified, path)
        return
    spark = classified.sparkSession
    staged = new_work_folder(spark, "strict-load")
    if overwrite_lines(classified, staged):
        observations.require_no_rejects(read_rejects(spark, staged))
    overwrite_table(spark.read.schema(_STORED).parquet(staged), path, PARTITIONS)


def store_landed_lines(lines: DataFrame, path: str) -> None:
    """Add landed lines to the table at ``path``, in folders by a hash of their file name.

    Jobs that read such a table as their ``reading_lines`` open only the folders of
    configured stations.
    """
    rows = lines.select("source_file", "line", observations.file_bucket().alias(observations.BUCKET))
    # Each folder gets few files; a large one is split.
    append_table(rows.hint("rebalance", observations.BUCKET), path, [observations.BUCKET])
