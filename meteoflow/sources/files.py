"""Readers for landed files: gzip observation CSVs, fixed-width lists, folder listings.

All of them produce the same shapes as the Parquet input tables, so every
downstream job runs unchanged on either.

Gzip files cannot be split, so a scan has one task per file; a landing folder
with many station files is read in parallel, and a very large single file
should be converted to Parquet once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators.joins import DEFAULT_LISTED_FILES, has_at_most
from meteoflow.operators.observations import configured_files, observation_lines
from meteoflow.schemas import MODEL_REPLIES, NARRATIVES, READING_LINES
from meteoflow.sources.tables import LandedInputs


def read_observation_files(spark: SparkSession, landing_dir: str, pattern: str = "*.csv.gz") -> DataFrame:
    """``(source_file, line)`` for every line of the observation files in ``landing_dir``.

    The file name comes from the scan's file metadata; gzip is decompressed by
    the reader. Every line is kept, empty ones included.
    """
    return spark.read.text(f"{landing_dir.rstrip('/')}/{pattern}").select(
        F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line")
    )


def read_station_files(
    spark: SparkSession,
    landing_dir: str,
    watch_list: DataFrame,
    pattern: str = "*.csv.gz",
    max_files: int = DEFAULT_LISTED_FILES,
) -> DataFrame:
    """``(source_file, line)`` of the landed observation files, each file once.

    When the configured file names are proven to number at most ``max_files``,
    the folder listing (names only, no contents) is matched against them and
    only those files are opened, so a landing folder holding many other
    stations' files costs a listing, not a read. Beyond the bound every file
    is read, and the configured-files join of the observation jobs drops the
    others.
    """
    names = configured_files(watch_list).distinct()
    if not has_at_most(names, max_files):
        # Every file is read; the configured-files join downstream keeps the right ones.
        return read_observation_files(spark, landing_dir, pattern)
    listing = list_landed_files(spark, landing_dir, pattern).select(
        "path", F.substring_index("path", "/", -1).alias("source_file")
    )
    # At most max_files paths, as the check above proves.
    paths = [r.path for r in listing.join(names, "source_file", "left_semi").collect()]
    if not paths:
        return spark.createDataFrame([], READING_LINES)
    return spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line")
    )


def read_configured_observation_files(
    spark: SparkSession,
    landing_dir: str,
    watch_list: DataFrame,
    pattern: str = "*.csv.gz",
    max_files: int = DEFAULT_LISTED_FILES,
) -> DataFrame:
    """Lines of the configured stations' files, once per watch-list row naming the file."""
    return observation_lines(
        read_station_files(spark, landing_dir, watch_list, pattern, max_files), watch_list
    )


# Names of the shared list files in a landing folder.
STATION_LIST = "station-list.txt"
INVENTORY_LIST = "station-inventory.txt"
COUNTRY_LIST = "country-list.txt"


def landing_folder_inputs(
    spark: SparkSession,
    landing_dir: str,
    watch_list: DataFrame,
    element_codes: DataFrame,
    flag_codes: DataFrame,
    narrative_log: DataFrame | None = None,
    model_replies: DataFrame | None = None,
) -> LandedInputs:
    """Every input table taken from a folder of landed files, ready for any job.

    Observation lines come from the configured stations' gzip files, the
    station, inventory and country lists from their fixed-width files, the
    listing from the folder itself. The lookups are given as tables;
    narrative history and replies default to empty tables.
    """
    root = landing_dir.rstrip("/")
    return LandedInputs.from_frames(
        spark,
        reading_lines=read_station_files(spark, root, watch_list),
        station_lines=read_text_lines(spark, f"{root}/{STATION_LIST}"),
        inventory_lines=read_text_lines(spark, f"{root}/{INVENTORY_LIST}"),
        country_lines=read_text_lines(spark, f"{root}/{COUNTRY_LIST}"),
        element_codes=element_codes,
        flag_codes=flag_codes,
        watch_list=watch_list.select("city", "station_id"),
        landed_files=list_landed_files(spark, root),
        narrative_log=narrative_log if narrative_log is not None else spark.createDataFrame([], NARRATIVES),
        model_replies=model_replies if model_replies is not None else spark.createDataFrame([], MODEL_REPLIES),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``line`` per line of a text file (for the fixed-width lists)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def list_landed_files(spark: SparkSession, landing_dir: str, pattern: str = "*") -> DataFrame:
    """``(path, length, modification_time)`` of the non-empty files in ``landing_dir``.

    Only the listing columns are selected, so file contents are never read.
    Spark's file scan skips zero-byte files, so an empty partial download does
    not appear here; a listing that must include them has to come from the
    storage system's own inventory (the ``landed_files`` input table).
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(landing_dir)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )
