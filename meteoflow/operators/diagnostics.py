"""Reports that explain gaps and anomalies in the mart and its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.joins import measured
from meteoflow.operators.observations import station_file_name

SHARED_FILES = ("station-list.txt", "station-inventory.txt", "country-list.txt", "format-notes.txt")


def landed_file_names(landed_files: DataFrame) -> DataFrame:
    """The last path segment of every landed path that has one."""
    return landed_files.where(F.instr("path", "/") > 0).select(
        F.substring_index("path", "/", -1).alias("file_name")
    )


def missing_source_files(
    watch_list: DataFrame, landed_files: DataFrame, shared_files=SHARED_FILES
) -> DataFrame:
    """Needed files (one per configured station plus the shared lists) not landed yet.

    A file has landed when some landed path ends in ``/<name>``; size and age do
    not matter. Names compare exactly.
    """
    spark = watch_list.sparkSession
    stations = watch_list.select(
        station_file_name(F.col("station_id")).alias("file_name"), F.lit("station").alias("kind")
    )
    shared = spark.createDataFrame([(name, "shared") for name in shared_files], "file_name string, kind string")
    needed = stations.unionByName(shared).dropDuplicates(["file_name"])
    return needed.join(landed_file_names(landed_files), "file_name", "left_anti")


def check_accepted_flags(stg_observations: DataFrame, flag_codes: DataFrame) -> DataFrame:
    """Quality flags in the cleaned observations that the flag lookup does not know."""
    known = flag_codes.select("quality_flag")
    return (
        stg_observations.where(F.col("quality_flag").isNotNull())
        .join(known, "quality_flag", "left_anti")
        .groupBy("quality_flag")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("station_id").alias("n_stations"),
        )
    )


def check_inventory_ranges(stg_inventory: DataFrame) -> DataFrame:
    """Inventory rows whose year range is missing or reversed."""
    reason = F.when(
        F.col("first_year").isNull() | F.col("last_year").isNull(), F.lit("null_year")
    ).when(F.col("first_year") > F.col("last_year"), F.lit("reversed_range"))
    return stg_inventory.withColumn("reason", reason).where(F.col("reason").isNotNull())


def check_units(valid: DataFrame) -> DataFrame:
    """Valid in-scope observations without a unit, because no lookup row knows the element."""
    return (
        valid.where(F.col("unit").isNull())
        .groupBy("element")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("station_id").alias("n_stations"),
        )
    )


def check_station_coordinates(stg_stations: DataFrame) -> DataFrame:
    """Stations whose coordinates are missing or outside the globe (bounds inclusive)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = F.when(lat.isNull() | lon.isNull(), F.lit("missing")).when(
        ~lat.between(-90, 90) | ~lon.between(-180, 180), F.lit("out_of_range")
    )
    return (
        stg_stations.select("station_id", "latitude", "longitude")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def flag_summary(weather_observations: DataFrame) -> DataFrame:
    """Flagged observations per quality flag, with its meaning and date span."""
    return (
        weather_observations.where(F.col("quality_flag").isNotNull())
        .groupBy("quality_flag")
        .agg(
            F.max("quality_issue").alias("quality_issue"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("station_id").alias("n_stations"),
            F.min("observation_date").alias("first_date"),
            F.max("observation_date").alias("last_date"),
        )
    )


def dropped_observations(
    stg_observations: DataFrame, int_target_stations: DataFrame, int_station_elements: DataFrame
) -> DataFrame:
    """Cleaned observations that never reach the intermediate table, with the reason.

    ``not_target``: the station is not a target. ``no_inventory``: no inventory
    row for the station and element. ``null_bound``: every such row lacks a
    bound. ``year_out_of_range``: no bounded range contains the year. Both
    lookup sides are aggregated to one row per key first, so the large side is
    never multiplied.
    """
    targets = measured(
        int_target_stations.select("station_id").distinct().withColumn("_is_target", F.lit(True))
    )
    bounded = F.col("first_year").isNotNull() & F.col("last_year").isNotNull()
    ranges = measured(
        int_station_elements.groupBy("station_id", "element").agg(
            F.collect_set(
                F.when(bounded, F.struct(F.col("first_year").alias("lo"), F.col("last_year").alias("hi")))
            ).alias("_ranges")
        )
    )
    year = F.year("observation_date")
    in_some_range = F.exists("_ranges", lambda r: year.between(r["lo"], r["hi"]))
    reason = (
        F.when(F.col("_is_target").isNull(), F.lit("not_target"))
        .when(F.col("_ranges").isNull(), F.lit("no_inventory"))
        .when(F.size("_ranges") == 0, F.lit("null_bound"))
        .when(~in_some_range, F.lit("year_out_of_range"))
    )
    joined = stg_observations.join(targets, "station_id", "left").join(
        ranges, ["station_id", "element"], "left"
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "station_id",
            "observation_date",
            "element",
            "raw_value",
            "measurement_flag",
            "quality_flag",
            "source_flag",
            "observation_time",
            "reason",
        )
    )


def configured_station_coverage(
    watch_list: DataFrame,
    stg_stations: DataFrame,
    landed_files: DataFrame,
    reading_lines: DataFrame,
    stg_inventory: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """Per configured (city, station): listed?, file landed?, lines, elements, mart days."""
    configured = watch_list.select("city", "station_id").distinct()
    listed = stg_stations.select("station_id").distinct().withColumn("in_station_list", F.lit(True))
    landed = (
        landed_file_names(landed_files)
        .select(F.col("file_name").alias("source_file"))
        .distinct()
        .withColumn("file_landed", F.lit(True))
    )
    files = configured.select(station_file_name(F.col("station_id")).alias("source_file")).distinct()
    configured_lines = reading_lines.select("source_file").join(files, "source_file", "left_semi")
    lines = configured_lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
    elements = stg_inventory.groupBy("station_id").agg(
        F.count_distinct("element").alias("n_elements")
    )
    days = mart.groupBy("city", "station_id").agg(
        F.count_distinct("observation_date").alias("mart_days")
    )
    result = (
        configured.withColumn("source_file", station_file_name(F.col("station_id")))
        .join(listed, "station_id", "left")
        .join(landed, "source_file", "left")
        .join(lines, "source_file", "left")
        .join(elements, "station_id", "left")
        .join(days, ["city", "station_id"], "left")
    )
    return result.select(
        "city",
        "station_id",
        F.coalesce("in_station_list", F.lit(False)).alias("in_station_list"),
        F.coalesce("file_landed", F.lit(False)).alias("file_landed"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_elements", F.lit(0)).cast("bigint").alias("n_elements"),
        F.coalesce("mart_days", F.lit(0)).cast("bigint").alias("mart_days"),
    )


INVENTORY_REASONS = ("no_inventory", "null_bound", "year_out_of_range")


def inventory_coverage_gaps(dropped: DataFrame) -> DataFrame:
    """Observations of target stations lost to the inventory, per station, element, year and reason.

    Built on :func:`dropped_observations`; rows of non-target stations are left
    out, since no inventory line would bring them back.
    """
    return (
        dropped.where(F.col("reason").isin(*INVENTORY_REASONS))
        .groupBy(
            "station_id",
            "element",
            F.year("observation_date").alias("year"),
            "reason",
        )
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("observation_date").alias("first_date"),
            F.max("observation_date").alias("last_date"),
        )
    )
