"""Schemas, fixed-width layouts and measure mappings shared by every job.

Every schema is declared here so that no reader ever infers types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Landed inputs
# ---------------------------------------------------------------------------

# One row per line of a landed observation file: the file name and the raw text.
READING_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# Observation lines delivered later; lines with one ``loaded_at`` form one load.
LATER_LINES = T.StructType([T.StructField("loaded_at", T.TimestampNTZType()), *READING_LINES])

# A fixed-width text file read line by line.
TEXT_LINES = T.StructType([T.StructField("line", T.StringType())])

ELEMENT_CODES = T.StructType(
    [
        T.StructField("element", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("scale_factor", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)

FLAG_CODES = T.StructType(
    [
        T.StructField("quality_flag", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

WATCH_LIST = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("station_id", T.StringType()),
    ]
)

LANDED_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
    ]
)

NARRATIVES = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("narrative", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("generated_at", T.TimestampNTZType()),
    ]
)

REQUEST_KEY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("observation_date", T.StringType()),
    ]
)

MODEL_REPLIES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested", T.ArrayType(REQUEST_KEY)),
        T.StructField("reply", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# ---------------------------------------------------------------------------
# Raw tables
# ---------------------------------------------------------------------------

RAW_OBSERVATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)

REJECTED_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Comma-separated fields of an observation line, in file order.
OBSERVATION_FIELDS = (
    "station_id",
    "date",
    "element",
    "value",
    "mflag",
    "qflag",
    "sflag",
    "obs_time",
)

# Fixed-width layouts as (column, 1-based start, length); a length of None runs
# to the end of the line.
STATION_LAYOUT = (
    ("station_id", 1, 11),
    ("latitude", 13, 8),
    ("longitude", 22, 9),
    ("elevation", 32, 6),
    ("state", 39, 2),
    ("station_name", 42, 30),
    ("gsn_flag", 73, 3),
    ("hcn_crn_flag", 77, 3),
    ("wmo_id", 81, 5),
)

INVENTORY_LAYOUT = (
    ("station_id", 1, 11),
    ("latitude", 13, 8),
    ("longitude", 22, 9),
    ("element", 32, 4),
    ("first_year", 37, 4),
    ("last_year", 42, 4),
)

COUNTRY_LAYOUT = (
    ("country_code", 1, 2),
    ("country_name", 4, None),
)

# ---------------------------------------------------------------------------
# Daily mart
# ---------------------------------------------------------------------------

# Element code -> mart column; the mart keeps the largest valid value per day.
MEASURES = (
    ("TMAX", "tmax_c"),
    ("TMIN", "tmin_c"),
    ("TAVG", "tavg_c"),
    ("PRCP", "precipitation_mm"),
    ("SNOW", "snowfall_mm"),
    ("SNWD", "snow_depth_mm"),
    ("AWND", "avg_wind_speed_ms"),
)
MEASURE_COLUMNS = tuple(column for _, column in MEASURES)

MART_KEYS = ("city", "station_id", "station_name", "observation_date")
MART_COLUMNS = MART_KEYS + MEASURE_COLUMNS

DAILY_WEATHER = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("observation_date", T.DateType()),
    ]
    + [T.StructField(column, T.DoubleType()) for column in MEASURE_COLUMNS]
)

# Elements checked against a plausible Celsius range, and those that can never
# be negative.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN", "TAVG")
TEMPERATURE_RANGE_C = (-80.0, 60.0)
NON_NEGATIVE_ELEMENTS = ("PRCP", "SNOW", "SNWD")
