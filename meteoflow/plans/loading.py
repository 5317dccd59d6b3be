"""Loading landed inputs into the seven stored raw tables, and building stored models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas
from meteoflow.operators import enrich, marts, observations
from meteoflow.plans.models import (
    MODEL_NAMES,
    RawTables,
    WeatherModels,
    build_models,
    load_observation_lines,
    register_views,
)
from meteoflow.sinks.observations import load_lines, read_rejects, read_typed
from meteoflow.sinks.tables import overwrite_table, read_table
from meteoflow.sources import fixed_width
from meteoflow.sources.tables import LandedInputs


def _text_schema(layout) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name, _, _ in layout])


RAW_SCHEMAS = {
    "raw_stations": _text_schema(schemas.STATION_LAYOUT),
    "raw_inventory": _text_schema(schemas.INVENTORY_LAYOUT),
    "raw_countries": _text_schema(schemas.COUNTRY_LAYOUT),
    "element_metadata": schemas.ELEMENT_CODES,
    "quality_flag_metadata": schemas.FLAG_CODES,
    "configured_stations": schemas.WATCH_LIST,
}


def raw_path(warehouse: str, name: str) -> str:
    return f"{warehouse}/raw/{name}"


def model_path(warehouse: str, name: str) -> str:
    return f"{warehouse}/models/{name}"


def load_raw_tables(
    spark: SparkSession,
    inputs: LandedInputs,
    warehouse: str,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
    strict: bool = False,
) -> DataFrame:
    """Replace the seven raw tables from the landed inputs; quarantine bad lines.

    Only the configured stations' lines are read, parsed and written once. Strict mode
    fails before any table is replaced when a line cannot be typed; lenient mode stores such
    lines in the quarantine. Returns ``(table_name, row_count)`` read back from storage.
    """
    load = load_observation_lines(inputs.reading_lines, inputs.watch_list, start_date, end_date)
    load_lines(load.classified, raw_path(warehouse, "raw_observations"), strict)
    others = {
        "raw_stations": fixed_width.scan_stations(inputs.station_lines),
        "raw_inventory": fixed_width.scan_inventory(inputs.inventory_lines),
        "raw_countries": fixed_width.scan_countries(inputs.country_lines),
        "configured_stations": inputs.watch_list.select("city", "station_id"),
        "element_metadata": inputs.element_codes,
        "quality_flag_metadata": inputs.flag_codes,
    }
    for name, df in others.items():
        overwrite_table(df, raw_path(warehouse, name))
    return table_counts(read_raw_tables(spark, warehouse).as_dict(), "table_name")


def read_raw_tables(spark: SparkSession, warehouse: str) -> RawTables:
    """The stored raw tables."""
    others = {name: read_table(spark, raw_path(warehouse, name), schema) for name, schema in RAW_SCHEMAS.items()}
    return RawTables(raw_observations=read_typed(spark, raw_path(warehouse, "raw_observations")), **others)


def read_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lines that the last load set aside."""
    return read_rejects(spark, raw_path(warehouse, "raw_observations"))


def table_counts(tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    """``(name, row_count)`` per table, as one lazy union of global counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_column), "row_count"
        )
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def store_models(spark: SparkSession, models: WeatherModels, warehouse: str) -> WeatherModels:
    """Write the intermediate observations once, derive and write the mart from that copy.

    Returns the models with both relations replaced by their stored tables, so
    checks and reports reuse them instead of recomputing the chain.
    """
    weather_path = model_path(warehouse, "int_weather_observations")
    overwrite_table(models.int_weather_observations, weather_path)
    weather = spark.read.parquet(weather_path)
    mart_path = model_path(warehouse, "mart_daily_weather")
    overwrite_table(marts.daily_weather(enrich.valid_observations(weather)), mart_path)
    mart = read_table(spark, mart_path, schemas.DAILY_WEATHER)
    return models.with_relations(int_weather_observations=weather, mart_daily_weather=mart)


def build_stored_models(spark: SparkSession, warehouse: str) -> WeatherModels:
    """Build the eight relations from the stored raw tables, store the heavy two,
    and expose all of them (and the raw tables) to SQL by name."""
    raw = read_raw_tables(spark, warehouse)
    stored = store_models(spark, build_models(raw), warehouse)
    register_views(raw.as_dict())
    register_views(stored.as_dict())
    return stored


def model_counts(models: WeatherModels) -> DataFrame:
    return table_counts({name: models.as_dict()[name] for name in MODEL_NAMES}, "relation")


def read_stored_mart(spark: SparkSession, warehouse: str) -> DataFrame:
    """The mart stored by :func:`store_models`."""
    return read_table(spark, model_path(warehouse, "mart_daily_weather"), schemas.DAILY_WEATHER)
