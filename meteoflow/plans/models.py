"""The layered relations, from landed inputs to the daily mart, as one lazy plan.

``RawTables`` holds the seven raw tables a load produces; ``WeatherModels``
holds the eight derived relations. Both are plain DataFrames, so Catalyst sees
the whole chain and prunes columns and pushes filters down to the scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import enrich, marts, observations, staging
from meteoflow.operators.joins import measured
from meteoflow.sources import fixed_width
from meteoflow.sources.tables import LandedInputs

RAW_TABLE_NAMES = (
    "raw_observations",
    "raw_stations",
    "raw_inventory",
    "raw_countries",
    "configured_stations",
    "element_metadata",
    "quality_flag_metadata",
)

MODEL_NAMES = (
    "stg_observations",
    "stg_stations",
    "stg_inventory",
    "stg_configured_stations",
    "int_target_stations",
    "int_station_elements",
    "int_weather_observations",
    "mart_daily_weather",
)


@dataclass
class RawTables:
    raw_observations: DataFrame
    raw_stations: DataFrame
    raw_inventory: DataFrame
    raw_countries: DataFrame
    configured_stations: DataFrame
    element_metadata: DataFrame
    quality_flag_metadata: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


class WeatherModels:
    """The eight derived relations over a set of raw tables, each built on first use.

    Building a relation may run a small job (storing the station side of a join), so jobs
    that need only the staging layer never pay for the intermediate one.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def stg_observations(self) -> DataFrame:
        return staging.stg_observations(self.raw.raw_observations)

    @cached_property
    def stg_stations(self) -> DataFrame:
        return staging.stg_stations(self.raw.raw_stations)

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return staging.stg_inventory(self.raw.raw_inventory)

    @cached_property
    def stg_configured_stations(self) -> DataFrame:
        return staging.stg_configured_stations(self.raw.configured_stations)

    @cached_property
    def int_target_stations(self) -> DataFrame:
        return enrich.target_stations(self.stg_configured_stations, self.stg_stations)

    @cached_property
    def int_station_elements(self) -> DataFrame:
        return enrich.station_elements(self.int_target_stations, self.stg_inventory)

    @cached_property
    def station_ranges(self) -> DataFrame:
        return measured(enrich.station_ranges(self.int_target_stations, self.int_station_elements))

    @cached_property
    def int_weather_observations(self) -> DataFrame:
        return enrich.weather_observations(
            self.stg_observations,
            self.station_ranges,
            self.raw.element_metadata,
            self.raw.quality_flag_metadata,
        )

    @cached_property
    def mart_daily_weather(self) -> DataFrame:
        return marts.daily_weather(self.valid_observations)

    @property
    def valid_observations(self) -> DataFrame:
        return enrich.valid_observations(self.int_weather_observations)

    def with_relations(self, **relations: DataFrame) -> WeatherModels:
        """A copy in which the named relations are replaced (e.g. by stored tables)."""
        other = WeatherModels(self.raw)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k != "raw"})
        other.__dict__.update(relations)
        return other

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MODEL_NAMES}


@dataclass
class ObservationLoad:
    """Observation lines of the configured stations, classified once."""

    lines: DataFrame
    classified: DataFrame

    @property
    def typed(self) -> DataFrame:
        return observations.type_observations(self.classified)

    @property
    def rejects(self) -> DataFrame:
        return observations.observation_rejects(self.classified)

    @property
    def in_window(self) -> DataFrame:
        return observations.date_window(self.classified)


def load_observation_lines(
    reading_lines: DataFrame,
    watch_list: DataFrame,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
) -> ObservationLoad:
    lines = observations.observation_lines(reading_lines, watch_list)
    return ObservationLoad(lines, observations.classify_lines(lines, start_date, end_date))


def raw_tables_from_inputs(
    inputs: LandedInputs,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
) -> RawTables:
    """The seven raw tables as lazy DataFrames over the landed inputs."""
    load = load_observation_lines(inputs.reading_lines, inputs.watch_list, start_date, end_date)
    return RawTables(
        raw_observations=load.typed,
        raw_stations=fixed_width.scan_stations(inputs.station_lines),
        raw_inventory=fixed_width.scan_inventory(inputs.inventory_lines),
        raw_countries=fixed_width.scan_countries(inputs.country_lines),
        configured_stations=inputs.watch_list.select("city", "station_id"),
        element_metadata=inputs.element_codes,
        quality_flag_metadata=inputs.flag_codes,
    )


def build_models(raw: RawTables) -> WeatherModels:
    """Staging, intermediate and mart relations over the raw tables."""
    return WeatherModels(raw)


def models_from_inputs(
    inputs: LandedInputs,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
) -> WeatherModels:
    """All derived relations over the given landed inputs, for the dates of the report window."""
    return build_models(raw_tables_from_inputs(inputs, start_date, end_date))


def models_from_folder(spark: SparkSession, folder: str) -> WeatherModels:
    """All derived relations over the landed inputs in ``folder``."""
    return models_from_inputs(LandedInputs(spark, folder))


def register_views(relations: dict[str, DataFrame]) -> None:
    """Expose each relation to SQL users under its name."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
