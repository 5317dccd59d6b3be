"""Readers for the landed inputs stored as Parquet tables.

A landing folder holds one Parquet table per input: observation lines with
their file name, the fixed-width lists as lines, the lookups, the watch list,
a listing of landed files, the narrative log and raw model replies.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meteoflow import schemas

# Table name -> declared schema.
INPUT_TABLES = {
    "reading_lines": schemas.READING_LINES,
    "later_lines": schemas.LATER_LINES,
    "station_lines": schemas.TEXT_LINES,
    "inventory_lines": schemas.TEXT_LINES,
    "country_lines": schemas.TEXT_LINES,
    "element_codes": schemas.ELEMENT_CODES,
    "flag_codes": schemas.FLAG_CODES,
    "watch_list": schemas.WATCH_LIST,
    "landed_files": schemas.LANDED_FILES,
    "narrative_log": schemas.NARRATIVES,
    "model_replies": schemas.MODEL_REPLIES,
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class LandedInputs:
    """Lazily opened input tables of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> LandedInputs:
        """Inputs given as DataFrames (for example read from landed files)."""
        unknown = set(frames) - set(INPUT_TABLES)
        if unknown:
            raise ValueError(f"unknown input tables: {sorted(unknown)}")
        inputs = cls(spark, folder="")
        inputs.__dict__.update(frames)
        return inputs

    def with_reading_lines(self, reading_lines: DataFrame) -> LandedInputs:
        """The same inputs with another set of observation lines (e.g. only new ones)."""
        other = LandedInputs(self.spark, self.folder)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k in INPUT_TABLES})
        other.__dict__["reading_lines"] = reading_lines
        return other

    def _read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    @cached_property
    def reading_lines(self) -> DataFrame:
        return self._read("reading_lines")

    @cached_property
    def later_lines(self) -> DataFrame:
        return self._read("later_lines")

    @cached_property
    def station_lines(self) -> DataFrame:
        return self._read("station_lines")

    @cached_property
    def inventory_lines(self) -> DataFrame:
        return self._read("inventory_lines")

    @cached_property
    def country_lines(self) -> DataFrame:
        return self._read("country_lines")

    @cached_property
    def element_codes(self) -> DataFrame:
        return self._read("element_codes")

    @cached_property
    def flag_codes(self) -> DataFrame:
        return self._read("flag_codes")

    @cached_property
    def watch_list(self) -> DataFrame:
        return self._read("watch_list")

    @cached_property
    def landed_files(self) -> DataFrame:
        return self._read("landed_files")

    @cached_property
    def narrative_log(self) -> DataFrame:
        return self._read("narrative_log")

    @cached_property
    def model_replies(self) -> DataFrame:
        return self._read("model_replies")
