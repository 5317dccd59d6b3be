"""Build small landing folders of input tables from rows written in a test."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

from meteoflow.sources.tables import INPUT_TABLES, LandedInputs

# Lookup rows used by most tests (the seven measured elements, a few flags).
ELEMENTS = [
    ("TMAX", "Daily high", 0.1, "C"),
    ("TMIN", "Daily low", 0.1, "C"),
    ("TAVG", "Daily mean", 0.1, "C"),
    ("PRCP", "Precipitation", 0.1, "mm"),
    ("SNOW", "Snowfall", 1.0, "mm"),
    ("SNWD", "Snow depth", 1.0, "mm"),
    ("AWND", "Mean wind speed", 0.1, "m/s"),
]
FLAGS = [("X", "Outside bounds"), ("I", "Inconsistent"), ("D", "Duplicate")]


def station_line(station_id: str, lat: str, lon: str, elev: str, state: str, name: str,
                 gsn: str = "", hcn: str = "", wmo: str = "") -> str:
    """A fixed-width station line; trailing blank fields are cut off."""
    line = (
        f"{station_id:<11} {lat:>8} {lon:>9} {elev:>6} {state:<2} {name:<30} "
        f"{gsn:<3} {hcn:<3} {wmo:<5}"
    )
    return line.rstrip()


def inventory_line(station_id: str, element: str, first: str, last: str,
                   lat: str = "10.0000", lon: str = "20.0000") -> str:
    return f"{station_id:<11} {lat:>8} {lon:>9} {element:<4} {first:>4} {last:>4}".rstrip()


def obs(station_id: str, date: str, element: str, value: str, mflag: str = "",
        qflag: str = "", sflag: str = "S", time: str = "") -> str:
    return ",".join([station_id, date, element, value, mflag, qflag, sflag, time])


def make_landing(spark: SparkSession, root: Path, **tables) -> LandedInputs:
    """Write each given table (a list of tuples) as Parquet; absent ones are empty.

    ``element_codes`` and ``flag_codes`` default to the lookups above.
    """
    folder = root / f"landing-{uuid.uuid4().hex[:8]}"
    tables.setdefault("element_codes", ELEMENTS)
    tables.setdefault("flag_codes", FLAGS)
    for name, schema in INPUT_TABLES.items():
        rows = tables.get(name, [])
        if name in ("station_lines", "inventory_lines", "country_lines"):
            rows = [(r,) if isinstance(r, str) else r for r in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return LandedInputs(spark, str(folder))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
