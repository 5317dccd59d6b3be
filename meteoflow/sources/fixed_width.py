"""Scans of the fixed-width station, inventory and country lists.

Each list arrives as one text line per record; fields sit at fixed character
positions. Cutting is a narrow projection, so it runs inside the scan tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.functions.text import cut_fixed_width


def scan_fixed_width(lines: DataFrame, layout, line_column: str = "line") -> DataFrame:
    """Cut every line into the stripped text fields of ``layout``; never NULL."""
    return lines.select(*cut_fixed_width(F.col(line_column), layout))


def scan_stations(station_lines: DataFrame) -> DataFrame:
    """Nine stripped text fields per station line: id, coordinates, state, name, codes."""
    return scan_fixed_width(station_lines, schemas.STATION_LAYOUT)


def scan_inventory(inventory_lines: DataFrame) -> DataFrame:
    """Six stripped text fields per inventory line: id, coordinates, element, years."""
    return scan_fixed_width(inventory_lines, schemas.INVENTORY_LAYOUT)


def scan_countries(country_lines: DataFrame) -> DataFrame:
    """Country code (characters 1-2) and name (character 4 to the end)."""
    return scan_fixed_width(country_lines, schemas.COUNTRY_LAYOUT)
