"""Column expressions for cutting and cleaning text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace of any kind (spaces, tabs, no-break spaces).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def strip(column: Column) -> Column:
    """Remove leading and trailing whitespace of any kind, like ``str.strip``."""
    return F.regexp_replace(column, _EDGE_WHITESPACE, "")


def trim_spaces(column: Column) -> Column:
    """Remove leading and trailing ASCII spaces only (SQL ``trim``)."""
    return F.trim(column)


def blank_to_null(column: Column) -> Column:
    """Turn an empty string into NULL and keep everything else."""
    return F.nullif(column, F.lit(""))


def trimmed_or_null(column: Column) -> Column:
    """Trim spaces and turn what is left empty into NULL."""
    return blank_to_null(F.trim(column))


def fixed_width_field(line: Column, start: int, length: int | None) -> Column:
    """Characters ``start`` (1-based) .. ``start + length - 1`` of ``line``, stripped.

    Positions count characters, not bytes. A field beyond the end of the line
    is the empty string; ``length=None`` runs to the end of the line.
    """
    if length is None:
        piece = F.substring(line, start, 2**31 - 1)
    else:
        piece = F.substring(line, start, length)
    return F.coalesce(strip(piece), F.lit(""))


def cut_fixed_width(line: Column, layout) -> list[Column]:
    """One stripped text column per ``(name, start, length)`` entry of ``layout``."""
    return [fixed_width_field(line, start, length).alias(name) for name, start, length in layout]
