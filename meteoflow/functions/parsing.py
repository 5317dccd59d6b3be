"""Strict, pattern-guarded parsing of text fields.

Spark's casts are more forgiving than the file formats allow (``'1.5d'`` is a
double, ``' 12 '`` an integer, ``'2024'`` a date), so each parser first checks
the text against the exact shape the format permits and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, not $, so a trailing line break never passes.
# Exactly eight digits, read as yyyyMMdd.
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
# An optional sign followed by digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer with optional surrounding whitespace of any kind; group 1 is the integer.
PADDED_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*\z"


def compact_date(text: Column) -> Column:
    """``yyyyMMdd`` text as a DATE, or NULL unless it is eight digits forming a real date."""
    return F.when(text.rlike(COMPACT_DATE_PATTERN), F.try_to_date(text, "yyyyMMdd"))


def integer_or_null(text: Column, type_name: str = "int") -> Column:
    """Signed integer text as ``type_name``; NULL when not an integer or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def padded_integer_or_null(text: Column, type_name: str = "bigint") -> Column:
    """Like :func:`integer_or_null` but tolerating whitespace around the digits."""
    core = F.regexp_extract(text, PADDED_INTEGER_PATTERN, 1)
    return F.when(text.rlike(PADDED_INTEGER_PATTERN), core.try_cast(type_name))


def decimal_or_null(text: Column) -> Column:
    """Decimal-number text as a DOUBLE; NULL for blanks and non-numbers such as ``n/a``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
