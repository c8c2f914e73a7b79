"""Strict field parsing and title cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, regexp_replace, rtrim, when

# ASCII whitespace only. Non-breaking spaces are treated as regular characters.
WHITESPACE = " \t\r\n\x0b\f"

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null input."""
    return F.abs(value) < float("inf")


def parse_integer(field: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer; return null if invalid or on overflow."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))


def parse_number(field: Column) -> Column:
    """Parse a finite decimal such as ``4``, ``.5`` or ``+4e0`` as a double; return null if invalid.

    A plain cast would also accept ``4f``, ``NaN`` and hexadecimal floats.
    """
    value = field.try_cast("double")
    return when(is_finite(value) & field.rlike(_NUMBER_PATTERN), value)


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITESPACE))


def strip_trailing(text: Column) -> Column:
    """Trim trailing ASCII whitespace."""
    return rtrim(text, lit(WHITESPACE))


def strip_non_ascii(text: Column | str) -> Column:
    """Remove non-ASCII characters without transliterating: ``Café`` becomes ``Caf``."""
    return regexp_replace(text, r"[^\x00-\x7F]+", "")
