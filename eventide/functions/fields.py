"""Strict conversion of delimited text fields to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Decimal or exponent notation. A cast alone would also take suffixes and
# hexadecimal forms, such as 12.5d, 12f and 0x1p3.
_REAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def integer_field(text: Column, dtype: str = "bigint") -> Column:
    """Text to an integer type; null unless it is sign and digits.

    Surrounding white space is ignored. ``try_cast`` already rejects decimals
    such as ``12.5``, words, and values that overflow the type, and never
    raises, so one bad record cannot stop a stream.
    """
    return text.try_cast(dtype)


def real_field(text: Column) -> Column:
    """Text to DOUBLE in decimal or exponent notation; null otherwise.

    ``NaN`` and ``Infinity`` spellings are not numbers for our purposes and
    become null, like any other unreadable text.
    """
    value = text.try_cast("double")
    written = text.rlike(_REAL)
    return F.when(written & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def split_fields(value: Column) -> Column:
    """Split a payload on every comma, with no quoting, keeping empty fields."""
    return F.split(value, ",", -1)
