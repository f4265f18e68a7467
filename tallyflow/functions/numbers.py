"""Strict number parsing and null-safe arithmetic.

Spark's casts also accept padded text, ``7d``, ``0x1p3`` and ``NaN``, so the format is validated
before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; null if invalid or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null if invalid or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with optional sign, point and exponent as a double; null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_finite(text: Column) -> Column:
    """Like :func:`parse_decimal`, but also return null if the value overflows a double."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0 or either is null."""
    return coalesce(try_divide(part * 100.0, total), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
