"""Lenient parsing of manually entered numbers, and arithmetic that is safe under ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts 'NaN', 'Infinity', '1d' and hexadecimal floats.
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def read_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, ignoring surrounding ASCII whitespace; return null if it is invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def read_grouped_decimal(text: Column) -> Column:
    """Parse ``text`` with `read_decimal` after removing all commas, allowing any digit grouping ('1,23,456')."""
    return read_decimal(F.replace(text, F.lit(",")))


def truncate_to_int(value: Column) -> Column:
    """Truncate ``value`` toward zero; return null on int overflow."""
    return value.try_cast("int")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if ``denominator`` is positive, otherwise 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def share_pct(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total`` if ``total`` is positive, otherwise 0."""
    return safe_ratio(value, total) * 100


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` if ``previous`` is positive, otherwise 0."""
    return share_pct(current.cast("double") - previous, previous)
