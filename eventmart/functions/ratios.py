"""Sums and ratios that safely handle empty groups and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def row_weight(weight_col: str | None) -> Column:
    """Return the number of incidents a row represents: the value of ``weight_col`` if given, otherwise 1."""
    return col(weight_col) if weight_col else lit(1)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the ratio is undefined."""
    return try_divide(numerator, denominator) * 100.0


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``, or null if ``previous`` is null or 0."""
    return percent(current - previous, previous)
