"""Helpers for quoting column names and avoiding re-evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark SQL treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def exact_column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quote_identifier(name))


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap ``expr`` for use in ``withColumn`` so downstream filters don't re-evaluate it.

    Spark pushes a filter through a projection by inlining the expression once per reference.
    It cannot do that through a generator.
    """
    return explode(array(expr))
