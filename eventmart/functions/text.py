"""Null-safe predicates for missing values and boolean strings."""

from pyspark.sql import Column


def is_present(text: Column) -> Column:
    """Check that ``text`` is neither null nor empty. Never returns null and supports predicate pushdown."""
    return text.isNotNull() & (text != "")


def is_true(text: Column) -> Column:
    """Check whether ``text`` is ``true`` (case-insensitive). Padded text, ``Y``, ``1`` and null all return false."""
    return text.isNotNull() & text.rlike(r"(?i)^true\z")


def is_boolean(text: Column) -> Column:
    """Check whether ``text`` is ``true`` or ``false`` (case-insensitive). Never returns null."""
    return text.isNotNull() & text.rlike(r"(?i)^(?:true|false)\z")
