"""CSV parsing for files that each have their own schema, which ``from_csv`` does not support.

Each non-empty line is one record. Quoted fields escape quotes by doubling them and cannot span lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching iterative, so a long field cannot overflow the stack.
_CSV_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'
_QUOTED_FIELD_PATTERN = r'^"((?:[^"]++|"")*+)"'
_TRIM_PATTERN = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def lines_of(content: Column) -> Column:
    """Split file content into non-empty lines, stripping any leading byte-order mark."""
    return array_remove(split(_strip_bom(content), "\r?\n"), "")


def header_line(content: Column) -> Column:
    """Return the first line of ``lines_of(content)`` without splitting the whole file, or null if there is none."""
    first_line = regexp_extract(
        content, rf"^{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1
    )
    return nullif(first_line, lit(""))


def fields_of(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines have no quotes and use a plain split as a fast path."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(line, ",")
    )


def column_names(header: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names. A null header yields an empty array."""
    names = transform(
        fields_of(header), lambda name: lower(regexp_replace(name, _TRIM_PATTERN, ""))
    )
    return coalesce(names, array().cast("array<string>"))


def _strip_bom(content: Column) -> Column:
    return when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
