"""Timestamp parsing and arithmetic.

Timestamps are ``timestamp_ntz`` values interpreted as UTC, so results never depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    month,
    octet_length,
    substring,
    timestamp_add,
    trim,
    when,
    year,
)

_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_EPOCH = datetime(1970, 1, 1)
_MIN_LENGTH_WITH_OFFSET = len("2025-03-08T21:40:00+02:00")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[(T|space)HH:mm:ss[.fraction][Z|(+|-)HH:mm]]`` to UTC, returning null for any other input.

    Surrounding spaces are ignored and fractional seconds are truncated to microseconds. The regex validates
    the format because a cast alone is too lenient; the cast then rejects out-of-range days and hours.
    """
    text = trim(text)
    local_ts = text.try_cast("timestamp_ntz")
    has_offset = (octet_length(text) >= _MIN_LENGTH_WITH_OFFSET) & substring(
        text, -6, 1
    ).isin("+", "-")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        when(has_offset, local_ts - offset).otherwise(local_ts),
    )


def date_parts(timestamp: Column) -> dict[str, Column]:
    """Return an incident's ``year``, ``month`` and ``hour`` expressions for use in ``withColumns``."""
    return {"year": year(timestamp), "month": month(timestamp), "hour": hour(timestamp)}


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch microseconds, which avoids the year limits of Python's ``datetime``."""
    return (
        (timestamp - timestamp_literal(_EPOCH)).cast("decimal(20,6)") * 1_000_000
    ).cast("long")


def timestamp_from_microseconds(microseconds: int) -> Column:
    """Build a constant timestamp from Unix epoch microseconds. The inverse of ``epoch_microseconds``."""
    return timestamp_add("MICROSECOND", lit(microseconds), timestamp_literal(_EPOCH))


def timestamp_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would interpret ``dt`` in the system time zone."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)
