"""Factories for test records and incidents, so each test specifies only the fields it depends on."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.cleaning import clean_incidents
from eventmart.schema import FEED_SCHEMA
from eventmart.session import create_local_df

EARLIER = datetime(2025, 4, 1)
LATER = datetime(2025, 5, 1)

_DEFAULT_RECORD = {
    "id": "1",
    "date": "2025-03-08T21:40:00",
    "primary_type": "THEFT",
    "arrest": "false",
    "domestic": "false",
    "district": "007",
    "beat": "0731",
    "block": None,
    "location_description": None,
    "description": None,
    "updated_on": EARLIER,
    "received_at": EARLIER,
}


def record(number: str | int | None = "1", **values) -> tuple:
    """Build a raw record with id ``number``, overriding the valid defaults with ``values``."""
    return tuple(
        (
            _DEFAULT_RECORD | {"id": None if number is None else str(number)} | values
        ).values()
    )


def make_feed_df(spark: SparkSession, *records: tuple) -> DataFrame:
    return create_local_df(spark, records, FEED_SCHEMA)


def make_incidents_df(spark: SparkSession, *records: tuple) -> DataFrame:
    return clean_incidents(make_feed_df(spark, *records))


def values(df: DataFrame, *columns: str) -> list:
    """Collect a list sorted by ``repr``: scalars for one column, tuples for several."""
    rows = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]
    return sorted(rows, key=repr)
