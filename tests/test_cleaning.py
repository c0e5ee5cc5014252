"""Tests for column validation, deduplication, rejected records and row limits."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit, rand

from eventmart.operators import capping
from eventmart.operators.capping import limit_feed
from eventmart.operators.cleaning import (
    clean_incidents,
    normalize_columns,
    get_rejected_records,
)
from eventmart.schema import REQUIRED_COLUMNS
from eventmart.session import session_settings
from eventmart.sources.tables import read_feed
from tests.rows import EARLIER, LATER, make_feed_df, make_incidents_df, record, values
from tests.support import assert_same_rows


def test_reports_missing_columns_after_normalizing_names(spark):
    raw_df = (
        make_feed_df(spark)
        .drop("arrest", "beat")
        .withColumnsRenamed({"id": " ID ", "date": "Date"})
    )
    with pytest.raises(
        ValueError, match=r"^Missing required columns: \['arrest', 'beat'\]$"
    ):
        normalize_columns(raw_df)


def test_rejects_duplicate_columns_after_normalizing_names(spark):
    with pytest.raises(ValueError, match=r"Repeated columns: \['beat'\]"):
        normalize_columns(make_feed_df(spark).withColumnRenamed("block", "Beat "))


def test_deduplication_keeps_latest_valid_record_intact(spark):
    incidents_df = make_incidents_df(
        spark,
        record(updated_on=None, date="2026-01-01", description="never edited"),
        record(updated_on=EARLIER, description="kept"),
        record(updated_on=LATER, beat="", description="invalid"),
    )
    assert values(incidents_df, "description", "year") == [("kept", 2025)]


def test_deduplication_breaks_ties_by_column_values(spark):
    incidents_df = make_incidents_df(
        spark, record(primary_type="b"), record(primary_type="Z", arrest="true")
    )
    assert values(incidents_df, "primary_type", "arrest_label") == [("b", 0.0)]


def test_cleaning_is_invariant_to_order_partitioning_and_duplicates(spark, odd_dir):
    feed_df = read_feed(spark, odd_dir)
    shuffled_df = feed_df.union(feed_df).repartition(5).sortWithinPartitions(rand(1))
    assert_same_rows(
        clean_incidents(shuffled_df).collect(), clean_incidents(feed_df).collect()
    )


def test_cleaning_handles_non_string_types_and_extra_columns(spark):
    typed_columns = {
        "id": lit(7),
        "arrest": lit(True),
        "date": lit(datetime(2025, 1, 1, 0, 30, tzinfo=UTC)),
    }
    extra_columns = {
        "Grid.X": lit(1.5),
        "Year": lit("wrong"),
        "tags": expr("map('a', 1)"),
    }
    raw_df = (
        make_feed_df(spark, record())
        .select(*REQUIRED_COLUMNS)
        .withColumns(typed_columns | extra_columns)
    )
    (incident,) = clean_incidents(raw_df).collect()
    assert (incident.id, incident.arrest_label, incident.date_ts) == (
        "7",
        1.0,
        datetime(2025, 1, 1, 0, 30),
    )
    assert (incident.year, incident.updated_on, incident["grid.x"], incident.tags) == (
        2025,
        None,
        1.5,
        {"a": 1},
    )


def test_updated_on_strings_are_compared_as_timestamps(spark):
    raw_df = make_feed_df(
        spark,
        record(block="2025-05-01T10:00:00+09:00"),
        record(block="2025-05-01 05:00:00", beat="0001"),
    )
    string_timestamps_df = raw_df.drop("updated_on").withColumnRenamed(
        "block", "updated_on"
    )
    assert values(clean_incidents(string_timestamps_df), "beat") == ["0001"]


def test_rejected_records_keep_all_columns_and_list_all_reasons(spark):
    raw_df = make_feed_df(
        spark,
        record(arrest="maybe"),
        record(None, date="soon", beat=""),
        record(date=""),
    )
    rejected_df = get_rejected_records(raw_df)
    assert rejected_df.columns == [*raw_df.columns, "reasons"]
    assert values(rejected_df, "reasons") == [
        "missing_date",
        "missing_id,bad_date,missing_beat",
    ]


@pytest.mark.parametrize("cap", [-1, 0, 1, 10, 17, 43, 50, 51])
@pytest.mark.parametrize(
    "rows_in_one_task",
    [capping.MAX_ROWS_IN_ONE_TASK, 0],
    ids=["limit", "parallel sort"],
)
def test_limit_feed_matches_full_sort(spark, monkeypatch, cap, rows_in_one_task):
    monkeypatch.setattr(capping, "MAX_ROWS_IN_ONE_TASK", rows_in_one_task)
    arrivals = [
        (EARLIER + timedelta(days=n % 4, hours=n % 3) if n < 20 else None, str(n))
        for n in range(25)
    ] * 2
    raw_df = make_feed_df(
        spark,
        *(
            record(incident_id, received_at=received_at)
            for received_at, incident_id in arrivals
        )
    )
    latest_first = sorted(
        arrivals,
        key=lambda arrival: (arrival[0] or datetime.min, arrival[1]),
        reverse=True,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = limit_feed(raw_df, cap).select("received_at", "id").collect()
    assert_same_rows(actual, latest_first[:cap] if cap > 0 else arrivals)


def test_limit_feed_without_received_at_orders_by_required_columns(spark):
    raw_df = make_feed_df(spark, *map(record, [None, "1", "3", "2"])).drop(
        "received_at"
    )
    assert values(limit_feed(raw_df, 2), "id") == ["2", "3"]
