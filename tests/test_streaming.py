"""Tests that streaming results match batch results regardless of micro-batch boundaries or replays."""

from functools import partial
from pathlib import Path

import pytest
from pyarrow.parquet import write_table
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from eventmart.jobs.business import BUSINESS_MART_SQL
from eventmart.models.classifiers import with_probability
from eventmart.models.ridge import train_scorer
from eventmart.operators.cleaning import clean_incidents, get_valid_records
from eventmart.operators.quality import compute_quality_by_arrival_day
from eventmart.schema import BUSINESS_EXPORT, INCIDENT_COLUMNS
from eventmart.sources.csv_files import read_published
from eventmart.sources.store import read_store
from eventmart.sources.tables import (
    read_families,
    read_feed,
    read_incidents,
    read_table,
)
from eventmart.streaming import queries
from eventmart.streaming.feed import read_feed_stream
from tests.rows import LATER, make_feed_df, record, values
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def replay(spark, odd_dir, outputs):
    """Return a runner that streams the edge-case feed in three arbitrary batches, restarting the query for each.

    The second batch's commit log entry is deleted to simulate a crash just after its output was written.
    """

    def run(start_query) -> None:
        feed_df = read_feed(spark, odd_dir)
        inbox = outputs.path("inbox")
        for batch_id in range(3):
            feed_df.filter(pmod(xxhash64("*"), lit(3)) == batch_id).write.parquet(
                inbox, mode="append"
            )
            start_query(read_feed_stream(spark, inbox)).awaitTermination()
            if batch_id == 1:
                (commits_dir,) = Path(outputs.path("checkpoints")).glob("*/commits")
                (commits_dir / "1").unlink()
                for checksum_file in commits_dir.glob("*1.crc*"):
                    checksum_file.unlink()

    return run


def test_streaming_store_matches_batch_cleaned_feed(
    spark, odd_dir, outputs, replay, monkeypatch
):
    monkeypatch.setattr(queries, "BATCHES_PER_COMPACTION", 2)
    replay(lambda feed: queries.keep_store_current(feed, outputs))
    columns = (*INCIDENT_COLUMNS, "updated_on")
    cleaned_df = clean_incidents(read_feed(spark, odd_dir))
    assert values(read_store(spark, outputs.store), *columns) == values(
        cleaned_df, *columns
    )


def test_streaming_business_mart_matches_full_rebuild(spark, odd_dir, outputs, replay):
    replay(
        lambda feed: queries.keep_business_mart_current(
            feed, read_table(spark, odd_dir, "crime_families"), outputs
        )
    )
    assert_matches_sql(
        read_published(spark, outputs, BUSINESS_EXPORT), odd_dir, BUSINESS_MART_SQL
    )


def test_quality_monitor_counts_records_exactly_once(spark, odd_dir, outputs, replay):
    replay(lambda feed: queries.monitor_quality(feed, outputs))
    daily_quality_df = spark.read.parquet(outputs.path(queries.DAILY_QUALITY_TABLE))
    assert_same_rows(
        daily_quality_df.collect(),
        compute_quality_by_arrival_day(read_feed(spark, odd_dir)).collect(),
    )


def test_records_delayed_more_than_thirty_days_count_as_late(spark):
    dates = ("2025-04-01", "2025-03-31T23:59:59.9", "")
    feed_df = make_feed_df(
        spark, *(record(date=date, received_at=LATER) for date in dates)
    )
    assert values(
        compute_quality_by_arrival_day(feed_df),
        "row_count",
        "invalid_count",
        "late_count",
    ) == [(3, 1, 1)]


def test_streaming_scores_match_batch_scores(
    spark, sample_dir, odd_dir, outputs, replay
):
    model = train_scorer(read_incidents(spark, sample_dir), outputs.model("scorer"))
    replay(lambda feed: queries.score_arrivals(feed, outputs.model("scorer"), outputs))
    actual_df = spark.read.parquet(outputs.path(queries.SCORES_TABLE))
    expected_df = with_probability(get_valid_records(read_feed(spark, odd_dir)), model)
    assert values(actual_df, *actual_df.columns) == values(
        expected_df, *actual_df.columns
    )


def test_read_feed_stream_rejects_missing_required_columns(spark, outputs):
    make_feed_df(spark, record()).drop("beat").write.parquet(outputs.path("inbox"))
    with pytest.raises(ValueError, match="beat"):
        read_feed_stream(spark, outputs.path("inbox"))


@pytest.mark.parametrize(
    ("target", "renamed"),
    [
        ("store", "beat"),
        ("store", "id"),
        ("mart", "date"),
        ("quality", "arrest"),
        ("scores", "district"),
    ],
)
def test_stream_fails_on_new_file_with_missing_column_and_recovers_after_fix(
    spark, outputs, target, renamed
):
    start_query, read_result = {
        "store": (
            partial(queries.keep_store_current, outputs=outputs),
            lambda: read_store(spark, outputs.store),
        ),
        "mart": (
            partial(
                queries.keep_business_mart_current,
                families=read_families(spark, None),
                outputs=outputs,
            ),
            lambda: read_published(spark, outputs, BUSINESS_EXPORT),
        ),
        "quality": (
            partial(queries.monitor_quality, outputs=outputs),
            lambda: spark.read.parquet(outputs.path(queries.DAILY_QUALITY_TABLE)),
        ),
        "scores": (
            partial(queries.score_arrivals, model_path=None, outputs=outputs),
            lambda: spark.read.parquet(outputs.path(queries.SCORES_TABLE)),
        ),
    }[target]
    (inbox := Path(outputs.path("inbox"))).mkdir(parents=True)
    stream_df = read_feed_stream(spark, str(inbox))
    write_table(
        make_feed_df(spark, record(1), record(2, beat=None)).toArrow(),
        inbox / "first.parquet",
    )
    start_query(stream_df).awaitTermination()

    second_batch_df = make_feed_df(
        spark, record(3, primary_type="ARSON", received_at=LATER)
    )
    write_table(
        second_batch_df.withColumnRenamed(renamed, f" {renamed.upper()} ").toArrow(),
        inbox / "second.parquet",
    )
    with pytest.raises(StreamingQueryException, match=f"second.parquet: {renamed}"):
        start_query(stream_df).awaitTermination()

    write_table(
        second_batch_df.withColumnRenamed(renamed, renamed.upper()).toArrow(),
        inbox / "second.parquet",
    )
    start_query(stream_df).awaitTermination()
    assert read_result().count() == 2
