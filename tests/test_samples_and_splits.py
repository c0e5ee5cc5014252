"""Verify that sampling and splitting are unbiased and deterministic, and fall back when data is insufficient."""

from collections import Counter
from datetime import datetime, timedelta
from math import sqrt

import pytest
from pyspark.sql.functions import avg, count, rand

from eventmart.jobs import datasets
from eventmart.operators.sampling import sample_training_data
from eventmart.operators.splits import (
    check_training_readiness,
    split_randomly,
    split_by_time,
)
from eventmart.session import create_local_df
from eventmart.sources.tables import read_incidents
from tests.rows import make_incidents_df, record, values

SPLIT_FRACTIONS = {"train": 0.7, "val": 0.15, "test": 0.15}


def assert_within_binomial_bounds(
    n_sampled: int, n_total: int, probability: float
) -> None:
    assert (
        abs(n_sampled - n_total * probability)
        <= 5 * sqrt(n_total * probability * (1 - probability)) + 3
    )


def test_sample_is_unbiased_across_types_and_labels(spark, larger_dir):
    sample_df = datasets.ml_sample(spark, larger_dir)
    assert set(values(sample_df, "sampled")) == {True}
    for column in ("primary_type", "arrest_label"):
        sample_counts = Counter(values(sample_df, column))
        for value, n_total in Counter(
            values(read_incidents(spark, larger_dir), column)
        ).items():
            assert_within_binomial_bounds(sample_counts[value], n_total, 0.05)


def test_sample_falls_back_to_full_dataset_when_too_small(spark, tables_dir):
    expected = [
        (incident_id, False)
        for incident_id in values(read_incidents(spark, tables_dir), "id")
    ]
    assert values(datasets.ml_sample(spark, tables_dir), "id", "sampled") == expected


def test_sample_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_training_data(make_incidents_df(spark), 5)


def test_samples_and_splits_are_independent_of_row_order_and_partitioning(
    spark, larger_dir
):
    incidents_df = read_incidents(spark, larger_dir)
    shuffled_df = incidents_df.repartition(7).sortWithinPartitions(rand(1))
    assert values(sample_training_data(shuffled_df), "id") == values(
        sample_training_data(incidents_df), "id"
    )
    assert values(split_randomly(shuffled_df), "id", "split") == values(
        split_randomly(incidents_df), "id", "split"
    )
    assert values(sample_training_data(incidents_df, seed=1), "id") != values(
        sample_training_data(incidents_df), "id"
    )


@pytest.mark.parametrize("tables_dir", ["larger", "odd", "empty"], indirect=True)
def test_random_split_matches_fractions_on_full_and_sampled_data(spark, tables_dir):
    incidents_df = read_incidents(spark, tables_dir)
    full_split_df = datasets.random_split(spark, tables_dir)
    assert values(full_split_df, "id", "arrest_label") == values(
        incidents_df, "id", "arrest_label"
    )
    for split_df in (full_split_df, split_randomly(sample_training_data(incidents_df))):
        split_counts = Counter(values(split_df, "split"))
        for name, fraction in SPLIT_FRACTIONS.items():
            assert_within_binomial_bounds(
                split_counts[name], split_counts.total(), fraction
            )


@pytest.mark.parametrize("tables_dir", ["larger", "odd", "empty"], indirect=True)
def test_sampled_arrest_rates_converge_to_exact_rates(spark, tables_dir):
    yearly_df = (
        read_incidents(spark, tables_dir)
        .groupBy("year")
        .agg(count("*"), avg("arrest_label"))
    )
    expected = {year: (n_rows, rate) for year, n_rows, rate in yearly_df.collect()}
    estimates = datasets.sampled_arrest_rates(spark, tables_dir).collect()
    assert len(estimates) == 3 * len(expected)
    for fraction, year, total_rows, sample_rows, rate in estimates:
        assert total_rows == expected[year][0]
        assert_within_binomial_bounds(sample_rows, total_rows, fraction)
        if sample_rows:
            assert rate == pytest.approx(
                expected[year][1],
                abs=1e-12 if fraction == 1 else 2.5 / sqrt(sample_rows),
            )
        else:
            assert rate is None


def make_incidents_at_offsets(spark, offsets):
    timestamps = (
        datetime(2025, 1, 1) + timedelta(microseconds=offset) for offset in offsets
    )
    return make_incidents_df(
        spark, *(record(i, date=ts.isoformat()) for i, ts in enumerate(timestamps))
    )


def test_temporal_split_divides_time_range_with_inclusive_upper_bounds(spark):
    split_df = split_by_time(
        make_incidents_at_offsets(spark, [0, 1, 2, 70, 70, 71, 85, 86, 100])
    )
    assert [name for _, name in values(split_df, "id", "split")] == ["train"] * 5 + [
        "val"
    ] * 2 + ["test"] * 2
    assert set(values(split_df, "method")) == {"temporal"}


@pytest.mark.parametrize(
    "offsets",
    [[0] * 20, [0, 1, 2, 3, 4, 80, 90, 100]],
    ids=["one time", "one row in val"],
)
def test_temporal_split_falls_back_to_random_split(spark, offsets):
    incidents_df = make_incidents_at_offsets(spark, offsets)
    columns = ("id", "split", "method")
    assert values(split_by_time(incidents_df), *columns) == values(
        split_randomly(incidents_df), *columns
    )


@pytest.mark.parametrize(
    ("train", "test", "verdicts"),
    [
        (
            [("A", 0.0, 199), ("B", 1.0, 1)],
            [("A", 0.0, 4), ("A", 1.0, 1)],
            ("trainable", "trainable"),
        ),
        (
            [("A", 0.0, 198), ("B", 1.0, 1)],
            [("A", 0.0, 5)],
            ("not_trained_tiny_data", "single_class_split"),
        ),
        (
            [("A", 0.0, 500), ("A", 1.0, 9)],
            [("A", 0.0, 4)],
            ("not_trained_tiny_data", "insufficient_rows"),
        ),
    ],
)
def test_training_readiness_at_thresholds(spark, train, test, verdicts):
    rows = [("train", *cell) for cell in train] + [("test", *cell) for cell in test]
    cells_df = create_local_df(
        spark, rows, "split string, primary_type string, arrest_label double, n bigint"
    )
    assert values(
        check_training_readiness(cells_df, weight="n"),
        "tuned_status",
        "baseline_status",
    ) == [verdicts]
