"""Test marts and dashboard sheets against hand-computed results, and approximate counts against exact counts."""

import pytest
from pyspark.sql.functions import lit

from eventmart.jobs import dashboards, quality
from eventmart.operators.families import with_family
from eventmart.operators.insights import compute_business_insights
from eventmart.operators.profiling import (
    compute_exact_profile,
    estimate_distinct_ids_by_location,
)
from eventmart.operators.scaling import with_scaling_metrics
from eventmart.plans.marts import export_business, export_quality
from eventmart.schema import BUSINESS_EXPORT, QUALITY_EXPORT, TABLE_SCHEMAS
from eventmart.session import create_local_df
from eventmart.sources.tables import read_families, read_feed, read_incidents
from tests.rows import make_incidents_df, record, values
from tests.support import assert_same_rows, read_single_csv_file, run_sql

YEARLY_SCHEMA = "year int, primary_type string, crime_count bigint"


def test_business_insights_compute_shares_yoy_changes_and_break_rank_ties(spark):
    counts = [
        (2023, "THEFT", 4),
        (2024, "ARSON", 6),
        (2025, "THEFT", 3),
        (2025, "ARSON", 3),
    ]
    yearly_df = create_local_df(spark, counts, YEARLY_SCHEMA)
    families_df = read_families(spark, None)
    columns = (
        "primary_type",
        "crime_family",
        "crime_share_pct",
        "yoy_change_pct",
        "rank_in_year",
    )
    assert values(
        compute_business_insights(yearly_df, families_df).filter("year = 2025"),
        *columns
    ) == [
        ("ARSON", "Other", 50.0, -50.0, 1),
        ("THEFT", "Property", 50.0, -25.0, 2),
    ]
    strict_df = compute_business_insights(
        yearly_df, families_df, skip_gaps=False
    ).filter("year = 2025")
    assert values(strict_df, "primary_type", "yoy_change_pct") == [
        ("ARSON", -50.0),
        ("THEFT", None),
    ]


def test_family_lookup_rejects_duplicate_join_keys(spark):
    families_df = create_local_df(
        spark,
        [("THEFT", "Property"), ("THEFT", "Petty")],
        TABLE_SCHEMAS["crime_families"],
    )
    with pytest.raises(ValueError, match="'THEFT'"):
        with_family(make_incidents_df(spark, record()), families_df)


def test_exports_overwrite_previous_output_with_single_sorted_file(spark, outputs):
    records = [
        record(1, date="2024-05-01"),
        record(2),
        record(3),
        record(4, primary_type="ARSON"),
    ]
    for incidents_df in (
        make_incidents_df(spark, record(9, date="1999-01-01")),
        make_incidents_df(spark, *records),
    ):
        export_quality(incidents_df, outputs)
        export_business(incidents_df, read_families(spark, None), outputs)
    assert [row[0] for row in read_single_csv_file(outputs.export(QUALITY_EXPORT))] == [
        "year",
        "2024",
        "2025",
        "ALL",
    ]
    assert [
        row[:2] for row in read_single_csv_file(outputs.export(BUSINESS_EXPORT))
    ] == [
        ["year", "primary_type"],
        ["2025", "THEFT"],
        ["2025", "ARSON"],
        ["2024", "THEFT"],
    ]


def test_scaling_metrics(spark):
    rows = [
        ("strong_scaling", 1, 1.0, 8.0),
        ("strong_scaling", 4, 1.0, 4.0),
        ("weak_scaling", 2, 0.5, 0.0),
    ]
    timings_df = create_local_df(
        spark,
        rows,
        "test_type string, workers int, data_fraction double, runtime_sec double",
    )
    metrics_df = with_scaling_metrics(timings_df.withColumn("run_id", lit(1)))
    assert values(
        metrics_df, "workers", "cost_index", "speedup", "efficiency", "throughput_proxy"
    ) == [
        (1, 8.0, 1.0, 1.0, 0.125),
        (2, 0.0, None, None, None),
        (4, 16.0, 2.0, 0.5, 0.25),
    ]


@pytest.mark.parametrize(
    ("sheet", "measure"),
    [
        (dashboards.dashboard_crime_share, "avg_share_pct"),
        (dashboards.dashboard_model_auc, "avg_test_auc"),
        (dashboards.dashboard_model_f1, "avg_test_f1"),
        (dashboards.dashboard_business_impact, "avg_expected_gain"),
    ],
)
def test_ranked_sheets_are_sorted_descending(spark, sample_dir, sheet, measure):
    measure_values = [row[measure] for row in sheet(spark, sample_dir).collect()]
    assert len(measure_values) > 1
    assert measure_values == sorted(measure_values, reverse=True)


def test_approx_profile_is_close_to_exact_profile(spark, tables_dir):
    exact_rows = (
        compute_exact_profile(read_incidents(spark, tables_dir))
        .orderBy("ordinal")
        .collect()
    )
    for estimate, exact in zip(
        quality.approx_column_profile(spark, tables_dir).collect(),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.default_aggregate == (
            "Sum" if exact.data_type in ("integer", "real") else "Count"
        )
        assert estimate.contains_null == (exact.null_count > 0)
        assert estimate.approx_count == pytest.approx(
            exact.distinct_count, rel=0.05, abs=2
        )


def test_approx_distinct_ids_are_close_to_exact_counts(spark, tables_dir):
    _, exact_rows = run_sql(
        tables_dir,
        """SELECT coalesce(district, ''), coalesce(beat, ''), count(*), count(DISTINCT id) FROM incident_feed
           WHERE id <> '' AND district <> '' AND beat <> '' GROUP BY ROLLUP (district, beat) HAVING count(*) > 0""",
    )
    actual = {
        (row.district, row.beat): row
        for row in quality.approx_distinct_incidents(spark, tables_dir).collect()
    }
    assert len(actual) == len(exact_rows)
    for district, beat, n_rows, n_ids in exact_rows:
        estimate = actual[district, beat]
        assert (estimate.level, estimate.row_count) == (
            "beat" if beat else "district" if district else "all",
            n_rows,
        )
        assert estimate.approx_ids == pytest.approx(n_ids, rel=0.05, abs=2)


def test_approx_distinct_ids_ignore_duplicates_and_row_order(spark, larger_dir):
    feed_df = read_feed(spark, larger_dir)
    expected_df, actual_df = (
        estimate_distinct_ids_by_location(df).drop("row_count")
        for df in (feed_df, feed_df.union(feed_df).repartition(7))
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())
