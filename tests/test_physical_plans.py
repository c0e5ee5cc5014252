"""Tests for the physical plan properties needed to handle large and skewed inputs."""

import re
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from eventmart.jobs import dashboards, evaluation, ingestion, storage
from eventmart.operators import joins
from eventmart.operators.changes import prefilter_by_delivery_ids
from eventmart.operators.cleaning import clean_incidents
from eventmart.operators.families import with_family
from eventmart.operators.quality import compute_quality_by_year
from eventmart.operators.slices import compute_quantile_boundaries, with_slice
from eventmart.session import session_settings
from eventmart.sources import workspace
from eventmart.sources.store import write_store
from eventmart.sources.tables import read_feed, read_incidents, read_table
from tests.support import get_physical_plan


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+)#",
            re.search(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))[1],
        )
    )


def test_deduplication_partially_aggregates_before_single_shuffle(spark, sample_dir):
    _, before_shuffle = get_physical_plan(
        ingestion.ingest_validate(spark, sample_dir)
    ).split("Exchange")
    assert "partial_max" in before_shuffle


def test_quality_mart_shuffles_incidents_once_and_prunes_free_text_columns(
    spark, sample_dir
):
    mart_df = compute_quality_by_year(
        clean_incidents(read_feed(spark, sample_dir), pass_through=False)
    )
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, \d+\)", get_physical_plan(mart_df)
    ) == ["year", "id"]
    assert get_physical_plan(mart_df).count("Exchange") == 2
    assert get_scanned_columns(mart_df).isdisjoint(
        {"block", "location_description", "description", "received_at"}
    )


def test_exact_auc_shuffles_scores_three_times_and_balances_skewed_runs(
    spark, sample_dir
):
    shuffle_keys = re.findall(
        r"Exchange \w+\(.*?(\w+)#\d+\W+\d+\), ",
        get_physical_plan(evaluation.auc_exact(spark, sample_dir)),
    )
    cross_slice_key, *score_shuffle_keys = shuffle_keys
    assert (cross_slice_key, score_shuffle_keys[:2], len(score_shuffle_keys)) == (
        "split",
        ["slice", "score"],
        3,
    )
    skewed_df = spark.range(10_000).select((0.2 + col("id") / 1e12).alias("score"))
    sizes_df = (
        with_slice(
            skewed_df, "score", compute_quantile_boundaries(skewed_df, "score", 10)
        )
        .groupBy("slice")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= 1500


def test_dashboard_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    trend_df = dashboards.dashboard_crime_trend(spark, sample_dir)
    assert "PushedFilters: [In(primary_type" in get_physical_plan(trend_df)
    assert get_scanned_columns(trend_df) == {"year", "primary_type"}


def test_store_slice_read_prunes_partitions(spark, odd_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        partition_filters = re.search(
            r"PartitionFilters: \[(.*?)\]",
            get_physical_plan(storage.store_slice_read(spark, odd_dir)),
        )[1]
    assert set(re.findall(r"(\w+)#", partition_filters)) == {"year", "primary_type"}


def test_joins_broadcast_only_within_size_limit(spark, sample_dir, monkeypatch):
    incidents_df = read_incidents(spark, sample_dir)
    families_df = read_table(spark, sample_dir, "crime_families")

    def detect_broadcasts() -> list[bool]:
        joined_dfs = (
            with_family(incidents_df, families_df),
            prefilter_by_delivery_ids(read_feed(spark, sample_dir), incidents_df),
        )
        return ["Broadcast" in get_physical_plan(df) for df in joined_dfs]

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert detect_broadcasts() == [True, True]
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
        assert detect_broadcasts() == [False, False]


def test_write_store_splits_only_skewed_partitions_across_tasks(spark, outputs):
    skewed_df = spark.range(0, 200_000, numPartitions=16).select(
        md5(col("id").cast("string")).alias("id"),
        lit(2025).alias("year"),
        when(col("id") == 0, "ARSON").otherwise("THEFT").alias("primary_type"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        write_store(skewed_df, outputs.store)
    partition_dirs = [
        path.parent.name for path in Path(outputs.store).rglob("*.parquet")
    ]
    assert partition_dirs.count("primary_type=THEFT") >= 4
    assert partition_dirs.count("primary_type=ARSON") == 1


def test_shuffle_partitions_scale_with_input_size_and_reset_on_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "STORED_BYTES_PER_PARTITION", 10)
    (tmp_path / "input").write_bytes(bytes(500))
    for name, expected_partitions in (("input", "50"), ("absent", "8")):
        with workspace.tune_shuffle_partitions(spark, str(tmp_path / name)):
            assert spark.conf.get("spark.sql.shuffle.partitions") == expected_partitions
