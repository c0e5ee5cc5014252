"""Tests that aggregation task counts scale with feed size so that task sizes stay bounded."""

from uuid import uuid4

import pytest

from eventmart.jobs import quality
from eventmart.plans.batch import RunSettings, run_batch
from eventmart.session import session_settings
from eventmart.sources import workspace
from eventmart.sources.raw import Source
from eventmart.sources.tables import table_path
from tests.rows import make_feed_df, record


def write_feed(spark, data_dir) -> str:
    path = table_path(str(data_dir), "incident_feed")
    ids_df = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    ids_df.crossJoin(make_feed_df(spark, record()).drop("id")).write.parquet(path)
    return path


def get_stage_task_counts(spark, monkeypatch, action) -> list[int]:
    """Run the action with size limits scaled down for a small feed; return per-stage task counts, descending."""
    monkeypatch.setattr(workspace, "RECORD_BYTES_PER_PARTITION", 25_000, raising=False)
    monkeypatch.setattr(workspace, "RECORD_BYTES_PER_TASK", 25_000, raising=False)
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        ):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sorted(
        (
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        ),
        reverse=True,
    )


@pytest.mark.parametrize("job", [quality.quality_mart, quality.raw_quality_profile])
def test_quality_jobs_limit_task_size_before_and_after_shuffle(
    spark, tmp_path, monkeypatch, job
):
    write_feed(spark, tmp_path)
    assert (
        get_stage_task_counts(
            spark, monkeypatch, lambda: job(spark, str(tmp_path)).collect()
        )[1]
        > 12
    )


def test_task_size_tuning_preserves_smaller_configured_partition_size(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {key: "1m"}), workspace.tune_shuffle_task_size(
        spark, None
    ):
        assert spark.conf.get(key) == "1m"


def test_run_batch_limits_task_size_when_cleaning_feed(
    spark, tmp_path, outputs, monkeypatch
):
    settings = RunSettings(Source(write_feed(spark, tmp_path), "parquet"), outputs.root)
    assert (
        get_stage_task_counts(
            spark, monkeypatch, lambda: run_batch(spark, settings, steps=[])
        )[1]
        > 12
    )
