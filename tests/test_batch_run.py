"""Tests for the batch run and the profiler: outputs, the run log, failures and restarts."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from eventmart.jobs import evaluation, monitoring, runs
from eventmart.jobs.ingestion import CLEAN_INCIDENTS_SQL
from eventmart.plans.batch import (
    STEPS_WITHOUT_SWEEP,
    RunSettings,
    business_step,
    model_step,
    quality_step,
    run_batch,
)
from eventmart.plans.run_log import logged_run
from eventmart.plans.timing import run_profiler
from eventmart.schema import (
    BASELINE,
    BUSINESS_EXPORT,
    LOG_EXPORT,
    MODEL_EXPORT,
    PROFILE_EXPORT,
    QUALITY_EXPORT,
    SCALING_EXPORT,
)
from eventmart.sources.csv_files import read_csv, read_export, read_published
from eventmart.sources.raw import Source
from eventmart.sources.tables import read_feed
from tests.rows import LATER, make_feed_df, record, values
from tests.support import (
    Stopped,
    assert_same_rows,
    file_contents,
    read_single_csv_file,
    run_sql,
    stop,
)

MART_STEPS = (quality_step, business_step)


@pytest.fixture
def settings_for(tmp_path_factory, outputs):
    def make_settings(feed_df, **overrides) -> RunSettings:
        path = str(tmp_path_factory.mktemp("source"))
        feed_df.write.parquet(path, mode="append")
        return RunSettings(Source(path, "parquet"), outputs.root, **overrides)

    return make_settings


def test_full_run_writes_all_outputs(spark, tables_dir, outputs):
    select_clause = (
        "SELECT count(*), count(DISTINCT year), count(DISTINCT (year, primary_type))"
    )
    _, [(incident_count, year_count, group_count)] = run_sql(
        tables_dir, f"{select_clause} FROM ({CLEAN_INCIDENTS_SQL})"
    )
    assert dict(runs.full_batch_run(spark, tables_dir, outputs.root).collect()) == {
        "snapshot": incident_count,
        "store": incident_count,
        QUALITY_EXPORT: year_count + 1,
        MODEL_EXPORT: 4,
        BUSINESS_EXPORT: group_count,
        SCALING_EXPORT: 6,
        LOG_EXPORT: 3,
    }
    (best,) = (
        read_published(spark, outputs, MODEL_EXPORT).filter("best_model = 1").collect()
    )
    assert best.train_rows + best.val_rows + best.test_rows == incident_count
    assert (
        Path(outputs.model(best.model_name)).is_dir()
        == (best.model_status == "trained")
        == (best.train_rows >= 200)
    )
    assert [
        row[:3] for row in read_published(spark, outputs, LOG_EXPORT).collect()
    ] == [
        ("ingestion", "success", ""),
        ("storage", "success", ""),
        ("ml_scaling", "success", f"best={best.model_name}"),
    ]


def test_recorded_scores_of_sampled_run_reproduce_model_mart(
    spark, sample_dir, settings_for, outputs
):
    history_dir = outputs.path("history")
    settings = settings_for(
        read_feed(spark, sample_dir), sample_fraction=0.5, history_dir=history_dir
    )
    stored_df = run_batch(spark, settings, [model_step])
    mart_df = read_published(spark, outputs, MODEL_EXPORT)
    leaderboard_df = evaluation.leaderboard(spark, history_dir).drop("run_id")
    assert_same_rows(
        leaderboard_df.collect(), mart_df.select(leaderboard_df.columns).collect()
    )
    assert sum(
        mart_df.select("train_rows", "val_rows", "test_rows").first()
    ) == pytest.approx(stored_df.count() / 2, rel=0.1)


def test_invalid_input_logs_error_and_leaves_data_unchanged(
    spark, settings_for, outputs
):
    run_batch(spark, settings_for(make_feed_df(spark, record())), MART_STEPS)
    data_dirs = (outputs.store, outputs.snapshot, outputs.stable)
    contents_before = list(map(file_contents, data_dirs))
    with pytest.raises(ValueError, match="Missing required columns"):
        run_batch(spark, settings_for(make_feed_df(spark, record(2)).drop("beat")))
    assert list(map(file_contents, data_dirs)) == contents_before
    log_entries = values(
        read_export(spark, outputs, LOG_EXPORT), "step", "status", "details"
    )
    assert log_entries == [("pipeline", "failed", "Missing required columns: ['beat']")]


def test_only_complete_runs_are_published(spark, settings_for, outputs):
    run_batch(
        spark, settings_for(make_feed_df(spark, record(date="2020-01-01"))), MART_STEPS
    )
    published_files = file_contents(outputs.stable)
    settings = settings_for(make_feed_df(spark, record(2), record(3)))
    with pytest.raises(Stopped):
        run_batch(spark, settings, [quality_step, stop])
    assert file_contents(outputs.stable) == published_files
    assert values(read_export(spark, outputs, LOG_EXPORT), "status") == [
        "failed",
        "success",
        "success",
    ]

    assert values(run_batch(spark, settings, MART_STEPS), "id") == ["2", "3"]
    assert values(
        read_published(spark, outputs, QUALITY_EXPORT), "year", "row_count"
    ) == [("2025", 2), ("ALL", 2)]
    assert values(
        read_published(spark, outputs, BUSINESS_EXPORT), "year", "crime_count"
    ) == [(2025, 2)]


def test_rerun_with_insufficient_training_data_removes_stale_models(
    spark, settings_for, outputs
):
    daily_records = (
        record(
            day, date=f"{date(2025, 1, 1) + timedelta(day)}", arrest=str(day % 2 == 0)
        )
        for day in range(60)
    )
    run_batch(spark, settings_for(make_feed_df(spark, *daily_records)), [model_step])
    assert Path(outputs.model(BASELINE)).is_dir()
    run_batch(spark, settings_for(make_feed_df(spark, record())), [model_step])
    assert list(Path(outputs.path("models")).glob("[!_]*")) == []


def test_run_handles_far_future_date_and_long_primary_type(
    spark, settings_for, outputs
):
    feed_df = make_feed_df(
        spark,
        record(1, date="9999-12-31T23:59:59-05:00"),
        record(2, primary_type="X" * 300),
    )
    stored_df = run_batch(spark, settings_for(feed_df), STEPS_WITHOUT_SWEEP)
    expected = [(10000, "THEFT"), (2025, "X" * 300)]
    assert values(stored_df, "year", "primary_type") == expected
    assert (
        values(read_published(spark, outputs, BUSINESS_EXPORT), "year", "primary_type")
        == expected
    )
    assert not Path(outputs.export(SCALING_EXPORT)).exists()


def test_lineage_log_is_exported_with_declared_schema(spark, odd_dir, outputs):
    log_df = monitoring.lineage_log(spark, odd_dir, outputs.root)
    assert_same_rows(
        values(read_export(spark, outputs, LOG_EXPORT), *log_df.columns),
        log_df.collect(),
    )
    assert any(values(read_export(spark, outputs, LOG_EXPORT), "source"))


def test_row_limits_apply_to_ingestion_and_snapshot(spark, settings_for, outputs):
    feed_df = make_feed_df(
        spark,
        record(1, received_at=LATER, date="2025-03-09"),
        record(2, received_at=LATER),
        record(3),
    )
    stored_df = run_batch(
        spark, settings_for(feed_df, max_rows=2, snapshot_rows=1), steps=[]
    )
    assert values(stored_df, "id") == ["1", "2"]
    assert values(read_csv(spark, outputs.snapshot), "id") == ["1"]


def test_logged_error_is_truncated_and_redacts_local_paths(spark, outputs):
    # The path in the error message is synthetic test data.
    with pytest.raises(OSError), logged_run(spark, outputs):
        raise OSError("/home/someone/feed.csv " + "x" * 2000)
    assert values(read_export(spark, outputs, LOG_EXPORT), "details") == [
        "<path> " + "x" * 777
    ]


def test_scaling_sweep_metrics_match_their_formulas(spark, tables_dir, outputs):
    sweep_rows = monitoring.scalability_mart(spark, tables_dir, outputs.root).collect()
    assert [(*row[:3], row.bottleneck_hint) for row in sweep_rows] == [
        *(("strong_scaling", workers, 1.0, "shuffle") for workers in (1, 2, 4)),
        *(
            ("weak_scaling", workers, workers / 4, "io+shuffle")
            for workers in (1, 2, 4)
        ),
    ]
    for row in sweep_rows:
        speedup = (
            sweep_rows[0].runtime_sec / row.runtime_sec
            if row.test_type == "strong_scaling"
            else None
        )
        assert row.cost_index == row.runtime_sec * row.workers > 0
        assert row.throughput_proxy == row.data_fraction / row.runtime_sec
        assert (row.speedup, row.efficiency) == (
            speedup,
            speedup and speedup / row.workers,
        )


def test_profiler_times_fully_materialized_results(spark, tables_dir, outputs):
    select_clause = "SELECT count(DISTINCT year), count(DISTINCT primary_type), count(DISTINCT (year, primary_type))"
    profile = monitoring.performance_profile(spark, tables_dir, outputs.root).collect()
    assert [tuple(row.result_rows for row in profile)] == run_sql(
        tables_dir, f"{select_clause} FROM incident_store"
    )[1]
    header, *csv_rows = read_single_csv_file(outputs.export(PROFILE_EXPORT))
    assert header == ["query_name", "runtime_sec"]
    assert [name for name, seconds in csv_rows if float(seconds) > 0] == [
        "q1_year_count",
        "q2_type_count",
        "q3_year_type",
    ]


def test_profiler_error_includes_missing_store_path(spark, outputs):
    with pytest.raises(FileNotFoundError, match=outputs.store):
        run_profiler(spark, outputs.store, outputs)
