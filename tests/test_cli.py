"""End-to-end CLI tests that run commands in sequence against one output directory, as an operator would."""

from pathlib import Path

import pytest

from eventmart.cli import build_parser, main
from eventmart.jobs import discover_jobs, monitoring
from eventmart.models.ridge import train_scorer
from eventmart.plans.dashboards import build_published_sheets
from eventmart.schema import EXPORT_SCHEMAS
from eventmart.sources.store import read_store
from eventmart.sources.tables import read_incidents
from tests.rows import make_feed_df, record, values

CORRECTION_CSV = "ID,Date,Primary_Type,Arrest,Domestic,District,Beat\ndemo-1,2026-01-01,ARSON,true,false,001,0131\n"


@pytest.fixture
def correction(tmp_path):
    (path := tmp_path / "correction.csv").write_text(CORRECTION_CSV)
    return str(path)


def test_initial_run_dashboards_and_incremental_updates(
    spark, tmp_path, outputs, correction, capsys
):
    output_args = ["--output", outputs.root]
    history_dir = str(tmp_path / "history")
    inbox_dir = str(tmp_path / "inbox")
    main(["run", *output_args, "--history", history_dir, "--sample-fraction", "0.05"])
    main(["profile", *output_args])
    assert {path.stem for path in Path(outputs.stable).glob("[!.]*")} == set(
        EXPORT_SCHEMAS
    )
    assert values(
        monitoring.run_outcomes(spark, history_dir), "outcome", "used_fallback"
    ) == [("complete", True)]
    assert monitoring.scaling_metrics(spark, history_dir).count() == 6

    main(["dashboards", *output_args])
    assert "BURGLARY" in capsys.readouterr().out
    sheets = build_published_sheets(spark, outputs, years=(2020, 2024), types=["THEFT"])
    assert values(sheets["crime_trend"], "year", "crime_count") == [(2025, 2)]
    assert [name for name, sheet_df in sheets.items() if sheet_df.isEmpty()] == [
        "quality_trends",
        "top_crimes",
    ]

    make_feed_df(spark, record("streamed", date="2026-02-02")).write.parquet(inbox_dir)
    main(["merge", *output_args, "--source", correction])
    main(["stream", *output_args, "--inbox", inbox_dir, "store"])
    main(["compact", *output_args])
    assert read_store(spark, outputs.store).count() == 7
    assert values(read_store(spark, outputs.store, years=(2026, 2026)), "id") == [
        "demo-1",
        "streamed",
    ]

    main(["marts", *output_args])
    assert values(
        build_published_sheets(spark, outputs)["quality_trends"], "year", "row_count"
    ) == [("2025", 5), ("2026", 2)]


def test_score_command_writes_probabilities(spark, sample_dir, outputs, correction):
    train_scorer(read_incidents(spark, sample_dir), outputs.model("scorer"))
    main(
        [
            "score",
            "--output",
            outputs.root,
            "--source",
            correction,
            "--model",
            outputs.model("scorer"),
        ]
    )
    (probability,) = values(
        spark.read.parquet(outputs.path("scored_incidents")), "probability"
    )
    assert 0 < probability < 1


def test_job_command_runs_job_by_name(spark, sample_dir, tmp_path):
    main(
        [
            "job",
            "year_totals",
            "--tables",
            sample_dir,
            "--result",
            str(tmp_path / "years"),
        ]
    )
    counts = values(spark.read.parquet(str(tmp_path / "years")), "crime_count")
    assert sum(counts) == read_incidents(spark, sample_dir).count()


def test_limits_default_to_environment_variables(monkeypatch):
    monkeypatch.setenv("ROW_LIMIT", "7")
    monkeypatch.setenv("ML_SAMPLE_FRACTION", "0.5")
    args = build_parser().parse_args(
        ["run", "--output", "out", "--sample-fraction", "0.25"]
    )
    assert (args.row_limit, args.sample_fraction, args.max_rows) == (7, 0.25, 0)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
