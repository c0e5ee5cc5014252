"""Test the monitoring reports against hand-computed results on small inputs."""

from datetime import date, datetime

from pyspark.sql.functions import lit

from eventmart.operators.categories import (
    compute_category_drift,
    find_spelling_variants,
)
from eventmart.operators.deliveries import summarize_validity_by_file
from eventmart.operators.log_entries import summarize_durations_by_month
from eventmart.operators.ranking import compare_with_logistic
from eventmart.operators.roc import compute_calibration_curve
from eventmart.schema import BOOSTED, FOREST, LOGISTIC, REQUIRED_COLUMNS
from eventmart.session import create_local_df
from tests.rows import make_incidents_df, record
from tests.support import assert_same_rows


def test_spelling_variants(spark):
    records = [
        record(1),
        record(2),
        record(3, primary_type=" theft", district="7"),
        record(4, primary_type="THEFTS"),
    ]
    expected = [
        ("primary_type", " theft", 1, "THEFT", 2),
        ("district", "7", 1, "007", 3),
    ]
    assert_same_rows(
        find_spelling_variants(make_incidents_df(spark, *records)).collect(), expected
    )


def test_delivery_yield(spark):
    header = ",".join(REQUIRED_COLUMNS)
    lines = [
        f"{i},{day},THEFT,true,false,007,0731"
        for i, day in enumerate(["2025-01-02", "soon", "", "x"])
    ]
    contents = [
        "\n".join([header, *lines]),
        f"{header}\r\n",
        f"{header}\n{lines[1]}",
        "id\n1",
        "",
        None,
    ]
    actual_df = summarize_validity_by_file(
        create_local_df(spark, enumerate(contents), "file_id bigint, content string")
    )
    day = datetime(2025, 1, 2)
    expected = [
        (0, 4, 1, 25.0, day, day),
        (1, 0, 0, None, None, None),
        (2, 1, 0, 0.0, None, None),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_split_drift(spark):
    # Category shares shift from 75/25/0 in train to 25/50/25 in test.
    rows = [
        (split, beat)
        for split, beats in {"train": "aaab", "val": "zz", "test": "abbc"}.items()
        for beat in beats
    ]
    actual_df = compute_category_drift(
        create_local_df(spark, rows, "split string, beat string"), ["beat"]
    )
    assert_same_rows(actual_df.collect(), [("beat", 2, 3, 50.0, 50.0)])


def test_score_calibration(spark):
    rows = [(0.0, 0.0), (0.08, 1.0), (0.3, 0.0), (0.9, 1.0), (1.0, 1.0)]
    actual_df = compute_calibration_curve(
        create_local_df(spark, rows, "score double, arrest_label double"), []
    )
    assert_same_rows(
        actual_df.collect(), [(0, 2, 0.04, 0.5), (30, 1, 0.3, 0.0), (90, 2, 0.95, 1.0)]
    )


def test_accuracy_lift_significance(spark):
    # All labels are positive. Boosted trees have 9 wins and 1 loss: McNemar's statistic = (|9 - 1| - 1)^2 / 10 = 4.9.
    predictions = {
        LOGISTIC: "000000000110",
        BOOSTED: "1111111110101",
        FOREST: "000000000110",
    }
    rows = [
        (1, name, i, float(pred))
        for name, preds in predictions.items()
        for i, pred in enumerate(preds)
    ]
    scored_df = create_local_df(
        spark, rows, "run_id int, model_name string, id int, prediction double"
    )
    actual_df = compare_with_logistic(scored_df.withColumn("arrest_label", lit(1.0)))
    expected = [
        (1, BOOSTED, 12, 9, 1, 8 / 12, 4.9, True),
        (1, FOREST, 12, 0, 0, 0.0, None, False),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_step_durations(spark):
    entries = [
        (1, "ingestion", "success", datetime(2025, 1, 31, 23, 59, 50)),
        (1, "storage", "success", datetime(2025, 2, 1, 0, 0, 20)),
        (1, "storage", "success", datetime(2025, 2, 1, 0, 5)),
        (1, "ml_scaling", "success", datetime(2025, 2, 1, 0, 2)),
        (2, "ingestion", "fallback", datetime(2025, 2, 2)),
        (2, "storage", "success", datetime(2025, 2, 2, 0, 0, 10)),
        (2, "ml_scaling", "failed", datetime(2025, 2, 2, 0, 1)),
    ]
    actual_df = summarize_durations_by_month(
        create_local_df(
            spark, entries, "run_id int, step string, status string, ts timestamp_ntz"
        )
    )
    february = date(2025, 2, 1)
    assert_same_rows(
        actual_df.collect(),
        [
            (february, "storage", 2, 20.0, 30.0),
            (february, "ml_scaling", 1, 100.0, 100.0),
        ],
    )
