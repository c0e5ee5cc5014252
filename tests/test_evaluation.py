"""Tests for model evaluation metrics against brute-force references and MLlib's evaluators."""

from math import sqrt
from random import Random
from statistics import fmean

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, expr, lit, rand

from eventmart.jobs import evaluation
from eventmart.operators.confusion import (
    compute_confusion_matrix,
    weighted_metrics,
    with_accuracy_interval,
)
from eventmart.operators.ranking import with_model_ranking
from eventmart.operators.roc import compute_approx_roc_auc, compute_roc_auc
from eventmart.session import create_local_df, session_settings
from eventmart.sources.tables import read_scores
from tests.rows import values
from tests.support import assert_same_rows, compute_pairwise_auc, run_sql


def test_exact_auc_is_correct_across_many_partitions(spark):
    rng = Random(1)
    rows = [
        (n % 5 // 3, float(rng.random() < 0.3), round(rng.random(), n % 3 + 1))
        for n in range(1500)
    ]
    scores_df = create_local_df(
        spark, rows, "part int, arrest_label double, score double"
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 23,
    }
    with session_settings(spark, shuffle_conf):
        actual = values(compute_roc_auc(scores_df, ["part"]), "part", "auc")
    assert_same_rows(
        actual,
        [
            (group, compute_pairwise_auc(row[1:] for row in rows if row[0] == group))
            for group in (0, 1)
        ],
    )


def test_auc_pair_counts_do_not_overflow_with_trillions_of_rows(spark):
    weighted_rows = [(1.0, 0.9, 3 * 10**12), (1.0, 0.2, 10**12), (0.0, 0.2, 8 * 10**12)]
    scores_df = create_local_df(
        spark, weighted_rows, "arrest_label double, score double, n bigint"
    ).withColumn("part", lit(0))
    assert values(compute_roc_auc(scores_df, ["part"], "n"), "auc") == [0.875]


@pytest.mark.parametrize(
    "score", ["signal / 2", "0.2 + signal / 1e9", "round(signal / 2, 1)", "0.5D"]
)
def test_approx_auc_is_accurate_across_score_distributions(spark, score):
    labels_df = spark.range(60_000).selectExpr(
        "0 AS part", "double(id % 50 = 0) AS arrest_label"
    )
    scores_df = labels_df.withColumn(
        "signal", rand(1) + col("arrest_label") / 3
    ).withColumn("score", expr(score))
    (estimate,), (exact,) = (
        compute_approx_roc_auc(scores_df, ["part"]).collect(),
        compute_roc_auc(scores_df, ["part"]).collect(),
    )
    assert estimate.row_count == 60_000
    assert estimate.approx_auc == pytest.approx(exact.auc, abs=0.004)


def test_approx_auc_is_close_to_exact_for_recorded_runs(spark, tables_dir):
    _, exact_rows = run_sql(tables_dir, evaluation.EXACT_AUC_SQL)
    expected = {
        row[:3]: (row[3] + row[4], pytest.approx(row[5], abs=0.004))
        for row in exact_rows
    }
    assert {
        row[:3]: row[3:] for row in evaluation.auc_approx(spark, tables_dir).collect()
    } == expected


def test_weighted_metrics_match_mllib(spark, sample_dir):
    scores_df = read_scores(spark, sample_dir)
    actual = (
        compute_confusion_matrix(scores_df, []).withColumns(weighted_metrics()).first()
    )
    for column, mllib_metric in {
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
        "f1": "f1",
    }.items():
        evaluator = MulticlassClassificationEvaluator(
            labelCol="arrest_label", metricName=mllib_metric
        )
        assert actual[column] == pytest.approx(evaluator.evaluate(scores_df))


def test_bootstrap_ci_is_plausible_and_deterministic_for_recorded_runs(
    spark, tables_dir
):
    actual = evaluation.bootstrap_accuracy_ci(spark, tables_dir).collect()
    _, exact_rows = run_sql(
        tables_dir, f"FROM ({evaluation.WEIGHTED_METRICS_SQL}) WHERE split = 'test'"
    )
    assert_same_rows(
        [row[:4] for row in actual], [(*row[:2], row[3], row[5]) for row in exact_rows]
    )
    assert_same_rows(
        evaluation.bootstrap_accuracy_ci(spark, tables_dir).collect(), actual
    )
    for _, _, row_count, accuracy, ci_low, ci_high in actual:
        if row_count < 50:
            assert (ci_low, ci_high) == (None, None)
            continue
        std_error = sqrt(accuracy * (1 - accuracy) / row_count)
        for margin in (accuracy - ci_low, ci_high - accuracy):
            assert (
                0.7 * std_error - 2 / row_count
                <= margin
                <= 4 * std_error + 2 / row_count
            )


def test_ci_from_counts_matches_row_level_bootstrap(spark):
    rng, outcomes = Random(1), [1] * 320 + [0] * 80
    bootstrap_accuracies = sorted(
        fmean(rng.choices(outcomes, k=400)) for _ in range(4000)
    )
    counts_df = create_local_df(
        spark, [(20, 300, 400)], "tp bigint, tn bigint, row_count bigint"
    )
    (interval,) = values(
        with_accuracy_interval(counts_df, resamples=4000), "ci_low", "ci_high"
    )
    assert interval == pytest.approx(
        (bootstrap_accuracies[100], bootstrap_accuracies[3900]), abs=0.006
    )


def test_best_model_is_simplest_top_tuned_model_even_if_baseline_ranks_first(spark):
    auc_rows = [
        (1, "baseline_logistic", 0.875),
        (1, "gbt", 0.75),
        (1, "random_forest", 0.75),
        (1, "other", None),
    ]
    ranked_df = with_model_ranking(
        create_local_df(
            spark, auc_rows, "run_id int, model_name string, test_auc double"
        )
    )
    assert values(
        ranked_df,
        "model_name",
        "best_model",
        "auc_rank",
        "auc_gap_vs_best",
        "auc_lift_vs_logreg",
    ) == [
        ("baseline_logistic", 0, 1, 0.0, 0.875),
        ("gbt", 0, 2, 0.125, 0.75),
        ("other", 0, 3, None, None),
        ("random_forest", 1, 2, 0.125, 0.75),
    ]
