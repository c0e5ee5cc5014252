"""Jobs that evaluate models from previous runs using the scores stored in ``model_scores``."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import confusion, ranking, roc
from eventmart.operators.ranking import MODEL_KEYS, SPLIT_KEYS, clean_scores
from eventmart.sources.tables import read_incidents, read_scores, read_table

SCORES_SQL = "SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND prediction IS NOT NULL"


def build_roc_auc_sql(scores_sql: str, group_keys: str) -> str:
    """Build SQL for ROC AUC per group, using the rank-sum formula with average ranks for tied scores."""
    return f"""
SELECT {group_keys}, count(*) FILTER (arrest_label = 1) AS positive_rows, count(*) - positive_rows AS negative_rows,
       (sum(mid_rank * arrest_label) - positive_rows * (positive_rows + 1) / 2)
           / nullif(positive_rows * negative_rows, 0) AS auc
FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank FROM ({scores_sql})
      WINDOW by_score AS (PARTITION BY {group_keys} ORDER BY score))
GROUP BY {group_keys}
"""


def auc_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each scored model and split."""
    raw_scores = read_table(spark, tables_dir, "model_scores")
    return roc.compute_roc_auc(clean_scores(raw_scores), SPLIT_KEYS, source=raw_scores)


EXACT_AUC_SQL = build_roc_auc_sql(SCORES_SQL, "run_id, model_name, split")


def auc_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate the ROC AUC for each scored model and split to within 0.004, using a 1,000-point curve."""
    return roc.compute_approx_roc_auc(read_scores(spark, tables_dir), SPLIT_KEYS)


def positive_prf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the confusion matrix and positive-class (arrest) precision, recall and F1, comparable across models."""
    counts = confusion.compute_confusion_matrix(
        read_scores(spark, tables_dir), SPLIT_KEYS
    )
    metrics = (
        metric.alias(f"positive_{name}")
        for name, metric in confusion.positive_class_metrics().items()
    )
    return counts.select(*SPLIT_KEYS, "tp", "fp", "fn", "tn", *metrics)


POSITIVE_CLASS_METRICS_SQL = f"""
SELECT run_id, model_name, split,
       count(*) FILTER (prediction = 1 AND arrest_label = 1) AS tp,
       count(*) FILTER (prediction = 1 AND arrest_label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND arrest_label = 1) AS fn,
       count(*) FILTER (prediction = 0 AND arrest_label = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS positive_precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS positive_recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS positive_f1
FROM ({SCORES_SQL}) GROUP BY run_id, model_name, split
"""


def weighted_prf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute support-weighted precision, recall and F1 for each scored model and split."""
    counts = confusion.compute_confusion_matrix(
        read_scores(spark, tables_dir), SPLIT_KEYS
    )
    metrics = (
        metric.alias(f"weighted_{name}")
        for name, metric in confusion.weighted_metrics().items()
    )
    return counts.select(*SPLIT_KEYS, "row_count", *metrics)


WEIGHTED_METRICS_SQL = f"""
WITH classes AS (
    SELECT run_id, model_name, split, count(*) FILTER (arrest_label = c) AS actual,
           count(*) FILTER (prediction = c) AS said, count(*) FILTER (prediction = c AND arrest_label = c) AS hit
    FROM (SELECT *, unnest([0, 1]) AS c FROM ({SCORES_SQL})) GROUP BY run_id, model_name, split, c)
SELECT run_id, model_name, split, sum(actual)::BIGINT AS row_count,
       sum(actual * coalesce(hit / nullif(said, 0), 0)) / sum(actual) AS weighted_precision,
       sum(actual * coalesce(hit / nullif(actual, 0), 0)) / sum(actual) AS weighted_recall,
       sum(actual * coalesce(2 * hit / nullif(said + actual, 0), 0)) / sum(actual) AS weighted_f1
FROM classes GROUP BY run_id, model_name, split
"""


def bootstrap_accuracy_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's accuracy on the full test split with a reproducible 95% bootstrap confidence interval."""
    counts = confusion.compute_confusion_matrix(
        read_scores(spark, tables_dir, "test"), MODEL_KEYS
    )
    return confusion.with_accuracy_interval(counts).select(
        *MODEL_KEYS, "row_count", "accuracy", "ci_low", "ci_high"
    )


def _compute_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_scores = read_table(spark, tables_dir, "model_scores")
    return ranking.compute_holdout_auc(clean_scores(raw_scores), source=raw_scores)


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each run's models by test ROC AUC, with a best-model flag, gap to best and lift over logistic regression."""
    return ranking.with_model_ranking(_compute_holdout_auc(spark, tables_dir))


HOLDOUT_AUC_SQL = f"""
SELECT run_id, model_name, max(auc) FILTER (split = 'val') AS val_auc, max(auc) FILTER (split = 'test') AS test_auc
FROM ({EXACT_AUC_SQL}) GROUP BY run_id, model_name
"""

LEADERBOARD_SQL = f"""
WITH areas AS ({HOLDOUT_AUC_SQL}), best AS (
    SELECT run_id, first(model_name ORDER BY test_auc DESC NULLS LAST, place) AS name
    FROM areas JOIN (VALUES ('logistic_regression', 1), ('random_forest', 2), ('gbt', 3)) t(model_name, place)
    USING (model_name) GROUP BY run_id)
SELECT a.*, coalesce(a.model_name = best.name, false)::INT AS best_model,
       dense_rank() OVER (PARTITION BY a.run_id ORDER BY a.test_auc DESC NULLS LAST)::INT AS auc_rank,
       max(a.test_auc) OVER (PARTITION BY a.run_id) - a.test_auc AS auc_gap_vs_best,
       a.test_auc - coalesce(l.test_auc, 0) AS auc_lift_vs_logreg
FROM areas a LEFT JOIN best ON best.run_id = a.run_id
LEFT JOIN areas l ON l.run_id = a.run_id AND l.model_name = 'logistic_regression'
"""


def best_model_by_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select each run's best model by validation AUC and report its gap to the best test AUC."""
    return ranking.select_best_on_validation(_compute_holdout_auc(spark, tables_dir))


VALIDATION_CHOICE_SQL = f"""
SELECT *, max(test_auc) OVER (PARTITION BY run_id) AS best_test_auc, best_test_auc - test_auc AS shortfall
FROM ({HOLDOUT_AUC_SQL})
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_auc DESC NULLS LAST, model_name) = 1
    AND val_auc IS NOT NULL
"""


def accuracy_lift_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each model's test accuracy differs significantly from logistic regression's (McNemar's test)."""
    return ranking.compare_with_logistic(read_scores(spark, tables_dir, "test"))


PAIRED_ACCURACY_SQL = f"""
WITH marked AS (
    SELECT run_id, model_name, id, prediction = arrest_label AS is_right FROM ({SCORES_SQL}) WHERE split = 'test')
SELECT run_id, m.model_name, count(*) AS shared_rows, count(*) FILTER (m.is_right > l.is_right) AS wins,
       count(*) FILTER (m.is_right < l.is_right) AS losses, (wins - losses) / shared_rows AS accuracy_lift,
       pow(greatest(abs(wins - losses) - 1, 0), 2) / nullif(wins + losses, 0) AS chi_squared,
       coalesce(chi_squared > 3.841459, false) AS significant
FROM marked m JOIN marked l USING (run_id, id)
WHERE l.model_name = 'logistic_regression' AND m.model_name <> l.model_name GROUP BY run_id, m.model_name
"""


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's calibration curve: mean test score vs. observed arrest rate in 10 equal-width bins."""
    return roc.compute_calibration_curve(
        read_scores(spark, tables_dir, "test"), MODEL_KEYS
    )


CALIBRATION_SQL = f"""
SELECT run_id, model_name, list_max([p FOR p IN range(0, 100, 10) IF score >= p / 100])::INT AS from_pct,
       count(*) AS row_count, avg(score) AS mean_score, avg(arrest_label) AS arrest_rate
FROM ({SCORES_SQL}) WHERE split = 'test' GROUP BY ALL
"""


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's test precision, recall and true positives at thresholds in 5% increments."""
    return roc.compute_threshold_curve(
        read_scores(spark, tables_dir, "test"), MODEL_KEYS
    )


THRESHOLD_SWEEP_SQL = f"""
SELECT run_id, model_name, threshold_pct, count(*) FILTER (score >= threshold_pct / 100) AS flagged_rows,
       count(*) FILTER (score >= threshold_pct / 100 AND arrest_label = 1) AS arrests_found,
       coalesce(arrests_found / nullif(flagged_rows, 0), 0) AS positive_precision,
       coalesce(arrests_found / nullif(sum(arrest_label), 0), 0) AS positive_recall,
       coalesce((flagged_rows - arrests_found) / nullif(sum(1 - arrest_label), 0), 0) AS false_positive_rate
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ({SCORES_SQL}) WHERE split = 'test')
GROUP BY run_id, model_name, threshold_pct
"""


def model_metrics_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's test metrics per district to identify where it underperforms."""
    raw_scores = read_table(spark, tables_dir, "model_scores")
    return ranking.evaluate_by_district(
        clean_scores(raw_scores, "test"), read_incidents(spark, tables_dir), raw_scores
    )


DISTRICT_RESULTS_SQL = f"""
WITH placed AS (
    SELECT s.*, coalesce(i.district, '') AS district
    FROM ({SCORES_SQL}) s LEFT JOIN incident_store i USING (id) WHERE split = 'test')
SELECT run_id, model_name, district, count(*) AS row_count, avg(arrest_label) AS arrest_rate,
       avg(score) AS mean_score, avg((prediction = arrest_label)::INT) AS accuracy, any_value(auc) AS auc
FROM placed JOIN ({build_roc_auc_sql("FROM placed", "run_id, model_name, district")})
USING (run_id, model_name, district) GROUP BY run_id, model_name, district
"""
