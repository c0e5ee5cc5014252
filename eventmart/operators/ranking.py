"""Model ranking and comparison within each run. Window partitions hold at most one row per model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    greatest,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from eventmart.operators.roc import compute_roc_auc
from eventmart.schema import LABEL_COLUMN, LOGISTIC, TUNED_MODELS

MODEL_KEYS = ("run_id", "model_name")
SPLIT_KEYS = (*MODEL_KEYS, "split")

# Chi-squared critical value for one degree of freedom at the 5% significance level.
CHI_SQUARED_CRITICAL_VALUE = 3.841459


def clean_scores(scores: DataFrame, split: str | None = None) -> DataFrame:
    """Drop rows with a null score or prediction, optionally filter to one split, and deduplicate."""
    valid_scores = scores.filter(
        col("score").isNotNull() & col("prediction").isNotNull()
    )
    if split is not None:
        valid_scores = valid_scores.filter(col("split") == split)
    return valid_scores.select(
        *SPLIT_KEYS, "id", LABEL_COLUMN, "score", "prediction"
    ).distinct()


def compute_holdout_auc(
    scores: DataFrame, weight_col: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Compute ``val_auc`` and ``test_auc`` per run and model. See ``compute_roc_auc`` for ``source``."""
    auc_cols = [
        F.max(when(col("split") == name, col("auc"))).alias(f"{name}_auc")
        for name in ("val", "test")
    ]
    return (
        compute_roc_auc(scores, SPLIT_KEYS, weight_col, source=source)
        .groupBy(*MODEL_KEYS)
        .agg(*auc_cols)
    )


def with_model_ranking(models: DataFrame) -> DataFrame:
    """Add the best-model flag, rank, gap to the best model and lift over logistic regression.

    All are based on ``test_auc``. Only a tuned model can be flagged as best, with ties broken in favour
    of the simpler one, so the baseline may rank first without being flagged.
    """
    run_window = Window.partitionBy("run_id")
    test_auc = col("test_auc")
    complexity_rank = array_position(lit(list(TUNED_MODELS)), col("model_name"))
    is_tuned = complexity_rank > 0
    is_first = (
        row_number().over(
            run_window.orderBy(is_tuned.desc(), test_auc.desc(), complexity_rank)
        )
        == 1
    )
    logistic_auc = F.max(when(col("model_name") == LOGISTIC, test_auc)).over(run_window)
    return models.withColumns(
        {
            "best_model": (is_tuned & is_first).cast("int"),
            "auc_rank": dense_rank().over(run_window.orderBy(test_auc.desc())),
            "auc_gap_vs_best": F.max(test_auc).over(run_window) - test_auc,
            "auc_lift_vs_logreg": test_auc - coalesce(logistic_auc, lit(0.0)),
        }
    )


def select_best_on_validation(models: DataFrame) -> DataFrame:
    """Select the model with the highest ``val_auc`` per run, along with its gap to the best test AUC."""
    candidate = struct(
        (-col("val_auc")).alias("loss"), "model_name", "val_auc", "test_auc"
    )
    best_per_run = models.groupBy("run_id").agg(
        F.min(when(col("val_auc").isNotNull(), candidate)).alias("chosen"),
        F.max("test_auc").alias("best_test_auc"),
    )
    return (
        best_per_run.filter(col("chosen").isNotNull())
        .select(
            "run_id",
            "chosen.model_name",
            "chosen.val_auc",
            "chosen.test_auc",
            "best_test_auc",
        )
        .withColumn("shortfall", col("best_test_auc") - col("test_auc"))
    )


def compare_with_logistic(scores: DataFrame) -> DataFrame:
    """Compare each model with its run's logistic regression using McNemar's test on the incidents both scored.

    Only discordant pairs, where exactly one model is correct, contribute. ``chi_squared`` is the
    continuity-corrected test statistic, or null if there are no discordant pairs.
    """
    is_logistic = col("model_name") == LOGISTIC
    is_correct = col("prediction") == col(LABEL_COLUMN)
    logistic_correct = F.max(when(is_logistic, is_correct)).over(
        Window.partitionBy("run_id", "id")
    )
    counts = (
        scores.withColumn("logistic_right", logistic_correct)
        .filter(~is_logistic & col("logistic_right").isNotNull())
        .groupBy(*MODEL_KEYS)
        .agg(
            count("*").alias("shared_rows"),
            count_if(is_correct & ~col("logistic_right")).alias("wins"),
            count_if(~is_correct & col("logistic_right")).alias("losses"),
        )
    )
    net_wins = col("wins") - col("losses")
    chi_squared = try_divide(
        F.pow(greatest(F.abs(net_wins) - 1, lit(0)), 2), col("wins") + col("losses")
    )
    return counts.withColumns(
        {
            "accuracy_lift": net_wins / col("shared_rows"),
            "chi_squared": chi_squared,
            "significant": coalesce(
                chi_squared > CHI_SQUARED_CRITICAL_VALUE, lit(False)
            ),
        }
    )


def evaluate_by_district(
    scores: DataFrame, incidents: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Compute metrics per model and district. Scores with no matching incident get the district ``''``.

    Both inputs grow with the data, so this uses a shuffle join on ``id`` with only the required columns.
    """
    joined = scores.join(incidents.select("id", "district"), "id", "left").fillna(
        "", ["district"]
    )
    sums = {
        "score_sum": col("score"),
        "correct": (col("prediction") == col(LABEL_COLUMN)).cast("int"),
    }
    row_count = col("positive_rows") + col("negative_rows")
    return compute_roc_auc(
        joined, [*MODEL_KEYS, "district"], sums=sums, source=source
    ).select(
        *MODEL_KEYS,
        "district",
        row_count.alias("row_count"),
        (col("positive_rows") / row_count).alias("arrest_rate"),
        (col("score_sum") / row_count).alias("mean_score"),
        (col("correct") / row_count).alias("accuracy"),
        "auc",
    )
