"""Confusion matrix metrics: precision, recall, F1, and accuracy with its confidence interval."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, try_divide, when

from eventmart.functions.draws import DEFAULT_SEED
from eventmart.functions.ratios import ratio_or_zero, row_weight, total
from eventmart.schema import BASELINE, EXPECTED_GAIN, LABEL_COLUMN

# The 95% confidence interval uses 100 bootstrap resamples and requires at least 50 rows.
RESAMPLES = 100
TAIL_SHARE = 0.025
MIN_BOOTSTRAP_ROWS = 50

_OUTCOMES = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def compute_confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, their sum ``row_count``, and ``accuracy`` for each group."""
    counts_df = scored_df.groupBy(*group_cols).agg(
        *(
            total(
                row_weight(weight_col),
                where=(col("prediction") == pred) & (col(LABEL_COLUMN) == label),
            ).alias(name)
            for name, (pred, label) in _OUTCOMES.items()
        ),
        total(row_weight(weight_col)).alias("row_count"),
    )
    return counts_df.withColumn(
        "accuracy", try_divide(col("tp") + col("tn"), "row_count")
    )


def positive_class_metrics() -> dict[str, Column]:
    """Return precision, recall and F1 for the positive (arrest) class; each is 0 if its denominator is zero."""
    return _class_metrics(hits=col("tp"), false_alarms=col("fp"), misses=col("fn"))


def weighted_metrics() -> dict[str, Column]:
    """Return precision, recall and F1 weighted by class support. Weighted recall equals accuracy."""
    tp, fp, fn, tn = map(col, _OUTCOMES)
    negative_metrics = _class_metrics(hits=tn, false_alarms=fn, misses=fp)
    return {
        name: ratio_or_zero(
            positive_metric * (tp + fn) + negative_metrics[name] * (tn + fp),
            "row_count",
        )
        for name, positive_metric in positive_class_metrics().items()
    }


def with_mart_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add the model mart's test metrics to each model's confusion matrix.

    The mart reports class-weighted metrics for the tuned models and positive-class metrics for the
    baseline. ``arrests_found`` is the only metric added here that is comparable across all models.
    """
    is_baseline = col("model_name") == BASELINE
    weighted = weighted_metrics()
    metrics = {
        f"test_{name}": when(is_baseline, positive_metric).otherwise(weighted[name])
        for name, positive_metric in positive_class_metrics().items()
    }
    expected_gain = col("test_recall") * (col("tp") + col("fn"))
    return confusion_df.withColumns(metrics).withColumns(
        {EXPECTED_GAIN: expected_gain, "arrests_found": col("tp")}
    )


def with_accuracy_interval(
    confusion_df: DataFrame, resamples: int = RESAMPLES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``ci_low`` and ``ci_high``, a 95% bootstrap confidence interval for accuracy; null for too few rows.

    Sampling n rows with replacement and counting the correct predictions is equivalent to one draw
    from Binomial(n, accuracy). Resampling from the counts therefore has exactly the same distribution
    as a row-level bootstrap, at a cost independent of the row count.
    """
    quantile_indices = [
        int(quantile * resamples) for quantile in (TAIL_SHARE, 1 - TAIL_SHARE)
    ]

    @arrow_udf("array<double>")
    def bootstrap_interval(correct_counts: pa.Array, row_counts: pa.Array) -> pa.Array:
        bounds = []
        for n_correct, n_rows in zip(
            correct_counts.to_pylist(), row_counts.to_pylist(), strict=True
        ):
            samples = np.random.default_rng([seed, n_correct, n_rows]).binomial(
                n_rows, n_correct / n_rows, resamples
            )
            bounds.append(np.sort(samples)[quantile_indices] / n_rows)
        return pa.array(bounds, pa.list_(pa.float64()))

    sample_size = greatest("row_count", lit(1))
    bounds = when(
        sample_size >= MIN_BOOTSTRAP_ROWS,
        bootstrap_interval(col("tp") + col("tn"), sample_size),
    )
    return confusion_df.withColumns({"ci_low": bounds[0], "ci_high": bounds[1]})


def _class_metrics(
    hits: Column, false_alarms: Column, misses: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(hits, hits + false_alarms),
        "recall": ratio_or_zero(hits, hits + misses),
        "f1": ratio_or_zero(2 * hits, 2 * hits + false_alarms + misses),
    }
