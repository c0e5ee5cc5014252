"""ROC AUC, threshold curves and calibration curves for any number of groups of any size.

Inputs must have ``arrest_label`` and ``score`` columns. AUC is the probability that a positive (an arrest)
scores higher than a negative, with ties counting as half. It is null unless both classes are present.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    sequence,
    when,
)

from eventmart.functions.ratios import ratio_or_zero, row_weight, total
from eventmart.operators.slices import compute_quantile_boundaries, with_slice
from eventmart.schema import LABEL_COLUMN

CURVE_POINTS = 1000
SLICES_PER_PARTITION = 2

# Row counts fit in a long, but pair counts overflow it at about three billion rows.
_WIDE_DECIMAL_TYPE = "decimal(18,0)"
_DIVISION_BASE = 2**36


def compute_roc_auc(
    scores: DataFrame,
    keys: Sequence[str],
    weight_col: str | None = None,
    sums: Mapping[str, Column] | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Compute ``positive_rows``, ``negative_rows``, the exact ``auc`` and any additional ``sums`` per group.

    To avoid sorting a whole group in one task, tied scores are aggregated and the distinct scores are
    range-partitioned into quantile slices, which adapt to the score distribution. Pairs are counted
    within each slice in parallel, then across slices using one summary row per slice.

    If ``scores`` is expensive to compute, pass its upstream table as ``source`` to take the quantiles from it.
    The quantiles only balance the workload and don't affect the result.
    """
    sums = sums or {}
    by_score = _aggregate_tied_scores(scores.withColumns(sums), keys, weight_col, *sums)
    num_slices = SLICES_PER_PARTITION * int(
        scores.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced = with_slice(
        by_score,
        "score",
        compute_quantile_boundaries(
            scores if source is None else source, "score", num_slices
        ),
    )
    by_slice = _merge_score_ranges(sliced, [*keys, "slice"], "score", *sums)
    return _with_auc(_merge_score_ranges(by_slice, keys, "slice", *sums))


def compute_approx_roc_auc(
    scores: DataFrame, keys: Sequence[str], num_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute each group's exact ``row_count``, and ``approx_auc`` from a curve of at most ``num_points`` points.

    Each label's scores are approximated by evenly spaced quantiles from a mergeable sketch, so only
    sketches are shuffled. The error is at most ``2 / num_points`` for each label's distribution and
    ``4 / num_points`` for the AUC, regardless of how tightly the scores are clustered.
    """
    points_per_label = num_points // 2
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / points_per_label}D' for i in range(points_per_label))})"
    )
    quantiles = (
        percentile_approx(
            when(col(LABEL_COLUMN) == label, col("score")), midpoints, num_points
        )
        for label in (0, 1)
    )
    sketches = scores.groupBy(*keys).agg(
        count("*").alias("row_count"), array(*quantiles).alias("by_label")
    )
    group_cols = [*keys, "row_count"]
    label_quantiles = sketches.select(
        *group_cols, posexplode("by_label").alias(LABEL_COLUMN, "scores")
    )
    curve = _aggregate_tied_scores(
        label_quantiles.withColumn("score", explode("scores")), group_cols
    )
    return _with_auc(_merge_score_ranges(curve, group_cols, "score")).select(
        *group_cols, col("auc").alias("approx_auc")
    )


def compute_threshold_curve(
    scores: DataFrame, keys: Sequence[str], step_pct: int = 5
) -> DataFrame:
    """Compute flagged rows, true positives, precision, recall and false positive rate per group and threshold.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are exploded
    across thresholds.
    """
    counts = scores.groupBy(
        *keys, LABEL_COLUMN, _score_bucket(step_pct).alias("reached_pct")
    ).count()

    thresholds = sequence(lit(step_pct), lit(99), lit(step_pct))
    is_flagged = col("reached_pct") >= col("threshold_pct")
    is_arrest = col(LABEL_COLUMN) == 1
    predicted_positives = total("count", where=is_flagged)
    true_positives = total("count", where=is_flagged & is_arrest)
    return (
        counts.withColumn("threshold_pct", explode(thresholds))
        .groupBy(*keys, "threshold_pct")
        .agg(
            predicted_positives.alias("flagged_rows"),
            true_positives.alias("arrests_found"),
            ratio_or_zero(true_positives, predicted_positives).alias(
                "positive_precision"
            ),
            ratio_or_zero(true_positives, total("count", where=is_arrest)).alias(
                "positive_recall"
            ),
            ratio_or_zero(
                predicted_positives - true_positives, total("count", where=~is_arrest)
            ).alias("false_positive_rate"),
        )
    )


def compute_calibration_curve(
    scores: DataFrame, keys: Sequence[str], step_pct: int = 10
) -> DataFrame:
    """Compute the mean score and observed arrest rate per group and score bucket.

    Each bucket starts at ``from_pct`` and is ``step_pct`` wide. The last bucket includes a score of 1.
    """
    bucket = least(_score_bucket(step_pct), lit(99 // step_pct * step_pct)).cast("int")
    return scores.groupBy(*keys, bucket.alias("from_pct")).agg(
        count("*").alias("row_count"),
        avg("score").alias("mean_score"),
        avg(LABEL_COLUMN).alias("arrest_rate"),
    )


def _score_bucket(step_pct: int) -> Column:
    """Return the score as a percentage, rounded down to a multiple of ``step_pct``."""
    nearest_pct = floor(col("score") * (100 / step_pct) + 0.5) * step_pct
    # Compare with the threshold directly so floating-point error can't put a score like 0.35 in the bucket below.
    return when(col("score") >= nearest_pct / 100.0, nearest_pct).otherwise(
        nearest_pct - step_pct
    )


def _pair_count(positives: Column, negatives: Column) -> Column:
    return positives.cast(_WIDE_DECIMAL_TYPE) * negatives.cast(_WIDE_DECIMAL_TYPE)


def _aggregate_tied_scores(
    scores: DataFrame,
    keys: Sequence[str],
    weight_col: str | None = None,
    *sum_cols: str,
) -> DataFrame:
    """Aggregate by group and score. A pair adds 2 to ``half_wins`` if the positive scores higher, or 1 if tied."""
    is_arrest = col(LABEL_COLUMN) == 1
    positives, negatives = (
        total(row_weight(weight_col), where=condition)
        for condition in (is_arrest, ~is_arrest)
    )
    return scores.groupBy(*keys, "score").agg(
        positives.alias("positive_rows"),
        negatives.alias("negative_rows"),
        _pair_count(positives, negatives).alias("half_wins"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def _merge_score_ranges(
    partial_counts: DataFrame, keys: Sequence[str], order_col: str, *sum_cols: str
) -> DataFrame:
    """Merge each group's partial counts, which must cover disjoint score ranges ascending by ``order_col``."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_range_half_wins = _pair_count(
        col("positive_rows") * 2, coalesce("lower_negatives", lit(0))
    )
    return (
        partial_counts.withColumn(
            "lower_negatives", F.sum("negative_rows").over(preceding_window)
        )
        .groupBy(*keys)
        .agg(
            F.sum(col("half_wins") + cross_range_half_wins).alias("half_wins"),
            *(
                F.sum(name).alias(name)
                for name in ("positive_rows", "negative_rows", *sum_cols)
            ),
        )
    )


def _with_auc(counts: DataFrame) -> DataFrame:
    """Add ``auc`` by long division of the exact counts, rounding once so equal fractions give identical values."""
    denominator = nullif(
        _pair_count(col("positive_rows") * 2, col("negative_rows")), lit(0)
    )
    scaled = col("half_wins") * _DIVISION_BASE
    high, low = (
        call_function("div", dividend, denominator)
        for dividend in (scaled, scaled % denominator * _DIVISION_BASE)
    )
    return counts.withColumn(
        "auc", (high + low / _DIVISION_BASE) / _DIVISION_BASE
    ).drop("half_wins")
