"""Profile categorical columns: frequencies, spelling variants and drift between splits.

Every function aggregates first, so window functions run over one row per category rather than per incident.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    first,
    lit,
    lower,
    ltrim,
    row_number,
    trim,
    when,
)

from eventmart.functions.ratios import percent, row_weight, total
from eventmart.schema import CATEGORY_COLUMNS


def count_categories(
    incidents: DataFrame,
    *group_keys: str,
    weight: str | None = None,
    columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute ``row_count`` by ``group_keys``, ``column_name`` and ``category`` (cast to string) in a single scan."""
    id_columns = [*group_keys, weight] if weight else list(group_keys)
    return (
        incidents.select(*id_columns, *(col(name).cast("string") for name in columns))
        .unpivot(id_columns, list(columns), "column_name", "category")
        .groupBy(*group_keys, "column_name", "category")
        .agg(total(row_weight(weight)).alias("row_count"))
    )


def index_categories(train_df: DataFrame) -> DataFrame:
    """Assign each column's categories a zero-based index by descending frequency, breaking ties by name."""
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("train_count"), "category"
    )
    counts_df = count_categories(train_df).withColumnRenamed("row_count", "train_count")
    return counts_df.withColumn(
        "category_index", row_number().over(frequency_window) - 1
    )


def find_unseen_categories(split_incidents: DataFrame) -> DataFrame:
    """Return held-out categories that are absent from the training split, with their share of each split."""
    seen_in_train = bool_or(col("split") == "train").over(
        Window.partitionBy("column_name", "category")
    )
    return (
        _compute_split_shares(split_incidents, CATEGORY_COLUMNS)
        .withColumn("seen", seen_in_train)
        .filter(~col("seen"))
        .drop("seen")
    )


def compute_category_drift(
    split_incidents: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's distribution drift from train to test. Drift is null if either split is empty.

    ``drift_pct`` is the total variation distance: the percentage of test incidents whose value would have
    to change for the distributions to match. ``largest_shift_pct`` is the largest change in any category's share.
    """
    shares_df = (
        _compute_split_shares(split_incidents.filter(col("split") != "val"), columns)
        .groupBy("column_name", "category")
        .agg(
            *(
                total("split_share_pct", where=col("split") == name).alias(name)
                for name in ("train", "test")
            )
        )
    )
    share_diff = F.abs(col("test") - col("train"))
    has_both_splits = (F.sum("train") > 0) & (F.sum("test") > 0)
    return shares_df.groupBy("column_name").agg(
        count_if(col("train") > 0).alias("train_values"),
        count_if(col("test") > 0).alias("test_values"),
        when(has_both_splits, F.sum(share_diff) / 2).alias("drift_pct"),
        when(has_both_splits, F.max(share_diff)).alias("largest_shift_pct"),
    )


def find_spelling_variants(incidents: DataFrame) -> DataFrame:
    """Find categories that differ from a more frequent one only by case, surrounding spaces or leading zeros."""
    normalized_category = ltrim(lower(trim("category")), lit("0"))
    frequency_window = Window.partitionBy("column_name", normalized_category).orderBy(
        desc("row_count"), "category"
    )
    canonical_columns = {
        "usual_spelling": first("category").over(frequency_window),
        "usual_count": first("row_count").over(frequency_window),
    }
    return (
        count_categories(incidents)
        .withColumns(canonical_columns)
        .filter(col("category") != col("usual_spelling"))
    )


def _compute_split_shares(
    split_incidents: DataFrame, columns: Sequence[str]
) -> DataFrame:
    split_row_count = F.sum("row_count").over(
        Window.partitionBy("split", "column_name")
    )
    counts_df = count_categories(split_incidents, "split", columns=columns)
    return counts_df.withColumn(
        "split_share_pct", percent("row_count", split_row_count)
    )
