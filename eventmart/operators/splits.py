"""Train/validation/test splits of incidents, with split summaries and training readiness checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    when,
)

from eventmart.functions.dates import epoch_microseconds, timestamp_from_microseconds
from eventmart.functions.draws import DEFAULT_SEED, deterministic_uniform
from eventmart.functions.ratios import ratio_or_zero, row_weight, total
from eventmart.schema import LABEL_COLUMN, SPLITS
from eventmart.session import create_local_df

# Cumulative train and validation cutoffs, and the minimum row counts required for a temporal split.
SPLIT_BOUNDARY_PERCENTS = (70, 85)
MIN_SPLIT_ROWS = {"train": 5, "val": 2, "test": 2}

# Minimum row counts for fitting the tuned models and the baseline.
MIN_TRAIN_ROWS = 200
MIN_BASELINE_TRAIN_ROWS = 10
MIN_BASELINE_TEST_ROWS = 5
TRAINABLE = "trainable"


def split_randomly(incidents: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` and ``method`` for a 70/15/15 random split that is deterministic per id."""
    random_value = deterministic_uniform("id", "split", seed)
    split = _assign_split(
        *(random_value < pct / 100 for pct in SPLIT_BOUNDARY_PERCENTS)
    )
    return incidents.withColumns({"split": split, "method": lit("random")})


def split_by_time(incidents: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` and ``method`` for a 70/15/15 split by time range (not by row count).

    Falls back to a random split if any split has too few rows. This check reads only ``date_ts``,
    and the cutoffs are inlined as literals, so assigning splits needs no join or shuffle.
    """
    min_ts, max_ts = incidents.agg(
        *(epoch_microseconds(agg_fn("date_ts")) for agg_fn in (F.min, F.max))
    ).first()
    if min_ts != max_ts:
        cutoffs = (
            timestamp_from_microseconds(min_ts + ((max_ts - min_ts) * pct + 50) // 100)
            for pct in SPLIT_BOUNDARY_PERCENTS
        )
        within_train_cutoff, within_val_cutoff = (
            col("date_ts") <= cutoff for cutoff in cutoffs
        )
        sizes = incidents.agg(
            *map(
                count_if,
                [
                    within_train_cutoff,
                    within_val_cutoff & ~within_train_cutoff,
                    ~within_val_cutoff,
                ],
            )
        ).first()
        if all(
            size >= MIN_SPLIT_ROWS[name]
            for name, size in zip(SPLITS, sizes, strict=True)
        ):
            return incidents.withColumns(
                {
                    "split": _assign_split(within_train_cutoff, within_val_cutoff),
                    "method": lit("temporal"),
                }
            )
    return split_randomly(incidents, seed)


def summarize_splits(split_incidents: DataFrame) -> DataFrame:
    """Return the row count, class balance and time range of all three splits, including empty ones."""
    all_splits = create_local_df(
        split_incidents.sparkSession, [[name] for name in SPLITS], "split string"
    )
    positives = count_if(col(LABEL_COLUMN) == 1)
    return (
        split_incidents.select("split", LABEL_COLUMN, "date_ts")
        .unionByName(all_splits, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            count(LABEL_COLUMN).alias("row_count"),
            positives.alias("positive_rows"),
            ratio_or_zero(positives, count(LABEL_COLUMN)).alias("positive_rate"),
            F.min("date_ts").alias("min_date"),
            F.max("date_ts").alias("max_date"),
        )
    )


def check_training_readiness(
    split_incidents: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Check whether each group has enough rows and distinct values to train the tuned models and the baseline."""
    in_train = col("split") == "train"
    in_test = col("split") == "test"
    stats = split_incidents.groupBy(*keys).agg(
        total(row_weight(weight), where=in_train).alias("train_rows"),
        total(row_weight(weight), where=in_test).alias("test_rows"),
        _count_distinct_labels(in_train).alias("train_labels"),
        _count_distinct_labels(in_test).alias("test_labels"),
        count_distinct(when(in_train, col("primary_type"))).alias("train_types"),
    )
    train_rows = col("train_rows")
    test_rows = col("test_rows")
    lacks_tuning_data = (train_rows < MIN_TRAIN_ROWS) | (
        least("train_labels", "train_types") < 2
    )
    lacks_baseline_rows = (train_rows < MIN_BASELINE_TRAIN_ROWS) | (
        test_rows < MIN_BASELINE_TEST_ROWS
    )
    is_single_class = least("train_labels", "test_labels") < 2
    baseline_skip_reason = when(lacks_baseline_rows, "insufficient_rows").when(
        is_single_class, "single_class_split"
    )
    return stats.withColumns(
        {
            "tuned_status": when(lacks_tuning_data, "not_trained_tiny_data").otherwise(
                TRAINABLE
            ),
            "baseline_status": baseline_skip_reason.otherwise(TRAINABLE),
        }
    )


def check_training_readiness_by_district(split_incidents: DataFrame) -> DataFrame:
    """Run ``check_training_readiness`` per district and overall (as district ``''``) in a single scan."""
    counts = split_incidents.groupBy(
        "district", "split", "primary_type", LABEL_COLUMN
    ).count()
    rollup_counts = counts.withColumn("district", explode(array("district", lit(""))))
    total_placeholder = create_local_df(counts.sparkSession, [[""]], "district string")
    return check_training_readiness(
        rollup_counts.unionByName(total_placeholder, allowMissingColumns=True),
        "district",
        weight="count",
    )


def _assign_split(within_train_cutoff: Column, within_val_cutoff: Column) -> Column:
    return when(within_train_cutoff, "train").otherwise(
        when(within_val_cutoff, "val").otherwise("test")
    )


def _count_distinct_labels(condition: Column) -> Column:
    """Count the distinct binary labels in matching rows, avoiding the extra shuffle of ``count_distinct``."""
    return sum(
        (count_if(condition & (col(LABEL_COLUMN) == label)) > 0).cast("long")
        for label in (0, 1)
    )
