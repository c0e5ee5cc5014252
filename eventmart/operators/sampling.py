"""Deterministic sampling: whether an incident is sampled depends only on its id and the seed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from eventmart.functions.draws import DEFAULT_SEED, deterministic_uniform
from eventmart.schema import LABEL_COLUMN

# Sample fraction for quick training, and the sample size below which the full dataset is used instead.
QUICK_SAMPLE_FRACTION = 0.05
MIN_SAMPLE_ROWS = 200


def is_sampled(fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate selecting incidents with probability ``fraction``. Larger samples contain smaller ones."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample fraction must lie between 0 and 1, not {fraction}")
    return deterministic_uniform("id", "sample", seed) < fraction


def sample_training_data(
    incidents: DataFrame,
    fraction: float = QUICK_SAMPLE_FRACTION,
    min_rows: int = MIN_SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a sample, or all incidents if it has fewer than ``min_rows`` rows. ``sampled`` indicates which."""
    sample = incidents.filter(is_sampled(fraction, seed))
    # take() stops scanning once it has enough rows, which avoids a full scan of a large table.
    has_min_rows = len(sample.select("id").take(min_rows)) == min_rows
    return (sample if has_min_rows else incidents).withColumn(
        "sampled", lit(has_min_rows)
    )


def estimate_arrest_rates_by_fraction(
    incidents: DataFrame, fractions: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the yearly arrest rate for each sample fraction in a single scan."""

    def build_estimate(fraction: float) -> Column:
        in_sample = is_sampled(fraction, seed)
        return struct(
            lit(float(fraction)).alias("data_fraction"),
            col("year"),
            count("*").alias("total_rows"),
            count_if(in_sample).alias("sample_rows"),
            avg(when(in_sample, col(LABEL_COLUMN))).alias("arrest_rate"),
        )

    estimates = array(*map(build_estimate, fractions)).alias("estimates")
    return incidents.groupBy("year").agg(estimates).select(inline("estimates"))
