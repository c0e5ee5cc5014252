"""Deterministic row limits that select the same rows on every run."""

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from eventmart.schema import REQUIRED_COLUMNS
from eventmart.sources.workspace import checkpoint_df

# limit() moves its result into a single task, so it is only used for up to this many rows.
MAX_ROWS_IN_ONE_TASK = 500_000


def limit_feed(raw: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` most recently received raw records. Zero or less disables the limit.

    The required columns break ties, and are the sort key for sources without a ``received_at`` timestamp.
    """
    if max_rows <= 0:
        return raw
    if dict(raw.dtypes).get("received_at", "").startswith("timestamp"):
        return get_latest_rows(raw, "received_at", REQUIRED_COLUMNS, max_rows)
    return _select_top_n(raw, REQUIRED_COLUMNS, max_rows, raw.count())


def get_latest_rows(
    df: DataFrame, timestamp_column: str, tiebreakers: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the top ``max_rows`` rows by ``timestamp_column`` and then ``tiebreakers``, descending with nulls last.

    A ``max_rows`` of zero or less disables the limit.

    A plain sort and limit would send ``max_rows`` rows from every input partition to one task, which for a
    large table is most of the data. Instead, daily row counts identify the date on which the limit is
    reached. Later dates are selected with a pushed-down filter, and only the cutoff date is sorted.
    """
    if max_rows <= 0:
        return df
    date = col(timestamp_column).cast("date")
    daily_counts = dict(df.groupBy(date).count().collect())
    remaining = max_rows
    for cutoff_date in sorted(
        daily_counts, key=lambda value: (value is not None, value), reverse=True
    ):
        if daily_counts[cutoff_date] > remaining:
            is_after_cutoff, is_on_cutoff = (
                (date > cutoff_date, date == cutoff_date)
                if cutoff_date
                else (date.isNotNull(), date.isNull())
            )
            cutoff_df = _select_top_n(
                df.filter(is_on_cutoff),
                [timestamp_column, *tiebreakers],
                remaining,
                daily_counts[cutoff_date],
            )
            return df.filter(is_after_cutoff).unionByName(cutoff_df)
        remaining -= daily_counts[cutoff_date]
    return df


def _select_top_n(
    df: DataFrame, order: Sequence[str], n: int, row_count: int
) -> DataFrame:
    """Return the top ``n`` rows by the ``order`` columns, descending. ``row_count`` is the size of ``df``."""
    if row_count <= n:
        return df
    if n == 0:
        return df.limit(0)
    sort_keys = [desc(name) for name in order]
    if n > MAX_ROWS_IN_ONE_TASK:
        return _sort_and_limit(df, sort_keys, n)
    # This partition count gives each local top-N task and the final merge task about the same number of rows.
    num_partitions = min(
        ceil(sqrt(row_count / n)),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions).orderBy(*sort_keys).limit(n)


def _sort_and_limit(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows of a distributed sort, using the partition sizes to locate the cutoff."""
    # Add a unique id to the sort key so that many duplicates of one row can spread across partitions.
    sorted_df = df.withColumn("_number", monotonically_increasing_id()).orderBy(
        *order, "_number"
    )
    position_columns = {
        "_number": monotonically_increasing_id(),
        "_slice": spark_partition_id(),
    }
    indexed_df = checkpoint_df(sorted_df.withColumns(position_columns))
    cutoff_id = 0
    for _, first_row_id, partition_size in sorted(
        indexed_df.groupBy("_slice").agg(F.min("_number"), count("*")).collect()
    ):
        if n > 0:
            cutoff_id = first_row_id + min(partition_size, n)
            n = n - partition_size
    return indexed_df.filter(col("_number") < cutoff_id).drop(*position_columns)
