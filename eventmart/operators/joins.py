"""Join helpers that check a table's size before broadcasting it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    count_distinct,
    lit,
    octet_length,
)

from eventmart.functions.ratios import total

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_VALUE = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame of string columns and return whether it is small enough to broadcast."""
    return df.agg(_size(df)).first()[0] <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of string columns if it fits the limit; otherwise joins shuffle it."""
    return broadcast(df) if fits_broadcast(df) else df


def join_dimension(fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Left-join a dimension table of string columns, keeping every fact row exactly once.

    Raises ``ValueError`` if the dimension has duplicate join keys, since they would fan out fact rows.
    A dimension too large to broadcast is shuffled, and adaptive query execution splits skewed partitions.
    """
    duplicate_count, size_bytes = dim_df.agg(
        count(key) - count_distinct(key), _size(dim_df)
    ).first()
    if duplicate_count:
        duplicate_key = (
            dim_df.groupBy(key).count().filter("count > 1").agg(F.min(key)).first()[0]
        )
        raise ValueError(
            f"The lookup table holds a {key} more than once, for example {duplicate_key!r}"
        )
    return fact_df.join(
        broadcast(dim_df) if size_bytes <= BROADCAST_LIMIT_BYTES else dim_df,
        key,
        "left",
    )


def _size(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the DataFrame's size in bytes as a hash table."""
    lengths = (coalesce(octet_length(name), lit(0)).cast("long") for name in df.columns)
    return total(sum(length + _BYTES_PER_VALUE for length in lengths))
