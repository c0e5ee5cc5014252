"""DataFrame helpers for multi-step operators: materializing intermediate tables and passing input columns through."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from eventmart.session import session_settings
from eventmart.sources.workspace import (
    materialize_as_parquet,
    make_unique_path,
    scratch_folder,
)

type Keep = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Keep]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. Tables are deleted on exit.

    Spark only optimizes a skewed join when both sides come directly from a shuffle, so materialize an aggregate
    before joining it back to its source rows.
    """
    with scratch_folder(spark, purpose) as scratch_dir:

        def materialize(df: DataFrame) -> DataFrame:
            with session_settings(spark, _WRITE_CONF):
                return materialize_as_parquet(
                    df, make_unique_path(spark, "table", scratch_dir)
                )

        yield materialize


def wrap_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unwrap_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the input columns from ``row`` and add the result columns, replacing any with the same name."""
    result_names = {name.lower(): name for name in result_columns}
    input_columns = {
        result_names.get(name.lower(), name): col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            column.alias(name)
            for name, column in (input_columns | result_columns).items()
        )
    )
