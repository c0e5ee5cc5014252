"""Quantile bucketing of a numeric column into contiguous, roughly equal-sized slices, without a shuffle."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame


def compute_quantile_boundaries(
    df: DataFrame, column: str, num_slices: int
) -> list[float]:
    """Compute approximate quantile boundaries for ``num_slices`` slices in one scan. Ties may yield fewer slices."""
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return sorted(
        set(df.select(column).approxQuantile(column, probabilities, 0.25 / num_slices))
    )


def with_slice(df: DataFrame, column: str, boundaries: list[float]) -> DataFrame:
    """Add ``slice``, an integer bucket index for ``column`` that increments at each boundary."""
    splits = [float("-inf"), *(boundaries or [0.0]), float("inf")]
    sliced = Bucketizer(
        splits=splits, inputCol=column, outputCol="slice", handleInvalid="keep"
    ).transform(df)
    # Cast to int: Spark normalises floating-point keys, so it would reshuffle instead of reusing the slice partitioning.
    return sliced.withColumn("slice", sliced["slice"].cast("int"))
