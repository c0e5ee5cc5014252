"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from eventmart.llm.frames import Keep


def connected_components(pairs_df: DataFrame, materialize: Keep) -> DataFrame:
    """Map each node ``id`` in the edges (``a``, ``b``) to its ``component``, the smallest id it can reach.

    The smallest node of each component is omitted. The number of iterations is logarithmic in component size, and
    each is written out with ``materialize``. A node's neighbours are only aggregated to their minimum or joined
    with it, so no adjacency list has to fit in a single task.
    """
    oriented_df = pairs_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges_df = materialize(oriented_df.filter("high > low"))
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df, materialize), materialize)
    return edges_df.select(col("high").alias("id"), col("low").alias("component"))


def with_component_id(
    df: DataFrame, components_df: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Set ``output_column`` to the component id of ``node_column``, defaulting to the node's own id if unmatched."""
    labels_df = components_df.select(
        col("id").alias(node_column), col("component").alias("label")
    )
    return (
        df.join(labels_df, node_column, "left")
        .withColumn(output_column, coalesce("label", node_column))
        .drop("label")
    )


def _large_star(edges_df: DataFrame, materialize: Keep) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(
        _get_min_neighbours(edges_df, materialize).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return materialize(
        joined_df.select("high", coalesce("smallest", "low").alias("low"))
    )


def _small_star(edges_df: DataFrame, materialize: Keep) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_get_min_neighbours(edges_df, materialize), "high")
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return materialize(
        joined_df.select(
            new_high.alias("high"), col("smallest").alias("low")
        ).distinct()
    )


def _get_min_neighbours(edges_df: DataFrame, materialize: Keep) -> DataFrame:
    return materialize(edges_df.groupBy("high").agg(F.min("low").alias("smallest")))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.max("is_high") * count("*")).alias("edges"))
        .filter("edges > 1")
        .isEmpty()
    )
