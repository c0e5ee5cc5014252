"""Exact top-k maximum inner product search using norm-bucketed retrieval.

Vectors are sorted by norm and partitioned into shards, and each shard into buckets. To beat a query's current k-th
best score, a vector in a bucket needs a cosine similarity of at least that score divided by the product of the norms.
If this local threshold exceeds 1, the bucket is skipped; if it is high, vectors are pruned by individual coordinates;
otherwise they are pruned by norm. The remaining inner products are computed exactly (Teflioudi and Gemulla, 2015).

Each task processes one query block and one shard. The shard with the largest norms is searched first, and its
scores determine which other shards a query is routed to. Neither side is broadcast or collected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
)

from eventmart.functions.columns import exact_column
from eventmart.llm.frames import Keep, scratch_tables
from eventmart.sources.workspace import checkpoint_df

_NO_SCORE = -(2**63)
# Widen floating-point bounds by this much so that rounding errors never prune a valid result.
_TOLERANCE = 1e-6
_FOCUS_COORDINATES = 4


@dataclass(frozen=True)
class SearchConfig:
    """Shard, block and bucket sizes, and the cosine threshold for coordinate pruning. These do not affect results."""

    shard_rows: int = 16384
    block_rows: int = 4096
    bucket_rows: int = 256
    coordinate_cosine: float = 0.8


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Returns null for a null vector or any null or non-finite component."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    return when(all_finite, transform(values, lambda value: floor(value * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    tuning: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all of them if there are fewer.

    Both inputs must contain integer vectors, e.g. from ``quantize_vector``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, with ties broken by the smaller id. Candidates with the query's own id are excluded.

    Rows with a null id, vector or component are dropped. Vectors with fewer dimensions are zero-padded. Duplicate
    candidates are ranked separately; queries are deduplicated by id, keeping the greatest vector. The result is empty
    if either input is empty. Extra columns are ignored. The job fails if a score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with scratch_tables(candidates.sparkSession, "top-k") as materialize:
        vectors = shard_by_norm(
            _select_valid_vectors(candidates, id_column, vector_column),
            tuning.shard_rows,
            materialize,
        )
        shard_max_norms = materialize(
            vectors.groupBy("shard").agg(F.max("norm").alias("longest"))
        )
        last_shard = shard_max_norms.agg(F.max("shard")).first()[0] or 0

        unique_queries = (
            _select_valid_vectors(queries, id_column, vector_column)
            .groupBy("id")
            .agg(F.max("vector").alias("vector"))
        )
        queries_with_norm = materialize(_with_norm(unique_queries))
        num_blocks = queries_with_norm.count() // tuning.block_rows + 1

        initial_queries = queries_with_norm.withColumns(
            {"shard": lit(0), "floor": lit(_NO_SCORE)}
        )
        initial_matches = materialize(
            _search_shards(
                initial_queries, vectors.filter("shard = 0"), num_blocks, k, tuning
            )
        )
        thresholds = initial_matches.groupBy(col("query_id").alias("id")).agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        routed_queries = (
            queries_with_norm.join(thresholds, "id", "left")
            .withColumn("floor", coalesce("floor", lit(_NO_SCORE)))
            .withColumn("shard", explode(sequence(lit(0), lit(last_shard))))
            .join(shard_max_norms.filter("shard > 0"), "shard")
            .filter(col("norm") * col("longest") * (1 + _TOLERANCE) >= col("floor"))
        )
        matches = initial_matches.union(
            _search_shards(
                routed_queries, vectors.filter("shard > 0"), num_blocks, k, tuning
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return checkpoint_df(
            matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )


def shard_by_norm(vectors: DataFrame, shard_rows: int, materialize: Keep) -> DataFrame:
    """Add ``norm`` and ``shard`` columns, range-partitioning by descending norm into shards of about ``shard_rows``.

    Each row first gets a unique id so that even identical rows can be split across shards.
    """
    indexed_vectors = materialize(
        _with_norm(vectors).withColumn("serial", monotonically_increasing_id())
    )
    partitioned = indexed_vectors.repartitionByRange(
        indexed_vectors.count() // shard_rows + 1, desc("norm"), "id", "serial"
    )
    return materialize(
        partitioned.withColumn("shard", spark_partition_id()).drop("serial")
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        exact_column(id_column).cast("long").alias("id"),
        exact_column(vector_column).alias("vector"),
    )
    if dict(vectors.dtypes)["vector"] not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError(
            f"{vector_column} must be an array of integers; quantize it first"
        )
    return vectors.filter(
        col("id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )


def _with_norm(vectors: DataFrame) -> DataFrame:
    sum_squares = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    return vectors.withColumn("norm", sqrt(sum_squares))


def _search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    num_blocks: int,
    k: int,
    tuning: SearchConfig,
) -> DataFrame:
    """Return each query's top ``k`` scores at or above its ``floor`` in every shard it is routed to."""
    block = pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    left = queries.select(
        block.alias("block"), "shard", "id", "vector", "norm", "floor"
    )
    right = vectors.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        top_k = _TopKBuffer(
            query_block["id"].to_numpy(), query_block["floor"].to_numpy(), k
        )
        if len(query_block) and len(shard):
            _scan_buckets(
                query_block,
                shard.sort_by([("norm", "descending"), ("id", "ascending")]),
                top_k,
                tuning,
            )
        return top_k.rows()

    cogrouped = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
    return cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )


class _TopKBuffer:
    """The running top ``k`` scores for each query in a block."""

    def __init__(self, query_ids: np.ndarray, thresholds: np.ndarray, k: int) -> None:
        self._query_ids = query_ids
        self._floors = thresholds
        self._k = k
        self._scores = np.full((len(query_ids), k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)

    def floors(self) -> np.ndarray:
        """Return the minimum score a candidate needs to enter each query's top ``k``."""
        return np.maximum(self._floors, self._scores[:, -1])

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a score matrix, with one row per query and one column per candidate, into the buffer."""
        kth_score = self._scores[queries, -1:]
        kth_id = self._ids[queries, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        is_eligible = (
            is_better
            & (scores >= self._floors[queries, None])
            & (ids != self._query_ids[queries, None])
        )
        rows, columns = np.nonzero(is_eligible)
        updated_queries = np.unique(queries[rows])
        query_indices = np.concatenate(
            [np.repeat(updated_queries, self._k), queries[rows]]
        )
        all_ids = np.concatenate([self._ids[updated_queries].ravel(), ids[columns]])
        all_scores = np.concatenate(
            [self._scores[updated_queries].ravel(), scores[is_eligible]]
        )
        order = np.lexsort((all_ids, ~all_scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        self._ids[updated_queries], self._scores[updated_queries] = (
            all_ids[top_indices],
            all_scores[top_indices],
        )

    def rows(self) -> pa.Table:
        has_score = self._scores != _NO_SCORE
        query_ids = np.repeat(self._query_ids, has_score.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[has_score],
                "score": self._scores[has_score],
            }
        )


def _scan_buckets(
    query_block: pa.Table, shard: pa.Table, top_k: _TopKBuffer, tuning: SearchConfig
) -> None:
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_block, shard)
        ),
    )
    queries = _to_matrix(query_block, num_dims)
    query_norms = query_block["norm"].to_numpy()
    query_angles = _axis_angles(queries, query_norms)
    focus_axes = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
    for offset in range(0, len(shard), tuning.bucket_rows):
        bucket = shard.slice(offset, tuning.bucket_rows)
        vectors = _to_matrix(bucket, num_dims)
        norms = bucket["norm"].to_numpy()
        thresholds = top_k.floors()
        upper_bounds = query_norms * norms[0] * (1 + _TOLERANCE)
        active = np.flatnonzero(upper_bounds >= thresholds)
        if not len(active):
            return
        min_cosines = np.divide(
            thresholds[active],
            upper_bounds[active],
            out=np.zeros(len(active)),
            where=thresholds[active] > 0,
        )
        use_coordinates = (min_cosines > 0) & (min_cosines >= tuning.coordinate_cosine)
        by_norm = active[~use_coordinates]
        by_coordinate = active[use_coordinates]
        candidate_mask = np.empty((len(active), len(bucket)), bool)
        candidate_mask[~use_coordinates] = (
            np.outer(query_norms[by_norm], norms * (1 + _TOLERANCE))
            >= thresholds[by_norm, None]
        )
        candidate_mask[use_coordinates] = _within_angle_bounds(
            query_angles[by_coordinate],
            focus_axes[by_coordinate],
            min_cosines[use_coordinates],
            _axis_angles(vectors, norms),
        )
        rows = active[candidate_mask.any(axis=1)]
        columns = candidate_mask.any(axis=0)
        top_k.offer(
            rows,
            bucket["id"].to_numpy()[columns],
            _products(queries[rows], vectors[columns], upper_bounds.max()),
        )


def _within_angle_bounds(
    query_angles: np.ndarray,
    focus_axes: np.ndarray,
    min_cosines: np.ndarray,
    angles: np.ndarray,
) -> np.ndarray:
    """Return a mask of the vectors that could meet each query's cosine threshold.

    The angles of two vectors to an axis cannot differ by more than the angle between the vectors.
    """
    max_angle = np.arccos(min_cosines)[:, None] + _TOLERANCE
    candidate_mask = np.ones((len(focus_axes), len(angles)), bool)
    for axes in focus_axes.T:
        candidate_mask &= (
            np.abs(
                angles.T[axes] - np.take_along_axis(query_angles, axes[:, None], axis=1)
            )
            <= max_angle
        )
    return candidate_mask


def _axis_angles(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors / np.maximum(norms, 1)[:, None], -1, 1))


def _products(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Compute exact inner products, given an upper ``bound`` on their magnitude.

    Uses doubles where possible, since they represent integers exactly up to 2^53 and multiply much faster.
    """
    float_products = queries.astype(float) @ vectors.T.astype(float)
    if bound < 2.0**53:
        return float_products.astype(np.int64)
    if np.abs(float_products).max(initial=0) >= 2.0**63 * (1 - _TOLERANCE):
        raise OverflowError(
            "An inner product doesn't fit 64 bits; quantize with a smaller scale"
        )
    return queries @ vectors.T


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(table), num_dims), np.int64)
    has_value = (
        np.arange(num_dims) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix
