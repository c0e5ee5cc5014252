"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from eventmart.llm import jobs, top_k
from eventmart.llm.frames import scratch_tables
from eventmart.llm.top_k import (
    SearchConfig,
    shard_by_norm,
    quantize_vector,
    top_inner_products,
)
from eventmart.session import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_TUNING = SearchConfig(
    shard_rows=150, block_rows=30, bucket_rows=16, coordinate_cosine=0.5
)


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    if kind == "many ties":
        return rng.integers(-1, 2, (600, 3))
    directions = rng.normal(size=(600, 4))
    norms = {
        "equal lengths": 100,
        "skewed lengths": 30 * rng.lognormal(0, 1.5, (600, 1)),
        "huge": 2**30,
    }[kind]
    return (
        directions / np.linalg.norm(directions, axis=1, keepdims=True) * norms
    ).astype(np.int64)


@pytest.mark.parametrize(
    "kind", ["many ties", "equal lengths", "skewed lengths", "huge"]
)
def test_pruned_search_matches_brute_force(spark, kind):
    rows = list(enumerate(generate_vectors(kind).tolist()))
    vectors = with_clashing_columns(create_local_df(spark, rows, VECTOR_SCHEMA))
    actual = top_inner_products(
        vectors.filter("vec_id % 7 = 0"), vectors, 5, tuning=SMALL_TUNING
    )
    assert sorted(actual.collect()) == brute_force_top_k(rows[::7], rows, 5)


@pytest.mark.parametrize("kind", ["equal lengths", "skewed lengths"])
def test_pruning_skips_most_inner_products(monkeypatch, kind):
    matrix = generate_vectors(kind)
    product_counts = []
    original_products = top_k._products
    table = pa.table(
        {
            "id": np.arange(600),
            "vector": matrix.tolist(),
            "norm": np.linalg.norm(matrix, axis=1),
        }
    )

    def spy_products(queries, vectors, bound):
        product_counts.append(len(queries) * len(vectors))
        return original_products(queries, vectors, bound)

    monkeypatch.setattr(top_k, "_products", spy_products)
    buffer = top_k._TopKBuffer(np.array([0]), np.array([0]), 3)
    top_k._scan_buckets(
        table[:1], table.sort_by([("norm", "descending")]), buffer, SMALL_TUNING
    )
    assert 3 <= sum(product_counts) < 150


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-3, -1]),
        (2, [-3, -1]),
        (3, [0, 0]),
        (4, []),
        (5, [2, 0, 9]),
    ]
    vectors = create_local_df(
        spark, [*valid_rows, (None, [5, 5]), (6, None), (7, [1, None])], VECTOR_SCHEMA
    )
    actual = top_inner_products(vectors, vectors, 10, tuning=SearchConfig(shard_rows=2))
    assert sorted(actual.collect()) == brute_force_top_k(
        dict(valid_rows).items(), valid_rows, 10
    )
    assert top_inner_products(vectors.limit(0), vectors, 1).isEmpty()
    assert top_inner_products(vectors, vectors.limit(0), 1).isEmpty()


def test_quantization_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.01], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = create_local_df(spark, enumerate(vectors), "vec_id long, vector array<float>")
    assert [
        row[0] for row in df.select(quantize_vector(col("vector"), 64)).collect()
    ] == [[32, -1], [], *[None] * 4]
    with pytest.raises(TypeError, match="quantize"):
        top_inner_products(df, df, 1)


def test_job_matches_reference_sql(spark, larger_dir):
    assert_matches_sql(
        jobs.nearest_vectors(spark, larger_dir), larger_dir, jobs.TOP_INNER_PRODUCTS_SQL
    )


def test_splits_duplicate_rows_across_shards(spark):
    vectors = create_local_df(
        spark, [(1, [3, 4])] * 1000, "id long, vector array<long>"
    )
    with scratch_tables(spark, "test") as materialize:
        sizes = [
            size
            for _, size in shard_by_norm(vectors, 100, materialize)
            .groupBy("shard")
            .count()
            .collect()
        ]
    assert sum(sizes) == 1000
    assert max(sizes) < 200
