"""Tests for gradient-boosted trees: parity with MLlib, and cache size independent of category cardinality."""

from threading import Event, Thread

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventmart.models.boosting import fit_gradient_boosted_trees
from eventmart.models.cells import (
    WEIGHT_COLUMN,
    Examples,
    encode,
    collect_label_counts,
    aggregate_weighted_cells,
)
from eventmart.models.classifiers import BOOSTED_TREES, fit_boosted
from eventmart.models.features import build_encoder, fit_vocabulary


def make_examples(spark, num_rows: int, beats: int) -> Examples:
    incidents_df = spark.range(num_rows).selectExpr(
        "concat('TYPE ', pmod(hash(id, 1), 5)) AS primary_type",
        "pmod(hash(id, 2), 24) AS hour",
        "pmod(hash(id, 3), 12) + 1 AS month",
        "pmod(hash(id, 4), 2) AS domestic_int",
        "string(pmod(hash(id, 5), 3)) AS district",
        f"string(pmod(hash(id, 6), {beats})) AS beat",
        "double(pmod(hash(id, 7), 100) < 15 * pmod(hash(id, 1), 5) + pmod(hash(id, 2), 24)) AS arrest_label",
        "TIMESTAMP_NTZ'2025-03-08' AS date_ts",
    )
    cells_df = aggregate_weighted_cells(incidents_df)
    return encode(
        cells_df,
        collect_label_counts(cells_df)[()],
        build_encoder(fit_vocabulary(cells_df, WEIGHT_COLUMN), cells_df),
    )


def predict_probabilities(model, examples: Examples) -> list[float]:
    return [row.probability[1] for row in model.transform(examples.frame).collect()]


def measure_max_cached_bytes(spark, action) -> int:
    """Return the size in bytes of the largest RDD newly cached while ``action`` runs."""

    def get_cached_rdd_sizes() -> dict[int, int]:
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def poll_cache() -> None:
        while not finished.wait(0.05):
            observed_sizes.extend(
                size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in initial_sizes
            )

    initial_sizes = get_cached_rdd_sizes()
    observed_sizes = []
    finished = Event()
    poller = Thread(target=poll_cache)
    poller.start()
    try:
        action()
    finally:
        finished.set()
        poller.join()
    return max(observed_sizes)


def test_boosting_probabilities_match_mllib(spark):
    examples = make_examples(spark, 6000, beats=4)
    mllib_model = GBTClassifier(
        weightCol=WEIGHT_COLUMN, maxIter=BOOSTED_TREES, maxDepth=3, stepSize=0.1
    ).fit(examples.frame)
    assert predict_probabilities(
        fit_boosted(examples, 3, 0.1), examples
    ) == pytest.approx(predict_probabilities(mllib_model, examples), abs=1e-9)


def test_deep_tree_squared_error_matches_mllib(spark):
    examples = make_examples(spark, 6000, beats=4)
    mllib_model = GBTClassifier(weightCol=WEIGHT_COLUMN, maxIter=1, maxDepth=8).fit(
        examples.frame
    )
    model = fit_gradient_boosted_trees(examples, 1, 8, 0.1)
    squared_error = F.sum(
        col(WEIGHT_COLUMN) * (col("prediction") - (2 * col("label") - 1)) ** 2
    )
    actual, expected = (
        gbt.trees[0].transform(examples.frame).agg(squared_error).first()[0]
        for gbt in (model, mllib_model)
    )
    assert actual == pytest.approx(expected, rel=0.005)


def test_boosting_does_not_cache_dense_one_hot_features(spark):
    examples = make_examples(spark, 10_000, beats=500)
    assert (
        measure_max_cached_bytes(spark, lambda: fit_boosted(examples, 1, 0.1))
        < 200 * examples.tally.cells
    )
