"""Tests for the random forest: incident-level bootstrapping, at a cost that scales only with the number of cells."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from eventmart.models.cells import (
    WEIGHT_COLUMN,
    encode,
    collect_label_counts,
    aggregate_weighted_cells,
)
from eventmart.models.classifiers import FOREST_TREES, fit_forest
from eventmart.models.features import build_encoder, fit_vocabulary
from tests.rows import make_incidents_df, record, values
from tests.test_boosting import make_examples, measure_max_cached_bytes


def read_saved_nodes(spark, model, tmp_path):
    model.save(str(tmp_path / "forest"))
    return spark.read.parquet(str(tmp_path / "forest" / "data")).select("nodeData.*")


def test_forest_cache_size_is_bounded_per_cell(spark):
    examples = make_examples(spark, 300_000, beats=1)
    assert examples.tally.rows > 10 * examples.tally.cells
    assert (
        measure_max_cached_bytes(spark, lambda: fit_forest(examples, 6, 1))
        < 200 * examples.tally.cells
    )


def test_each_tree_bootstraps_incidents_according_to_cell_weights(spark, tmp_path):
    weights = np.array([10_000, 90_000])
    cells_df = aggregate_weighted_cells(
        make_incidents_df(spark, record(1), record(2, arrest="true"))
    )
    cells_df = cells_df.withColumn(
        WEIGHT_COLUMN, lit(weights.tolist())[col("arrest_label").cast("int")]
    )
    examples = encode(
        cells_df,
        collect_label_counts(cells_df)[()],
        build_encoder(fit_vocabulary(cells_df, WEIGHT_COLUMN), cells_df),
    )
    root_nodes_df = read_saved_nodes(
        spark, fit_forest(examples, 3, 1), tmp_path
    ).filter("id = 0")
    z_scores = (np.array(values(root_nodes_df, "impurityStats")) - weights) / np.sqrt(
        weights
    )
    assert z_scores.shape == (FOREST_TREES, 2)
    assert z_scores.mean(axis=0) == pytest.approx([0, 0], abs=0.6)
    assert z_scores.std(axis=0) == pytest.approx([1, 1], abs=0.4)


def test_forest_respects_min_leaf_size(spark, tmp_path):
    nodes_df = read_saved_nodes(
        spark, fit_forest(make_examples(spark, 600, beats=4), 6, 3), tmp_path
    )
    assert min(values(nodes_df, "rawCount")) == 3
