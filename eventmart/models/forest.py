"""Histogram-based random forest with incident-level Poisson bootstrapping.

Each tree samples each incident a Poisson(1) number of times. The sum over a cell's identical incidents is Poisson
distributed with the cell's weight as its mean, so one draw per cell is equivalent to resampling every incident.
"""

from functools import partial
from math import ceil, sqrt

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel

from eventmart.models.cells import Examples
from eventmart.models.histograms import Block, Node, bin_examples, cached, grow_trees
from eventmart.models.tree_models import Kind, build_ensemble_model

# Every pass reads the bootstrap counts of all trees, so they are stored as uint16, which is ample up to this row weight.
MAX_ROW_WEIGHT = 50_000

# A block and its bootstrap counts, indexed by tree and example.
BaggedBlock = tuple[Block, np.ndarray]


def random_forest(
    examples: Examples, count: int, max_depth: int, min_leaf_rows: int, seed: int
) -> Model:
    """Fit ``count`` trees, splitting each node by Gini impurity on a random subset of sqrt(num_features) features."""
    blocks, bins = bin_examples(examples, count)

    def sample_features(tree: int, node: int) -> np.ndarray:
        rng = np.random.default_rng([seed, 1, tree, node])
        return rng.choice(bins.features, ceil(sqrt(bins.features)), replace=False)

    with cached(blocks.map(partial(_bootstrap_block, count, seed))) as bagged_blocks:
        trees = grow_trees(
            bagged_blocks,
            bins,
            _compute_label_stats,
            max_depth,
            count,
            min_leaf_rows,
            sample_features,
        )
    params = {
        "numTrees": count,
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf_rows,
        "seed": seed,
    }
    spec = Kind(
        RandomForestClassificationModel,
        "classification.DecisionTreeClassificationModel",
        "gini",
        _get_node_stats,
    )
    return build_ensemble_model(
        examples.frame.sparkSession, spec, trees, [1.0] * count, bins, params
    )


def _bootstrap_block(count: int, seed: int, block: Block) -> BaggedBlock:
    if block.weights.max() > MAX_ROW_WEIGHT:
        raise ValueError(f"A row may stand for at most {MAX_ROW_WEIGHT} incidents")
    rng = np.random.default_rng([seed, 0, block.number])
    return block, np.array(
        [rng.poisson(block.weights).astype(np.uint16) for _ in range(count)]
    )


def _compute_label_stats(drawn: BaggedBlock, tree: int) -> list[np.ndarray]:
    block, bootstrap_counts = drawn
    weights = bootstrap_counts[tree].astype(float)
    return [weights, weights * block.labels]


def _get_node_stats(node: Node) -> tuple[float, float, list[float], float]:
    """Return the prediction, impurity, class counts and gain. Binary Gini impurity is twice the label variance."""
    weight, arrests = node.sums
    return (
        float(node.mean > 0.5),
        2 * node.mean * (1 - node.mean),
        [weight - arrests, arrests],
        2 * node.gain,
    )
