"""Histogram-based gradient-boosted trees using MLlib's definition of logistic loss."""

from contextlib import ExitStack
from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel

from eventmart.models.cells import Examples
from eventmart.models.histograms import (
    Block,
    Node,
    NodeRouter,
    bin_examples,
    cached,
    grow_trees,
)
from eventmart.models.tree_models import Kind, build_ensemble_model

# A block and the current ensemble margin for each of its examples (None before the first tree).
ScoredBlock = tuple[Block, np.ndarray | None]


def fit_gradient_boosted_trees(
    examples: Examples, num_trees: int, max_depth: int, step_size: float
) -> Model:
    """Fit a GBT classifier. The first tree fits labels encoded as -1 and 1; later trees fit the negative loss gradient."""
    trees = []
    weights = [1.0, *[step_size] * (num_trees - 1)]
    blocks, bins = bin_examples(examples)
    with ExitStack() as cache_stack:
        previous, scored = None, blocks.map(lambda block: (block, None))
        for weight in weights:
            trees += grow_trees(
                cache_stack.enter_context(cached(scored)),
                bins,
                _compute_residual_stats,
                max_depth,
            )
            if previous:
                previous.unpersist()
            previous, scored = scored, scored.map(
                partial(_update_margins, NodeRouter(trees[-1], bins, max_depth), weight)
            )
    params = {"maxIter": num_trees, "maxDepth": max_depth, "stepSize": step_size}
    spec = Kind(
        GBTClassificationModel,
        "regression.DecisionTreeRegressionModel",
        "variance",
        _get_node_stats,
    )
    return build_ensemble_model(
        examples.frame.sparkSession, spec, trees, weights, bins, params
    )


def _compute_residual_stats(scored: ScoredBlock, tree: int) -> list[np.ndarray]:
    block, margins = scored
    signed_labels = block.labels * 2.0 - 1
    targets = (
        signed_labels
        if margins is None
        else 4 * signed_labels / (1 + np.exp(2 * signed_labels * margins))
    )
    weights = block.weights.astype(float)
    weighted_targets = weights * targets
    return [weights, weighted_targets, weighted_targets * targets]


def _update_margins(
    routes: NodeRouter, weight: float, scored: ScoredBlock
) -> ScoredBlock:
    block, margins = scored
    step = weight * routes.means[routes.nodes(block.groups)]
    return block, step if margins is None else margins + step


def _get_node_stats(node: Node) -> tuple[float, float, list[float], float]:
    weight, _, sum_squares = node.sums
    return (
        node.mean,
        max(sum_squares / weight - node.mean**2, 0.0),
        node.sums,
        node.gain,
    )
