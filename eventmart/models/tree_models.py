"""Convert trained trees to native MLlib models via MLlib's persistence format, so scoring depends only on Spark."""

import json
from collections.abc import Callable, Mapping, Sequence
from time import time_ns
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import Model
from pyspark.sql import SparkSession

from eventmart.models.histograms import Bins, Node, Tree
from eventmart.session import create_local_df
from eventmart.sources.files import join_path
from eventmart.sources.workspace import scratch_folder

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class Kind(NamedTuple):
    """An MLlib ensemble type and its tree class. ``describe`` returns a node's prediction, impurity, statistics and gain."""

    model: type[Model]
    tree_class: str
    impurity: str
    describe: Callable[[Node], tuple[float, float, list[float], float]]


def build_ensemble_model(
    spark: SparkSession,
    spec: Kind,
    trees: Sequence[Tree],
    weights: Sequence[float],
    bins: Bins,
    params: Mapping,
) -> Model:
    """Build an MLlib ensemble model from the trees and their weights."""
    dimensions = {"numFeatures": bins.features, "numClasses": 2, "numTrees": len(trees)}
    shared_params = {"impurity": spec.impurity, "maxDepth": params["maxDepth"]}
    model_metadata = _metadata(
        spark,
        f"classification.{spec.model.__name__}",
        {**shared_params, **params},
        **dimensions,
    )
    tree_metadata = _metadata(spark, spec.tree_class, shared_params)
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_subtree(spec, tree, bins)
    ]
    with scratch_folder(spark, "trees") as model_dir:
        for name, file_format, rows, schema in (
            ("metadata", "text", [[model_metadata]], "value string"),
            (
                "treesMetadata",
                "parquet",
                [
                    (tree_id, tree_metadata, weight)
                    for tree_id, weight in enumerate(weights)
                ],
                _TREE_METADATA_SCHEMA,
            ),
            ("data", "parquet", node_rows, _NODE_DATA_SCHEMA),
        ):
            create_local_df(spark, rows, schema).coalesce(1).write.save(
                join_path(model_dir, name), file_format
            )
        return spec.model.read().session(spark).load(model_dir)


def _serialize_subtree(
    spec: Kind, tree: Tree, bins: Bins, node_id: int = 1, preorder_id: int = 0
) -> list[tuple]:
    """Serialize a subtree's nodes in preorder. As in MLlib, sibling leaves with the same prediction are merged."""
    node = tree[node_id]
    prediction, impurity, impurity_stats, gain = spec.describe(node)
    node_stats = (impurity, impurity_stats, round(node.sums[0]))
    if node.cut is not None:
        left = _serialize_subtree(spec, tree, bins, 2 * node_id, preorder_id + 1)
        right = _serialize_subtree(
            spec, tree, bins, 2 * node_id + 1, preorder_id + 1 + len(left)
        )
        (left_id, left_prediction, *_), (right_id, right_prediction, *_) = (
            left[0],
            right[0],
        )
        if len(left) + len(right) > 2 or left_prediction != right_prediction:
            split = (int(bins.feature[node.cut]), [float(bins.threshold[node.cut])], -1)
            return [
                (preorder_id, prediction, *node_stats, gain, left_id, right_id, split),
                *left,
                *right,
            ]
    return [(preorder_id, prediction, *node_stats, -1.0, -1, -1, (-1, [], -1))]


def _metadata(
    spark: SparkSession, name: str, params: Mapping, **extra_metadata: int
) -> str:
    uid = f"{name.rpartition('.')[2]}_{uuid4().hex[:12]}"
    base_metadata = {
        "class": f"org.apache.spark.ml.{name}",
        "timestamp": time_ns() // 10**6,
        "sparkVersion": spark.version,
    }
    return json.dumps(
        {
            **base_metadata,
            "uid": uid,
            "paramMap": params,
            "defaultParamMap": {},
            **extra_metadata,
        }
    )
