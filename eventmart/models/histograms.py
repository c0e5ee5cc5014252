"""Train decision trees from histograms aggregated over all examples, with one Spark job per tree level.

An example has at most one active one-hot feature per categorical column, so it is stored as one bin index per
*slot* (a scalar feature or a categorical column). This makes the cost of a pass independent of cardinality.
MLlib's tree learners would store a value for every one-hot feature of every example and scan it on every pass.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil, sqrt
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from eventmart.models.cells import WEIGHT_COLUMN, Examples
from eventmart.models.features import extract_sparse_components
from eventmart.schema import CATEGORY_COLUMNS
from eventmart.sources.workspace import checkpoint_df

# Per-task overhead, expressed as the rows a pass could process in that time, and the maximum rows per task.
TASK_COST, MAX_ROWS_PER_TASK = 200_000, 2_000_000
# Adjacent slots are grouped as long as their distinct value combinations in a block stay within this limit.
MAX_PATTERNS = 1024
# Histograms whose combined size exceeds this are pre-aggregated on the executors with treeReduce.
MAX_COLLECTED_SUMS = 2_000_000
# Means and gains within this tolerance are treated as equal, so summation order cannot affect split selection.
_GAIN_TOLERANCE = 1e-10


class SlotGroup(NamedTuple):
    """Dictionary-encoded slots: ``patterns`` has a column per value combination; ``codes`` maps examples to columns."""

    patterns: np.ndarray
    codes: np.ndarray


class Block(NamedTuple):
    """The examples of one partition."""

    number: int
    groups: list[SlotGroup]
    labels: np.ndarray
    weights: np.ndarray


class Bins:
    """One bin per distinct value of each slot. Bin ``i`` also defines a split sending bins ``i`` to ``last[i]`` right."""

    def __init__(
        self,
        feature_slots: np.ndarray,
        num_scalars: int,
        slot_values: Sequence[np.ndarray],
    ) -> None:
        self.features = len(feature_slots)
        self.scalars = num_scalars
        self.bounds = np.cumsum([0, *map(len, slot_values)])
        self.value = np.concatenate(slot_values)
        self.slot = np.repeat(np.arange(len(slot_values)), np.diff(self.bounds))
        is_scalar = self.slot < num_scalars
        self.feature = np.where(is_scalar, self.slot, self.value)
        self.last = np.where(
            is_scalar, self.bounds[self.slot + 1] - 1, np.arange(len(self))
        )
        self.threshold = np.where(
            is_scalar, self.value / 2 + np.roll(self.value, 1) / 2, 0.5
        )

    def __len__(self) -> int:
        return len(self.value)

    def numbered(self, block: Block) -> Block:
        """Return the block with slot values replaced by bin indices."""
        bin_ranges, groups = pairwise(self.bounds), []
        for patterns, codes in block.groups:
            slots = zip(patterns, bin_ranges, strict=False)
            bin_indices = [
                start + np.searchsorted(self.value[start:end], values)
                for values, (start, end) in slots
            ]
            groups.append(SlotGroup(np.array(bin_indices), codes))
        return block._replace(groups=groups)

    def right_sums(
        self,
        groups: list[SlotGroup],
        node_indices: np.ndarray,
        level: int,
        stats: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Sum ``stats`` over the examples each split would send right. The result is indexed by statistic, node and split."""
        sums = np.zeros((len(stats), len(self) << level))
        for patterns, codes in groups:
            pattern_node_keys = (codes << level) + node_indices
            sums_by_pattern = [np.bincount(pattern_node_keys, stat) for stat in stats]
            nonempty_keys = np.flatnonzero(sums_by_pattern[0] > 0)
            histogram_indices = (
                patterns[:, nonempty_keys >> level]
                + nonempty_keys % (1 << level) * len(self)
            ).ravel()
            for histogram, stat_sums in zip(sums, sums_by_pattern, strict=True):
                histogram += np.bincount(
                    histogram_indices,
                    np.tile(stat_sums[nonempty_keys], len(patterns)),
                    len(histogram),
                )
        sums = sums.reshape(len(stats), 1 << level, len(self))
        for start, end in zip(
            self.bounds[: self.scalars], self.bounds[1:], strict=False
        ):
            sums[..., start:end] = np.flip(
                np.flip(sums[..., start:end], -1).cumsum(-1), -1
            )
        return sums


@dataclass
class Node:
    """A tree node. ``sums`` starts with the total weight and weighted target sum; ``cut`` is ``None`` for a leaf."""

    sums: list[float]
    cut: int | None = None
    gain: float = 0.0

    @property
    def mean(self) -> float:
        return self.sums[1] / self.sums[0] if self.sums[0] else 0.0


# The root is node 1, and the children of node n are 2n and 2n + 1.
Tree = dict[int, Node]


class NodeRouter:
    """Routes examples to one tree level using a bitmask of reachable nodes per bin. Below a leaf, examples go left."""

    def __init__(self, tree: Tree, bins: Bins, level: int) -> None:
        self.means = np.zeros(1 << level)
        reachable = np.zeros((len(bins), max(64, 1 << level)), bool)
        reachable[:, : 1 << level] = True
        for node_id, node in tree.items():
            width = 1 << (level + 1 - node_id.bit_length())
            offset = node_id * width - (1 << level)
            subtree_mask = reachable[:, offset : offset + width]
            if node.cut is None:
                self.means[offset], subtree_mask[:, 1:] = node.mean, False
            else:
                slot = bins.slot[node.cut]
                end = bins.last[node.cut] + 1
                subtree_mask[node.cut : end, : width // 2] = False
                subtree_mask[bins.bounds[slot] : node.cut, width // 2 :] = False
                subtree_mask[end : bins.bounds[slot + 1], width // 2 :] = False
        self._words = np.packbits(reachable, axis=1, bitorder="little").view("<u8").T

    def nodes(self, groups: list[SlotGroup]) -> np.ndarray:
        """Return each example's node index within the level: the only node reachable from all of its bins."""
        node_indices = None
        for word_index, word in enumerate(self._words):
            bitmask = reduce(
                and_,
                (
                    np.bitwise_and.reduce(word[patterns]).take(codes)
                    for patterns, codes in groups
                ),
            )
            bit_positions = np.bitwise_count(bitmask - 1).astype(np.intp)
            node_indices = (
                np.where(bitmask, 64 * word_index + bit_positions, node_indices)
                if word_index
                else bit_positions
            )
        return node_indices


@contextmanager
def cached(items: RDD) -> Iterator[RDD]:
    """Persist ``items`` until the context exits. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield items.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        items.unpersist()


def bin_examples(examples: Examples, num_trees: int = 1) -> tuple[RDD, Bins]:
    """Convert the examples to blocks of bin indices, with the partition count sized for ``num_trees`` trees per pass."""
    packed_df, bins = examples.once(_packed)
    row_count = examples.tally.cells
    num_partitions = max(
        1,
        ceil(sqrt(row_count * num_trees / (TASK_COST * examples.rivals))),
        ceil(row_count / MAX_ROWS_PER_TASK),
    )
    return (
        _deserialize_blocks(packed_df.coalesce(num_partitions)).map(bins.numbered),
        bins,
    )


def grow_trees(
    items: RDD,
    bins: Bins,
    compute_stats: Callable[[tuple, int], Sequence[np.ndarray]],
    max_depth: int,
    count: int = 1,
    min_leaf_weight: int = 1,
    select_features: Callable[[int, int], np.ndarray] | None = None,
) -> list[Tree]:
    """Grow ``count`` trees together, choosing the split with the largest variance reduction at each node.

    Each item is a tuple starting with a block. ``compute_stats(item, tree_id)`` returns the per-example statistics to
    sum: integer weights, weighted targets, then any extras. ``select_features(tree_id, node_id)`` limits the features
    a node may split on.
    """
    trees: list[Tree] = [{} for _ in range(count)]
    frontier = [(tree_id, 1) for tree_id in range(count)]
    for level in range(max_depth):
        if not frontier:
            break
        splits_by_node = {
            node_key: _get_candidate_splits(
                bins, select_features and select_features(*node_key)
            )
            for node_key in frontier
        }
        histograms = _aggregate_level_histograms(
            items, bins, compute_stats, trees, level, splits_by_node
        )
        frontier = []
        for ((tree_id, node_id), candidates), right_sums in zip(
            splits_by_node.items(), histograms, strict=True
        ):
            node = trees[tree_id].setdefault(node_id, Node(right_sums[:, 0].tolist()))
            if best_split := _find_best_split(right_sums, min_leaf_weight):
                index, node.gain = best_split
                node.cut = int(candidates[index])
                for child_id, child_sums in enumerate(
                    (right_sums[:, 0] - right_sums[:, index], right_sums[:, index]),
                    start=2 * node_id,
                ):
                    trees[tree_id][child_id] = Node(child_sums.tolist())
                    frontier.append((tree_id, child_id))
    return trees


def _get_candidate_splits(bins: Bins, features: np.ndarray | None) -> np.ndarray:
    """Return the splits on ``features`` (all if ``None``). Bin 0 is always first and sends the whole node right."""
    is_candidate = (
        bins.feature >= 0 if features is None else np.isin(bins.feature, features)
    )
    is_candidate[0] = True
    return np.flatnonzero(is_candidate)


def _aggregate_level_histograms(
    items: RDD,
    bins: Bins,
    compute_stats: Callable,
    trees: list[Tree],
    level: int,
    splits_by_node: dict,
) -> list:
    """Compute the right-child sums of every candidate split in ``splits_by_node`` in one pass over the examples."""
    indices_by_tree: dict[int, list] = {}
    for (tree_id, node_id), candidates in splits_by_node.items():
        indices_by_tree.setdefault(tree_id, []).append(
            (node_id - (1 << level)) * len(bins) + candidates
        )
    tree_lookups = [
        (tree_id, NodeRouter(trees[tree_id], bins, level), np.concatenate(indices))
        for tree_id, indices in indices_by_tree.items()
    ]

    def compute_block_sums(item: tuple) -> np.ndarray:
        tree_sums = []
        groups = [
            SlotGroup(patterns, codes.astype(np.intp))
            for patterns, codes in item[0].groups
        ]
        for tree_id, router, indices in tree_lookups:
            stats = compute_stats(item, tree_id)
            tree_sums.append(
                bins.right_sums(groups, router.nodes(groups), level, stats).reshape(
                    len(stats), -1
                )[:, indices]
            )
        return np.hstack(tree_sums)

    end_offsets = np.cumsum(list(map(len, splits_by_node.values())))
    partial_sums = items.map(compute_block_sums)
    reduce_fn = (
        partial_sums.reduce
        if end_offsets[-1] * items.getNumPartitions() <= MAX_COLLECTED_SUMS
        else partial_sums.treeReduce
    )
    return np.hsplit(reduce_fn(np.add), end_offsets[:-1])


def _find_best_split(
    right_sums: np.ndarray, min_leaf_weight: int
) -> tuple[int, float] | None:
    """Return the index and gain of the best split (the first on ties), or ``None`` if no valid split has positive gain."""
    left_sums = right_sums[:, :1] - right_sums
    valid_indices = np.flatnonzero(
        np.minimum(left_sums[0], right_sums[0]) >= min_leaf_weight
    )
    left_sums = left_sums[:, valid_indices]
    right_sums = right_sums[:, valid_indices]
    mean_diff = left_sums[1] / left_sums[0] - right_sums[1] / right_sums[0]
    gains = np.where(
        np.abs(mean_diff) > _GAIN_TOLERANCE,
        left_sums[0]
        * right_sums[0]
        * (mean_diff / (left_sums[0] + right_sums[0])) ** 2,
        0.0,
    )
    if not gains.any():
        return None
    best_index = np.argmax(gains >= gains.max() * (1 - _GAIN_TOLERANCE))
    return int(valid_indices[best_index]), float(gains[best_index])


def _packed(examples: Examples) -> tuple[DataFrame, Bins]:
    """Checkpoint the examples as one serialized block per partition, and build bins from their distinct values."""
    feature_slots, num_scalars = _get_feature_slots(examples.frame)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if nonempty_batches := [batch for batch in batches if len(batch)]:
            block = _build_block(
                pa.Table.from_batches(nonempty_batches), feature_slots, num_scalars
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    row_id = monotonically_increasing_id().alias("number")
    components_df = examples.frame.select(
        *extract_sparse_components(col("features"))[1:], "label", WEIGHT_COLUMN, row_id
    )
    packed_df = checkpoint_df(
        components_df.mapInArrow(serialize_partition, "block binary")
    )
    distinct_values = _deserialize_blocks(packed_df).map(
        lambda block: [
            np.unique(slot) for group in block.groups for slot in group.patterns
        ]
    )
    return packed_df, Bins(
        feature_slots,
        num_scalars,
        distinct_values.reduce(lambda acc, values: list(map(np.union1d, acc, values))),
    )


def _deserialize_blocks(packed_df: DataFrame) -> RDD:
    return packed_df.rdd.map(lambda row: pickle.loads(row.block))


def _get_feature_slots(df: DataFrame) -> tuple[np.ndarray, int]:
    """Return each feature's slot index and the number of scalar features, which come first in the vector."""
    ml_attrs = df.schema["features"].metadata["ml_attr"]
    one_hot_attrs = sorted(
        ml_attrs["attrs"].get("binary", []), key=lambda attribute: attribute["idx"]
    )
    num_scalars = ml_attrs["num_attrs"] - len(one_hot_attrs)
    column_indices = [
        CATEGORY_COLUMNS.index(attribute["name"].partition("_block_")[0])
        for attribute in one_hot_attrs
    ]
    return (
        np.concatenate(
            [
                np.arange(num_scalars),
                num_scalars + np.unique(column_indices, return_inverse=True)[1],
            ]
        ),
        num_scalars,
    )


def _build_block(table: pa.Table, feature_slots: np.ndarray, num_scalars: int) -> Block:
    """Build a block. Scalar slots hold integer values; categorical slots hold the active one-hot feature index, or -1."""
    indices, values = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("feature_indices", "feature_values")
    )
    row_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["feature_indices"]).to_numpy()
    )
    slots = np.zeros((feature_slots[-1] + 1, len(table)), np.int32)
    slots[num_scalars:] = -1
    slots[feature_slots[indices], row_indices] = np.where(
        indices < num_scalars, values, indices
    )
    labels = table["label"].to_numpy() == 1
    weights = table[WEIGHT_COLUMN].to_numpy()
    max_weight = int(weights.max())
    return Block(
        table["number"][0].as_py(),
        _group_slots(slots),
        labels,
        weights.astype(np.min_scalar_type(max_weight)),
    )


def _group_slots(slots: np.ndarray) -> list[SlotGroup]:
    """Merge adjacent slots into as few groups as ``MAX_PATTERNS`` allows. A slot over the limit gets its own group."""
    groups = []
    for slot in slots:
        values, codes = np.unique(slot, return_inverse=True)
        patterns = values[None]
        if groups:
            pairs, joint_codes = np.unique(
                groups[-1].codes.astype(np.intp) * len(values) + codes,
                return_inverse=True,
            )
            if len(pairs) <= MAX_PATTERNS:
                pattern_indices, value_indices = np.divmod(pairs, len(values))
                patterns = np.vstack(
                    [groups.pop().patterns[:, pattern_indices], values[value_indices]]
                )
                codes = joint_codes
        groups.append(
            SlotGroup(patterns, codes.astype(np.min_scalar_type(patterns.shape[1])))
        )
    return groups
