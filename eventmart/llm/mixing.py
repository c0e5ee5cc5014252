"""Weighted data mixing with hierarchical token budgets.

The corpus is modelled as a tree, e.g. domain > language > source, and a token budget is allocated top-down by weight.
If a node cannot meet its allocation, the shortfall is redistributed to its siblings, and only their combined
shortfall moves up to the parent's siblings. Each leaf then samples its documents in a seeded order per epoch until
its budget is exhausted.

Only ids and token counts are shuffled. The plan assigns each leaf a number of full epochs and a sampling cutoff for
the final partial epoch, so it can be applied as a filter without sorting a whole leaf in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from eventmart.functions.columns import exact_column
from eventmart.functions.draws import DEFAULT_SEED
from eventmart.llm.frames import Keep, scratch_tables, unwrap_rows, wrap_rows
from eventmart.operators.joins import fits_broadcast
from eventmart.sources.workspace import checkpoint_df

# Cutoffs are found by radix selection. Each value is how many of the sampling key's 64 bits remain after that pass.
_RADIX_SHIFTS = (56, 48, 40, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column identifying its nodes, and their weights relative to their siblings.

    ``weights`` is keyed by node name or by the node's full path as a tuple, which takes precedence. Unlisted nodes,
    including the null node, use ``default``. A weight of 0 excludes the subtree.
    """

    column: str | Column
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError("Weights must be finite and not negative")


@dataclass(frozen=True)
class MixtureConfig:
    """Hierarchy levels (top first) and the token budget: ``tokens`` if set, otherwise ``share`` times the corpus size.

    No document is sampled more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 4
    seed: int = DEFAULT_SEED
    id_column: str = "doc_id"

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.tokens or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level, an epoch, and a budget that isn't negative"
            )


def mix_to_weights(docs: DataFrame, config: MixtureConfig, tokens: Column) -> DataFrame:
    """Resample ``docs`` to the target weights, returning one row per sampled copy with its zero-based ``epoch``.

    ``tokens`` is each document's token count. Documents are never truncated: a leaf stops before the first one that
    would exceed its budget, so the shortfall is less than one document, which may be arbitrarily long.

    A null level value is a regular node. Null or negative token counts are treated as 0, and leaves with no tokens
    produce no rows. Within a leaf, rows with duplicate or null ids all count toward the budget and are sampled
    together. Empty input returns no rows. All columns are preserved, but an existing ``epoch`` is overwritten.
    """
    return apply_mixture(docs, plan_mixture(docs, config, tokens), config)


def plan_mixture(docs: DataFrame, config: MixtureConfig, tokens: Column) -> DataFrame:
    """Return one row per leaf with its ``path``, token ``supply`` and ``budget``, full ``epochs`` and ``cut``.

    The final partial epoch includes only the documents whose sampling key is below ``cut``.
    """
    token_count = greatest(tokens.cast("long"), lit(0))
    columns = (
        _path(config).alias("path"),
        exact_column(config.id_column).alias("id"),
        token_count.alias("tokens"),
    )
    with scratch_tables(docs.sparkSession, "mixture") as persist:
        doc_sizes = persist(docs.select(*columns))
        leaves = persist(
            doc_sizes.groupBy("path")
            .agg(F.sum("tokens").alias("supply"))
            .filter("supply > 0")
        )
        budgets = leaves.join(_compute_leaf_budgets(leaves, config), "path").withColumn(
            "epochs", expr("budget div supply")
        )
        return checkpoint_df(
            _with_sampling_cutoffs(persist(budgets), doc_sizes, config, persist)
        )


def apply_mixture(
    docs: DataFrame,
    plan: DataFrame,
    config: MixtureConfig,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Upsample and downsample documents according to a ``plan_mixture`` plan, adding ``epoch_column`` if set."""
    rows = wrap_rows(docs, path=_path(config), id=exact_column(config.id_column)).join(
        _choose_join_strategy(plan)(plan), "path"
    )
    num_copies = (
        col("epochs") + (_sampling_key(config) < col("cut")).cast("int")
    ).cast("int")
    sampled = rows.select(
        "row",
        explode(when(num_copies > 0, sequence(lit(0), num_copies - 1))).alias("epoch"),
    )
    return unwrap_rows(
        sampled, **({epoch_column: col("epoch")} if epoch_column else {})
    )


def _compute_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the ``budget`` of every leaf ``path`` that is not excluded by a zero weight."""
    weights = [
        _node_weight(level, depth) for depth, level in enumerate(config.levels, 1)
    ]
    leaf_capacity = when(
        array_min(array(*weights)) > 0, col("supply") * config.max_epochs
    )

    def aggregate_nodes(depth: int) -> DataFrame:
        by_node = leaves.groupBy(F.slice("path", 1, depth).alias("node"))
        totals = by_node.agg(
            F.sum(leaf_capacity).alias("capacity"), F.sum("supply").alias("supply")
        )
        return totals.filter("capacity > 0").withColumnRenamed("node", "path")

    target_tokens = (
        floor(col("supply") * config.share)
        if config.tokens is None
        else lit(config.tokens)
    )
    budgets = aggregate_nodes(0).select(
        "path", least(target_tokens, "capacity").alias("budget")
    )
    for depth, weight in enumerate(weights, 1):
        children = aggregate_nodes(depth).withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": weight}
        )
        budgets = _allocate_child_budgets(
            children.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    return budgets


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, capped at their capacity (water-filling).

    Children are ordered by capacity / weight. A child is exhausted if its share of the remaining budget reaches its
    capacity, and the others split the remainder. Rounding the cumulative total makes the allocations sum exactly.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "path"
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capacity = col("capacity")
    weight = col("weight")

    remaining_budget = col("budget") - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    flagged = children.withColumn(
        "exhausted", capacity * remaining_weight <= remaining_budget * weight
    )

    uncapped_budget = col("budget") - F.sum(
        when(col("exhausted"), capacity).otherwise(0)
    ).over(full_window)
    uncapped_weight = F.sum(when(~col("exhausted"), weight))
    running_total = coalesce(
        F.round(
            uncapped_budget
            * (uncapped_weight.over(running_window) / uncapped_weight.over(full_window))
        ).cast("long"),
        lit(0),
    )
    allocation = col("handed_out") - lag("handed_out", default=0).over(sibling_window)
    budget = when(col("exhausted"), capacity).otherwise(least(allocation, capacity))
    return flagged.withColumn("handed_out", running_total).select(
        "path", budget.alias("budget")
    )


def _with_sampling_cutoffs(
    budgets: DataFrame, doc_sizes: DataFrame, config: MixtureConfig, persist: Keep
) -> DataFrame:
    """Add ``cut``, the sampling key of the first document that does not fit in each leaf's final epoch.

    Each radix selection pass sums tokens by the next key digit, over the documents matching the current cutoff prefix.
    """
    leaf_columns = budgets.columns
    join_hint = _choose_join_strategy(budgets)
    state = budgets.withColumn("room", col("budget") % col("supply"))
    matches_prefix = lit(True)
    for shift in _RADIX_SHIFTS:
        key_prefix = shiftright(_sampling_key(config), shift)
        candidates = doc_sizes.join(join_hint(state), "path").filter(matches_prefix)
        buckets = candidates.groupBy(
            *leaf_columns, "room", key_prefix.alias("cut")
        ).agg(F.sum("tokens").alias("tokens"))
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("cut")
        ) - col("tokens")
        cutoff_buckets = buckets.withColumn(
            "room", col("room") - preceding_tokens
        ).filter("room >= 0 and room < tokens")
        state = persist(cutoff_buckets.drop("tokens"))
        matches_prefix = key_prefix == col("cut")
    return state.drop("room")


def _path(config: MixtureConfig) -> Column:
    columns = (
        exact_column(level.column) if isinstance(level.column, str) else level.column
        for level in config.levels
    )
    return array(*(column.cast("string") for column in columns))


def _node_weight(level: MixtureLevel, depth: int) -> Column:
    """Return the weight of the node at ``depth`` in ``path``."""
    lookups = []
    for key_type, node in (tuple, F.slice("path", 1, depth)), (
        str,
        col("path")[depth - 1],
    ):
        entries = [
            (lit(list(key) if key_type is tuple else key), lit(float(weight)))
            for key, weight in level.weights.items()
            if isinstance(key, key_type)
        ]
        if entries:
            lookups.append(
                try_element_at(create_map(*chain.from_iterable(entries)), node)
            )
    return coalesce(*lookups, lit(float(level.default)))


def _sampling_key(config: MixtureConfig) -> Column:
    """Return the seeded hash that orders documents within their leaf's final epoch."""
    return xxhash64(lit(config.seed), "epochs", "id")


def _choose_join_strategy(leaves: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a broadcast hint if the leaves fit, otherwise a no-op for a shuffle join that relies on AQE for skew."""
    return (
        broadcast
        if fits_broadcast(leaves.select(to_json("path").alias("path")))
        else lambda df: df
    )
