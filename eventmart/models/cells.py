"""Aggregate training data into weighted cells.

All features are discrete, so incidents with the same features and label can be aggregated into one
row (a cell) weighted by their count. Every incident still contributes, but the data size is bounded by
the number of feature combinations rather than incidents. After this single aggregation, the hundreds
of training passes read only the cells.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass, field
from math import ceil, sqrt
from operator import add
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventmart.functions.ratios import total
from eventmart.models.features import NUMERIC_FEATURES
from eventmart.models.stages import build_time_flags_stage
from eventmart.schema import CATEGORY_COLUMNS, LABEL_COLUMN
from eventmart.sources.workspace import checkpoint_df

WEIGHT_COLUMN = "weight"

# Scheduling overhead per task, expressed as the number of cells a training pass can process in that time.
TREE_TASK_COST, LINEAR_TASK_COST = 3_000, 50_000
MAX_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class Tally:
    """Summary counts for a set of cells. Counts are additive across disjoint sets."""

    cells: int = 0
    rows: int = 0
    arrests: int = 0
    squared_weights: float = 0.0

    def __add__(self, other: "Tally") -> "Tally":
        return Tally(*map(add, astuple(self), astuple(other)))

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.arrests < self.rows

    @property
    def arrest_rate(self) -> float:
        return self.arrests / self.rows if self.rows else 0.0

    def tasks(self, task_cost: int) -> int:
        """Return the task count that balances compute and scheduling time, raised if tasks would be too large."""
        return max(
            1, ceil(sqrt(self.cells / task_cost)), ceil(self.cells / MAX_CELLS_PER_TASK)
        )


@dataclass(frozen=True)
class Examples:
    """Encoded cells, with columns ``features``, ``label`` and ``weight``, and their summary counts.

    ``rivals`` is the number of concurrent fits sharing the scheduler while these examples are in use.
    """

    frame: DataFrame
    tally: Tally
    rivals: int = 1
    _derived: dict = field(default_factory=dict, repr=False, compare=False)
    _deriving: Lock = field(default_factory=Lock, repr=False, compare=False)

    def once[T](self, compute: Callable[["Examples"], T]) -> T:
        """Return ``compute(self)``, memoized on first use and shared across concurrent fits."""
        with self._deriving:
            if compute not in self._derived:
                self._derived[compute] = compute(self)
            return self._derived[compute]

    def subset(
        self, condition: Column, counts: Tally, concurrent_fits: int
    ) -> "Examples":
        """Filter the examples to a subset, such as a fold, using the caller's precomputed counts."""
        return Examples(self.frame.filter(condition), counts, concurrent_fits)

    def sized_for(self, task_cost: int) -> DataFrame:
        """Coalesce the examples to limit the scheduling overhead of each training pass."""
        return self.frame.coalesce(self.tally.tasks(task_cost * self.rivals))


def aggregate_weighted_cells(incidents: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate incidents with the same features and label within each group.

    Each cell keeps one of its dates so that it encodes the same way as its incidents.
    """
    return (
        build_time_flags_stage()
        .transform(
            incidents.select(
                *group_columns,
                *CATEGORY_COLUMNS,
                *NUMERIC_FEATURES,
                LABEL_COLUMN,
                "date_ts",
            )
        )
        .groupBy(
            *group_columns,
            *CATEGORY_COLUMNS,
            *NUMERIC_FEATURES,
            "is_weekend",
            LABEL_COLUMN,
        )
        .agg(F.min("date_ts").alias("date_ts"), count("*").alias(WEIGHT_COLUMN))
        .drop("is_weekend")
    )


def collect_label_counts(cells: DataFrame, *group_columns: str) -> dict[tuple, Tally]:
    """Collect summary counts per group. Intended for low-cardinality groups such as splits, folds or years."""
    weight = col(WEIGHT_COLUMN)
    counts_df = cells.groupBy(*group_columns).agg(
        count("*"),
        total(weight),
        total(weight, where=col(LABEL_COLUMN) == 1),
        total(F.pow(weight, 2)),
    )
    return {
        row[: len(group_columns)]: Tally(*row[len(group_columns) :])
        for row in counts_df.collect()
    }


def encode(
    cells: DataFrame, counts: Tally, encoder: PipelineModel, *group_columns: str
) -> Examples:
    """Encode and checkpoint the cells, truncating lineage so that training never rereads the incidents.

    Cells are partitioned and sorted by value because random sampling in tree learners depends on row
    order. This keeps the model independent of input partitioning and task retries.
    """
    partitioned = cells.repartition(
        counts.tasks(TREE_TASK_COST), *cells.columns
    ).sortWithinPartitions(*cells.columns)
    encoded_df = encoder.transform(partitioned).select(
        *group_columns,
        # The metadata marks indicators as binary. Without it, trees would find splits from a sample and miss rare ones.
        "features",
        col(LABEL_COLUMN).alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
        col(WEIGHT_COLUMN).cast("double"),
    )
    return Examples(checkpoint_df(encoded_df), counts)
