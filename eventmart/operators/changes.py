"""Change detection and incremental aggregation for deliveries of new and updated incidents."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    left,
    length,
    lit,
    struct,
)

from eventmart.operators.joins import fits_broadcast
from eventmart.schema import LABEL_COLUMN

# By default, an incoming incident replaces the stored one unless the stored one was updated more recently.
LAST_UPDATED_ORDER = ("updated_on",)

# Input columns and output schema of the additive totals.
TOTALS_INPUT_COLUMNS = ("year", "primary_type", LABEL_COLUMN, "domestic_int")
TOTALS_SCHEMA = (
    "year int, primary_type string, crime_count bigint, arrests bigint, domestic bigint"
)

MAX_ID_RANGES = 128


def prefilter_by_delivery_ids(
    delivery_df: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return a superset of the incidents whose id is in the delivery.

    Small deliveries use a broadcast semi join, so unmatched incidents are never shuffled. For large ones,
    all incidents are returned because filtering would require the same shuffle it is meant to avoid.
    """
    ids_df = delivery_df.select("id")
    return (
        incidents.join(broadcast(ids_df), "id", "left_semi")
        if fits_broadcast(ids_df)
        else incidents
    )


def build_id_range_filter(delivery_df: DataFrame) -> Column:
    """Build a range predicate covering all delivered ids, to enable data skipping on a table sorted by id.

    Ids that differ only in their last three characters share a range. With too many ranges, returns a literal true.
    """
    ranges_df = delivery_df.groupBy(left("id", length("id") - 3)).agg(
        F.min("id"), F.max("id")
    )
    conditions = [
        col("id").between(min_id, max_id)
        for _, min_id, max_id in ranges_df.take(MAX_ID_RANGES + 1)
    ]
    if len(conditions) > MAX_ID_RANGES:
        return lit(True)
    # Combine the conditions pairwise to keep the expression tree shallow.
    while len(conditions) > 1:
        conditions = [reduce(or_, pair) for pair in batched(conditions, 2)]
    return conditions[0] if conditions else lit(False)


def detect_changes(
    delivery_df: DataFrame,
    current_df: DataFrame,
    version_columns: Sequence[str] = LAST_UPDATED_ORDER,
) -> DataFrame:
    """Return the incidents to upsert, each with its previous version in ``replaces`` (null for inserts).

    Ids must be unique in both inputs. An incoming incident is skipped only if the current one is greater by
    ``version_columns``, with nulls lowest. Raises ``ValueError`` if ``current_df`` lacks any of those columns.
    """
    if missing_columns := [
        name for name in version_columns if name not in current_df.columns
    ]:
        raise ValueError(
            f"Versions cannot be compared: the stored incidents have no {missing_columns}"
        )
    stored_versions_df = current_df.select(
        "id",
        struct(*dict.fromkeys([*TOTALS_INPUT_COLUMNS, *version_columns])).alias(
            "replaces"
        ),
    )
    is_same_or_newer = struct(*version_columns) >= struct(
        *(f"replaces.{name}" for name in version_columns)
    )
    return delivery_df.join(stored_versions_df, "id", "left").filter(
        col("replaces").isNull() | is_same_or_newer
    )


def compute_additive_totals(incidents: DataFrame) -> DataFrame:
    """Count incidents, arrests and domestic cases per year and type. Unlike rates, sums can be updated incrementally."""
    return _sum_contributions(incidents.select(*_signed_contribution("", 1)))


def totals_after(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Update the totals by adding each change to its group and subtracting the replaced version from its old group."""
    deltas_df = changes_df.select(
        inline(
            array(
                struct(*_signed_contribution("", 1)),
                struct(*_signed_contribution("replaces.", -1)),
            )
        )
    )
    updated_df = _sum_contributions(
        totals_df.unionByName(deltas_df.filter(col("year").isNotNull()))
    )
    return updated_df.filter(col("crime_count") > 0)


def with_rates(totals_df: DataFrame) -> DataFrame:
    """Add ``arrest_rate`` and ``domestic_rate`` to additive totals."""
    count = col("crime_count")
    return totals_df.withColumns(
        {
            "arrest_rate": col("arrests") / count,
            "domestic_rate": col("domestic") / count,
        }
    )


def _signed_contribution(prefix: str, sign: int) -> list[Column]:
    """Return an incident's grouping keys and its measures multiplied by ``sign`` (1 to add, -1 to subtract)."""
    measures = {
        "crime_count": lit(1),
        "arrests": col(prefix + LABEL_COLUMN),
        "domestic": col(prefix + "domestic_int"),
    }
    signed_measures = [
        (measure * sign).cast("bigint").alias(name)
        for name, measure in measures.items()
    ]
    return [col(prefix + "year"), col(prefix + "primary_type"), *signed_measures]


def _sum_contributions(contributions_df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("crime_count", "arrests", "domestic"))
    return contributions_df.groupBy("year", "primary_type").agg(*sums)
