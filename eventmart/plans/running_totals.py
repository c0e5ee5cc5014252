"""Incremental updates of the business mart's totals, without a full rebuild."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from eventmart.operators.changes import (
    LAST_UPDATED_ORDER,
    TOTALS_INPUT_COLUMNS,
    TOTALS_SCHEMA,
    detect_changes,
    compute_additive_totals,
    build_id_range_filter,
    prefilter_by_delivery_ids,
    totals_after,
)
from eventmart.operators.cleaning import get_latest_versions
from eventmart.session import create_local_df, persisted
from eventmart.sources import files
from eventmart.sources.workspace import materialize_as_parquet

# After this many revisions, all changes are compacted into the first revision of a new generation to limit the
# number of small files. Older generations are never read again. This value is part of the on-disk layout.
GENERATION_LENGTH = 200


@dataclass(frozen=True)
class RunningTotals:
    """Additive totals per year and type, stored in a folder as numbered revisions.

    Each delivery adds a revision: the applied changes are written first, then the new totals, which commit it.
    Write volume is therefore proportional to the delivery, and an interrupted revision is overwritten on retry.
    Replaying a delivery is idempotent, as it only replaces incidents with themselves. Revisions are sorted
    by id, so a small delivery can skip the Parquet files and pages that cannot contain its ids.

    Attributes:
        base: the incidents aggregated in revision 0. They must not change afterwards.
        order: version ordering columns. An incoming incident is applied unless the existing one sorts higher.
    """

    spark: SparkSession
    folder: str
    base: DataFrame | None = None
    order: Sequence[str] = LAST_UPDATED_ORDER

    def current(self) -> DataFrame:
        """Return the totals of the latest revision."""
        return self._totals(self._latest_revision())

    def apply(self, delivery_df: DataFrame) -> DataFrame:
        """Apply a delivery of cleaned incidents, new or corrected, and return the updated totals."""
        latest_revision = self._latest_revision()
        with persisted(delivery_df.select("id", *self._version_columns)) as incoming_df:
            if (latest_revision + 1) % GENERATION_LENGTH == 0:
                latest_revision = self._begin_generation(
                    latest_revision, incoming_df.schema
                )
            changes_df = detect_changes(
                incoming_df,
                self._known_versions(incoming_df, latest_revision),
                self.order,
            )
            changes_df = self._write_changes(changes_df, latest_revision + 1)
        return materialize_as_parquet(
            totals_after(self._totals(latest_revision), changes_df),
            self._path("totals", latest_revision + 1),
        )

    @property
    def _version_columns(self) -> list[str]:
        return list(dict.fromkeys([*TOTALS_INPUT_COLUMNS, *self.order]))

    def _known_versions(
        self, incoming_df: DataFrame, latest_revision: int
    ) -> DataFrame:
        """Return the current version of each incoming id that is already included in the totals."""
        if latest_revision == 0:
            return (
                incoming_df.limit(0)
                if self.base is None
                else prefilter_by_delivery_ids(incoming_df, self.base)
            )
        versions_df = self._changes(latest_revision, incoming_df.schema)
        if self.base is not None:
            versions_df = versions_df.unionByName(
                self.base.select(*incoming_df.columns, lit(0).alias("revision"))
            )
        candidates_df = prefilter_by_delivery_ids(
            incoming_df, versions_df.filter(build_id_range_filter(incoming_df))
        )
        return get_latest_versions(candidates_df, ["revision"], self._version_columns)

    def _begin_generation(self, latest_revision: int, schema: StructType) -> int:
        compacted_df = get_latest_versions(
            self._changes(latest_revision, schema), ["revision"], self._version_columns
        )
        self._write_changes(compacted_df.drop("revision"), latest_revision + 1)
        materialize_as_parquet(
            self._totals(latest_revision), self._path("totals", latest_revision + 1)
        )
        return latest_revision + 1

    def _latest_revision(self) -> int:
        """Return the latest committed revision number, initializing revision 0 on first use."""
        for generation in self._numbers_in(self.folder):
            for revision in self._numbers_in(self._table("totals", generation)):
                if files.is_committed(self.spark, self._path("totals", revision)):
                    return revision
        initial_df = (
            create_local_df(self.spark, [], TOTALS_SCHEMA)
            if self.base is None
            else compute_additive_totals(self.base)
        )
        materialize_as_parquet(initial_df, self._path("totals", 0))
        return 0

    def _write_changes(self, changes_df: DataFrame, revision: int) -> DataFrame:
        return materialize_as_parquet(
            changes_df.orderBy("id"), self._path("changes", revision)
        )

    def _changes(self, latest_revision: int, schema: StructType) -> DataFrame:
        table_path = self._table("changes", latest_revision // GENERATION_LENGTH)
        return (
            self.spark.read.schema(schema)
            .parquet(table_path)
            .filter(col("revision") <= latest_revision)
        )

    def _totals(self, revision: int) -> DataFrame:
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            self._path("totals", revision)
        )

    def _numbers_in(self, folder: str) -> list[int]:
        """Return the integer partition values of the ``key=value`` subfolders in descending order."""
        entries = files.list_folder(self.spark, folder)
        return sorted(
            (int(entry.name.partition("=")[2]) for entry in entries), reverse=True
        )

    def _table(self, name: str, generation: int) -> str:
        return files.join_path(self.folder, f"generation={generation}", name)

    def _path(self, name: str, revision: int) -> str:
        return files.join_path(
            self._table(name, revision // GENERATION_LENGTH), f"revision={revision}"
        )
