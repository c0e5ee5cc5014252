"""In-place store maintenance: upserting deliveries and compacting the resulting small files.

An upsert rewrites only the partitions in which a stored row is updated or moved out, and writes each of them
once. All other partitions are appended to or left untouched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from eventmart.functions.columns import exact_column
from eventmart.operators.changes import (
    LAST_UPDATED_ORDER,
    detect_changes,
    prefilter_by_delivery_ids,
)
from eventmart.operators.joins import broadcast_if_small
from eventmart.session import create_local_df, persisted
from eventmart.sources import files
from eventmart.sources.store import (
    PARTITION_COLUMNS,
    Partition,
    append_to_store,
    rebalance_for_write,
    recover_interrupted_rewrite,
    folder_type,
    in_partitions,
    get_partition_sizes,
    pending_folder,
    read_store,
    replace_partitions,
    stage_partitions,
)
from eventmart.sources.workspace import materialize_as_parquet

TARGET_FILE_BYTES = 128 * 1024 * 1024


def upsert_into_store(
    delivery_df: DataFrame,
    store_path: str,
    order: Sequence[str] = LAST_UPDATED_ORDER,
    actions_path: str | None = None,
) -> None:
    """Insert new incidents and update existing ones, unless the stored version sorts higher by ``order``.

    ``delivery_df`` must contain cleaned incidents. A new store takes its schema; an existing store keeps its own.
    The upsert is idempotent: replaying a delivery modifies no store files. If ``actions_path`` is set, the ``id``
    and ``action`` (``inserted`` or ``updated``) of each applied row are written there, including no-op updates.
    """
    spark = delivery_df.sparkSession
    recover_interrupted_rewrite(spark, store_path)
    is_new_store = files.find_first_data_file(spark, store_path) is None
    if is_new_store and not actions_path:
        append_to_store(delivery_df, store_path)
        return

    stored_df = delivery_df.limit(0) if is_new_store else read_store(spark, store_path)
    with pending_folder(spark, store_path) as staging_path:
        with persisted(delivery_df.to(stored_df.schema.toNullable())) as incoming_df:
            changes_df = detect_changes(
                incoming_df, prefilter_by_delivery_ids(incoming_df, stored_df), order
            )
            changes_df = materialize_as_parquet(
                changes_df, files.join_path(staging_path, "accepted")
            )
        if actions_path:
            action = when(col("replaces").isNull(), "inserted").otherwise("updated")
            materialize_as_parquet(
                changes_df.select("id", action.alias("action")), actions_path
            )

        changes_df = _drop_unchanged_rows(changes_df, store_path, staging_path)
        target_partitions, rewrite_partitions = _get_affected_partitions(changes_df)
        upserts_df = changes_df.drop("replaces")
        needs_rewrite = in_partitions(
            rewrite_partitions, folder_type(col("primary_type"))
        )
        if rewrite_partitions:
            updated_ids_df = broadcast_if_small(
                changes_df.filter(col("replaces").isNotNull()).select("id")
            )
            unchanged_df = read_store(
                spark, store_path, stored_df.schema, partitions=rewrite_partitions
            ).join(updated_ids_df, "id", "left_anti")
            stage_partitions(
                rebalance_for_write(
                    unchanged_df.unionByName(upserts_df.filter(needs_rewrite))
                ),
                rewrite_partitions,
                staging_path,
                store_path,
            )
            replace_partitions(spark, staging_path, store_path)
        if target_partitions - rewrite_partitions:
            append_to_store(upserts_df.filter(~needs_rewrite), store_path)


def compact_store(
    spark: SparkSession,
    store_path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    min_surplus: int = 1,
) -> int:
    """Compact partitions with too many files and return the number rewritten. The data is unchanged.

    A partition's target file count is its size divided by ``target_bytes``, rounded up. It is compacted to that
    count if it exceeds it by at least ``min_surplus`` files. All other partitions are left untouched.
    """
    if target_bytes < 1 or min_surplus < 1:
        raise ValueError("The target size and the least surplus must be positive")
    recover_interrupted_rewrite(spark, store_path)
    sizes_df = get_partition_sizes(spark, store_path).withColumn(
        "needed", ceil(col("bytes") / target_bytes)
    )
    fragmented_df = sizes_df.filter(col("files") >= col("needed") + min_surplus).select(
        "year", "folder_type", "needed"
    )
    target_file_counts = fragmented_df.collect()
    if partitions := {row[:2] for row in target_file_counts}:
        # Safe to broadcast: one row per partition is no larger than the store's file listing.
        file_counts_df = broadcast(
            create_local_df(
                spark,
                target_file_counts,
                "year int, _folder_type string, _files bigint",
            )
        )
        stored_df = read_store(spark, store_path, partitions=partitions)
        keyed_df = stored_df.withColumn(
            "_folder_type", folder_type(col("primary_type"))
        )
        file_bucket = pmod(xxhash64("id"), "_files")
        repartitioned_df = keyed_df.join(
            file_counts_df, ["year", "_folder_type"]
        ).repartition(*PARTITION_COLUMNS, file_bucket)
        with pending_folder(spark, store_path) as staging_path:
            stage_partitions(
                repartitioned_df.select(*map(exact_column, stored_df.columns)),
                partitions,
                staging_path,
                store_path,
            )
            replace_partitions(spark, staging_path, store_path)
    return len(partitions)


def _drop_unchanged_rows(
    changes_df: DataFrame, store_path: str, staging_path: str
) -> DataFrame:
    """Drop changes that match the stored incident in every column.

    A change can only be identical if it ties with the version it replaces, so full rows are read only for ties.
    """
    incoming_version = struct(*changes_df.schema["replaces"].dataType.names)
    tied_df = changes_df.filter(col("replaces") == incoming_version)
    partitions, _ = _get_affected_partitions(tied_df)
    if not partitions:
        return changes_df
    stored_df = read_store(
        changes_df.sparkSession,
        store_path,
        changes_df.drop("replaces").schema,
        partitions=partitions,
    )
    row_struct = _comparable_row(stored_df).alias("contents")
    unchanged_df = tied_df.select("id", row_struct).join(
        prefilter_by_delivery_ids(tied_df, stored_df).select("id", row_struct),
        ["id", "contents"],
    )
    return changes_df.join(
        materialize_as_parquet(
            unchanged_df.select("id"), files.join_path(staging_path, "equal")
        ),
        "id",
        "left_anti",
    )


def _comparable_row(incidents: DataFrame) -> Column:
    """Pack all columns into a comparable struct. Maps and variants are not comparable, so they are cast to string."""
    columns_to_cast = {
        name
        for name, dtype in incidents.dtypes
        if "map<" in dtype or "variant" in dtype
    }
    columns = {name: exact_column(name) for name in incidents.columns}
    return struct(
        *(
            column.cast("string") if name in columns_to_cast else column
            for name, column in columns.items()
        )
    )


def _get_affected_partitions(
    changes_df: DataFrame,
) -> tuple[set[Partition], set[Partition]]:
    """Return the partitions of the incoming rows and the partitions of the rows they replace."""
    partition_structs = (
        struct(
            lit(is_target).alias("gains"),
            f"{prefix}year",
            folder_type(col(f"{prefix}primary_type")).alias("type"),
        )
        for is_target, prefix in ((True, ""), (False, "replaces."))
    )
    partition_rows = (
        changes_df.select(inline(array(*partition_structs)))
        .dropna()
        .distinct()
        .collect()
    )
    return {row[1:] for row in partition_rows if row.gains}, {
        row[1:] for row in partition_rows if not row.gains
    }
