"""The incident store: a folder of Parquet files, partitioned by year and offence type.

Any Parquet reader sees each incident exactly once. A type that is not a valid folder name gets a surrogate partition
value, and its original value is kept in the ``_long_type`` column, which is otherwise null.

Replacing multiple partitions is not atomic, so the new data is first staged in a pending folder inside the store.
If a writer is interrupted after staging, its rewrite must be completed before any other operation.
Concurrent writers are not supported.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    md5,
    nullif,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from eventmart.functions.columns import exact_column
from eventmart.schema import INCIDENT_COLUMNS, TABLE_SCHEMAS
from eventmart.session import (
    balance_small_file_tasks,
    create_local_df,
    session_settings,
)
from eventmart.sources import files
from eventmart.sources.workspace import (
    archive_output,
    scratch_folder,
    tune_shuffle_partitions,
)

PARTITION_COLUMNS = ("year", "primary_type")
PARTITION_SCHEMA = "year int, primary_type string"

# A (year, ``folder_type``) pair. A set of these is bounded by the number of partition folders in the store.
Partition = tuple[int, str]

# Folder names are limited to 255 bytes, and escaping can triple a value's size. The reserved value reads back as null.
_MAX_TYPE_BYTES = 80
_RESERVED_TYPE = "__HIVE_DEFAULT_PARTITION__"
_LONG_TYPE_COLUMN = "_long_type"
_PENDING = "_pending"
_STAGED = "staged"
_READY_MARKER = "_READY"
_DONE_MARKER = "_APPLIED"


def write_store(incidents_df: DataFrame, path: str) -> None:
    """Overwrite the store. Existing data is untouched until all new files are written, so a failed write is safe."""
    spark = incidents_df.sparkSession
    recover_interrupted_rewrite(spark, path)
    old_files = {
        folder: files.find_first_data_file(spark, files.join_path(path, folder))
        for folder in _list_partition_folders(spark, path)
    }
    write_partitions(
        rebalance_for_write(incidents_df),
        path,
        "overwrite",
        partitionOverwriteMode="dynamic",
    )
    # Dynamic overwrite only replaces partitions that received rows. Any that still contain an old file are stale.
    archive_output(
        spark,
        path,
        [
            folder
            for folder, file in old_files.items()
            if file and files.exists(spark, file)
        ],
    )


def append_to_store(incidents_df: DataFrame, path: str) -> None:
    """Append incidents without modifying existing files. Their ids must not already be in the store."""
    write_partitions(rebalance_for_write(incidents_df), path, "append")


def write_partitions(
    incidents_df: DataFrame, path: str, mode: str, **options: str
) -> None:
    """Write incidents in the store's layout without repartitioning, producing one file per task and partition."""
    type_col = col("primary_type")
    encoded_df = incidents_df.withColumns(
        {
            "primary_type": folder_type(type_col),
            _LONG_TYPE_COLUMN: nullif(type_col, folder_type(type_col)),
        }
    )
    with balance_small_file_tasks(incidents_df.sparkSession):
        encoded_df.write.options(**options).partitionBy(*PARTITION_COLUMNS).parquet(
            path, mode=mode
        )


def read_store(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    years: tuple[int, int] | None = None,
    types: Sequence[str] | None = None,
    partitions: Iterable[Partition] | None = None,
) -> DataFrame:
    """Read the stored incidents, optionally filtered by an inclusive year range, offence types or partitions.

    All three filters use partition pruning. The partition columns are always read with their declared types,
    since inference would turn the offence type ``042`` into the number 42.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No incident store at {path}")
    read_schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or _read_store_schema(spark, path)
    )
    store_df = _load(
        spark,
        path,
        "parquet",
        StructType(list(read_schema)).add(_LONG_TYPE_COLUMN, "string"),
    )
    if years is not None:
        store_df = store_df.filter(col("year").between(*years))
    if types is not None:
        store_df = store_df.filter(
            col("primary_type").isin([folder_type(lit(name)) for name in types])
        )
    if partitions is not None:
        store_df = store_df.filter(in_partitions(partitions, col("primary_type")))
    extra_cols = [
        exact_column(name) for name in read_schema.names if name not in INCIDENT_COLUMNS
    ]
    return store_df.withColumn(
        "primary_type", coalesce(_LONG_TYPE_COLUMN, "primary_type")
    ).select(*INCIDENT_COLUMNS, *extra_cols)


def get_partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per year and ``folder_type``, without opening files."""
    schema = f"path string, modificationTime timestamp, length bigint, content binary, {PARTITION_SCHEMA}"
    has_files = files.find_first_data_file(spark, path)
    files_df = (
        _load(spark, path, "binaryFile", schema)
        if has_files
        else create_local_df(spark, [], schema)
    )
    by_partition = files_df.groupBy("year", col("primary_type").alias("folder_type"))
    return by_partition.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def folder_type(primary_type: Column) -> Column:
    """Return an offence type's partition value: the type itself, or a prefix plus hash if too long or reserved."""
    is_valid = (octet_length(primary_type) <= _MAX_TYPE_BYTES) & (
        primary_type != _RESERVED_TYPE
    )
    return when(is_valid, primary_type).otherwise(
        concat(primary_type.substr(1, 10), lit("~"), md5(primary_type))
    )


def in_partitions(partitions: Iterable[Partition], folder_type_col: Column) -> Column:
    """Build a predicate matching rows whose ``year`` and ``folder_type_col`` are in ``partitions``."""
    condition = lit(False)
    for year, year_partitions in groupby(sorted(partitions), itemgetter(0)):
        condition |= (col("year") == year) & folder_type_col.isin(
            [partition[1] for partition in year_partitions]
        )
    return condition


def rebalance_for_write(incidents_df: DataFrame) -> DataFrame:
    """Rebalance incidents so that small partitions produce one file and large ones are split across tasks."""
    return incidents_df.hint("rebalance", *PARTITION_COLUMNS)


@contextmanager
def pending_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new pending folder, with session settings temporarily tuned for the store."""
    with (
        balance_small_file_tasks(spark),
        tune_shuffle_partitions(spark, path),
        scratch_folder(
            spark, "rewrite", files.join_path(path, _PENDING)
        ) as pending_dir,
    ):
        yield pending_dir


def stage_partitions(
    replacement_df: DataFrame,
    partitions: Collection[Partition],
    pending_dir: str,
    path: str,
) -> None:
    """Stage the complete new contents of the given partitions. Those left without rows are staged as empty."""
    spark = replacement_df.sparkSession
    staging_dir = files.join_path(pending_dir, _STAGED)
    write_partitions(replacement_df, staging_dir, "errorifexists")
    written_folders = _list_partition_folders(spark, staging_dir)
    for folder, partition in _list_partition_folders(spark, path).items():
        if partition in partitions and folder not in written_folders:
            files.touch(
                spark, files.join_path(staging_dir, folder, files.SUCCESS_MARKER)
            )
    files.touch(spark, files.join_path(pending_dir, _READY_MARKER))


def replace_partitions(spark: SparkSession, pending_dir: str, path: str) -> None:
    """Move staged partitions into the store and archive those they replace. Safe to retry after an interruption."""
    staging_dir = files.join_path(pending_dir, _STAGED)
    staged_folders = _list_partition_folders(spark, staging_dir)
    archive_output(spark, path, staged_folders)
    for folder in staged_folders:
        files.move(
            spark, files.join_path(staging_dir, folder), files.join_path(path, folder)
        )
    files.touch(spark, files.join_path(pending_dir, _DONE_MARKER))


def recover_interrupted_rewrite(spark: SparkSession, path: str) -> None:
    """Complete any rewrite that was fully staged but not fully applied."""
    for entry in files.list_folder(spark, files.join_path(path, _PENDING)):
        is_ready, is_applied = (
            files.exists(spark, files.join_path(entry.path, marker))
            for marker in (_READY_MARKER, _DONE_MARKER)
        )
        if is_ready and not is_applied:
            replace_partitions(spark, entry.path, path)


def _list_partition_folders(spark: SparkSession, path: str) -> dict[str, Partition]:
    """Return the partitions keyed by folder path, relative to ``path``."""
    return {
        f"{year_dir.name}/{type_dir.name}": (
            int(year_dir.name.partition("=")[2]),
            unquote(type_dir.name.partition("=")[2]),
        )
        for year_dir in files.list_folder(spark, path)
        if year_dir.is_folder and year_dir.name.startswith("year=")
        for type_dir in files.list_folder(spark, year_dir.path)
    }


def _load(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    # A year has only a few dozen folders, so listing them on the driver is faster than launching a Spark job.
    with session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": 128}
    ):
        return spark.read.load(path, file_format, schema)


def _read_store_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the store's schema from one data file, including any pass-through columns from the source."""
    data_file = files.find_first_data_file(spark, path)
    if data_file is None:
        return StructType.fromDDL(TABLE_SCHEMAS["incident_store"])
    layout_cols = (*PARTITION_COLUMNS, _LONG_TYPE_COLUMN)
    data_fields = [
        field
        for field in spark.read.parquet(data_file).schema
        if field.name not in layout_cols
    ]
    return StructType(data_fields + StructType.fromDDL(PARTITION_SCHEMA).fields)
