"""Publish export folders under stable file names that dashboards can reference."""

import logging
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from eventmart.sources import files
from eventmart.sources.csv_files import read_csv, write_csv
from eventmart.sources.workspace import scratch_folder

logger = logging.getLogger(__name__)


def publish_exports(
    spark: SparkSession,
    exports_dir: str,
    stable_dir: str,
    only: Collection[str] | None = None,
) -> list[str]:
    """Publish each folder ``NAME`` of ``exports_dir`` as ``stable_dir/NAME.csv`` and return the file names.

    Top-level files and folders without data are skipped. Uncommitted exports are also skipped, leaving their
    previously published file in place. All files are staged before any published file is replaced.
    ``only`` restricts publishing to the named exports.
    """
    folders = [
        entry for entry in files.list_folder(spark, exports_dir) if entry.is_folder
    ]
    exports = _find_completed_exports(
        spark, [folder for folder in folders if only is None or folder.name in only]
    )
    with scratch_folder(spark, "_drafts", parent=stable_dir) as staging_dir:
        staged_files = {
            name: _merge_part_files(
                spark, part_files, files.join_path(staging_dir, name)
            )
            for name, part_files in exports.items()
        }
        for name, staged_file in staged_files.items():
            files.replace_atomically(
                spark, staged_file, files.join_path(stable_dir, name)
            )
    return list(staged_files)


def _find_completed_exports(
    spark: SparkSession, folders: list[files.FileEntry]
) -> dict[str, list[str]]:
    """Return the part files of each committed export, keyed by published file name."""
    exports = {}
    for entry in folders:
        part_files = _list_part_files(spark, entry.path)
        if part_files and files.is_committed(spark, entry.path):
            exports[f"{entry.name}.csv"] = part_files
        elif part_files:
            logger.warning("Not publishing %s: its job did not finish", entry.path)
    return exports


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    entries = files.list_folder(spark, folder)
    return [
        entry.path
        for entry in entries
        if not entry.is_folder and entry.name.endswith(".csv")
    ]


def _merge_part_files(
    spark: SparkSession, part_files: list[str], staging_path: str
) -> str:
    """Merge part files into one CSV with a single header, preserving row order, and return its path."""
    if len(part_files) == 1:
        files.copy_file(spark, part_files[0], staging_path)
        return staging_path
    sort_key = struct(col("_metadata.file_name"), monotonically_increasing_id())
    records_df = read_csv(spark, part_files).withColumn("_position", sort_key)
    merged_df = (
        records_df.repartition(1).sortWithinPartitions("_position").drop("_position")
    )
    write_csv(merged_df, staging_path, max_records_per_file=0)
    (merged_file,) = _list_part_files(spark, staging_path)
    return merged_file
