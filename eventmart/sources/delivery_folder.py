"""Reader for a folder of delivered CSV files whose headers differ from file to file.

Spark's CSV reader applies one header to all files. This module reads the files as text lines instead, which
also keeps large files splittable across tasks, and joins each line to its own file's header.
Deliveries are typically many small files, so each is opened only once and its lines are staged in a Parquet table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    explode,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    url_decode,
    when,
)

from eventmart.functions.dates import parse_timestamp
from eventmart.operators.deliveries import (
    field_positions,
    extract_fields,
    with_header_validation,
)
from eventmart.schema import REQUIRED_COLUMNS
from eventmart.session import balance_small_file_tasks, create_local_df
from eventmart.sources import files
from eventmart.sources.workspace import materialize_as_parquet

MAX_EXTRA_COLUMNS = 1000

# A hyphen is a minus sign only after an underscore: day-7.csv has id 7, and day_-7.csv has id -7.
_FILE_ID_PATTERN = r"((?:(?<=_)-)?\d+)\D*\z"


def read_deliveries(
    spark: SparkSession,
    folder: str,
    landing_path: str,
    report_path: str,
    max_extra_columns: int = MAX_EXTRA_COLUMNS,
) -> DataFrame:
    """Read the records of all valid ``*.csv`` files, with ``file_id`` and the union of the files' columns.

    ``file_id`` is the last number in the file name. ``updated_on`` is a timestamp; other fields are strings. Empty
    and missing fields are null, and fields beyond the header are ignored. Each file's validation result is written
    to ``report_path``. Raises ``ValueError`` if the files have more than ``max_extra_columns`` extra columns.
    """
    raw_df = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv")
    empty_files = [
        name for name in files.list_empty_files(spark, folder) if name.endswith(".csv")
    ]
    with balance_small_file_tasks(spark):
        lines_df = materialize_as_parquet(_index_lines(raw_df), landing_path)
        validation_df = materialize_as_parquet(
            with_header_validation(_extract_headers(lines_df, empty_files)), report_path
        )

    # The materialized validation results have size statistics, so Spark can choose a broadcast or shuffle join.
    accepted_df = validation_df.filter("accepted")
    columns = [*REQUIRED_COLUMNS, *_get_extra_columns(accepted_df, max_extra_columns)]
    layouts_df = accepted_df.select(
        "file_name", "file_id", "header", field_positions(columns).alias("positions")
    )
    records_df = extract_fields(
        lines_df.join(layouts_df, "file_name").filter("line != header"),
        columns,
        "file_id",
    )
    return records_df.withColumns(
        {name: parse_timestamp(col(name)) for name in columns if name == "updated_on"}
    )


def _index_lines(raw_df: DataFrame) -> DataFrame:
    """Return each ``line`` without its trailing CR and its sortable ``position`` in the file; both null if empty."""
    value = col("value")
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    is_non_empty = ~value.isin("", "\r")
    return raw_df.select(
        col("_metadata.file_name").alias("file_name", metadata={}),
        when(is_non_empty, position).alias("position"),
        when(is_non_empty, line).alias("line"),
    )


def _extract_headers(lines_df: DataFrame, empty_files: Sequence[str]) -> DataFrame:
    """Return each file's first non-empty line, or null. Scans skip zero-byte files, so those are added by name."""
    empty_files_df = create_local_df(
        lines_df.sparkSession, ([name] for name in empty_files), "file_name string"
    )
    # Spark URL-encodes file names. Decode them first so that the digits in %20 are not parsed as the id.
    file_id = regexp_extract(url_decode("file_name"), _FILE_ID_PATTERN, 1).try_cast(
        "bigint"
    )
    return (
        lines_df.unionByName(empty_files_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(file_id.alias("file_id"), min_by("line", "position").alias("header"))
    )


def _get_extra_columns(validation_df: DataFrame, max_extra_columns: int) -> list[str]:
    extra_columns = array_except("names", lit([*REQUIRED_COLUMNS, "file_id", ""]))
    rows = (
        validation_df.select(explode(extra_columns))
        .distinct()
        .take(max_extra_columns + 1)
    )
    if len(rows) > max_extra_columns:
        raise ValueError(
            f"The deliveries name more than {max_extra_columns} further columns"
        )
    return sorted(name for (name,) in rows)
