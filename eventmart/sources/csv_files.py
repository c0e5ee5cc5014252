"""Lossless CSV I/O for snapshots of any size and single-file dashboard exports.

Files are UTF-8 with a header, and quotes are escaped by doubling. Null is an empty field; an empty string is ``""``.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventmart.schema import EXPORT_SCHEMAS
from eventmart.sources.files import SUCCESS_MARKER_OPTIONS
from eventmart.sources.workspace import Outputs

# Multiline CSV files cannot be split across read tasks, so cap their size.
MAX_RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame,
    path: str,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
    compressed: bool = False,
) -> None:
    """Write CSV files in parallel, overwriting ``path``. A ``max_records_per_file`` of 0 means no limit."""
    writer = df.write.options(
        **_CSV_OPTIONS,
        **SUCCESS_MARKER_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    writer.options(
        maxRecordsPerFile=max_records_per_file, **(_GZIP_OPTIONS if compressed else {})
    ).csv(path, mode="overwrite")


def write_single_csv(mart: DataFrame, path: str, order: Sequence[Column | str]) -> None:
    """Write an aggregate as a single sorted file. The shuffle keeps the upstream stages parallel."""
    write_csv(
        mart.repartition(1).sortWithinPartitions(*order), path, max_records_per_file=0
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read files written by ``write_csv``. Without a schema, all columns are strings.

    The read fails if a header does not match the schema or a value cannot be parsed as its type.
    """
    # Spark reads every value equal to nullValue as null, which by default includes quoted empty
    # strings. With a sentinel that appears in no file, only unquoted empty fields are read as null.
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    return spark.read.options(**_CSV_OPTIONS, **strict_options).csv(path, schema=schema)


def write_export(
    mart: DataFrame, outputs: Outputs, name: str, order: Sequence[Column | str] | None
) -> DataFrame:
    """Overwrite an export declared in ``EXPORT_SCHEMAS`` and return it as read back from storage.

    With ``order``, the output is a single sorted file. With ``None``, e.g. for a log, it is written in parallel.
    """
    export_df = mart.select(*StructType.fromDDL(EXPORT_SCHEMAS[name]).names)
    if order is None:
        write_csv(export_df, outputs.export(name))
    else:
        write_single_csv(export_df, outputs.export(name), order)
    return read_export(mart.sparkSession, outputs, name)


def read_export(spark: SparkSession, outputs: Outputs, name: str) -> DataFrame:
    """Read an export as written by the latest run, whether or not that run completed."""
    return read_csv(spark, outputs.export(name), EXPORT_SCHEMAS[name])


def read_published(spark: SparkSession, outputs: Outputs, name: str) -> DataFrame:
    """Read an export as published by the latest completed run."""
    return read_csv(spark, outputs.stable_file(name), EXPORT_SCHEMAS[name])
