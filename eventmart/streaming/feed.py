"""Read the feed as a stream and start checkpointed streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat_ws, format_string, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from eventmart.operators.cleaning import normalize_columns
from eventmart.schema import FEED_SCHEMA, REQUIRED_COLUMNS
from eventmart.sources import files
from eventmart.sources.workspace import Outputs

_MISSING_COLUMN_SENTINEL = "<no such column in this file: 5c1f0e7a9b3d>"


def read_feed_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw records from Parquet files in ``landing_dir`` and its subfolders, using the feed schema.

    Every file must have the required columns; names are case-insensitive but are not trimmed. Otherwise the
    micro-batch fails before committing, naming the file and its missing columns, and the query can resume once
    the file is fixed. If the first file already exists, it is validated up front and raises ``ValueError`` instead.
    """
    if first_file := files.find_first_data_file(spark, landing_dir):
        normalize_columns(spark.read.parquet(first_file))
    # The Parquet reader fills missing columns with their declared default and leaves actual nulls unchanged.
    schema = StructType.fromDDL(FEED_SCHEMA)
    for name in REQUIRED_COLUMNS:
        schema[name].metadata = {"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"}
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    missing_cols = concat_ws(
        ", ",
        *(
            when(col(name) == _MISSING_COLUMN_SENTINEL, name)
            for name in REQUIRED_COLUMNS
        ),
    )
    error_message = format_string(
        "Missing required columns in %s: %s", "_metadata.file_path", missing_cols
    )
    validated_df = reader.parquet(landing_dir).filter(
        assert_true(missing_cols == "", error_message).isNull()
    )
    return validated_df.select(
        *(col(name).alias(name, metadata={}) for name in schema.names)
    )


def start(
    writer: DataStreamWriter, outputs: Outputs, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query that resumes from its checkpoint in the output folder.

    With a trigger ``interval`` such as ``"5 minutes"`` it runs indefinitely; without one it processes all
    available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", outputs.path("checkpoints", name))
        .trigger(**trigger)
        .start()
    )
