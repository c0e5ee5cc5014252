"""Load a run's raw records from a local path, falling back to the endpoint and then to built-in demo rows."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from eventmart.operators.column_types import with_column_types
from eventmart.operators.deliveries import BUILT_IN, LOCAL, REMOTE
from eventmart.schema import REQUIRED_COLUMNS
from eventmart.sources import files
from eventmart.sources.delivery_folder import read_deliveries
from eventmart.sources.endpoint import (
    DEFAULT_PAGE_ROWS,
    DEFAULT_ROW_LIMIT,
    EndpointUnavailable,
    read_endpoint,
)
from eventmart.sources.workspace import Outputs

FORMATS = ("csv", "multiline-csv", "deliveries", "parquet")

# Synthetic incidents that let the pipeline run end to end when no source is available.
DEMO_ROWS = (
    ("demo-1", "2025-01-06T09:05:00", "THEFT", "false", "false", "001", "0131"),
    ("demo-2", "2025-01-25T22:30:00", "ASSAULT", "true", "false", "002", "0234"),
    ("demo-3", "2025-02-14T01:45:00", "BATTERY", "false", "true", "002", "0236"),
    ("demo-4", "2025-03-09T17:20:00", "BURGLARY", "false", "false", "003", "0332"),
    ("demo-5", "2025-04-02T13:00:00", "NARCOTICS", "true", "false", "001", "0135"),
    ("demo-6", "2025-05-18T20:10:00", "THEFT", "false", "false", "003", "0332"),
)


@dataclass(frozen=True)
class Source:
    """Source configuration for raw records.

    ``path`` is a file or folder in one of these formats:

    - ``csv``: all files share the same header, with one record per line. Large files are split across tasks.
    - ``multiline-csv``: like ``csv``, but quoted values may contain line breaks. Each file is read by one task.
    - ``deliveries``: CSV files that each have their own header; later files take precedence over earlier ones.
    - ``parquet``.

    ``column_types`` declares the types of extra columns in the first two formats, e.g. ``"ward int"``. If omitted,
    the types are inferred; if empty, all extra columns remain strings.

    ``url``, ``row_limit`` (0 for no limit) and ``page_rows`` configure the endpoint used if the path doesn't exist.
    ``allow_built_in`` enables the demo rows as a last resort; ``built_in_may_replace`` lets them overwrite a store.
    """

    path: str | None = None
    format: str = "csv"
    url: str | None = None
    row_limit: int = DEFAULT_ROW_LIMIT
    page_rows: int = DEFAULT_PAGE_ROWS
    allow_built_in: bool = True
    built_in_may_replace: bool = False
    column_types: str | None = None

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"Unknown source format {self.format!r}; choose from {FORMATS}"
            )


class RawRecords(NamedTuple):
    """Records from the first available source, with metadata for the run log."""

    records: DataFrame
    origin: str
    status: str = "success"
    details: str = ""
    recency: str = "updated_on"


def open_source(spark: SparkSession, source: Source, outputs: Outputs) -> RawRecords:
    """Read the first available source. A source that exists but is invalid raises instead of falling back."""
    if source.path and files.exists(spark, source.path):
        return _read_local(spark, source, outputs)
    reason = f"Nothing at {source.path}" if source.path else "No source is configured"
    if source.url:
        try:
            return _read_remote(spark, source, outputs)
        except EndpointUnavailable as error:
            reason = str(error)
    if not source.allow_built_in:
        raise FileNotFoundError(reason)
    if not source.built_in_may_replace and files.find_first_data_file(
        spark, outputs.store
    ):
        raise FileNotFoundError(
            f"{reason}, and the built-in rows may not replace the existing store"
        )
    return RawRecords(
        with_demo_records(spark.range(1).drop("id")), BUILT_IN, "fallback", reason
    )


def with_demo_records(loads_df: DataFrame) -> DataFrame:
    """Explode each row of ``loads_df`` into one raw record per entry in ``DEMO_ROWS``."""
    record = explode(lit([list(row) for row in DEMO_ROWS])).alias("record")
    fields = (
        col("record")[index].alias(name) for index, name in enumerate(REQUIRED_COLUMNS)
    )
    return loads_df.select(*loads_df.columns, record).select(*loads_df.columns, *fields)


def _read_local(spark: SparkSession, source: Source, outputs: Outputs) -> RawRecords:
    if source.format == "parquet":
        return RawRecords(spark.read.parquet(source.path), LOCAL)
    if source.format == "deliveries":
        raw_df = read_deliveries(
            spark,
            source.path,
            outputs.path("delivered_lines"),
            outputs.path("delivery_report"),
        )
        return RawRecords(raw_df, LOCAL, recency="file_id")
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": source.format != "csv",
    }
    return RawRecords(
        with_column_types(spark.read.csv(source.path, **options), source.column_types),
        LOCAL,
    )


def _read_remote(spark: SparkSession, source: Source, outputs: Outputs) -> RawRecords:
    raw_df = read_endpoint(
        spark, source.url, outputs.path("download"), source.row_limit, source.page_rows
    )
    if source.row_limit and raw_df.count() == source.row_limit:
        return RawRecords(
            raw_df,
            REMOTE,
            details=f"Reached the row limit of {source.row_limit}; there may be more",
        )
    return RawRecords(raw_df, REMOTE)
