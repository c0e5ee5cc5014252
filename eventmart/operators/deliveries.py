"""Validate delivered CSV files and select each load's source from its fetch attempts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    substring,
    when,
)

from eventmart.functions.columns import prevent_filter_pushdown
from eventmart.functions.csv_text import column_names, fields_of, header_line, lines_of
from eventmart.functions.dates import parse_timestamp
from eventmart.functions.ratios import percent
from eventmart.functions.text import is_boolean, is_present
from eventmart.operators.cleaning import is_valid, parse_records
from eventmart.operators.log_entries import DETAIL_LIMITS
from eventmart.schema import REQUIRED_COLUMNS

LOCAL = "local"
REMOTE = "remote"
BUILT_IN = "in-memory"
LARGE_FILE_BYTES = 1024 * 1024

_TYPE_NAMES = ("integer", "real", "boolean", "timestamp", "string")
_INTEGER, _REAL, _BOOLEAN, _TIMESTAMP, _STRING = range(len(_TYPE_NAMES))


def with_header_validation(headers_df: DataFrame) -> DataFrame:
    """Parse the ``header`` line into ``names``, and add the validation results and an ``accepted`` flag."""
    names = col("names")
    required = lit(list(REQUIRED_COLUMNS))
    missing = array_except(required, names)
    duplicates = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )

    def format_names(values: Column) -> Column:
        return array_join(sort_array(array_distinct(values)), ",")

    results = {
        "column_count": size(names),
        "missing_columns": array_join(missing, ","),
        "repeated_columns": format_names(duplicates),
        "extra_columns": format_names(array_except(names, required)),
        "accepted": size(missing) + size(duplicates) == 0,
    }
    return headers_df.withColumn(
        "names", prevent_filter_pushdown(column_names(col("header")))
    ).withColumns(results)


def validate_headers(attempts_df: DataFrame) -> DataFrame:
    """Return the header validation results for each file in the ``content`` column."""
    delivered_df = attempts_df.filter(col("content").isNotNull())
    headers_df = delivered_df.select(
        "file_id", header_line(col("content")).alias("header")
    )
    return with_header_validation(headers_df).drop("header", "names")


def field_positions(columns: Sequence[str]) -> Column:
    """Return the zero-based index of each column in the header's ``names``, or -1 if it is missing."""
    return array(*(array_position("names", name).cast("int") - 1 for name in columns))


def extract_fields(
    lines_df: DataFrame, columns: Sequence[str], *kept: str
) -> DataFrame:
    """Extract ``columns`` from ``line`` at their ``positions``, passing through the ``kept`` columns.

    Empty and missing fields become null.
    """
    field_exprs = (
        nullif(get("fields", col("positions")[index]), lit("")).alias(name)
        for index, name in enumerate(columns)
    )
    return lines_df.withColumn(
        "fields", prevent_filter_pushdown(fields_of(col("line")))
    ).select(*kept, *field_exprs)


def parse_file_records(
    attempts_df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Parse the records of all accepted files in the ``content`` column, using each file's own header."""
    return _parse_accepted_lines(attempts_df, columns).filter(col("line_no") > 0)


def summarize_validity_by_file(attempts_df: DataFrame) -> DataFrame:
    """Return each accepted file's record count, and the count, percentage and date range of its valid records.

    A header-only file has counts of 0, and a null percentage and dates.
    """
    record_count = count_if(col("line_no") > 0)
    valid_date = when(is_valid(), col("date_ts"))
    return (
        parse_records(_parse_accepted_lines(attempts_df, REQUIRED_COLUMNS))
        .groupBy("file_id")
        .agg(
            record_count.alias("record_count"),
            count(valid_date).alias("valid_count"),
            percent(count(valid_date), record_count).alias("valid_pct"),
            F.min(valid_date).alias("min_date"),
            F.max(valid_date).alias("max_date"),
        )
    )


def infer_column_types_by_file(attempts_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file in the ``content`` column and header position.

    Partial aggregation reduces the values to a min and max type index, so each task emits one row per file column.
    """
    values_df = (
        _explode_lines(
            attempts_df.withColumn("names", column_names(header_line(col("content")))),
            "names",
        )
        # Keep the header line, with null fields, so that a header-only file still reports its columns.
        .withColumn("fields", when(col("line_no") > 0, fields_of(col("line"))))
        .select(
            "file_id",
            "fields",
            posexplode_outer("names").alias("ordinal", "column_name"),
        )
        .withColumn("kind", _narrowest_type(get("fields", col("ordinal"))))
    )
    min_type, max_type = F.min("kind"), F.max("kind")
    common_type = when(
        (max_type == _REAL) | (min_type == max_type), max_type
    ).otherwise(_STRING)
    return values_df.groupBy("file_id", "ordinal", "column_name").agg(
        count("kind").alias("value_count"),
        lit(list(_TYPE_NAMES))[common_type].alias("inferred_type"),
    )


def select_sources(attempts_df: DataFrame) -> DataFrame:
    """Select each load's latest local file, or its latest remote file if it has no local one.

    A load with neither falls back to the built-in rows, with the last remote error in ``details``.
    """
    source = col("source")
    file_id = col("file_id")
    has_content = col("content").isNotNull()
    error = substring("error", 1, DETAIL_LIMITS["fallback"])
    loads_df = attempts_df.groupBy("load_id").agg(
        F.max(when(has_content & (source == LOCAL), file_id)).alias(LOCAL),
        F.max(when(has_content & (source == REMOTE), file_id)).alias(REMOTE),
        max_by(error, when(source == REMOTE, file_id)).alias("last_error"),
        count("*").alias("attempts"),
        F.max("fetched_at").alias("ts"),
    )
    selected_file_id = coalesce(LOCAL, REMOTE)
    selected_source = when(col(LOCAL).isNotNull(), LOCAL).when(
        col(REMOTE).isNotNull(), REMOTE
    )
    return loads_df.select(
        "load_id",
        selected_source.otherwise(BUILT_IN).alias("source"),
        selected_file_id.alias("file_id"),
        when(selected_file_id.isNull(), "fallback")
        .otherwise("success")
        .alias("status"),
        coalesce(when(selected_file_id.isNull(), col("last_error")), lit("")).alias(
            "details"
        ),
        "attempts",
        "ts",
    )


def _parse_accepted_lines(attempts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse every line of the accepted files into a record. The header is line 0 and has no valid date."""
    files_df = with_header_validation(
        attempts_df.withColumn("header", header_line(col("content")))
    ).filter("accepted")
    lines_df = _explode_lines(
        files_df.withColumn("positions", field_positions(columns)), "positions"
    )
    return extract_fields(lines_df, columns, "file_id", "line_no")


def _explode_lines(files_df: DataFrame, *kept: str) -> DataFrame:
    """Explode ``content`` into numbered lines. Only large files are repartitioned, to parallelize their parsing."""
    content = col("content")
    is_large = octet_length(content) > LARGE_FILE_BYTES
    small_df, large_df = (
        files_df.filter(size_filter).select(
            "file_id", *kept, posexplode(lines_of(content)).alias("line_no", "line")
        )
        for size_filter in (~is_large, is_large)
    )
    return small_df.unionByName(large_df.repartition("file_id", "line_no"))


def _narrowest_type(value: Column) -> Column:
    """Return the index in ``_TYPE_NAMES`` of the first matching type, or null for an empty field."""
    return (
        when(~is_present(value), None)
        .when(value.rlike(r"^-?\d++\z"), _INTEGER)
        .when(value.rlike(r"^-?\d++\.\d++\z"), _REAL)
        .when(is_boolean(value), _BOOLEAN)
        .when(parse_timestamp(value).isNotNull(), _TIMESTAMP)
        .otherwise(_STRING)
    )
