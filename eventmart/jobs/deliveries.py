"""Jobs that process ``source_files``, the table of CSV fetch attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventmart.jobs.ingestion import timestamp_sql
from eventmart.operators.deliveries import (
    BUILT_IN,
    select_sources,
    validate_headers,
    infer_column_types_by_file,
    summarize_validity_by_file,
)
from eventmart.operators.log_entries import FIRST_STEP, format_for_export
from eventmart.schema import LOG_EXPORT, REQUIRED_COLUMNS
from eventmart.sources.csv_files import write_csv
from eventmart.sources.raw import with_demo_records
from eventmart.sources.tables import read_table
from eventmart.sources.workspace import Outputs, materialize_as_parquet

# Parse each non-empty line of each source file into a list of fields; line 1 is the header.
DELIVERED_LINES_SQL = r"""
SELECT file_id, line_no,
       [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT file_id, [l FOR l IN regexp_split_to_array(
                regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF l <> ''] AS lines FROM source_files))
"""

DELIVERED_HEADERS_SQL = rf"""
SELECT file_id, [lower(regexp_replace(f, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) FOR f IN coalesce(fields, [])] AS names
FROM source_files LEFT JOIN (FROM ({DELIVERED_LINES_SQL}) WHERE line_no = 1) USING (file_id)
WHERE content IS NOT NULL
"""


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each source file's header, reporting missing, duplicate and extra columns."""
    return validate_headers(read_table(spark, tables_dir, "source_files"))


HEADER_CHECK_SQL = f"""
SELECT file_id, len(names)::INT AS column_count,
       coalesce(array_to_string(absent, ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(twice)), ','), '') AS repeated_columns,
       coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns,
       len(absent) + len(twice) = 0 AS accepted
FROM (SELECT *, [r FOR r IN {list(REQUIRED_COLUMNS)} IF NOT list_contains(names, r)] AS absent,
             [n FOR n IN names IF len([m FOR m IN names IF m = n]) > 1] AS twice,
             [n FOR n IN names IF n NOT IN {REQUIRED_COLUMNS}] AS extra
      FROM ({DELIVERED_HEADERS_SQL}))
"""


def csv_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each source file's column types from all of its values to detect schema drift."""
    return infer_column_types_by_file(read_table(spark, tables_dir, "source_files"))


INFERRED_TYPES_SQL = rf"""
WITH header AS (
    SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM ({DELIVERED_HEADERS_SQL})
), cells AS (
    SELECT h.*, nullif(fields[place], '') AS v
    FROM header h LEFT JOIN ({DELIVERED_LINES_SQL}) l ON l.file_id = h.file_id AND line_no > 1)
SELECT file_id, (place - 1)::INT AS ordinal, column_name, count(v) AS value_count,
       CASE WHEN bool_and(regexp_full_match(v, '-?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(v, '-?\d+(\.\d+)?')) THEN 'real'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            WHEN count(v) > 0 AND count({timestamp_sql("v")}) = count(v) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_id, place, column_name
"""


def delivery_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the percentage of valid records per accepted file, as a valid header does not guarantee valid data."""
    return summarize_validity_by_file(read_table(spark, tables_dir, "source_files"))


_FIELDS_SQL = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in REQUIRED_COLUMNS
)

DELIVERED_RECORDS_SQL = f"""
SELECT *, {timestamp_sql("date")} AS date_ts,
       date_ts IS NOT NULL AND id || primary_type || district || beat IS NOT NULL AS valid
FROM (SELECT file_id, {_FIELDS_SQL}
      FROM ({DELIVERED_LINES_SQL}) JOIN ({DELIVERED_HEADERS_SQL}) USING (file_id)
      JOIN ({HEADER_CHECK_SQL}) USING (file_id) WHERE accepted AND line_no > 1)
"""

DELIVERY_YIELD_SQL = f"""
SELECT file_id, count(valid) AS record_count, count(*) FILTER (valid) AS valid_count,
       valid_count / nullif(record_count, 0) * 100 AS valid_pct,
       min(date_ts) FILTER (valid) AS min_date, max(date_ts) FILTER (valid) AS max_date
FROM ({HEADER_CHECK_SQL}) LEFT JOIN ({DELIVERED_RECORDS_SQL}) USING (file_id) WHERE accepted GROUP BY file_id
"""


def source_fallback(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each load's source in priority order: local file, remote file, built-in demo records.

    Writes each selection to the run log, and writes the demo records for loads that have no file.
    """
    outputs = Outputs.of_job(spark, "sources", output_dir)
    sources = materialize_as_parquet(
        select_sources(read_table(spark, tables_dir, "source_files")),
        outputs.path("choices"),
    )
    fallback_loads = sources.filter(col("source") == BUILT_IN).select("load_id")
    write_csv(with_demo_records(fallback_loads), outputs.path("built_in_records"))
    log_entries = sources.select(
        lit(FIRST_STEP).alias("step"),
        "status",
        "details",
        "ts",
        "source",
        col("load_id").alias("run_id"),
    )
    write_csv(format_for_export(log_entries), outputs.export(LOG_EXPORT))
    return sources.drop("ts")


CHOSEN_SOURCES_SQL = """
WITH chosen AS (
    SELECT load_id, source, file_id FROM source_files
    WHERE content IS NOT NULL AND source IN ('local', 'remote')
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY source, file_id DESC) = 1
), last_remote AS (
    SELECT load_id, error FROM source_files WHERE source = 'remote'
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY file_id DESC) = 1)
SELECT load_id, coalesce(source, 'in-memory') AS source, file_id,
       CASE WHEN file_id IS NULL THEN 'fallback' ELSE 'success' END AS status,
       coalesce(CASE WHEN file_id IS NULL THEN left(error, 300) END, '') AS details, attempts
FROM (SELECT load_id, count(*) AS attempts FROM source_files GROUP BY load_id)
LEFT JOIN chosen USING (load_id) LEFT JOIN last_remote USING (load_id)
"""
