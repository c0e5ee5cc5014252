"""Jobs that clean the raw feed and report on dropped records."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.capping import limit_feed
from eventmart.operators.cleaning import (
    clean_incidents,
    normalize_columns,
    compute_cleaning_funnel,
    get_rejected_records,
    parse_records,
)
from eventmart.schema import CATEGORY_COLUMNS, REQUIRED_COLUMNS
from eventmart.sources.tables import read_feed
from eventmart.sources.workspace import Outputs, materialize_as_parquet

DEFAULT_ROW_LIMIT = 100_000


def timestamp_sql(expr: str) -> str:
    """Build a SQL expression that parses the string expression ``expr`` as a UTC timestamp, or null if invalid."""
    pattern = r" *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)? *"
    local_datetime = (
        rf"regexp_extract({expr}, '\d[\d-]{{9}}(.\d\d:\d\d:\d\d(\.\d{{1,6}})?)?')"
    )
    sign, hours, minutes = (
        rf"regexp_extract({expr}, '([+-])(\d\d):(\d\d) *$', {group})"
        for group in (1, 2, 3)
    )
    offset = f"coalesce(try_cast({sign} || {hours} AS INT) * 60 + try_cast({sign} || {minutes} AS INT), 0)"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with(trim({expr}), '0000')
        THEN try_cast({local_datetime} AS TIMESTAMP) - to_minutes({offset}) END"""


TYPED_RECORDS_SQL = f"""
SELECT *, year(date_ts)::INT AS year, month(date_ts)::INT AS month, hour(date_ts)::INT AS hour,
       coalesce(lower(arrest) = 'true', false)::DOUBLE AS arrest_label,
       coalesce(lower(domestic) = 'true', false)::INT AS domestic_int,
       coalesce(id <> '' AND date_ts IS NOT NULL AND primary_type <> '' AND district <> '' AND beat <> '',
                false) AS valid
FROM (SELECT *, {timestamp_sql("date")} AS date_ts FROM incident_feed)
"""


def ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, validate and deduplicate the raw feed, keeping the latest valid record for each incident id."""
    return clean_incidents(read_feed(spark, tables_dir))


CLEAN_INCIDENTS_SQL = f"""
SELECT id, date_ts, year, month, hour, primary_type, district, beat, arrest_label, domestic_int,
       updated_on, block, location_description, description
FROM ({TYPED_RECORDS_SQL}) WHERE valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST, date_ts DESC,
    primary_type DESC, district DESC, beat DESC, arrest_label DESC, domestic_int DESC,
    block DESC NULLS LAST, location_description DESC NULLS LAST, description DESC NULLS LAST) = 1
"""


def parse_incident_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each record's raw date with its parsed UTC timestamp, year, month and hour (null if invalid)."""
    return parse_records(read_feed(spark, tables_dir)).select(
        "id", "date", "date_ts", "year", "month", "hour"
    )


PARSED_DATES_SQL = (
    f"SELECT id, date, date_ts, year, month, hour FROM ({TYPED_RECORDS_SQL})"
)


def capped_scan(
    spark: SparkSession, tables_dir: str, cap: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Deterministically select the ``cap`` most recently received raw records; ``cap <= 0`` disables the limit."""
    feed = normalize_columns(read_feed(spark, tables_dir))
    return limit_feed(feed.select("received_at", *REQUIRED_COLUMNS), cap)


CAPPED_SCAN_SQL = f"""
SELECT received_at, id, date, primary_type, arrest, domestic, district, beat
FROM incident_feed ORDER BY ALL DESC NULLS LAST LIMIT {DEFAULT_ROW_LIMIT}
"""


def quarantine_rejects(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected records to a quarantine directory and return them with their rejection reasons."""
    quarantine_path = Outputs.of_job(spark, "quarantine", output_dir).path("quarantine")
    rejected_df = materialize_as_parquet(
        get_rejected_records(read_feed(spark, tables_dir)), quarantine_path
    )
    return rejected_df.select("id", "date", *CATEGORY_COLUMNS, "received_at", "reasons")


REJECTED_RECORDS_SQL = f"""
SELECT id, date, primary_type, district, beat, received_at, concat_ws(',',
    CASE WHEN coalesce(id, '') = '' THEN 'missing_id' END,
    CASE WHEN coalesce(date, '') = '' THEN 'missing_date' WHEN date_ts IS NULL THEN 'bad_date' END,
    CASE WHEN coalesce(primary_type, '') = '' THEN 'missing_primary_type' END,
    CASE WHEN coalesce(district, '') = '' THEN 'missing_district' END,
    CASE WHEN coalesce(beat, '') = '' THEN 'missing_beat' END) AS reasons
FROM ({TYPED_RECORDS_SQL}) WHERE NOT valid
"""


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the input, output and dropped rows at each of the four cleaning steps."""
    return compute_cleaning_funnel(read_feed(spark, tables_dir))


CLEANING_FUNNEL_SQL = f"""
WITH typed AS ({TYPED_RECORDS_SQL}), stages(step_no, step, rows_out) AS (
    SELECT 0, 'raw', count(*) FROM typed
    UNION ALL SELECT 1, 'require_id', count(*) FROM typed WHERE id <> ''
    UNION ALL SELECT 2, 'parse_date', count(date_ts) FROM typed WHERE id <> ''
    UNION ALL SELECT 3, 'require_fields', count(*) FROM typed WHERE valid
    UNION ALL SELECT 4, 'dedupe', count(DISTINCT id) FROM typed WHERE valid)
SELECT s.step_no, s.step, p.rows_out AS rows_in, s.rows_out, p.rows_out - s.rows_out AS rows_dropped
FROM stages s JOIN stages p ON p.step_no = s.step_no - 1
"""
