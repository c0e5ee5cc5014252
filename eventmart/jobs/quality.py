"""Jobs that compute data quality metrics for the feed and profile table columns."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.jobs.ingestion import CLEAN_INCIDENTS_SQL, TYPED_RECORDS_SQL
from eventmart.operators.categories import find_spelling_variants
from eventmart.operators.cleaning import (
    clean_incidents,
    normalize_columns,
    parse_records,
)
from eventmart.operators.profiling import (
    compute_exact_profile,
    estimate_distinct_ids_by_location,
    compute_approx_profile,
)
from eventmart.operators.quality import (
    count_flag_values,
    compute_quality_by_year,
    find_duplicate_ids,
)
from eventmart.plans.marts import export_quality
from eventmart.sources.tables import read_feed, read_incidents, table_path
from eventmart.sources.workspace import Outputs, checkpoint_df, tune_shuffle_task_size


def quality_mart(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the feed and export row counts, duplicate counts, rates and date ranges, per year and overall."""
    incidents = clean_incidents(read_feed(spark, tables_dir), pass_through=False)
    with tune_shuffle_task_size(spark, table_path(tables_dir, "incident_feed")):
        return export_quality(
            incidents, Outputs.of_job(spark, "quality-mart", output_dir)
        )


QUALITY_MART_SQL = f"""
SELECT coalesce(c.year::VARCHAR, 'ALL') AS year, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT id) AS duplicate_id_count, count(*) - count(date_ts) AS null_date_count,
       avg(arrest_label) AS arrest_rate, avg(domestic_int) AS domestic_rate,
       min(date_ts) AS min_date, max(date_ts) AS max_date
FROM ({CLEAN_INCIDENTS_SQL}) c GROUP BY ROLLUP (c.year)
"""


def raw_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the quality mart's metrics on the raw feed, before duplicates and invalid dates are removed."""
    with tune_shuffle_task_size(spark, table_path(tables_dir, "incident_feed")):
        return checkpoint_df(
            compute_quality_by_year(parse_records(read_feed(spark, tables_dir)))
        )


RAW_QUALITY_SQL = f"""
SELECT CASE WHEN grouping(t.year) = 1 THEN 'ALL' ELSE coalesce(t.year::VARCHAR, 'UNKNOWN') END AS year,
       count(*) AS row_count, count(*) - count(nullif(id, '')) AS missing_id_count,
       count(DISTINCT nullif(id, '')) AS distinct_ids,
       count(nullif(id, '')) - count(DISTINCT nullif(id, '')) AS duplicate_id_count,
       count(*) - count(date_ts) AS null_date_count, avg(arrest_label) AS arrest_rate,
       avg(domestic_int) AS domestic_rate, min(date_ts) AS min_date, max(date_ts) AS max_date
FROM ({TYPED_RECORDS_SQL}) t GROUP BY ROLLUP (t.year)
"""


def flag_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count raw ``arrest`` and ``domestic`` values with their parsed flags to expose those silently read as false."""
    return count_flag_values(read_feed(spark, tables_dir))


FLAG_SPELLINGS_SQL = """
SELECT column_name, raw_value, coalesce(lower(raw_value) = 'true', false)::INT AS flag,
       coalesce(lower(raw_value) IN ('true', 'false'), false) AS recognised, count(*) AS row_count
FROM (SELECT 'arrest' AS column_name, arrest AS raw_value FROM incident_feed
      UNION ALL SELECT 'domestic', domestic FROM incident_feed)
GROUP BY ALL
"""


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find less common spellings of stored offence types, districts and beats, which split groups in the marts."""
    return find_spelling_variants(read_incidents(spark, tables_dir))


SPELLING_VARIANTS_SQL = """
WITH counts AS (
    SELECT column_name, category, count(*) AS row_count, ltrim(lower(trim(category, ' ')), '0') AS plain
    FROM incident_store UNPIVOT (category FOR column_name IN (primary_type, district, beat)) GROUP BY ALL
), usual AS (
    FROM counts QUALIFY row_number() OVER (PARTITION BY column_name, plain ORDER BY row_count DESC, category) = 1)
SELECT column_name, c.category, c.row_count, u.category AS usual_spelling, u.row_count AS usual_count
FROM counts c JOIN usual u USING (column_name, plain) WHERE c.category <> u.category
"""


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate incident ids in the feed and flag those with conflicting records."""
    return find_duplicate_ids(read_feed(spark, tables_dir))


DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS row_count,
       count(DISTINCT (date, primary_type, arrest, domestic, district, beat)) AS version_count,
       version_count > 1 AS conflicting, min(received_at) AS first_received,
       max(received_at) AS last_received, max(updated_on) AS last_updated
FROM incident_feed WHERE id <> '' GROUP BY id HAVING count(*) > 1
"""


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each raw feed column: null count, empty count, exact distinct count and maximum length."""
    return compute_exact_profile(read_feed(spark, tables_dir))


COLUMN_PROFILE_SQL = """
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM incident_feed) UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(*))))
SELECT name AS column_name, cid::INT AS ordinal,
       CASE type WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END AS data_type,
       count(cells.name) - count(v) AS null_count, count(*) FILTER (v = '') AS empty_count,
       count(DISTINCT v) AS distinct_count, CASE type WHEN 'VARCHAR' THEN max(length(v))::INT END AS max_length
FROM pragma_table_info('incident_feed') LEFT JOIN cells USING (name) GROUP BY name, cid, type
"""


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a low-cost store profile for a dashboard extract: types, null counts and approximate distinct counts."""
    return compute_approx_profile(read_incidents(spark, tables_dir))


def approx_distinct_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare raw row counts with approximate distinct ids by beat, district and overall as a quick duplicate check."""
    return estimate_distinct_ids_by_location(
        normalize_columns(read_feed(spark, tables_dir))
    )
