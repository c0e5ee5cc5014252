"""Jobs that aggregate incidents by type, location and time: the business mart and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventmart.jobs.ingestion import CLEAN_INCIDENTS_SQL
from eventmart.jobs.storage import MERGED_STORE_SQL
from eventmart.operators import insights
from eventmart.operators.cleaning import clean_incidents
from eventmart.operators.families import with_family
from eventmart.plans.marts import export_business, publish_business_totals
from eventmart.plans.running_totals import RunningTotals
from eventmart.sources.tables import (
    read_families_or_default,
    read_feed,
    read_incidents,
    read_table,
)
from eventmart.sources.workspace import Outputs


def business_mart(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the feed and export the count, rates, share, year-over-year change and rank of each offence type."""
    incidents = clean_incidents(read_feed(spark, tables_dir), pass_through=False)
    families = read_table(spark, tables_dir, "crime_families")
    return export_business(
        incidents, families, Outputs.of_job(spark, "business-mart", output_dir)
    )


BUSINESS_MART_SQL = f"""
SELECT year, primary_type, coalesce(crime_family, 'Other') AS crime_family, count(*) AS crime_count,
       avg(arrest_label) AS arrest_rate, avg(domestic_int) AS domestic_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY year) * 100 AS crime_share_pct,
       (count(*) - lag(count(*)) OVER years) / lag(count(*)) OVER years * 100 AS yoy_change_pct,
       row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, primary_type)::INT AS rank_in_year
FROM ({CLEAN_INCIDENTS_SQL}) LEFT JOIN crime_families f USING (primary_type)
GROUP BY year, primary_type, f.crime_family WINDOW years AS (PARTITION BY primary_type ORDER BY year)
"""


def refresh_business_mart(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the business mart from the store, then apply the feed incrementally without re-aggregating the store.

    Returns the before and after counts for every year and offence type that has incidents in either version.
    """
    outputs = Outputs.of_job(spark, "refresh", output_dir)
    families = read_families_or_default(spark, tables_dir)
    running_totals = RunningTotals(
        spark, outputs.path("running_totals"), base=read_incidents(spark, tables_dir)
    )
    previous_totals = running_totals.current()
    publish_business_totals(previous_totals, families, outputs)
    updates = clean_incidents(read_feed(spark, tables_dir), pass_through=False)
    refreshed_mart = publish_business_totals(
        running_totals.apply(updates), families, outputs
    )

    join_keys = ["year", "primary_type"]
    before = previous_totals.select(
        *join_keys, col("crime_count").alias("count_before")
    )
    after = refreshed_mart.select(
        *join_keys, "crime_count", "arrest_rate", "crime_share_pct"
    )
    return before.join(after, join_keys, "full").fillna(
        0, ["count_before", "crime_count"]
    )


REFRESHED_MART_SQL = f"""
SELECT year, primary_type, coalesce(b.n, 0) AS count_before, coalesce(a.n, 0) AS crime_count, arrest_rate,
       a.n / sum(a.n) OVER (PARTITION BY year) * 100 AS crime_share_pct
FROM (SELECT year, primary_type, count(*) AS n FROM incident_store GROUP BY ALL) b
FULL JOIN (SELECT year, primary_type, count(*) AS n, avg(arrest_label) AS arrest_rate
           FROM ({MERGED_STORE_SQL}) GROUP BY ALL) a USING (year, primary_type)
"""


def enrich_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich stored incidents with their crime family without dropping or duplicating rows."""
    enriched = with_family(
        read_incidents(spark, tables_dir),
        read_table(spark, tables_dir, "crime_families"),
    )
    return enriched.select("id", "primary_type", "crime_family", "mapped")


INCIDENT_FAMILIES_SQL = """
SELECT id, primary_type, coalesce(f.crime_family, 'Other') AS crime_family, f.crime_family IS NOT NULL AS mapped
FROM incident_store LEFT JOIN crime_families f USING (primary_type)
"""


def year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the incident count and arrest rate per year."""
    totals = insights.aggregate_totals(read_incidents(spark, tables_dir), "year")
    return totals.select("year", "crime_count", "arrest_rate")


YEAR_TOTALS_SQL = """
SELECT year, count(*) AS crime_count, avg(arrest_label) AS arrest_rate FROM incident_store GROUP BY year
"""


def type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count incidents per offence type and family, reporting unmapped types under Other."""
    families = read_table(spark, tables_dir, "crime_families")
    return insights.compute_family_breakdown(
        read_incidents(spark, tables_dir), families
    )


TYPE_TOTALS_SQL = f"""
SELECT primary_type, crime_family, count(*) AS crime_count,
       sum(count(*)) OVER (PARTITION BY crime_family)::BIGINT AS family_count,
       crime_count / family_count * 100 AS family_share_pct
FROM ({INCIDENT_FAMILIES_SQL}) GROUP BY primary_type, crime_family
"""


def year_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the incident count and arrest rate per year and offence type."""
    totals = insights.aggregate_totals(
        read_incidents(spark, tables_dir), "year", "primary_type"
    )
    return totals.select(
        "year", "primary_type", "crime_count", col("arrest_rate").alias("avg_arrest")
    )


YEAR_TYPE_TOTALS_SQL = """
SELECT year, primary_type, count(*) AS crime_count, avg(arrest_label) AS avg_arrest
FROM incident_store GROUP BY year, primary_type
"""


def top_types_per_year(
    spark: SparkSession, tables_dir: str, places: int = 5
) -> DataFrame:
    """Return the most frequent offence types per year and district."""
    return insights.get_top_types_by_district(read_incidents(spark, tables_dir), places)


TOP_TYPES_SQL = """
SELECT year, district,
       row_number() OVER (PARTITION BY year, district ORDER BY count(*) DESC, primary_type)::INT AS rank_in_year,
       primary_type, count(*) AS crime_count,
       count(*) / sum(count(*)) OVER (PARTITION BY year, district) * 100 AS crime_share_pct
FROM incident_store GROUP BY year, district, primary_type QUALIFY rank_in_year <= 5
"""


def monthly_share_change_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the monthly business mart, comparing only with the previous calendar month and the same month last year."""
    return insights.compute_monthly_insights(read_incidents(spark, tables_dir))


MONTHLY_MART_SQL = """
WITH m AS (
    SELECT year, month, year * 12 + month AS t, primary_type, count(*) AS n, avg(arrest_label) AS arrest_rate
    FROM incident_store GROUP BY ALL)
SELECT m.year, m.month, m.primary_type, m.n AS crime_count, m.arrest_rate,
       m.n / sum(m.n) OVER (PARTITION BY m.t) * 100 AS crime_share_pct,
       (m.n - a.n) / a.n * 100 AS mom_change_pct, (m.n - b.n) / b.n * 100 AS yoy_change_pct,
       row_number() OVER (PARTITION BY m.t ORDER BY m.n DESC, m.primary_type)::INT AS rank_in_month
FROM m LEFT JOIN m a ON a.primary_type = m.primary_type AND a.t = m.t - 1
       LEFT JOIN m b ON b.primary_type = m.primary_type AND b.t = m.t - 12
"""


def beat_share_change_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the beat-level business mart: district share, violent crime share, year-over-year change and rank."""
    families = read_table(spark, tables_dir, "crime_families")
    return insights.compute_beat_insights(read_incidents(spark, tables_dir), families)


BEAT_MART_SQL = """
WITH b AS (
    SELECT year, district, beat, count(*) AS n, avg(arrest_label) AS arrest_rate,
           count(*) FILTER (crime_family = 'Violent') / count(*) AS violent_rate
    FROM incident_store LEFT JOIN crime_families USING (primary_type) GROUP BY ALL)
SELECT b.year, b.district, b.beat, b.n AS crime_count, b.arrest_rate, b.violent_rate,
       b.n / sum(b.n) OVER (PARTITION BY b.year, b.district) * 100 AS district_share_pct,
       (b.n - p.n) / p.n * 100 AS yoy_change_pct,
       rank() OVER (PARTITION BY b.year, b.district ORDER BY b.n DESC)::INT AS rank_in_district
FROM b LEFT JOIN b p ON p.district = b.district AND p.beat = b.beat AND p.year = b.year - 1
"""


def year_to_date_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare year-to-date counts per offence type with the prior year, so a partial year doesn't show a false drop."""
    return insights.compute_ytd_change(read_incidents(spark, tables_dir))


YEAR_TO_DATE_SQL = """
WITH y AS (
    SELECT year, primary_type, count(*) AS crime_count, count(*) FILTER (strftime(date_ts, '%m%d') <=
           (SELECT strftime(max(date_ts), '%m%d') FROM incident_store)) AS ytd_count
    FROM incident_store GROUP BY year, primary_type)
SELECT y.*, coalesce(p.ytd_count, 0) AS prev_ytd_count,
       (y.ytd_count - p.ytd_count) / nullif(p.ytd_count, 0) * 100 AS ytd_change_pct
FROM y LEFT JOIN y p ON p.primary_type = y.primary_type AND p.year = y.year - 1
"""
