"""Jobs that write the incident store, snapshots and extracts, then read them back for reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from eventmart.jobs.ingestion import CLEAN_INCIDENTS_SQL
from eventmart.operators.cleaning import clean_incidents
from eventmart.operators.insights import aggregate_totals, yoy_change_pct
from eventmart.plans.batch import store
from eventmart.plans.merge import upsert_into_store
from eventmart.plans.run_log import logged_run
from eventmart.schema import INCIDENT_COLUMNS, LABEL_COLUMN, TABLE_SCHEMAS
from eventmart.sources.csv_files import read_csv, write_csv, write_single_csv
from eventmart.sources.publish import publish_exports
from eventmart.sources.store import PARTITION_COLUMNS, read_store, write_store
from eventmart.sources.tables import read_feed, read_incidents
from eventmart.sources.workspace import Outputs, materialize_as_parquet

SLICE_YEARS = (2024, 2026)
SLICE_TYPES = ("THEFT", "FORGERY/COUNTERFEIT", "042")

_EXTRACT_NAME = "yearly_types"
_EXTRACT_SCHEMA = (
    "year int, primary_type string, crime_count bigint, arrest_rate double, yoy_change_pct double, "
    "max_date timestamp_ntz"
)


def store_incidents(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned feed to the store and a CSV snapshot; return their statistics per year and type."""
    outputs = Outputs.of_job(spark, "store", output_dir)
    with logged_run(spark, outputs) as run_log:
        stored_df = store(
            clean_incidents(read_feed(spark, tables_dir)), outputs, run_log
        )
    snapshot_df = read_csv(spark, outputs.snapshot, stored_df.schema).select(
        *PARTITION_COLUMNS
    )
    # After the union, a null date_ts identifies the snapshot rows.
    combined_df = stored_df.select(
        *PARTITION_COLUMNS, LABEL_COLUMN, "date_ts"
    ).unionByName(snapshot_df, allowMissingColumns=True)
    return combined_df.groupBy(*PARTITION_COLUMNS).agg(
        count("date_ts").alias("store_rows"),
        count_if(col("date_ts").isNull()).alias("snapshot_rows"),
        count_if(col(LABEL_COLUMN) == 1).alias("arrests"),
        F.min("date_ts").alias("min_date"),
        F.max("date_ts").alias("max_date"),
    )


STORED_PARTITIONS_SQL = f"""
SELECT year, primary_type, count(*) AS store_rows, count(*) AS snapshot_rows,
       sum(arrest_label)::BIGINT AS arrests, min(date_ts) AS min_date, max(date_ts) AS max_date
FROM ({CLEAN_INCIDENTS_SQL}) GROUP BY ALL
"""


def raw_snapshot_roundtrip(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV snapshot of the raw feed and read it back. The round trip is lossless."""
    feed_df = read_feed(spark, tables_dir)
    snapshot_dir = Outputs.of_job(spark, "raw-snapshot", output_dir).path(
        "raw_snapshot"
    )
    write_csv(feed_df, snapshot_dir)
    return read_csv(spark, snapshot_dir, feed_df.schema)


RAW_SNAPSHOT_SQL = "SELECT * FROM incident_feed"


def store_slice_read(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    years: tuple[int, int] = SLICE_YEARS,
    types: Sequence[str] = SLICE_TYPES,
) -> DataFrame:
    """Write the incidents to a partitioned store, then read only the given years and offence types."""
    store_path = Outputs.of_job(spark, "store", output_dir).store
    write_store(read_incidents(spark, tables_dir), store_path)
    return read_store(
        spark, store_path, TABLE_SCHEMAS["incident_store"], years, types
    ).select(*INCIDENT_COLUMNS)


STORE_SLICE_SQL = f"""
SELECT {", ".join(INCIDENT_COLUMNS)} FROM incident_store
WHERE year BETWEEN {SLICE_YEARS[0]} AND {SLICE_YEARS[1]} AND primary_type IN {SLICE_TYPES}
"""


def mart_typed_extract(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish yearly totals as CSV, read them back with an explicit schema and materialize them as Parquet."""
    outputs = Outputs.of_job(spark, "extract", output_dir)
    mart_df = aggregate_totals(
        read_incidents(spark, tables_dir), "year", "primary_type"
    ).select(
        "year",
        "primary_type",
        "crime_count",
        "arrest_rate",
        yoy_change_pct(["primary_type"], skip_gaps=True).alias("yoy_change_pct"),
        "max_date",
    )
    write_single_csv(mart_df, outputs.export(_EXTRACT_NAME), ["year", "primary_type"])
    publish_exports(spark, outputs.exports, outputs.stable, only=[_EXTRACT_NAME])
    published_df = read_csv(spark, outputs.stable_file(_EXTRACT_NAME), _EXTRACT_SCHEMA)
    return materialize_as_parquet(published_df, outputs.path("extracts", _EXTRACT_NAME))


YEARLY_EXTRACT_SQL = """
SELECT year, primary_type, count(*) AS crime_count, avg(arrest_label) AS arrest_rate,
       (count(*) - lag(count(*)) OVER years) / lag(count(*)) OVER years * 100 AS yoy_change_pct,
       max(date_ts) AS max_date
FROM incident_store GROUP BY year, primary_type WINDOW years AS (PARTITION BY primary_type ORDER BY year)
"""


def upsert_store(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned feed into a partitioned copy of the stored incidents.

    Returns the merged store; ``action`` indicates whether each incident was inserted, updated or kept.
    """
    outputs = Outputs.of_job(spark, "upsert", output_dir)
    write_store(read_incidents(spark, tables_dir), outputs.store)
    upsert_into_store(
        clean_incidents(read_feed(spark, tables_dir)),
        outputs.store,
        actions_path=outputs.actions,
    )
    actions_df = spark.read.parquet(outputs.actions)
    merged_df = read_store(spark, outputs.store, TABLE_SCHEMAS["incident_store"])
    return (
        merged_df.select(*INCIDENT_COLUMNS, "updated_on")
        .join(actions_df, "id", "left")
        .fillna("kept", ["action"])
    )


MERGED_STORE_SQL = f"""
WITH winners AS (
    SELECT c.*, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM ({CLEAN_INCIDENTS_SQL}) c LEFT JOIN incident_store s ON s.id = c.id
    WHERE s.updated_on IS NULL OR c.updated_on >= s.updated_on)
SELECT {", ".join(INCIDENT_COLUMNS)}, updated_on, action
FROM (FROM winners UNION ALL BY NAME
      SELECT *, 'kept' AS action FROM incident_store ANTI JOIN winners USING (id))
"""
