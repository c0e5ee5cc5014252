"""Data quality metrics: volume, duplicates, invalid dates, unrecognised flag values and late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    try_divide,
)

from eventmart.functions.ratios import total
from eventmart.functions.text import is_boolean, is_present, is_true
from eventmart.operators.cleaning import normalize_columns, is_valid, parse_records
from eventmart.schema import LABEL_COLUMN, REQUIRED_COLUMNS

ALL_YEARS, UNKNOWN_YEAR = "ALL", "UNKNOWN"
LATE_AFTER_DAYS = 30


def compute_quality_by_year(df: DataFrame) -> DataFrame:
    """Compute row and id counts, rates and date range of parsed records or cleaned incidents, per year and overall.

    ``year`` is a string: records with a null date fall under ``UNKNOWN``, and the ``ALL`` row is always present.
    Each record is counted under its year and under ``ALL`` in the same scan. Unlike a rollup, this
    preserves the partitioning by id from cleaning, so counting distinct ids needs no extra shuffle.
    """
    year = coalesce(F.year("date_ts").cast("string"), lit(UNKNOWN_YEAR))
    has_id = is_present(col("id"))
    by_id_df = (
        df.withColumn("year", explode(array(year, lit(ALL_YEARS))))
        .groupBy("year", "id")
        .agg(
            count("*").alias("records"),
            count("date_ts").alias("dated"),
            F.sum(LABEL_COLUMN).alias("arrests"),
            F.sum("domestic_int").alias("domestic"),
            F.min("date_ts").alias("min_date"),
            F.max("date_ts").alias("max_date"),
        )
    )
    total_placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(ALL_YEARS).alias("year")
    )
    return (
        by_id_df.unionByName(total_placeholder_df, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            total("records").alias("row_count"),
            total("records", where=~has_id).alias("missing_id_count"),
            count_if(has_id).alias("distinct_ids"),
            total(col("records") - 1, where=has_id).alias("duplicate_id_count"),
            total(col("records") - col("dated")).alias("null_date_count"),
            try_divide(F.sum("arrests"), F.sum("records")).alias("arrest_rate"),
            try_divide(F.sum("domestic"), F.sum("records")).alias("domestic_rate"),
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
        )
    )


def count_flag_values(raw_df: DataFrame) -> DataFrame:
    """Count each raw value of the ``arrest`` and ``domestic`` flags, and report how it is parsed."""
    value = col("raw_value")
    return (
        normalize_columns(raw_df)
        .unpivot([], ["arrest", "domestic"], "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(
            is_true(value).cast("int").alias("flag"),
            is_boolean(value).alias("recognised"),
            count("*").alias("row_count"),
        )
    )


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return the ids that occur more than once, with their number of distinct versions, compared as raw strings.

    Aggregating by version first mitigates skew by distributing an id with many versions across the cluster.
    """
    versions_df = (
        normalize_columns(raw_df)
        .filter(is_present(col("id")))
        .groupBy(*REQUIRED_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.max("updated_on").alias("last_updated"),
        )
    )
    by_id_df = versions_df.groupBy("id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        (count("*") > 1).alias("conflicting"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.max("last_updated").alias("last_updated"),
    )
    return by_id_df.filter(col("row_count") > 1)


def compute_quality_by_arrival_day(
    raw_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count records, null dates, invalid records and late arrivals per arrival day. Also supports streaming input."""
    arrival_delay = col("received_at") - col("date_ts")
    return (
        parse_records(raw_df)
        .groupBy(col("received_at").cast("date").alias("received_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("date_ts").isNull()).alias("null_date_count"),
            count_if(~is_valid()).alias("invalid_count"),
            count_if(arrival_delay > make_dt_interval(lit(late_after_days))).alias(
                "late_count"
            ),
        )
    )
