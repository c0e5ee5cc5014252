"""Counts, rates, shares, period-over-period changes and ranks of cleaned incidents.

Incidents are always aggregated first, so windows and the family lookup process one row per period
and offence type or location, regardless of data volume or skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    desc,
    lag,
    lit,
    month,
    rank,
    row_number,
)

from eventmart.functions.ratios import percent, percent_change, total
from eventmart.operators.families import with_family
from eventmart.schema import LABEL_COLUMN

VIOLENT_FAMILY = "Violent"


def aggregate_totals(incidents_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the incident count, arrest and domestic rates, and latest timestamp for each group.

    Column pruning skips any measure the caller doesn't select.
    """
    return incidents_df.groupBy(*group_cols).agg(
        count("*").alias("crime_count"),
        avg(LABEL_COLUMN).alias("arrest_rate"),
        avg("domestic_int").alias("domestic_rate"),
        F.max("date_ts").alias("max_date"),
    )


def share_within(*partition_cols: str) -> Column:
    """Return ``crime_count`` as a percentage of its window partition's total."""
    return percent(
        "crime_count", F.sum("crime_count").over(Window.partitionBy(*partition_cols))
    )


def type_rank_within(*partition_cols: str) -> Column:
    """Rank offence types from 1 by descending count within each window partition, breaking ties by name."""
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("crime_count"), "primary_type")
    )


def lag_by_period(
    measure: str, partition_cols: Sequence[str], period: Column | str, offset: int
) -> Column:
    """Return the measure exactly ``offset`` periods earlier, or null if the partition has no row for that period."""
    return F.max(measure).over(
        Window.partitionBy(*partition_cols)
        .orderBy(period)
        .rangeBetween(-offset, -offset)
    )


def yoy_change_pct(partition_cols: Sequence[str], skip_gaps: bool) -> Column:
    """Return the percent change in ``crime_count`` from the previous calendar year.

    With ``skip_gaps``, compare against the most recent earlier year present in the window partition.
    """
    if skip_gaps:
        prev_count = lag("crime_count").over(
            Window.partitionBy(*partition_cols).orderBy("year")
        )
    else:
        prev_count = lag_by_period("crime_count", partition_cols, "year", 1)
    return percent_change(col("crime_count"), prev_count)


def compute_business_insights(
    yearly_df: DataFrame, families: DataFrame, skip_gaps: bool = True
) -> DataFrame:
    """Add crime family, yearly share, year-over-year change and rank to totals by year and offence type."""
    return (
        with_family(yearly_df, families)
        .withColumn("yoy_change_pct", yoy_change_pct(["primary_type"], skip_gaps))
        .withColumns(
            {
                "crime_share_pct": share_within("year"),
                "rank_in_year": type_rank_within("year"),
            }
        )
    )


def compute_family_breakdown(incidents_df: DataFrame, families: DataFrame) -> DataFrame:
    """Compute each offence type's count and share of its crime family."""
    return with_family(aggregate_totals(incidents_df, "primary_type"), families).select(
        "primary_type",
        "crime_family",
        "crime_count",
        F.sum("crime_count")
        .over(Window.partitionBy("crime_family"))
        .alias("family_count"),
        share_within("crime_family").alias("family_share_pct"),
    )


def get_top_types_by_district(incidents_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent offence types per year and district. Shares are relative to all types."""
    ranked_df = aggregate_totals(
        incidents_df, "year", "district", "primary_type"
    ).select(
        "year",
        "district",
        type_rank_within("year", "district").alias("rank_in_year"),
        "primary_type",
        "crime_count",
        share_within("year", "district").alias("crime_share_pct"),
    )
    return ranked_df.filter(col("rank_in_year") <= top_n)


def compute_monthly_insights(incidents_df: DataFrame) -> DataFrame:
    """Compute share, rank, and month-over-month and year-over-year change per month and offence type."""

    def pct_change_over(months: int) -> Column:
        prev_count = lag_by_period(
            "crime_count", ["primary_type"], "month_number", months
        )
        return percent_change(col("crime_count"), prev_count)

    return (
        aggregate_totals(incidents_df, "year", "month", "primary_type")
        .withColumn("month_number", col("year") * 12 + col("month"))
        .withColumns(
            {
                "mom_change_pct": pct_change_over(1),
                "yoy_change_pct": pct_change_over(12),
            }
        )
        .select(
            "year",
            "month",
            "primary_type",
            "crime_count",
            "arrest_rate",
            share_within("year", "month").alias("crime_share_pct"),
            "mom_change_pct",
            "yoy_change_pct",
            type_rank_within("year", "month").alias("rank_in_month"),
        )
    )


def compute_beat_insights(incidents_df: DataFrame, families: DataFrame) -> DataFrame:
    """Compute rates, district share, year-over-year change and rank per year and beat. Ties share a rank."""
    by_type_df = incidents_df.groupBy("year", "district", "beat", "primary_type").agg(
        count("*").alias("incidents"), F.sum(LABEL_COLUMN).alias("arrests")
    )
    violent_count = total("incidents", where=col("crime_family") == VIOLENT_FAMILY)
    by_beat_df = (
        with_family(by_type_df, families)
        .groupBy("year", "district", "beat")
        .agg(
            F.sum("incidents").alias("crime_count"),
            (F.sum("arrests") / F.sum("incidents")).alias("arrest_rate"),
            (violent_count / F.sum("incidents")).alias("violent_rate"),
        )
    )
    rank_window = Window.partitionBy("year", "district").orderBy(desc("crime_count"))
    return by_beat_df.withColumn(
        "yoy_change_pct", yoy_change_pct(["district", "beat"], skip_gaps=False)
    ).select(
        *by_beat_df.columns,
        share_within("year", "district").alias("district_share_pct"),
        "yoy_change_pct",
        rank().over(rank_window).alias("rank_in_district"),
    )


def compute_ytd_change(incidents_df: DataFrame) -> DataFrame:
    """Compute the year-over-year change in year-to-date counts per offence type.

    The cutoff for every year is the month and day of the latest incident.
    """

    def to_month_day(timestamp: Column) -> Column:
        return month(timestamp) * 100 + dayofmonth(timestamp)

    cutoff = incidents_df.agg(to_month_day(F.max("date_ts"))).scalar()
    counts_df = (
        incidents_df.withColumn("in_time", to_month_day(col("date_ts")) <= cutoff)
        .groupBy("year", "primary_type")
        .agg(count("*").alias("crime_count"), count_if("in_time").alias("ytd_count"))
    )
    prev_ytd_count = coalesce(
        lag_by_period("ytd_count", ["primary_type"], "year", 1), lit(0)
    )
    return counts_df.withColumn("prev_ytd_count", prev_ytd_count).withColumn(
        "ytd_change_pct", percent_change(col("ytd_count"), col("prev_ytd_count"))
    )
