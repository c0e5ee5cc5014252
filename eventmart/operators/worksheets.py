"""Worksheets for the four dashboards. Each one filters, aggregates and sorts a mart.

Inputs can be the published marts of a single run or the same metrics across multiple runs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from eventmart.functions.ratios import percent
from eventmart.operators.insights import type_rank_within
from eventmart.schema import EXPECTED_GAIN, STRONG_SCALING, WEAK_SCALING

# Default dashboard filter selections.
SELECTED_YEARS = ("2024", "2025", "2026")
SELECTED_TYPES = (
    "ARSON",
    "ASSAULT",
    "BATTERY",
    "BURGLARY",
    "CRIMINAL DAMAGE",
    "CRIMINAL SEXUAL ASSAULT",
    "DECEPTIVE PRACTICE",
    "INTIMIDATION",
    "MOTOR VEHICLE THEFT",
    "NON-CRIMINAL",
    "OFFENSE INVOLVING CHILDREN",
)


def build_worksheet(
    mart: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    members: Mapping[str, Sequence] | None = None,
    largest_first: str | None = None,
) -> DataFrame:
    """Filter to ``members`` and aggregate. Sort by ``largest_first`` descending if given, then by ``group_cols``."""
    for name, allowed_values in (members or {}).items():
        mart = mart.filter(col(name).isin(*allowed_values))
    sheet = mart.groupBy(*group_cols).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        sheet.orderBy(desc(largest_first), *group_cols)
        if largest_first
        else sheet.orderBy(*group_cols)
    )


def quality_trends(
    quality: DataFrame, years: Sequence[str | int] = SELECTED_YEARS
) -> DataFrame:
    """Return the row count, arrest rate and domestic rate for each selected year."""
    measures = {
        "row_count": F.sum("row_count"),
        "arrest_rate": avg("arrest_rate"),
        "domestic_rate": avg("domestic_rate"),
    }
    return build_worksheet(quality, ["year"], measures, members={"year": years})


def top_crimes(
    business: DataFrame, year_ranges: Sequence[tuple[int, int] | None] = (None,)
) -> DataFrame:
    """Rank offence types by total count within each inclusive year range. ``None`` means all years."""
    range_labels = [
        (
            when(col("year").between(*years), f"{years[0]}-{years[1]}")
            if years
            else lit("all")
        )
        for years in year_ranges
    ]
    return (
        business.withColumn("year_range", explode(array_compact(array(*range_labels))))
        .groupBy("year_range", "primary_type")
        .agg(F.sum("crime_count").alias("crime_count"))
        .withColumn("position", type_rank_within("year_range"))
        .orderBy("year_range", "position")
    )


def crime_trend(
    business: DataFrame, types: Sequence[str] = SELECTED_TYPES
) -> DataFrame:
    """Return the combined yearly count of the selected offence types."""
    return build_worksheet(
        business,
        ["year"],
        {"crime_count": F.sum("crime_count")},
        members={"primary_type": types},
    )


def crime_share(business: DataFrame) -> DataFrame:
    """Return each type's mean yearly share (partial years get equal weight) and its share of all incidents."""
    grand_total = F.sum(F.sum("crime_count")).over(Window.partitionBy())
    measures = {
        "year_count": count("*"),
        "avg_share_pct": avg("crime_share_pct"),
        "weighted_share_pct": percent(F.sum("crime_count"), grand_total),
    }
    return build_worksheet(
        business, ["primary_type"], measures, largest_first="avg_share_pct"
    )


def model_auc(performance: DataFrame) -> DataFrame:
    """Return the mean test ROC AUC per model."""
    measures = {"run_count": count("test_auc"), "avg_test_auc": avg("test_auc")}
    return build_worksheet(
        performance, ["model_name"], measures, largest_first="avg_test_auc"
    )


def model_f1(performance: DataFrame) -> DataFrame:
    """Return the mean test F1, precision and recall per model."""
    means = {
        f"avg_{name}": avg(name)
        for name in ("test_f1", "test_precision", "test_recall")
    }
    measures = {"run_count": count("test_f1"), **means}
    return build_worksheet(
        performance, ["model_name"], measures, largest_first="avg_test_f1"
    )


def business_impact(performance: DataFrame) -> DataFrame:
    """Return the mean expected arrest gain per model, plus the mean ``arrests_found`` if that column exists."""
    measures = {
        "run_count": count(EXPECTED_GAIN),
        "avg_expected_gain": avg(EXPECTED_GAIN),
    }
    if "arrests_found" in performance.columns:
        measures["avg_arrests_found"] = avg("arrests_found")
    return build_worksheet(
        performance, ["model_name"], measures, largest_first="avg_expected_gain"
    )


def strong_scaling(scaling: DataFrame) -> DataFrame:
    """Return strong scaling runtime and efficiency by worker count."""
    measures = {
        "run_count": count("*"),
        "avg_runtime_sec": avg("runtime_sec"),
        "sum_efficiency": F.sum("efficiency"),
        "avg_efficiency": avg("efficiency"),
    }
    return build_worksheet(
        _drop_null_runtimes(scaling),
        ["workers"],
        measures,
        members={"test_type": [STRONG_SCALING]},
    )


def weak_scaling(scaling: DataFrame) -> DataFrame:
    """Return weak scaling runtime by worker count."""
    measures = {"run_count": count("*"), "avg_runtime_sec": avg("runtime_sec")}
    return build_worksheet(
        _drop_null_runtimes(scaling),
        ["workers"],
        measures,
        members={"test_type": [WEAK_SCALING]},
    )


def cost_growth(scaling: DataFrame) -> DataFrame:
    """Return the total cost index by test type and worker count."""
    measures = {"run_count": count("*"), "sum_cost_index": F.sum("cost_index")}
    return build_worksheet(
        _drop_null_runtimes(scaling), ["test_type", "workers"], measures
    )


def _drop_null_runtimes(scaling: DataFrame) -> DataFrame:
    return scaling.filter(col("runtime_sec").isNotNull())
