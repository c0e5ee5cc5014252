"""Build the four dashboards from the files published by the latest completed run."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventmart.operators import worksheets
from eventmart.schema import (
    BUSINESS_EXPORT,
    MODEL_EXPORT,
    QUALITY_EXPORT,
    SCALING_EXPORT,
)
from eventmart.sources.csv_files import read_published
from eventmart.sources.workspace import Outputs

# The axis column and plotted measures of each worksheet.
SHEET_LAYOUTS = {
    "quality_trends": ("year", ["row_count", "arrest_rate", "domestic_rate"]),
    "model_auc": ("model_name", ["avg_test_auc"]),
    "model_f1": (
        "model_name",
        ["avg_test_f1", "avg_test_precision", "avg_test_recall"],
    ),
    "business_impact": ("model_name", ["avg_expected_gain"]),
    "top_crimes": ("primary_type", ["crime_count"]),
    "crime_trend": ("year", ["crime_count"]),
    "crime_share": ("primary_type", ["avg_share_pct"]),
    "strong_scaling": ("workers", ["avg_runtime_sec", "sum_efficiency"]),
    "weak_scaling": ("workers", ["avg_runtime_sec"]),
    "cost_growth": ("workers", ["sum_cost_index"]),
}
SHEET_SERIES = {"cost_growth": "test_type"}


def build_published_sheets(
    spark: SparkSession,
    outputs: Outputs,
    years: tuple[int, int] | None = None,
    types: Sequence[str] = worksheets.SELECTED_TYPES,
    quality_years: Sequence[int] | None = None,
) -> dict[str, DataFrame]:
    """Build all worksheets from the published marts, keyed by name.

    Filters apply to specific sheets: the inclusive ``years`` range to ``quality_trends`` and ``top_crimes``,
    and ``types`` to ``crime_trend``. ``quality_years`` overrides the range with individual years for ``quality_trends``.
    """
    quality, models, business, scaling = (
        read_published(spark, outputs, name)
        for name in (QUALITY_EXPORT, MODEL_EXPORT, BUSINESS_EXPORT, SCALING_EXPORT)
    )
    if quality_years is None:
        quality_years = (
            range(years[0], years[1] + 1) if years else worksheets.SELECTED_YEARS
        )
    return {
        "quality_trends": worksheets.quality_trends(
            quality, [str(year) for year in quality_years]
        ),
        "model_auc": worksheets.model_auc(models),
        "model_f1": worksheets.model_f1(models),
        "business_impact": worksheets.business_impact(models),
        "top_crimes": worksheets.top_crimes(business, [years]),
        "crime_trend": worksheets.crime_trend(business, types),
        "crime_share": worksheets.crime_share(business),
        "strong_scaling": worksheets.strong_scaling(scaling),
        "weak_scaling": worksheets.weak_scaling(scaling),
        "cost_growth": worksheets.cost_growth(scaling),
    }


def unpivot_to_marks(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all worksheets into one table with a row per plotted value, preserving sheet and row order."""

    def unpivot_sheet(name: str) -> DataFrame:
        axis, measures = SHEET_LAYOUTS[name]
        series = col(SHEET_SERIES[name]) if name in SHEET_SERIES else lit("")
        id_cols = series.alias("series"), col(axis).cast("string").alias("label")
        wide_df = sheets[name].select(
            *id_cols, *(col(measure).cast("double") for measure in measures)
        )
        long_df = wide_df.unpivot(["series", "label"], measures, "measure", "value")
        return long_df.select(
            lit(name).alias("sheet"), "measure", "series", "label", "value"
        )

    return reduce(DataFrame.union, map(unpivot_sheet, sheets))
