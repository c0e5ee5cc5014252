"""Jobs that compute dashboard sheets over all incidents and past runs, from source tables or published marts."""

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from eventmart.jobs.evaluation import (
    EXACT_AUC_SQL,
    POSITIVE_CLASS_METRICS_SQL,
    WEIGHTED_METRICS_SQL,
)
from eventmart.jobs.monitoring import SCALING_METRICS_SQL, scaling_metrics
from eventmart.operators import worksheets
from eventmart.operators.confusion import compute_confusion_matrix, with_mart_metrics
from eventmart.operators.insights import share_within, aggregate_totals
from eventmart.operators.ranking import MODEL_KEYS, clean_scores
from eventmart.operators.roc import compute_roc_auc
from eventmart.plans.dashboards import (
    SHEET_LAYOUTS,
    SHEET_SERIES,
    unpivot_to_marks,
    build_published_sheets,
)
from eventmart.plans.marts import export_business, export_quality
from eventmart.schema import EXPORT_SCHEMAS, MODEL_EXPORT, SCALING_EXPORT
from eventmart.session import run_concurrently
from eventmart.sources.csv_files import write_export
from eventmart.sources.publish import publish_exports
from eventmart.sources.tables import (
    read_families_or_default,
    read_incidents,
    read_scores,
    read_table,
)
from eventmart.sources.workspace import Outputs

RECENT_YEARS = (2024, 2026)


def _compute_year_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_totals(read_incidents(spark, tables_dir), "year", "primary_type")


def _compute_test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_mart_metrics(
        compute_confusion_matrix(read_scores(spark, tables_dir, "test"), MODEL_KEYS)
    )


def _compute_test_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_scores = read_table(spark, tables_dir, "model_scores")
    auc_metrics = compute_roc_auc(
        clean_scores(raw_scores, "test"), MODEL_KEYS, source=raw_scores
    )
    return auc_metrics.select(*MODEL_KEYS, col("auc").alias("test_auc"))


TEST_METRICS_SQL = f"""
SELECT *, model_name = 'baseline_logistic' AS is_baseline
FROM ({POSITIVE_CLASS_METRICS_SQL}) JOIN ({WEIGHTED_METRICS_SQL}) USING (run_id, model_name, split) WHERE split = 'test'
"""


def dashboard_quality_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the row count, arrest rate and domestic rate for the selected years."""
    yearly = aggregate_totals(
        read_incidents(spark, tables_dir), "year"
    ).withColumnRenamed("crime_count", "row_count")
    # Cast year to string last so the year filter can be pushed down to skip row groups.
    sheet = worksheets.quality_trends(
        yearly, [int(year) for year in worksheets.SELECTED_YEARS]
    )
    return sheet.withColumn("year", col("year").cast("string"))


QUALITY_TRENDS_SQL = f"""
SELECT year::VARCHAR AS year, count(*) AS row_count, avg(arrest_label) AS arrest_rate,
       avg(domestic_int) AS domestic_rate
FROM incident_store WHERE year::VARCHAR IN {worksheets.SELECTED_YEARS} GROUP BY ALL
"""


def dashboard_top_crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank offence types by incident count, for all years and for recent years."""
    return worksheets.top_crimes(
        _compute_year_type_totals(spark, tables_dir), [None, RECENT_YEARS]
    )


TOP_CRIMES_SQL = """
SELECT year_range, primary_type, count(*) AS crime_count,
       row_number() OVER (PARTITION BY year_range ORDER BY count(*) DESC, primary_type)::INT AS position
FROM (SELECT 'all' AS year_range, primary_type FROM incident_store
      UNION ALL SELECT '2024-2026', primary_type FROM incident_store WHERE year BETWEEN 2024 AND 2026)
GROUP BY year_range, primary_type
"""


def dashboard_crime_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the yearly incident count across the selected offence types as a single series."""
    return worksheets.crime_trend(_compute_year_type_totals(spark, tables_dir))


CRIME_TREND_SQL = f"""
SELECT year, count(*) AS crime_count FROM incident_store
WHERE primary_type IN {worksheets.SELECTED_TYPES} GROUP BY year
"""


def dashboard_crime_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each offence type's mean yearly share and its share weighted by yearly incident count."""
    shares = _compute_year_type_totals(spark, tables_dir).withColumn(
        "crime_share_pct", share_within("year")
    )
    return worksheets.crime_share(shares)


CRIME_SHARE_SQL = """
SELECT primary_type, count(*) AS year_count, avg(share) AS avg_share_pct,
       sum(n) / (SELECT count(*) FROM incident_store) * 100 AS weighted_share_pct
FROM (SELECT primary_type, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY year) * 100 AS share
      FROM incident_store GROUP BY year, primary_type)
GROUP BY primary_type ORDER BY avg_share_pct DESC
"""


def dashboard_model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's mean test ROC AUC across past runs."""
    return worksheets.model_auc(_compute_test_auc(spark, tables_dir))


MODEL_AUC_SQL = f"""
SELECT model_name, count(auc) AS run_count, avg(auc) AS avg_test_auc
FROM ({EXACT_AUC_SQL}) WHERE split = 'test' GROUP BY model_name ORDER BY avg_test_auc DESC NULLS LAST
"""


def dashboard_model_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's mean test F1, precision and recall across past runs."""
    return worksheets.model_f1(_compute_test_metrics(spark, tables_dir))


MODEL_F1_SQL = f"""
SELECT model_name, count(*) AS run_count, avg(if(is_baseline, positive_f1, weighted_f1)) AS avg_test_f1,
       avg(if(is_baseline, positive_precision, weighted_precision)) AS avg_test_precision,
       avg(if(is_baseline, positive_recall, weighted_recall)) AS avg_test_recall
FROM ({TEST_METRICS_SQL}) GROUP BY model_name ORDER BY avg_test_f1 DESC
"""


def dashboard_business_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's mean expected arrest gain and mean true positive count across past runs."""
    return worksheets.business_impact(_compute_test_metrics(spark, tables_dir))


BUSINESS_IMPACT_SQL = f"""
SELECT model_name, count(*) AS run_count,
       avg(if(is_baseline, tp, weighted_recall * (tp + fn))) AS avg_expected_gain, avg(tp) AS avg_arrests_found
FROM ({TEST_METRICS_SQL}) GROUP BY model_name ORDER BY avg_expected_gain DESC
"""


def dashboard_strong_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate strong scaling runtime and efficiency by worker count across past runs."""
    return worksheets.strong_scaling(scaling_metrics(spark, tables_dir))


STRONG_SCALING_SQL = f"""
SELECT workers, count(*) AS run_count, avg(runtime_sec) AS avg_runtime_sec,
       sum(efficiency) AS sum_efficiency, avg(efficiency) AS avg_efficiency
FROM ({SCALING_METRICS_SQL}) WHERE test_type = 'strong_scaling' AND runtime_sec IS NOT NULL GROUP BY workers
"""


def dashboard_weak_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate weak scaling runtime by worker count across past runs."""
    return worksheets.weak_scaling(scaling_metrics(spark, tables_dir))


WEAK_SCALING_SQL = f"""
SELECT workers, count(*) AS run_count, avg(runtime_sec) AS avg_runtime_sec
FROM ({SCALING_METRICS_SQL}) WHERE test_type = 'weak_scaling' AND runtime_sec IS NOT NULL GROUP BY workers
"""


def dashboard_cost_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the cost index by test type and worker count across past runs."""
    return worksheets.cost_growth(scaling_metrics(spark, tables_dir))


COST_GROWTH_SQL = f"""
SELECT test_type, workers, count(*) AS run_count, sum(cost_index) AS sum_cost_index
FROM ({SCALING_METRICS_SQL}) WHERE runtime_sec IS NOT NULL GROUP BY test_type, workers
"""


def published_dashboards(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    years: tuple[int, int] | None = None,
    types: Sequence[str] = worksheets.SELECTED_TYPES,
    quality_years: Sequence[int] | None = None,
) -> DataFrame:
    """Publish the four marts across all past runs, then compute every dashboard sheet from the published files only.

    Mart columns with no corresponding data in the source tables are left null.
    """
    outputs = Outputs.of_job(spark, "dashboards", output_dir)
    incidents = read_incidents(spark, tables_dir)
    test_metrics = _compute_test_metrics(spark, tables_dir).join(
        _compute_test_auc(spark, tables_dir), list(MODEL_KEYS)
    )
    model_mart = test_metrics.to(StructType.fromDDL(EXPORT_SCHEMAS[MODEL_EXPORT]))
    scaling_mart = scaling_metrics(spark, tables_dir).to(
        StructType.fromDDL(EXPORT_SCHEMAS[SCALING_EXPORT])
    )
    export_tasks = [
        partial(export_quality, incidents, outputs),
        partial(
            export_business,
            incidents,
            read_families_or_default(spark, tables_dir),
            outputs,
        ),
        partial(
            write_export, model_mart, outputs, MODEL_EXPORT, ["model_name", "test_auc"]
        ),
        partial(
            write_export,
            scaling_mart,
            outputs,
            SCALING_EXPORT,
            ["test_type", "workers"],
        ),
    ]
    run_concurrently(spark, call, export_tasks)
    publish_exports(spark, outputs.exports, outputs.stable)
    return unpivot_to_marks(
        build_published_sheets(spark, outputs, years, types, quality_years)
    )


_SHEETS_SQL = {
    "quality_trends": QUALITY_TRENDS_SQL,
    "model_auc": MODEL_AUC_SQL,
    "model_f1": MODEL_F1_SQL,
    "business_impact": BUSINESS_IMPACT_SQL,
    "top_crimes": f"FROM ({TOP_CRIMES_SQL}) WHERE year_range = 'all'",
    "crime_trend": CRIME_TREND_SQL,
    "crime_share": CRIME_SHARE_SQL,
    "strong_scaling": STRONG_SCALING_SQL,
    "weak_scaling": WEAK_SCALING_SQL,
    "cost_growth": COST_GROWTH_SQL,
}

SHEET_MARKS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS sheet, '{measure}' AS measure, {SHEET_SERIES.get(name, "''")} AS series,
               {axis}::VARCHAR AS label, {measure}::DOUBLE AS value FROM ({_SHEETS_SQL[name]})"""
    for name, (axis, measures) in SHEET_LAYOUTS.items()
    for measure in measures
)
