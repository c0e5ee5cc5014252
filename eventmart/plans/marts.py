"""Build the four dashboard marts from clean incidents. Each exporter overwrites its export and returns the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from eventmart.functions.dates import utc_now
from eventmart.models.comparison import ModelComparison, compare_models
from eventmart.operators.changes import with_rates
from eventmart.operators.insights import compute_business_insights, aggregate_totals
from eventmart.operators.quality import compute_quality_by_year
from eventmart.operators.scaling import with_scaling_metrics
from eventmart.schema import (
    BUSINESS_EXPORT,
    LABEL_COLUMN,
    MODEL_EXPORT,
    QUALITY_EXPORT,
    SCALING_EXPORT,
)
from eventmart.sources.csv_files import write_export
from eventmart.sources.publish import publish_exports
from eventmart.sources.store import read_store
from eventmart.sources.workspace import Outputs, tune_shuffle_task_size


def export_quality(incidents: DataFrame, outputs: Outputs) -> DataFrame:
    """Export the data-quality mart, sorted by year with the total row last.

    Repartitions first: clean ids are unique, so map-side aggregation would shuffle two wide rows per narrow input row.
    """
    repartitioned = incidents.select(
        "id", "date_ts", LABEL_COLUMN, "domestic_int"
    ).repartition("id")
    return write_export(
        compute_quality_by_year(repartitioned), outputs, QUALITY_EXPORT, ["year"]
    )


def export_business(
    incidents: DataFrame, families: DataFrame, outputs: Outputs
) -> DataFrame:
    """Export the business mart, sorted by year descending and then by rank."""
    return export_business_totals(
        aggregate_totals(incidents, "year", "primary_type"), families, outputs
    )


def export_business_totals(
    yearly_totals: DataFrame, families: DataFrame, outputs: Outputs
) -> DataFrame:
    """Export the business mart from counts and rates pre-aggregated by year and type."""
    sort_cols = [desc("year"), "rank_in_year"]
    return write_export(
        compute_business_insights(yearly_totals, families),
        outputs,
        BUSINESS_EXPORT,
        sort_cols,
    )


def publish_business_totals(
    totals: DataFrame, families: DataFrame, outputs: Outputs
) -> DataFrame:
    """Export the business mart from running totals and publish it immediately."""
    mart = export_business_totals(with_rates(totals), families, outputs)
    publish_exports(
        totals.sparkSession, outputs.exports, outputs.stable, only=[BUSINESS_EXPORT]
    )
    return mart


def export_models(
    incidents: DataFrame, outputs: Outputs, run_id: int
) -> ModelComparison:
    """Train and save the classifiers, and export the model mart sorted by rank."""
    comparison = compare_models(incidents, outputs.model, run_id, utc_now())
    mart = write_export(
        comparison.mart, outputs, MODEL_EXPORT, ["auc_rank", "model_name"]
    )
    return comparison._replace(mart=mart)


def export_scaling(timings: DataFrame, outputs: Outputs) -> DataFrame:
    """Export the scalability mart from the timings of a single sweep."""
    return write_export(
        with_scaling_metrics(timings), outputs, SCALING_EXPORT, ["test_type", "workers"]
    )


def republish_marts(spark: SparkSession, outputs: Outputs, families: DataFrame) -> None:
    """Rebuild and publish the quality and business marts from the current store, without training any models."""
    with tune_shuffle_task_size(spark, outputs.store):
        incidents = read_store(spark, outputs.store)
        export_quality(incidents, outputs)
        export_business(incidents, families, outputs)
    publish_exports(
        spark, outputs.exports, outputs.stable, only=[QUALITY_EXPORT, BUSINESS_EXPORT]
    )
