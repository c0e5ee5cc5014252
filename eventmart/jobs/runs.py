"""Jobs that run the batch pipeline end to end on the feed and reconcile its outputs."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from eventmart.jobs.ingestion import CLEAN_INCIDENTS_SQL
from eventmart.plans.batch import (
    ALL_STEPS,
    STEPS_WITHOUT_SWEEP,
    RunSettings,
    business_step,
    quality_step,
    run_batch,
)
from eventmart.plans.run_log import RunLog
from eventmart.plans.timing import PARTITIONS_PER_WORKER
from eventmart.schema import (
    BUSINESS_EXPORT,
    LOG_EXPORT,
    MODEL_EXPORT,
    QUALITY_EXPORT,
    SCALING_EXPORT,
)
from eventmart.sources.csv_files import read_csv, read_published
from eventmart.sources.raw import Source
from eventmart.sources.tables import table_path
from eventmart.sources.workspace import Outputs


class SimulatedFailure(Exception):
    """Raised to abort the first run of a failure recovery test."""


def full_batch_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_rows: int = 0,
    snapshot_rows: int = 0,
    sample_fraction: float = 1.0,
    partitions_per_worker: int = PARTITIONS_PER_WORKER,
    sweep: bool = True,
) -> DataFrame:
    """Run the pipeline from raw feed to published files, then read back each output and return its row count."""
    limits = {
        "max_rows": max_rows,
        "snapshot_rows": snapshot_rows,
        "sample_fraction": sample_fraction,
    }
    settings = _build_run_settings(
        spark,
        tables_dir,
        output_dir,
        partitions_per_worker=partitions_per_worker,
        **limits,
    )
    store_df = run_batch(spark, settings, ALL_STEPS if sweep else STEPS_WITHOUT_SWEEP)
    output_dfs = {
        "snapshot": read_csv(spark, settings.outputs.snapshot, store_df.schema),
        "store": store_df,
    }
    for name in (
        QUALITY_EXPORT,
        MODEL_EXPORT,
        BUSINESS_EXPORT,
        SCALING_EXPORT,
        LOG_EXPORT,
    ):
        if sweep or name != SCALING_EXPORT:
            output_dfs[name] = read_published(spark, settings.outputs, name)
    row_counts = (
        df.agg(lit(name).alias("output_name"), count("*").alias("row_count"))
        for name, df in output_dfs.items()
    )
    return reduce(DataFrame.unionByName, row_counts)


def rerun_after_stop(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test failure recovery: abort a run after its first mart, rerun it and reconcile the outputs.

    Returns yearly incident counts from the store, the quality mart and the business mart.
    """

    def inject_failure(
        incidents: DataFrame, settings: RunSettings, log: RunLog
    ) -> None:
        raise SimulatedFailure("Stopped on purpose by the restart drill")

    settings = _build_run_settings(spark, tables_dir, output_dir)
    with suppress(SimulatedFailure):
        run_batch(spark, settings, [quality_step, inject_failure, business_step])
    store_df = run_batch(spark, settings, [quality_step, business_step])

    quality, business = (
        read_published(spark, settings.outputs, name)
        for name in (QUALITY_EXPORT, BUSINESS_EXPORT)
    )
    quality_counts = quality.selectExpr(
        "try_cast(year AS int) AS year", "row_count AS quality_rows"
    )
    return (
        store_df.groupBy("year")
        .agg(count("*").alias("store_rows"))
        .join(quality_counts.dropna(), "year", "full")
        .join(
            business.groupBy("year").agg(F.sum("crime_count").alias("business_rows")),
            "year",
            "full",
        )
    )


RECONCILED_YEARS_SQL = f"""
SELECT year, count(*) AS store_rows, count(*) AS quality_rows, count(*) AS business_rows
FROM ({CLEAN_INCIDENTS_SQL}) GROUP BY year
"""


def _build_run_settings(
    spark: SparkSession, tables_dir: str, output_dir: str | None, **limits: float
) -> RunSettings:
    return RunSettings(
        source=Source(
            table_path(tables_dir, "incident_feed"), "parquet", allow_built_in=False
        ),
        output_dir=Outputs.of_job(spark, "batch", output_dir).root,
        families_path=table_path(tables_dir, "crime_families"),
        **limits,
    )
