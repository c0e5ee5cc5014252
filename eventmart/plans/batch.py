"""Batch pipeline that turns raw records into the store, marts, models, scaling metrics, run log and published files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventmart.functions.dates import timestamp_literal, utc_now
from eventmart.functions.scrub import DEFAULT_PROJECT_ROOT
from eventmart.models.comparison import score_holdout
from eventmart.operators.capping import limit_feed, get_latest_rows
from eventmart.operators.cleaning import clean_incidents, normalize_columns
from eventmart.operators.log_entries import FIRST_STEP, STORAGE_STEP
from eventmart.operators.sampling import sample_training_data
from eventmart.plans.marts import (
    export_business,
    export_models,
    export_quality,
    export_scaling,
)
from eventmart.plans.run_log import RunLog
from eventmart.plans.timing import PARTITIONS_PER_WORKER, run_scaling_sweep
from eventmart.schema import MODEL_EXPORT
from eventmart.session import balance_small_file_tasks, run_concurrently
from eventmart.sources.csv_files import read_export, write_csv
from eventmart.sources.publish import publish_exports
from eventmart.sources.raw import Source, open_source
from eventmart.sources.store import read_store, write_store
from eventmart.sources.tables import append_to_table, read_families
from eventmart.sources.workspace import Outputs, tune_shuffle_task_size


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a batch run. By default the entire input is processed.

    Attributes:
        source: the source of the raw records.
        output_dir: the directory whose outputs the run overwrites.
        families_path: a Parquet table mapping offence types to families; defaults to the built-in mapping.
        max_rows: ingest only this many of the most recently received records; 0 for no limit.
        snapshot_rows: write only this many of the latest incidents to the CSV snapshot; 0 for no limit.
        sample_fraction: the fraction of incidents used to train and test the models.
        partitions_per_worker: the number of partitions per worker in the scaling sweep.
        history_dir: a directory of tables to which the run appends its log, timings and holdout scores.
        project_root: the local path that is masked as ``<project>`` in the exported log.
    """

    source: Source
    output_dir: str
    families_path: str | None = None
    max_rows: int = 0
    snapshot_rows: int = 0
    sample_fraction: float = 1.0
    partitions_per_worker: int = PARTITIONS_PER_WORKER
    history_dir: str | None = None
    project_root: str = DEFAULT_PROJECT_ROOT

    def __post_init__(self) -> None:
        if not 0 < self.sample_fraction <= 1:
            raise ValueError(
                f"sample_fraction must be above 0 and at most 1, not {self.sample_fraction}"
            )

    @property
    def outputs(self) -> Outputs:
        return Outputs(self.output_dir)


# A step builds some of the run's exports from the stored incidents.
Step = Callable[[DataFrame, RunSettings, RunLog], None]


def ingest(spark: SparkSession, settings: RunSettings, log: RunLog) -> DataFrame:
    """Read and clean incidents from the first available source. Fails fast if a required column is missing."""
    raw = open_source(spark, settings.source, settings.outputs)
    records = limit_feed(normalize_columns(raw.records), settings.max_rows)
    log.record(FIRST_STEP, raw.origin, raw.status, raw.details)
    return clean_incidents(records, raw.recency)


def store(
    incidents: DataFrame, outputs: Outputs, log: RunLog, snapshot_rows: int = 0
) -> DataFrame:
    """Overwrite the store and the gzipped CSV snapshot, and return the stored incidents.

    Downstream steps read from the store, so the source is cleaned only once and all outputs are consistent.
    """
    write_store(incidents, outputs.store)
    stored = read_store(incidents.sparkSession, outputs.store, incidents.schema)
    with balance_small_file_tasks(incidents.sparkSession):
        write_csv(
            get_latest_rows(stored, "date_ts", ["id"], snapshot_rows),
            outputs.snapshot,
            compressed=True,
        )
    log.record(STORAGE_STEP, "store")
    return stored


def quality_step(incidents: DataFrame, settings: RunSettings, log: RunLog) -> None:
    """Export the data-quality mart."""
    export_quality(incidents, settings.outputs)


def business_step(incidents: DataFrame, settings: RunSettings, log: RunLog) -> None:
    """Export the business mart."""
    export_business(
        incidents,
        read_families(incidents.sparkSession, settings.families_path),
        settings.outputs,
    )


def model_step(incidents: DataFrame, settings: RunSettings, log: RunLog) -> None:
    """Train and save the models, and export the model comparison."""
    fraction = settings.sample_fraction
    sample = sample_training_data(incidents, fraction) if fraction < 1 else incidents
    comparison = export_models(sample, settings.outputs, log.run_id)
    if settings.history_dir:
        scored_at = timestamp_literal(utc_now())
        for name, model in comparison.models.items():
            scores = score_holdout(
                comparison.split_incidents, "id", log.run_id, name, model
            )
            append_to_table(
                scores.withColumn("scored_at", scored_at),
                settings.history_dir,
                "model_scores",
            )


def scaling_step(incidents: DataFrame, settings: RunSettings, log: RunLog) -> None:
    """Run the scaling sweep and export its timings. Nothing else should run concurrently."""
    timings = run_scaling_sweep(
        incidents, log.run_id, partitions_per_worker=settings.partitions_per_worker
    )
    export_scaling(timings, settings.outputs)
    if settings.history_dir:
        append_to_table(timings, settings.history_dir, "scaling_timings")


def closing_step(incidents: DataFrame, settings: RunSettings, log: RunLog) -> None:
    """Log the run's completion and its best model."""
    log.record_best_model(
        read_export(incidents.sparkSession, settings.outputs, MODEL_EXPORT)
    )


def make_parallel_step(*steps: Step) -> Step:
    """Combine independent steps into a single step that runs them concurrently."""

    def run_all(incidents: DataFrame, settings: RunSettings, log: RunLog) -> None:
        run_concurrently(
            incidents.sparkSession, lambda step: step(incidents, settings, log), steps
        )

    return run_all


ALL_STEPS = (
    make_parallel_step(model_step, quality_step, business_step),
    scaling_step,
    closing_step,
)
# The sweep only benchmarks the cluster, and shuffles the full dataset several times to do so.
STEPS_WITHOUT_SWEEP = tuple(step for step in ALL_STEPS if step is not scaling_step)


def run_batch(
    spark: SparkSession, settings: RunSettings, steps: Sequence[Step] = ALL_STEPS
) -> DataFrame:
    """Ingest, store, run the steps and publish; return the stored incidents.

    Every output is fully overwritten, so an interrupted run is safe to rerun. The stable files
    are updated only after all steps have succeeded. Exceptions are logged and re-raised.
    """
    outputs = settings.outputs
    log = RunLog(spark, outputs, settings.project_root)
    try:
        with log.reporting_failure(), tune_shuffle_task_size(
            spark, settings.source.path
        ):
            incidents = store(
                ingest(spark, settings, log), outputs, log, settings.snapshot_rows
            )
            for step in steps:
                step(incidents, settings, log)
            log.export()
            publish_exports(spark, outputs.exports, outputs.stable)
    finally:
        if settings.history_dir:
            append_to_table(log.entries(), settings.history_dir, "lineage_events")
    return incidents
