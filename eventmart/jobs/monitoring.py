"""Jobs that monitor the pipeline's run log, performance and scalability."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.functions.scrub import DEFAULT_PROJECT_ROOT
from eventmart.operators.log_entries import (
    summarize_durations_by_month,
    format_for_export,
    summarize_run_outcomes,
    get_redacted_errors,
)
from eventmart.operators.scaling import compute_mean_runtimes, with_scaling_metrics
from eventmart.plans.marts import export_scaling
from eventmart.plans.run_log import new_run_id
from eventmart.plans.timing import (
    PARTITIONS_PER_WORKER,
    run_profiler,
    run_scaling_sweep,
)
from eventmart.schema import LOG_EXPORT
from eventmart.sources.csv_files import write_export
from eventmart.sources.tables import read_incidents, read_table, table_path
from eventmart.sources.workspace import Outputs

_TAIL_PATTERN = r"[^\t-\r\x{85}\p{Z}]+"


def lineage_log(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    project_root: str = DEFAULT_PROJECT_ROOT,
) -> DataFrame:
    """Export the log entries of all runs, truncating long error messages and redacting local paths."""
    log_entries = format_for_export(
        read_table(spark, tables_dir, "lineage_events"), project_root
    )
    exported_df = write_export(
        log_entries,
        Outputs.of_job(spark, "run-log", output_dir),
        LOG_EXPORT,
        order=None,
    )
    return exported_df.select("run_id", "step", "status", "details", "ts")


EXPORTED_LOG_SQL = rf"""
SELECT run_id, step, status, regexp_replace(regexp_replace(
           replace(coalesce(shortened, ''), '{DEFAULT_PROJECT_ROOT}', '<project>'),
           '/Users/{_TAIL_PATTERN}', '<path>', 'g'), '[A-Za-z]:\\\\{_TAIL_PATTERN}', '<path>', 'g') AS details, ts
FROM (SELECT *, CASE status WHEN 'fallback' THEN left(details, 300) WHEN 'failed' THEN left(details, 800)
                ELSE details END AS shortened FROM lineage_events)
"""


def scrub_paths(
    spark: SparkSession, tables_dir: str, project_root: str = DEFAULT_PROJECT_ROOT
) -> DataFrame:
    """Redact home directory and drive paths from all stored error messages, flagging the messages that changed."""
    log_entries, fetch_attempts = (
        read_table(spark, tables_dir, name)
        for name in ("lineage_events", "source_files")
    )
    return get_redacted_errors(log_entries, fetch_attempts, project_root)


SCRUBBED_ERRORS_SQL = rf"""
SELECT origin, ref_id, regexp_replace(regexp_replace(replace(text, '{DEFAULT_PROJECT_ROOT}', '<project>'),
           '(^|[^A-Za-z0-9])[A-Za-z]:[\\/]{_TAIL_PATTERN}', '\1<path>', 'g'),
           '/(Users|home|root)/{_TAIL_PATTERN}', '<path>', 'g') AS scrubbed, scrubbed <> text AS changed
FROM (SELECT 'lineage' AS origin, run_id AS ref_id, details AS text FROM lineage_events
      UNION ALL SELECT 'source', file_id, error FROM source_files)
WHERE text IS NOT NULL
"""


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each run's outcome, last completed step and duration from the run log."""
    return summarize_run_outcomes(read_table(spark, tables_dir, "lineage_events"))


RUN_OUTCOMES_SQL = """
SELECT run_id, CASE WHEN bool_or(status = 'failed') THEN 'failed'
                    WHEN bool_or(step = 'ml_scaling' AND status = 'success') THEN 'complete'
                    ELSE 'stopped' END AS outcome,
       bool_or(status = 'fallback') AS used_fallback,
       first(step ORDER BY ts DESC, step DESC) FILTER (status <> 'failed') AS last_step,
       count(*) AS entry_count, min(ts) AS started_at,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_sec
FROM (SELECT DISTINCT * FROM lineage_events) GROUP BY run_id
"""


def step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize logged storage and modelling step durations by month to identify performance regressions."""
    return summarize_durations_by_month(read_table(spark, tables_dir, "lineage_events"))


STEP_DURATIONS_SQL = """
WITH ends AS (
    SELECT run_id, step, list_position(['ingestion', 'storage', 'ml_scaling'], step) AS place, min(ts) AS ts
    FROM lineage_events WHERE status <> 'failed' GROUP BY ALL)
SELECT month, step, count(*) AS run_count, avg(elapsed) AS avg_sec, max(elapsed) AS max_sec
FROM (SELECT date_trunc('month', e.ts)::DATE AS month, e.step, (epoch_us(e.ts) - epoch_us(b.ts)) / 1e6 AS elapsed
      FROM ends e JOIN ends b ON b.run_id = e.run_id AND b.place = e.place - 1 AND b.ts <= e.ts)
GROUP BY month, step
"""


def scaling_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cost, speedup, efficiency and throughput for each configuration in the recorded scaling sweeps."""
    return with_scaling_metrics(
        compute_mean_runtimes(read_table(spark, tables_dir, "scaling_timings"))
    )


SCALING_METRICS_SQL = """
WITH s AS (
    SELECT run_id, test_type, workers, max(data_fraction) AS data_fraction, avg(runtime_sec) AS runtime_sec
    FROM (SELECT DISTINCT * FROM scaling_timings) GROUP BY ALL)
SELECT s.*, s.runtime_sec * s.workers AS cost_index, one.runtime_sec / nullif(s.runtime_sec, 0) AS speedup,
       speedup / nullif(s.workers, 0) AS efficiency, s.data_fraction / nullif(s.runtime_sec, 0) AS throughput_proxy
FROM s LEFT JOIN (FROM s WHERE workers = 1 AND test_type = 'strong_scaling') one
    ON one.run_id = s.run_id AND one.test_type = s.test_type
"""


def scalability_mart(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    partitions_per_worker: int = PARTITIONS_PER_WORKER,
) -> DataFrame:
    """Benchmark strong and weak scaling on the stored incidents and export cost, speedup and efficiency."""
    incidents = read_incidents(spark, tables_dir)
    timings = run_scaling_sweep(
        incidents, new_run_id(), partitions_per_worker=partitions_per_worker
    )
    return export_scaling(timings, Outputs.of_job(spark, "scalability", output_dir))


def performance_profile(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Benchmark three standard queries against the stored incidents and export the timings."""
    outputs = Outputs.of_job(spark, "profile", output_dir)
    return run_profiler(spark, table_path(tables_dir, "incident_store"), outputs)
