"""Reports built from run log entries."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    substring,
    trunc,
    when,
)

from eventmart.functions.dates import seconds_between
from eventmart.functions.scrub import (
    LOCAL_PATH_PATTERNS,
    DEFAULT_PROJECT_ROOT,
    RUN_LOG_PATH_PATTERNS,
    hide_paths,
)

# Maximum error message length in the exported log, in characters, by status.
DETAIL_LIMITS = {"fallback": 300, "failed": 800}

# The steps that a complete run logs, in order.
FIRST_STEP, STORAGE_STEP, FINAL_STEP = RUN_STEPS = (
    "ingestion",
    "storage",
    "ml_scaling",
)


def format_for_export(
    log_df: DataFrame, project_root: str = DEFAULT_PROJECT_ROOT
) -> DataFrame:
    """Format ``details`` for a dashboard: replace nulls with empty strings, truncate errors and redact paths."""
    details = coalesce("details", lit(""))
    truncated = [
        when(col("status") == status, substring(details, 1, limit))
        for status, limit in DETAIL_LIMITS.items()
    ]
    return log_df.withColumn(
        "details",
        hide_paths(coalesce(*truncated, details), RUN_LOG_PATH_PATTERNS, project_root),
    )


def get_redacted_errors(
    log_df: DataFrame, attempts_df: DataFrame, project_root: str = DEFAULT_PROJECT_ROOT
) -> DataFrame:
    """Return every stored error message, untruncated, with all home directories and drive paths redacted."""
    errors_df = log_df.select(lit("lineage"), "run_id", "details").union(
        attempts_df.select(lit("source"), "file_id", "error")
    )
    return (
        errors_df.toDF("origin", "ref_id", "text")
        .filter(col("text").isNotNull())
        .withColumn(
            "scrubbed", hide_paths(col("text"), LOCAL_PATH_PATTERNS, project_root)
        )
        .withColumn("changed", col("scrubbed") != col("text"))
        .drop("text")
    )


def summarize_run_outcomes(log_df: DataFrame) -> DataFrame:
    """Summarize each run's outcome, last completed step and duration. Duplicate log entries count once."""
    step, status = col("step"), col("status")
    outcome = (
        when(bool_or(status == "failed"), "failed")
        .when(bool_or((step == FINAL_STEP) & (status == "success")), "complete")
        .otherwise("stopped")
    )
    return (
        log_df.distinct()
        .groupBy("run_id")
        .agg(
            outcome.alias("outcome"),
            bool_or(status == "fallback").alias("used_fallback"),
            F.max(when(status != "failed", struct("ts", "step")))["step"].alias(
                "last_step"
            ),
            count("*").alias("entry_count"),
            F.min("ts").alias("started_at"),
            seconds_between(F.min("ts"), F.max("ts")).alias("duration_sec"),
        )
    )


def summarize_durations_by_month(log_df: DataFrame) -> DataFrame:
    """Compute the run count and the mean and max duration in seconds, per step and month of completion.

    Steps are logged on completion, so a duration runs from the previous step's first entry to this step's first entry.
    """
    end_times_df = (
        log_df.filter(col("status") != "failed")
        .groupBy("run_id")
        .agg(
            *(
                F.min(when(col("step") == step, col("ts"))).alias(step)
                for step in RUN_STEPS
            )
        )
    )
    durations = (
        struct(
            trunc(col(step).cast("date"), "month").alias("month"),
            lit(step).alias("step"),
            seconds_between(col(prev_step), col(step)).alias("seconds"),
        )
        for prev_step, step in pairwise(RUN_STEPS)
    )
    return (
        end_times_df.select(inline(array(*durations)))
        .filter(col("seconds") >= 0)
        .groupBy("month", "step")
        .agg(
            count("*").alias("run_count"),
            avg("seconds").alias("avg_sec"),
            F.max("seconds").alias("max_sec"),
        )
    )
