"""Cost, speedup, efficiency and throughput of scaling sweeps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, when

from eventmart.schema import STRONG_SCALING


def compute_mean_runtimes(timings: DataFrame) -> DataFrame:
    """Deduplicate timings and compute the mean runtime per run, test type and worker count."""
    return (
        timings.distinct()
        .groupBy("run_id", "test_type", "workers")
        .agg(
            F.max("data_fraction").alias("data_fraction"),
            avg("runtime_sec").alias("runtime_sec"),
        )
    )


def with_scaling_metrics(runtimes: DataFrame) -> DataFrame:
    """Add scaling metrics, given one row per configuration. A null operand or zero divisor yields null.

    Speedup and efficiency are relative to the run's single-worker runtime. That is only meaningful for
    a fixed data size, so both are null for weak scaling.
    """
    runtime = col("runtime_sec")
    workers = col("workers")
    sweep_window = Window.partitionBy("run_id", "test_type")
    single_worker_runtime = F.max(when(workers == 1, runtime)).over(sweep_window)
    speedup = when(
        col("test_type") == STRONG_SCALING, try_divide(single_worker_runtime, runtime)
    )
    return runtimes.withColumns(
        {
            "cost_index": runtime * workers,
            "speedup": speedup,
            "efficiency": try_divide(speedup, workers),
            "throughput_proxy": try_divide("data_fraction", runtime),
        }
    )
