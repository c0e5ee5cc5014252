"""Benchmarks of standard aggregations: query profiling and the scaling sweep."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import lcm
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventmart.functions.dates import utc_now
from eventmart.functions.draws import deterministic_uniform
from eventmart.schema import (
    LABEL_COLUMN,
    PROFILE_EXPORT,
    STRONG_SCALING,
    TABLE_SCHEMAS,
    WEAK_SCALING,
)
from eventmart.session import create_local_df, persisted, session_settings
from eventmart.sources.csv_files import write_export
from eventmart.sources.publish import publish_exports
from eventmart.sources.store import read_store
from eventmart.sources.workspace import Outputs

Query = Callable[[DataFrame], DataFrame]

# The sweep simulates more workers by adding partitions; weak scaling also grows the input with the worker count.
WORKERS = (1, 2, 4)
PARTITIONS_PER_WORKER = 8
FRACTION_PER_WORKER = 0.25

TIMED_COLUMNS = ("year", "primary_type", LABEL_COLUMN)

# Timed queries aggregate to a few rows per task, so they gain nothing from adaptive query execution (AQE).
_SINGLE_JOB_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": 1,
}


def _count_by(*keys: str) -> Query:
    return lambda incidents: incidents.groupBy(*keys).count()


def _arrest_rate_by(*keys: str) -> Query:
    return lambda incidents: incidents.groupBy(*keys).avg(LABEL_COLUMN)


STANDARD_QUERIES = {
    "q1_year_count": _count_by("year"),
    "q2_type_count": _count_by("primary_type"),
    "q3_year_type": _arrest_rate_by("year", "primary_type"),
}

# Maps each test type to its query and expected bottleneck.
_SWEEPS = {
    STRONG_SCALING: (_count_by("year", "primary_type"), "shuffle"),
    WEAK_SCALING: (_arrest_rate_by("year"), "io+shuffle"),
}


def time_query(result_df: DataFrame) -> tuple[int, float]:
    """Collect an aggregate by year or offence type and return its row count and elapsed seconds.

    Using ``count()`` instead would let Spark prune the aggregate expressions being timed.
    """
    start_time = perf_counter()
    return len(result_df.collect()), perf_counter() - start_time


def profile_queries(
    incidents: DataFrame, queries: Mapping[str, Query] = STANDARD_QUERIES
) -> DataFrame:
    """Run the queries sequentially on the cached incidents and return the row count and runtime of each."""
    with _warm_cache(incidents) as cached_df:
        timings = [
            (name, *time_query(query(cached_df))) for name, query in queries.items()
        ]
    return create_local_df(
        incidents.sparkSession,
        timings,
        "query_name string, result_rows bigint, runtime_sec double",
    )


def run_profiler(spark: SparkSession, store_path: str, outputs: Outputs) -> DataFrame:
    """Time the standard queries against a store, then export and publish the timings.

    Raises ``FileNotFoundError`` if the store does not exist.
    """
    profile_df = profile_queries(
        read_store(spark, store_path, TABLE_SCHEMAS["incident_store"]).select(
            *TIMED_COLUMNS
        )
    )
    write_export(profile_df, outputs, PROFILE_EXPORT, ["query_name"])
    publish_exports(spark, outputs.exports, outputs.stable, only=[PROFILE_EXPORT])
    return profile_df


def run_scaling_sweep(
    incidents: DataFrame,
    run_id: int,
    worker_counts: Sequence[int] = WORKERS,
    partitions_per_worker: int = PARTITIONS_PER_WORKER,
) -> DataFrame:
    """Time strong and weak scaling per worker count and return ``scaling_timings`` rows plus ``bottleneck_hint``.

    The input columns are cached first, so that the timings reflect partitioning rather than storage I/O.
    Each incident is hashed into a bucket by id. Samples and partitions consist of whole buckets, so they are
    balanced and deterministic across retries, without the sort that round-robin repartitioning requires.
    On a large cluster, raise ``partitions_per_worker`` to the number of cores each simulated worker represents.
    """
    timings = []
    num_buckets = (
        lcm(*worker_counts) * partitions_per_worker * round(1 / FRACTION_PER_WORKER)
    )
    bucket = (
        (deterministic_uniform("id", "sample") * num_buckets).cast("int").alias("lot")
    )
    with _warm_cache(incidents.select(*TIMED_COLUMNS, bucket)) as cached_df:
        for test_type, (query, bottleneck) in _SWEEPS.items():
            for num_workers in worker_counts:
                fraction = (
                    1.0
                    if test_type == STRONG_SCALING
                    else min(1.0, FRACTION_PER_WORKER * num_workers)
                )
                sample_df = cached_df.filter(col("lot") < round(fraction * num_buckets))
                _, runtime_sec = time_query(
                    query(
                        sample_df.repartitionById(
                            num_workers * partitions_per_worker, col("lot")
                        )
                    )
                )
                timings.append(
                    (
                        run_id,
                        test_type,
                        num_workers,
                        fraction,
                        runtime_sec,
                        utc_now(),
                        bottleneck,
                    )
                )
    schema = f"{TABLE_SCHEMAS['scaling_timings']}, bottleneck_hint string"
    return create_local_df(incidents.sparkSession, timings, schema)


@contextmanager
def _warm_cache(incidents: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache and yield the incidents, so that query timings exclude storage I/O and session startup."""
    with persisted(incidents) as cached_df:
        cached_df.count()
        with session_settings(incidents.sparkSession, _SINGLE_JOB_CONF):
            yield cached_df
