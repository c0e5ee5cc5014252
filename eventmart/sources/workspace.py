"""Output paths, intermediate storage and shuffle partition tuning."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventmart.session import session_settings
from eventmart.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    join_path,
    exists,
    get_fs_and_path,
    move,
    get_total_bytes,
)

# Stored data expands severalfold in a shuffle. Beyond the maximum, spilling is cheaper than adding partitions.
STORED_BYTES_PER_PARTITION = 64 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 50_000

# A narrow record takes about 20 bytes on disk, but several hundred in memory when sorted or grouped by id.
RECORD_BYTES_PER_PARTITION = 8 * 1024 * 1024
RECORD_BYTES_PER_TASK = 24 * 1024 * 1024

ARCHIVE_FOLDER = "_retired"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session that names none is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventmart-"))
    return sc.getCheckpointDir()


def make_unique_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return join_path(parent or get_shared_folder(spark), f"{purpose}-{uuid4().hex}")


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a new folder that is deleted on success and left in place on failure.

    This is the only place where the library deletes data, and it deletes only the folder it just created.
    """
    folder = make_unique_path(spark, purpose, parent)
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    yield folder
    # Delete the success marker first so that a partially deleted folder never appears committed.
    fs.delete(get_fs_and_path(spark, join_path(folder, SUCCESS_MARKER))[1], False)
    fs.delete(hadoop_path, True)


def archive_output(
    spark: SparkSession, output: str, parts: Iterable[str] = ("",)
) -> None:
    """Archive a previous output, or selected subfolders of it, without deleting any data.

    The data is moved to a ``_retired`` folder next to the output, where an operator can restore or expire it.
    """
    fs, hadoop_path = get_fs_and_path(spark, output)
    qualified_path = fs.makeQualified(hadoop_path)
    archive_dir = make_unique_path(
        spark,
        qualified_path.getName(),
        join_path(qualified_path.getParent().toString(), ARCHIVE_FOLDER),
    )
    for part in parts:
        if exists(spark, join_path(output, part)):
            move(spark, join_path(output, part), join_path(archive_dir, part))


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` in the shared folder to truncate its lineage, preserving its partitioning."""
    spark = frame.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet and read it back, so it is computed once and survives executor loss."""
    frame.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` in the shared folder for the duration of the ``with`` block."""
    with scratch_folder(frame.sparkSession, purpose) as folder:
        yield materialize_as_parquet(frame, folder)


def tune_shuffle_partitions(
    spark: SparkSession, path: str | None
) -> AbstractContextManager:
    """Temporarily increase the shuffle partition count if it is too low for the data at ``path``.

    Adaptive query execution (AQE) coalesces small partitions, but never splits those of an aggregation.
    """
    key = "spark.sql.shuffle.partitions"
    num_partitions = (
        min(
            get_total_bytes(spark, path) // STORED_BYTES_PER_PARTITION,
            MAX_SHUFFLE_PARTITIONS,
        )
        if path
        else 0
    )
    return session_settings(spark, {key: max(num_partitions, int(spark.conf.get(key)))})


def tune_shuffle_task_size(
    spark: SparkSession, path: str | None
) -> AbstractContextManager:
    """Temporarily cap task size for grouping the narrow records at ``path`` by id, so task count scales with input.

    Adding partitions is not enough, since AQE coalesces them again based on their compressed size.
    Session settings that already produce smaller tasks are preserved.
    """
    key = "spark.sql.shuffle.partitions"
    num_partitions = (
        min(
            get_total_bytes(spark, path) // RECORD_BYTES_PER_PARTITION,
            MAX_SHUFFLE_PARTITIONS,
        )
        if path
        else 0
    )
    settings = {key: max(num_partitions, int(spark.conf.get(key)))}
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for size_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        if parse_bytes(spark.conf.get(size_key, None) or "64m") > RECORD_BYTES_PER_TASK:
            settings[size_key] = RECORD_BYTES_PER_TASK
    return session_settings(spark, settings)


@dataclass(frozen=True)
class Outputs:
    """The layout of an output folder."""

    root: str

    @classmethod
    def of_job(cls, spark: SparkSession, job: str, output_dir: str | None) -> "Outputs":
        """Return a layout rooted at ``output_dir``, defaulting to a unique path in the shared folder."""
        return cls(output_dir or make_unique_path(spark, job))

    def path(self, *names: str) -> str:
        return join_path(self.root, *names)

    @property
    def store(self) -> str:
        return self.path("store")

    @property
    def snapshot(self) -> str:
        return self.path("snapshot")

    @property
    def actions(self) -> str:
        return self.path("merge_actions")

    @property
    def exports(self) -> str:
        return self.path("exports")

    @property
    def stable(self) -> str:
        return self.path("stable")

    def export(self, name: str) -> str:
        return join_path(self.exports, name)

    def stable_file(self, name: str) -> str:
        return join_path(self.stable, f"{name}.csv")

    def model(self, name: str) -> str:
        return self.path("models", name)
