"""Per-run lineage log of completed steps, their sources and any failure."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventmart.functions.dates import utc_now
from eventmart.functions.scrub import DEFAULT_PROJECT_ROOT, hide_paths
from eventmart.operators.log_entries import FINAL_STEP, format_for_export
from eventmart.schema import LOG_EXPORT, TABLE_SCHEMAS
from eventmart.session import create_local_df
from eventmart.sources.csv_files import write_export
from eventmart.sources.workspace import Outputs

logger = logging.getLogger(__name__)


def new_run_id() -> int:
    """Return the current epoch time in microseconds, so that run ids increase over time."""
    return time.time_ns() // 1000


class RunLog:
    """Collects one log entry per step and exports them alongside the marts."""

    def __init__(
        self,
        spark: SparkSession,
        outputs: Outputs,
        project_root: str = DEFAULT_PROJECT_ROOT,
    ) -> None:
        self.run_id = new_run_id()
        self._spark = spark
        self._outputs = outputs
        self._project_root = project_root
        self._entries: list[tuple] = []

    def record(
        self, step: str, source: str, status: str = "success", details: str = ""
    ) -> None:
        """Append an entry with the current timestamp."""
        logger.info("Step %s: %s", step, status)
        self._entries.append((self.run_id, step, status, source, details, utc_now()))

    def record_best_model(self, model_mart: DataFrame) -> None:
        """Append the final entry of a successful run, naming the model that the mart flags as best."""
        self.record(
            FINAL_STEP,
            "models",
            details=f"best={model_mart.filter('best_model = 1').first().model_name}",
        )

    def entries(self) -> DataFrame:
        """Return the raw entries as a DataFrame with the ``lineage_events`` schema."""
        return create_local_df(
            self._spark, self._entries, TABLE_SCHEMAS["lineage_events"]
        )

    def export(self) -> None:
        """Overwrite the exported log, shortening errors and redacting all local paths."""
        export_df = format_for_export(self.entries(), self._project_root)
        export_df = export_df.withColumn(
            "details", hide_paths(export_df["details"], project_root=self._project_root)
        )
        write_export(export_df, self._outputs, LOG_EXPORT, ["ts"])

    @contextmanager
    def reporting_failure(self) -> Iterator["RunLog"]:
        """Record and export any exception or interrupt raised in the block, then re-raise it."""
        try:
            yield self
        except (Exception, KeyboardInterrupt) as error:
            self.record(
                "pipeline", "main", "failed", str(error) or type(error).__name__
            )
            try:
                self.export()
            except Exception:
                logger.exception("The log of the failed run could not be written")
            raise


@contextmanager
def logged_run(spark: SparkSession, outputs: Outputs) -> Iterator[RunLog]:
    """Yield a run log and export it on exit, whether the block succeeds or fails."""
    with RunLog(spark, outputs).reporting_failure() as run_log:
        yield run_log
        run_log.export()
