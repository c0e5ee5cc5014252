"""The four streaming queries. Each takes a stream of raw records and an output folder.

None uses a watermark, because corrections arrive months late and must still be applied. The sinks are
idempotent, so no records are lost or duplicated when Spark replays a micro-batch after a failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart.models.classifiers import load_model, with_probability
from eventmart.operators.cleaning import clean_incidents, get_valid_records
from eventmart.operators.quality import compute_quality_by_arrival_day
from eventmart.plans.marts import publish_business_totals
from eventmart.plans.merge import compact_store, upsert_into_store
from eventmart.plans.running_totals import RunningTotals
from eventmart.schema import VERSION_ORDER
from eventmart.session import session_settings
from eventmart.sources.workspace import Outputs
from eventmart.streaming.feed import start

DAILY_QUALITY_TABLE = "daily_quality"
SCORES_TABLE = "scores"
BATCHES_PER_COMPACTION = 100
TOLERATED_SURPLUS_FILES = 14

# Counts are partially aggregated map-side, so a few state store partitions suffice regardless of cluster size.
DAILY_STATE_PARTITIONS = 4


def keep_store_current(
    feed: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Clean each micro-batch and upsert it into the store, compacting the store periodically.

    The upsert uses the same version ordering as cleaning, so the result matches a batch run
    regardless of micro-batch boundaries or arrival order.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_into_store(clean_incidents(batch_df), outputs.store, VERSION_ORDER)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact_store(
                batch_df.sparkSession,
                outputs.store,
                min_surplus=TOLERATED_SURPLUS_FILES + 1,
            )

    return start(
        feed.writeStream.foreachBatch(upsert_batch), outputs, "store", interval
    )


def keep_business_mart_current(
    feed: DataFrame, families: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Update the running totals with each micro-batch, then export and publish the business mart.

    A streaming aggregation cannot retract a corrected incident from its previous group, and would hold every
    id in executor state. The running totals persist that state in files instead.
    """

    def refresh_mart(batch_df: DataFrame, batch_id: int) -> None:
        totals = RunningTotals(
            batch_df.sparkSession, outputs.path("running_totals"), order=VERSION_ORDER
        )
        publish_business_totals(
            totals.apply(clean_incidents(batch_df, pass_through=False)),
            families,
            outputs,
        )

    return start(
        feed.writeStream.foreachBatch(refresh_mart), outputs, "business_mart", interval
    )


def monitor_quality(
    feed: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Keep the ``daily_quality`` table up to date. The state is one row of counts per calendar day."""

    def overwrite_table(daily_df: DataFrame, batch_id: int) -> None:
        daily_df.repartition(1).write.parquet(
            outputs.path(DAILY_QUALITY_TABLE), mode="overwrite"
        )

    writer = (
        compute_quality_by_arrival_day(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_table)
    )
    with session_settings(
        feed.sparkSession, {"spark.sql.shuffle.partitions": DAILY_STATE_PARTITIONS}
    ):
        return start(writer, outputs, DAILY_QUALITY_TABLE, interval)


def score_arrivals(
    feed: DataFrame,
    model_path: str | None,
    outputs: Outputs,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every valid record to the ``scores`` table, with the saved model's predicted arrest probability.

    The query is stateless and requires no shuffle. Without a model, the probability is null.
    """
    scored_df = with_probability(
        get_valid_records(feed), load_model(model_path) if model_path else None
    )
    output_df = scored_df.select(
        "id", "date_ts", "primary_type", "arrest", "received_at", "probability"
    )
    writer = output_df.writeStream.format("parquet").option(
        "path", outputs.path(SCORES_TABLE)
    )
    return start(writer, outputs, SCORES_TABLE, interval)
