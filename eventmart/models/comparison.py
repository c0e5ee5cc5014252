"""Train and compare all four classifiers on the same data split."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, lit, max_by

from eventmart.functions.dates import timestamp_literal
from eventmart.models.cells import WEIGHT_COLUMN
from eventmart.models.classifiers import load_model, with_prediction, archive_model
from eventmart.models.experiment import Experiment, experiment
from eventmart.operators.confusion import (
    compute_confusion_matrix,
    with_accuracy_interval,
    with_mart_metrics,
)
from eventmart.operators.ranking import (
    MODEL_KEYS,
    compute_holdout_auc,
    with_model_ranking,
)
from eventmart.schema import BASELINE, EXPECTED_GAIN, LABEL_COLUMN, SPLITS, TUNED_MODELS
from eventmart.session import create_local_df, run_concurrently
from eventmart.sources.workspace import scratch_table

ALL_MODELS = (*TUNED_MODELS, BASELINE)

_METRIC_COLUMNS = (
    "val_auc",
    "test_auc",
    "test_f1",
    "test_precision",
    "test_recall",
    EXPECTED_GAIN,
    "ci_low",
    "ci_high",
)
_NULL_METRICS = (None,) * len(_METRIC_COLUMNS)
_RESULT_SCHEMA = "run_id bigint, model_name string, model_status string, " + ", ".join(
    f"{n} double" for n in _METRIC_COLUMNS
)


class ModelComparison(NamedTuple):
    """The model mart, the trained models, and the incidents with their split assignments."""

    mart: DataFrame
    models: dict[str, PipelineModel]
    split_incidents: DataFrame


def compare_models(
    incidents: DataFrame,
    get_model_path: Callable[[str], str],
    run_id: int,
    run_ts: datetime,
) -> ModelComparison:
    """Train the three tuned classifiers and the baseline, save each to ``get_model_path(name)``, and rank them.

    Metrics are computed from the reloaded models, so the mart reflects the saved artifacts.
    The mart always has four rows. A model that cannot be trained gets the reason as its status and null metrics,
    and any previously saved model with the same name is archived.
    """
    spark = incidents.sparkSession
    with experiment(incidents) as run:

        def train_and_evaluate(name: str) -> tuple[PipelineModel, Row | None]:
            run.train(name, get_model_path(name))
            model = load_model(get_model_path(name))
            return model, _compute_metrics(
                score_holdout(run.cells, WEIGHT_COLUMN, run_id, name, model)
            )

        evaluations = run_concurrently(
            spark,
            train_and_evaluate,
            [name for name in ALL_MODELS if not run.refusal(name)],
        )
    for name in ALL_MODELS - evaluations.keys():
        archive_model(spark, get_model_path(name))

    results = [
        (run_id, name, "trained", *(metrics or _NULL_METRICS))
        for name, (_, metrics) in evaluations.items()
    ]
    results += [
        (run_id, name, run.refusal(name), *_NULL_METRICS)
        for name in ALL_MODELS
        if name not in evaluations
    ]
    common_columns = {
        "framework": lit("mllib"),
        "bootstrap_acc_ci_low": _best_model_metric("ci_low"),
        "bootstrap_acc_ci_high": _best_model_metric("ci_high"),
        "run_ts": timestamp_literal(run_ts),
        **_build_split_metrics(run),
    }
    mart = with_model_ranking(
        create_local_df(spark, results, _RESULT_SCHEMA)
    ).withColumns(common_columns)
    return ModelComparison(
        mart, {name: model for name, (model, _) in evaluations.items()}, run.incidents
    )


def score_holdout(
    df: DataFrame,
    passthrough_column: str,
    run_id: int,
    model_name: str,
    model: PipelineModel,
) -> DataFrame:
    """Score held-out cells or incidents, keeping ``passthrough_column``. The baseline scores only the test split."""
    split = col("split")
    return with_prediction(
        df.filter(split == "test" if model_name == BASELINE else split != "train"),
        model,
        model_name,
    ).select(
        lit(run_id).cast("bigint").alias("run_id"),
        lit(model_name).alias("model_name"),
        passthrough_column,
        "split",
        LABEL_COLUMN,
        col("probability").alias("score"),
        "prediction",
    )


def _compute_metrics(scored_cells: DataFrame) -> Row | None:
    """Compute ``_METRIC_COLUMNS`` for one model, or return ``None`` if the holdout set is empty."""
    with scratch_table(scored_cells, "scores") as scored:
        test_counts = compute_confusion_matrix(
            scored.filter(col("split") == "test"), MODEL_KEYS, WEIGHT_COLUMN
        )
        test_metrics = with_mart_metrics(with_accuracy_interval(test_counts))
        return (
            compute_holdout_auc(scored, WEIGHT_COLUMN)
            .join(test_metrics, list(MODEL_KEYS), "left")
            .select(*_METRIC_COLUMNS)
            .first()
        )


def _best_model_metric(metric_column: str) -> Column:
    return max_by(metric_column, "best_model").over(Window.partitionBy("run_id"))


def _build_split_metrics(run: Experiment) -> dict[str, Column]:
    metrics = {"test_positive_rows": lit(run.tally("test").arrests).cast("bigint")}
    for split in SPLITS:
        metrics[f"{split}_rows"] = lit(run.tally(split).rows).cast("bigint")
        metrics[f"{split}_positive_rate"] = lit(run.tally(split).arrest_rate)
    return metrics
