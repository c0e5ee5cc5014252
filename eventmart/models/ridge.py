"""Untuned, L2-regularised logistic regression for scoring new incidents, computing odds ratios and backtesting."""

from itertools import accumulate
from math import exp

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventmart.functions.ratios import total
from eventmart.models.cells import (
    WEIGHT_COLUMN,
    Tally,
    encode,
    collect_label_counts,
    aggregate_weighted_cells,
)
from eventmart.models.classifiers import (
    evaluate_auc,
    fit_logistic,
    save_model,
    build_pipeline_model,
    archive_model,
)
from eventmart.models.experiment import experiment
from eventmart.models.features import (
    NUMERIC_FEATURES,
    TIME_FEATURES,
    build_encoder,
    fit_vocabulary,
)
from eventmart.models.stages import build_time_flags_stage
from eventmart.operators.splits import MIN_TRAIN_ROWS
from eventmart.schema import LOGISTIC
from eventmart.session import create_local_df, run_concurrently
from eventmart.sources.workspace import scratch_table

_CONVERGENCE_PARAMS = {"iterations": 1000, "tolerance": 1e-15}


def train_scorer(incidents: DataFrame, path: str) -> PipelineModel | None:
    """Fit on all incidents and save the model to ``path``. With insufficient data, archive any existing model there."""
    with scratch_table(aggregate_weighted_cells(incidents), "cells") as cells:
        label_counts = collect_label_counts(cells)[()]
        if not _can_fit(label_counts):
            archive_model(incidents.sparkSession, path)
            return None
        encoder = build_encoder(fit_vocabulary(cells, WEIGHT_COLUMN), cells)
        model = build_pipeline_model(
            encoder, fit_logistic(encode(cells, label_counts, encoder))
        )
    save_model(model, path)
    return model


def compute_odds_ratios(incidents: DataFrame) -> DataFrame:
    """Return the arrest odds ratio and nonzero row count for each feature and the intercept.

    The model is fitted to convergence on the training split. The result is empty if there is insufficient data.
    """
    schema = "feature string, nonzero_rows bigint, odds_ratio double"
    with experiment(incidents) as run:
        if not _can_fit(run.tally("train")):
            return create_local_df(incidents.sparkSession, [], schema)
        _, examples = run.training_examples(LOGISTIC)
        model = fit_logistic(examples, **_CONVERGENCE_PARAMS)
        nonzero_counts = (
            total(WEIGHT_COLUMN, where=col(name) != 0).alias(name)
            for name in NUMERIC_FEATURES + TIME_FEATURES
        )
        support = (
            build_time_flags_stage()
            .transform(run.train_cells)
            .agg(*nonzero_counts)
            .first()
            .asDict()
        )
        for column, counts in run.vocabulary.items():
            support |= {
                f"{column}={category}": row_count
                for category, row_count in counts.items()
            }
        support["intercept"] = run.tally("train").rows
    odds_ratios = map(exp, [*model.coefficients.toArray(), model.intercept])
    return create_local_df(
        incidents.sparkSession,
        zip(support, support.values(), odds_ratios, strict=True),
        schema,
    )


def backtest(incidents: DataFrame) -> DataFrame:
    """Compute the test AUC for each year after the first, using a model fitted on all prior years.

    The incidents are scanned and encoded once for all years. This causes no data leakage: a category
    absent from the training years is an all-zero column there and gets a coefficient of 0.
    """
    spark = incidents.sparkSession
    schema = "year int, train_rows bigint, test_rows bigint, test_positive_rows bigint, test_auc double"
    with scratch_table(aggregate_weighted_cells(incidents, "year"), "cells") as cells:
        counts_by_year = {
            year: counts
            for (year,), counts in sorted(collect_label_counts(cells, "year").items())
        }
        train_counts_by_year = dict(
            zip(
                list(counts_by_year)[1:],
                accumulate(counts_by_year.values()),
                strict=False,
            )
        )
        encoder = build_encoder(fit_vocabulary(cells, WEIGHT_COLUMN), cells)
        examples = encode(cells, sum(counts_by_year.values(), Tally()), encoder, "year")

    def evaluate_year(year: int) -> tuple:
        train_examples = examples.subset(
            col("year") < year, train_counts_by_year[year], len(train_counts_by_year)
        )
        test_examples = examples.subset(
            col("year") == year, counts_by_year[year], len(train_counts_by_year)
        )
        auc = (
            evaluate_auc(fit_logistic(train_examples), test_examples)
            if _can_fit(train_examples.tally)
            else None
        )
        return (
            year,
            train_examples.tally.rows,
            test_examples.tally.rows,
            test_examples.tally.arrests,
            auc,
        )

    return create_local_df(
        spark,
        run_concurrently(spark, evaluate_year, train_counts_by_year).values(),
        schema,
    )


def _can_fit(label_counts: Tally) -> bool:
    return label_counts.rows >= MIN_TRAIN_ROWS and label_counts.has_both_labels
