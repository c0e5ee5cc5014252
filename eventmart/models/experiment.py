"""Hyperparameter tuning and model training on a time-based split of the incidents."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import product
from statistics import fmean
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, when

from eventmart.functions.draws import deterministic_uniform
from eventmart.models.cells import (
    WEIGHT_COLUMN,
    Examples,
    Tally,
    encode,
    collect_label_counts,
    aggregate_weighted_cells,
)
from eventmart.models.classifiers import (
    PARAM_GRIDS,
    Hyperparams,
    evaluate_auc,
    fit_baseline,
    save_model,
    build_pipeline_model,
    archive_model,
)
from eventmart.models.features import build_encoder, fit_vocabulary
from eventmart.operators.splits import (
    TRAINABLE,
    check_training_readiness,
    split_by_time,
)
from eventmart.schema import BASELINE, TUNED_MODELS
from eventmart.session import run_concurrently
from eventmart.sources.workspace import scratch_table

NUM_FOLDS = 2

# Mean validation AUC per hyperparameter combination; None if no fold had both labels.
GridScores = dict[Hyperparams, float | None]


class Experiment:
    """Holds the incidents with their ``split`` column and the weighted cells used for training.

    Encoding, tuning and fitting use only the training split. Each fit is a long sequence of short jobs, so
    models, hyperparameter combinations and folds run concurrently to keep the executors busy. Create an
    instance with the ``experiment`` context manager.
    """

    def __init__(self, incidents: DataFrame, cells: DataFrame) -> None:
        self.incidents = incidents
        self.cells = cells
        self.train_cells = cells.filter(col("split") == "train")
        self._tallies = collect_label_counts(cells, "split", "fold")
        self._readiness = check_training_readiness(cells, weight=WEIGHT_COLUMN).first()
        self.vocabulary = fit_vocabulary(self.train_cells, WEIGHT_COLUMN)
        self._encoded: dict[bool, tuple[PipelineModel, Examples]] = {}
        self._encoding = {False: Lock(), True: Lock()}

    def tally(self, split: str, folds: Sequence[int] = range(NUM_FOLDS)) -> Tally:
        """Return the counts for a split, or for selected folds of the training split."""
        return sum(
            (self._tallies.get((split, fold), Tally()) for fold in folds), Tally()
        )

    def refusal(self, model_name: str) -> str | None:
        """Return the reason the model cannot be trained, or ``None`` if it is trainable."""
        status = (
            self._readiness.baseline_status
            if model_name == BASELINE
            else self._readiness.tuned_status
        )
        return None if status == TRAINABLE else status

    def training_examples(self, model_name: str) -> tuple[PipelineModel, Examples]:
        """Return the model's encoder and the encoded training split. All tuned models share the same result."""
        include_time_features = model_name != BASELINE
        with self._encoding[include_time_features]:
            if include_time_features not in self._encoded:
                encoder = build_encoder(
                    self.vocabulary, self.cells, include_time_features
                )
                self._encoded[include_time_features] = encoder, encode(
                    self.train_cells, self.tally("train"), encoder, "fold"
                )
            return self._encoded[include_time_features]

    def grid_scores(
        self, model_names: Sequence[str] = TUNED_MODELS
    ) -> dict[str, GridScores]:
        """Cross-validate each tuned model's parameter grid, skipping models that cannot be trained."""

        def cross_validate_model(name: str) -> GridScores:
            return self._cross_validate(name, self.training_examples(name)[1])

        return run_concurrently(
            self.cells.sparkSession,
            cross_validate_model,
            [name for name in model_names if not self.refusal(name)],
        )

    def train(self, model_name: str, path: str) -> PipelineModel | None:
        """Train the model and save it to ``path``. If it cannot be trained, archive any existing model there.

        Tuned models are refitted on the full training split with their best hyperparameters.
        """
        if self.refusal(model_name):
            archive_model(self.cells.sparkSession, path)
            return None
        encoder, examples = self.training_examples(model_name)
        if model_name == BASELINE:
            classifier = fit_baseline(examples)
        else:
            classifier = PARAM_GRIDS[model_name].fit(
                examples,
                *select_best_params(self._cross_validate(model_name, examples))
            )
        model = build_pipeline_model(encoder, classifier)
        save_model(model, path)
        return model

    def _folds(self, examples: Examples) -> list[tuple[Examples, Examples]]:
        """Return a (train, validation) pair per fold. All trials share these and any binned data derived for trees."""

        def select_folds(folds: list[int]) -> Examples:
            return examples.subset(
                col("fold").isin(folds), self.tally("train", folds), examples.rivals
            )

        return [
            (
                select_folds([other for other in range(NUM_FOLDS) if other != fold]),
                select_folds([fold]),
            )
            for fold in range(NUM_FOLDS)
        ]

    def _cross_validate(self, model_name: str, examples: Examples) -> GridScores:
        grid = PARAM_GRIDS[model_name]
        trials = list(
            product(dict.fromkeys(map(grid.fitted_as, grid.settings)), range(NUM_FOLDS))
        )

        def evaluate_trial(trial: tuple[Hyperparams, int]) -> float | None:
            params, fold = trial
            train_examples, val_examples = (
                replace(subset, rivals=len(trials))
                for subset in examples.once(self._folds)[fold]
            )
            if not (
                train_examples.tally.has_both_labels
                and val_examples.tally.has_both_labels
            ):
                return None
            return evaluate_auc(grid.fit(train_examples, *params), val_examples)

        auc_by_trial = run_concurrently(self.cells.sparkSession, evaluate_trial, trials)
        return {
            params: _mean_auc(
                [
                    auc_by_trial[grid.fitted_as(params), fold]
                    for fold in range(NUM_FOLDS)
                ]
            )
            for params in grid.settings
        }


@contextmanager
def experiment(incidents: DataFrame) -> Iterator[Experiment]:
    """Split cleaned incidents by time, assign training folds, and yield an ``Experiment`` backed by a scratch table."""
    split_df = split_by_time(incidents)
    fold = when(
        col("split") == "train", floor(deterministic_uniform("id", "fold") * NUM_FOLDS)
    ).otherwise(0)
    with scratch_table(
        aggregate_weighted_cells(split_df.withColumn("fold", fold), "split", "fold"),
        "cells",
    ) as cells:
        yield Experiment(split_df, cells)


def select_best_params(scores: GridScores) -> Hyperparams:
    """Return the highest-scoring hyperparameters, breaking ties by the smallest parameter values."""
    return min(scores, key=lambda params: (-(scores[params] or 0.0), params))


def _mean_auc(aucs: Sequence[float | None]) -> float | None:
    valid_aucs = [auc for auc in aucs if auc is not None]
    return fmean(valid_aucs) if valid_aucs else None
