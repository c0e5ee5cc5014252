"""Tests that models with the same features reuse one encoded copy of the training split."""

import pytest

from eventmart.models import experiment, histograms
from eventmart.schema import FOREST, TUNED_MODELS
from eventmart.session import run_concurrently
from tests.rows import make_incidents_df, record


@pytest.fixture
def incidents(spark):
    records = (
        record(i, primary_type="AB"[i % 2], arrest=str(i % 4 == 0)) for i in range(400)
    )
    return make_incidents_df(spark, *records)


def test_tuned_models_share_encoded_training_data(spark, incidents):
    with experiment.experiment(incidents) as exp:
        encoded = run_concurrently(spark, exp.training_examples, TUNED_MODELS)
    assert len({id(examples.frame) for _, examples in encoded.values()}) == 1


def test_grid_search_packs_each_fold_once(spark, incidents, monkeypatch):
    row_counts, original_pack = [], histograms._packed
    monkeypatch.setattr(
        histograms,
        "_packed",
        lambda fold: row_counts.append(fold.tally.rows) or original_pack(fold),
    )
    with experiment.experiment(incidents) as exp:
        assert len(exp.grid_scores([FOREST])[FOREST]) == 4
    assert (len(row_counts), sum(row_counts)) == (
        experiment.NUM_FOLDS,
        exp.tally("train").rows,
    )
