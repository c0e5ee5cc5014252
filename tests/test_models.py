"""Test classifiers on held-out data, and logistic regression against Newton's method on unaggregated incidents."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from eventmart.jobs import training
from eventmart.jobs.datasets import SPLIT_INCIDENTS_SQL
from eventmart.jobs.ingestion import CLEAN_INCIDENTS_SQL
from eventmart.models import classifiers
from eventmart.models.cells import (
    WEIGHT_COLUMN,
    encode,
    collect_label_counts,
    aggregate_weighted_cells,
)
from eventmart.models.classifiers import load_model, with_prediction
from eventmart.models.experiment import select_best_params
from eventmart.models.features import (
    MAX_CATEGORIES_SETTING,
    NUMERIC_FEATURES,
    TIME_FEATURES,
    build_encoder,
    fit_vocabulary,
)
from eventmart.models.ridge import compute_odds_ratios
from eventmart.models.stages import build_time_flags_stage
from eventmart.operators.splits import split_by_time
from eventmart.schema import BASELINE, CATEGORY_COLUMNS, LOGISTIC, TUNED_MODELS
from eventmart.sources.tables import read_incidents, table_path
from eventmart.sources.workspace import Outputs
from tests.odd_tables import HIGH_ARREST_TYPES, generate_training_tables, write_tables
from tests.rows import make_incidents_df, record, values
from tests.support import assert_same_rows, compute_pairwise_auc, run_sql

# Maximum AUC shortfall against a baseline that scores each incident by its type's arrest rate.
AUC_TOLERANCE = 0.05
# MLlib stops at a fixed gradient norm, so the coefficients of rare categories are accurate to six digits.
SOLVER_TOLERANCE = 1e-6


def table(tables_dir: str, query: str = SPLIT_INCIDENTS_SQL) -> pd.DataFrame:
    columns, rows = run_sql(tables_dir, query)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def compute_min_expected_auc(train: pd.DataFrame, test: pd.DataFrame) -> float:
    rates = test.primary_type.map(
        train.groupby("primary_type").arrest_label.mean()
    ).fillna(train.arrest_label.mean())
    return (
        compute_pairwise_auc(zip(test.arrest_label, rates, strict=True)) - AUC_TOLERANCE
    )


def build_design_matrix(incidents: pd.DataFrame, numeric_columns) -> pd.DataFrame:
    one_hot = pd.get_dummies(incidents[list(CATEGORY_COLUMNS)], prefix_sep="=")
    return (
        pd.concat([incidents[list(numeric_columns)], one_hot], axis=1)
        .assign(intercept=1)
        .astype(float)
    )


def fit_logistic_newton(
    features: pd.DataFrame, labels: pd.Series, penalties
) -> np.ndarray:
    """Return the weights that minimise the summed log loss plus the L2 term `sum(penalties * weights**2) / 2`."""
    x = features.to_numpy()
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (probabilities - labels.to_numpy()) + penalties * weights
        weights -= np.linalg.solve(
            (x.T * probabilities * (1 - probabilities)) @ x + np.diag(penalties),
            gradient,
        )
    return weights


@pytest.fixture(scope="module")
def compared(spark, larger_dir, tmp_path_factory):
    outputs = Outputs(str(tmp_path_factory.mktemp("models")))
    mart_df = training.model_performance_mart(spark, larger_dir, outputs.root)
    return outputs, {row.model_name: row for row in mart_df.collect()}


@pytest.fixture(scope="module")
def learnable_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("learnable"), generate_training_tables()
    )


@pytest.mark.parametrize("name", [*TUNED_MODELS, BASELINE])
def test_saved_model_reproduces_mart_metrics(spark, larger_dir, compared, name):
    outputs, mart = compared
    incidents = table(larger_dir)
    test_df = split_by_time(read_incidents(spark, larger_dir)).where("split = 'test'")
    scored = with_prediction(test_df, load_model(outputs.model(name)), name).toPandas()
    auc = compute_pairwise_auc(
        zip(scored.arrest_label, scored.probability, strict=True)
    )
    recall_rows = scored[scored.arrest_label == 1] if name == BASELINE else scored

    assert auc >= compute_min_expected_auc(
        incidents[incidents.split == "train"], scored
    )
    assert (mart[name].model_status, mart[name].test_auc) == (
        "trained",
        pytest.approx(auc),
    )
    assert mart[name].test_recall == pytest.approx(
        (recall_rows.prediction == recall_rows.arrest_label).mean()
    )
    assert (mart[name].val_auc is None) == (name == BASELINE)
    assert (mart[name].test_rows, mart[name].test_positive_rows) == (
        len(scored),
        scored.arrest_label.sum(),
    )


def test_mart_reports_best_model_confidence_interval_on_every_row(compared):
    _, mart = compared
    (best_model,) = (row for row in mart.values() if row.best_model)
    ((ci_low, ci_high),) = {
        (row.bootstrap_acc_ci_low, row.bootstrap_acc_ci_high) for row in mart.values()
    }
    assert best_model.test_auc == max(mart[name].test_auc for name in TUNED_MODELS)
    assert ci_low < best_model.test_recall < ci_high


def test_saved_models_use_only_builtin_spark_classes(compared):
    outputs, _ = compared
    classes = {
        json.loads(path.read_text())["class"]
        for path in Path(outputs.root).rglob("metadata/part-*")
    }
    assert {name.startswith("org.apache.spark.ml.") for name in classes} == {True}


@pytest.mark.parametrize("tables_dir", ["sample", "larger", "learnable"], indirect=True)
def test_odds_ratios_match_newton_solution(spark, tables_dir):
    train = table(tables_dir).query("split == 'train'")
    features = build_design_matrix(train, NUMERIC_FEATURES + TIME_FEATURES)
    weights = fit_logistic_newton(
        features, train.arrest_label, 0.1 * len(train) * features.var().to_numpy()
    )
    actual = training.logistic_odds_ratios(spark, tables_dir).collect()
    assert {row.feature: row.nonzero_rows for row in actual} == (
        features != 0
    ).sum().to_dict()
    expected = dict(zip(features.columns, np.exp(weights), strict=True))
    assert {row.feature: row.odds_ratio for row in actual} == pytest.approx(
        expected, rel=SOLVER_TOLERANCE
    )


def test_constant_features_yield_intercept_only_model(spark):
    incidents_df = make_incidents_df(
        spark, *(record(i, arrest=str(i % 4 == 0)) for i in range(400))
    )
    arrest_rate = np.mean(
        values(split_by_time(incidents_df).where("split = 'train'"), "arrest_label")
    )
    odds_ratios = dict(
        values(compute_odds_ratios(incidents_df), "feature", "odds_ratio")
    )
    assert odds_ratios.pop("intercept") == pytest.approx(
        arrest_rate / (1 - arrest_rate), rel=1e-10
    )
    assert set(odds_ratios.values()) == {1.0}


@pytest.mark.parametrize("tables_dir", ["sample", "learnable"], indirect=True)
def test_baseline_probabilities_match_newton_solution(spark, tables_dir):
    incidents = table(tables_dir)
    train = incidents.query("split == 'train'")
    test = incidents.query("split == 'test'")
    features = build_design_matrix(train, NUMERIC_FEATURES)
    weights = fit_logistic_newton(
        features, train.arrest_label, (features.columns != "intercept").astype(float)
    )
    expected = 1 / (
        1
        + np.exp(
            -build_design_matrix(test, NUMERIC_FEATURES).reindex(
                columns=features.columns, fill_value=0
            )
            @ weights
        )
    )
    actual = dict(
        values(training.train_baseline_logistic(spark, tables_dir), "id", "probability")
    )
    assert actual == pytest.approx(dict(zip(test.id, expected, strict=True)), abs=0.005)


@pytest.mark.parametrize(
    "job",
    [
        training.train_logistic,
        training.train_random_forest,
        training.train_boosted_trees,
    ],
)
def test_model_learns_signal_independently_of_held_out_labels_and_partitioning(
    spark, learnable_dir, tmp_path, job
):
    incidents = table(learnable_dir)
    scored_df = job(spark, learnable_dir)
    train = incidents.query("split == 'train'")
    held_out = incidents.query("split != 'train'")
    assert_same_rows(
        values(scored_df, "id", "split", "arrest_label"),
        held_out[["id", "split", "arrest_label"]].values,
    )
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in scored_df.collect()
    )
    assert (
        compute_pairwise_auc(values(scored_df, "arrest_label", "probability"))
        >= compute_min_expected_auc(train, held_out)
        > 0.7
    )

    flipped_label = when(col("split") == "train", col("arrest_label")).otherwise(
        1 - col("arrest_label")
    )
    flipped_df = split_by_time(read_incidents(spark, learnable_dir)).withColumn(
        "arrest_label", flipped_label
    )
    flipped_df.repartition(3).write.parquet(table_path(str(tmp_path), "incident_store"))
    retrained_scores = dict(values(job(spark, str(tmp_path)), "id", "probability"))
    assert retrained_scores == pytest.approx(
        dict(values(scored_df, "id", "probability"))
    )


def test_tree_models_learn_rare_types_with_high_cell_count(spark):
    incidents_df = spark.range(120_040).selectExpr(
        "if(id < 120000, concat('COMMON ', id % 2), concat('RARE ', id % 4)) AS primary_type",
        "double(id >= 120000) AS arrest_label",
        "int(id div 2 % 24) AS hour",
        "int(id div 48 % 12 + 1) AS month",
        "int(id div 576 % 2) AS domestic_int",
        "string(id div 1152 % 11) AS district",
        "string(id div 12672) AS beat",
        "TIMESTAMP_NTZ'2025-03-08' AS date_ts",
    )
    cells_df = aggregate_weighted_cells(incidents_df)
    encoder = build_encoder(fit_vocabulary(cells_df, WEIGHT_COLUMN), cells_df)
    examples = encode(cells_df, collect_label_counts(cells_df)[()], encoder)
    assert examples.tally.cells > 100_000
    first_rare_index = len(NUMERIC_FEATURES + TIME_FEATURES) + 2
    for model in classifiers.fit_forest(examples, 6, 1), classifiers.fit_boosted(
        examples, 5, 0.1
    ):
        assert (
            min(
                model.featureImportances.toArray()[
                    first_rare_index : first_rare_index + 4
                ]
            )
            > 0
        )


def test_forest_input_expands_high_weight_cells_across_partitions(spark):
    cells_df = aggregate_weighted_cells(
        make_incidents_df(spark, record(1), record(2, arrest="true"))
    )
    cells_df = cells_df.withColumn(
        WEIGHT_COLUMN, when(col("arrest_label") == 1, 250_001).otherwise(3)
    )
    examples = encode(
        cells_df,
        collect_label_counts(cells_df)[()],
        build_encoder(fit_vocabulary(cells_df, WEIGHT_COLUMN), cells_df),
    )
    counts = (
        classifiers._expand_to_incidents(examples)
        .groupBy("label", spark_partition_id())
        .count()
        .toPandas()
    )
    assert counts.groupby("label")["count"].sum().to_dict() == {0: 3, 1: 250_001}
    assert counts["count"].max() < 100_000


def test_max_categories_is_configurable(spark):
    incidents_df = make_incidents_df(spark, record())
    spark.conf.set(MAX_CATEGORIES_SETTING, 2)
    try:
        with pytest.raises(ValueError, match=MAX_CATEGORIES_SETTING):
            fit_vocabulary(incidents_df)
    finally:
        spark.conf.unset(MAX_CATEGORIES_SETTING)
    assert fit_vocabulary(incidents_df)["beat"] == {"0731": 1}


@pytest.mark.parametrize("tables_dir", ["larger", "learnable"], indirect=True)
def test_grid_search_scores_all_params_and_flags_best(spark, tables_dir):
    grid = training.cv_grid_scores(spark, tables_dir).toPandas()
    train = table(tables_dir).query("split == 'train'")
    assert grid.model_name.value_counts().to_dict() == dict.fromkeys(TUNED_MODELS, 4)
    for _, model_scores in grid.groupby("model_name"):
        (best_auc,) = model_scores[model_scores.is_best].mean_auc
        assert (
            best_auc
            == model_scores.mean_auc.max()
            >= compute_min_expected_auc(train[::2], train[1::2])
        )


def test_grid_search_breaks_ties_by_smallest_params():
    assert select_best_params({(0.1, 0.0): 0.8, (0.0, 0.5): 0.8, (0.0, 0.0): None}) == (
        0.0,
        0.5,
    )


@pytest.mark.parametrize("tables_dir", ["larger", "learnable"], indirect=True)
def test_backtest_trains_on_prior_years_and_tests_on_target_year(spark, tables_dir):
    incidents = table(tables_dir)
    results = training.yearly_backtest(spark, tables_dir).collect()
    assert [row.year for row in results] == sorted(set(incidents.year))[1:]
    for row in results:
        train = incidents[incidents.year < row.year]
        test = incidents[incidents.year == row.year]
        assert row[1:4] == (len(train), len(test), test.arrest_label.sum())
        if len(train) < 200:
            assert row.test_auc is None
        else:
            assert row.test_auc >= (
                compute_min_expected_auc(train, test) if len(train) >= 5000 else 0.6
            )


def test_saved_model_scores_exactly_the_new_incidents(spark, larger_dir):
    new_incidents = table(
        larger_dir, f"FROM ({CLEAN_INCIDENTS_SQL}) ANTI JOIN incident_store USING (id)"
    )
    scored = training.score_with_saved_model(spark, larger_dir).toPandas()
    assert sorted(scored.id) == sorted(new_incidents.id)
    assert compute_pairwise_auc(
        scored[["arrest_label", "probability"]].values
    ) >= compute_min_expected_auc(table(larger_dir), new_incidents)


def test_saved_model_distinguishes_category_spelling_variants(spark, learnable_dir):
    scored = training.score_with_saved_model(spark, learnable_dir).toPandas()
    is_high_arrest_type = scored.primary_type.isin(HIGH_ARREST_TYPES)
    assert (
        scored.probability[is_high_arrest_type].min()
        > scored.probability[~is_high_arrest_type].max()
    )


@pytest.mark.parametrize("tables_dir", ["odd", "empty"], indirect=True)
def test_training_jobs_handle_insufficient_data(spark, tables_dir):
    assert training.cv_grid_scores(spark, tables_dir).isEmpty()
    assert training.logistic_odds_ratios(spark, tables_dir).isEmpty()
    assert not any(values(training.yearly_backtest(spark, tables_dir), "test_auc"))
    assert not any(
        values(training.score_with_saved_model(spark, tables_dir), "probability")
    )
    n_held_out = len(table(tables_dir).query("split != 'train'"))
    assert (
        values(training.train_logistic(spark, tables_dir), "probability", "prediction")
        == [(None, None)] * n_held_out
    )
    best_model_df = training.model_performance_mart(spark, tables_dir).where(
        "best_model = 1"
    )
    metrics = values(
        best_model_df, "model_name", "model_status", "test_auc", "bootstrap_acc_ci_low"
    )
    assert metrics == [(LOGISTIC, "not_trained_tiny_data", None, None)]


def test_time_flags_stage_accepts_arbitrary_column_names(spark):
    times_df = spark.sql(
        "VALUES (5, TIMESTAMP_NTZ'2025-03-08'), (6, TIMESTAMP_NTZ'2025-03-10'), (NULL, NULL)"
    )
    flagged_df = build_time_flags_stage("the hour", "at.time").transform(
        times_df.toDF("the hour", "at.time")
    )
    assert [row[2:] for row in flagged_df.collect()] == [(1, 1), (0, 0), (0, 0)]
