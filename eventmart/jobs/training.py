"""Jobs that train arrest classifiers on the stored incidents and use them for scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventmart.models import ridge
from eventmart.models.classifiers import load_model, with_prediction, with_probability
from eventmart.models.experiment import select_best_params, experiment
from eventmart.operators.cleaning import clean_incidents
from eventmart.plans.marts import export_models
from eventmart.plans.run_log import logged_run
from eventmart.schema import BASELINE, BOOSTED, FOREST, LABEL_COLUMN, LOGISTIC
from eventmart.session import create_local_df
from eventmart.sources.tables import read_feed, read_incidents
from eventmart.sources.workspace import Outputs


def model_performance_mart(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save three tuned classifiers and a baseline, then export a performance comparison."""
    outputs = Outputs.of_job(spark, "models", output_dir)
    with logged_run(spark, outputs) as run_log:
        mart_df = export_models(
            read_incidents(spark, tables_dir), outputs, run_log.run_id
        ).mart
        run_log.record_best_model(mart_df)
    return mart_df


def train_logistic(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune, train and save the logistic regression model; return its scores for the held-out incidents."""
    return _train_and_score(spark, tables_dir, output_dir, LOGISTIC)


def train_random_forest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune, train and save the random forest; return its scores for the held-out incidents."""
    return _train_and_score(spark, tables_dir, output_dir, FOREST)


def train_boosted_trees(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune, train and save the boosted trees; return their scores for the held-out incidents."""
    return _train_and_score(spark, tables_dir, output_dir, BOOSTED)


def train_baseline_logistic(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the untuned baseline, which omits the time flag features; return its test set scores."""
    scored_df = _train_and_score(spark, tables_dir, output_dir, BASELINE)
    return scored_df.filter(col("split") == "test").drop("split")


def cv_grid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC for each hyperparameter combination of the three classifiers."""
    with experiment(read_incidents(spark, tables_dir)) as exp:
        scores_by_model = exp.grid_scores()
    rows = [
        (model_name, *map(float, params), auc, params == select_best_params(scores))
        for model_name, scores in scores_by_model.items()
        for params, auc in sorted(scores.items())
    ]
    schema = "model_name string, param_a double, param_b double, mean_auc double, is_best boolean"
    return create_local_df(spark, rows, schema)


def score_with_saved_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all stored incidents, save and reload the model, then score the new incidents in the feed."""
    stored_df = read_incidents(spark, tables_dir)
    model_path = Outputs.of_job(spark, "scorer", output_dir).model("scorer")
    model = (
        load_model(model_path) if ridge.train_scorer(stored_df, model_path) else None
    )
    new_df = clean_incidents(read_feed(spark, tables_dir), pass_through=False).join(
        stored_df, "id", "left_anti"
    )
    return with_probability(new_df, model).select(
        "id", "primary_type", LABEL_COLUMN, "probability"
    )


def logistic_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each feature's arrest odds ratio from the converged ridge logistic regression."""
    return ridge.compute_odds_ratios(read_incidents(spark, tables_dir))


def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an expanding-window backtest: test on each year after training on all earlier years."""
    return ridge.backtest(read_incidents(spark, tables_dir))


def _train_and_score(
    spark: SparkSession, tables_dir: str, output_dir: str | None, model_name: str
) -> DataFrame:
    """Train a model and score the held-out rows. With too little training data, probability and prediction are null."""
    with experiment(read_incidents(spark, tables_dir)) as exp:
        model = exp.train(
            model_name, Outputs.of_job(spark, model_name, output_dir).model(model_name)
        )
    scored_df = with_prediction(
        exp.incidents.filter(col("split") != "train"), model, model_name
    )
    return scored_df.select("id", "split", LABEL_COLUMN, "probability", "prediction")
