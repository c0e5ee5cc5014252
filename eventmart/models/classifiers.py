"""Classifier training, hyperparameter grids and scoring."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import product
from math import sqrt

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
)

from eventmart.functions.columns import exact_column
from eventmart.functions.draws import DEFAULT_SEED
from eventmart.models.boosting import fit_gradient_boosted_trees
from eventmart.models.cells import (
    LINEAR_TASK_COST,
    TREE_TASK_COST,
    WEIGHT_COLUMN,
    Examples,
    Tally,
    collect_label_counts,
)
from eventmart.models.forest import MAX_ROW_WEIGHT, random_forest
from eventmart.schema import BASELINE, BOOSTED, FOREST, LABEL_COLUMN, LOGISTIC
from eventmart.sources.workspace import archive_output

# Fixed iteration and tree counts, and the L2 penalty for untuned logistic models.
LOGISTIC_ITERATIONS = 20
BASELINE_ITERATIONS = 200
FOREST_TREES = 40
BOOSTED_TREES = 20
RIDGE_PENALTY = 0.1

# Expand cells into incidents in chunks of this size, spreading high-weight cells across tasks to avoid skew.
INCIDENTS_PER_CHUNK = 1_000


def fit_logistic(
    examples: Examples,
    penalty: float = RIDGE_PENALTY,
    l1_share: float = 0.0,
    iterations: int = LOGISTIC_ITERATIONS,
    tolerance: float = 1e-6,
) -> Model:
    """Fit logistic regression with an elastic-net penalty on the standardised coefficients.

    MLlib treats row weights as reliability weights rather than frequency weights, which inflates every
    feature's variance by the same factor. Correcting for it gives the same objective as the unaggregated rows.
    """
    num_rows = examples.tally.rows
    variance_ratio = (num_rows - 1) / (
        num_rows - examples.tally.squared_weights / num_rows
    )
    l1 = penalty * l1_share / sqrt(variance_ratio)
    l2 = penalty * (1 - l1_share) / variance_ratio
    estimator = LogisticRegression(
        weightCol=WEIGHT_COLUMN,
        regParam=l1 + l2,
        elasticNetParam=l1 / (l1 + l2) if penalty else 0.0,
        maxIter=iterations,
        tol=tolerance,
    )
    return _drop_training_summary(
        estimator.fit(examples.sized_for(LINEAR_TASK_COST)), examples
    )


def fit_baseline(examples: Examples) -> Model:
    """Fit logistic regression minimising total log loss plus half the squared L2 norm of the unscaled coefficients."""
    estimator = LogisticRegression(
        weightCol=WEIGHT_COLUMN,
        regParam=1 / examples.tally.rows,
        standardization=False,
        maxIter=BASELINE_ITERATIONS,
    )
    return _drop_training_summary(
        estimator.fit(examples.sized_for(LINEAR_TASK_COST)), examples
    )


def fit_forest(examples: Examples, depth: int, min_leaf_rows: int) -> Model:
    """Fit a random forest, bootstrapping incidents rather than cells."""
    return random_forest(
        _expand_high_weight_cells(examples),
        FOREST_TREES,
        depth,
        min_leaf_rows,
        DEFAULT_SEED,
    )


def fit_boosted(examples: Examples, depth: int, step_size: float) -> Model:
    """Fit gradient-boosted trees."""
    return fit_gradient_boosted_trees(examples, BOOSTED_TREES, depth, step_size)


def _expand_high_weight_cells(examples: Examples) -> Examples:
    """Expand cells whose weight is too high to bootstrap as a single row into one row per incident."""
    is_high_weight = col(WEIGHT_COLUMN) > MAX_ROW_WEIGHT
    total_counts = examples.tally
    high_counts = collect_label_counts(
        examples.frame.filter(is_high_weight).withColumnRenamed("label", LABEL_COLUMN)
    )[()]
    if not high_counts.cells:
        return examples
    expanded_df = _expand_to_incidents(
        examples.subset(is_high_weight, high_counts, examples.rivals)
    ).select("features", "label", lit(1.0))
    low_weight_df = examples.frame.filter(~is_high_weight).select(
        "features", "label", WEIGHT_COLUMN
    )
    delta = Tally(
        cells=high_counts.rows - high_counts.cells,
        squared_weights=high_counts.rows - high_counts.squared_weights,
    )
    return Examples(
        low_weight_df.union(expanded_df), total_counts + delta, examples.rivals
    )


def _expand_to_incidents(examples: Examples) -> DataFrame:
    """Repeat each cell ``weight`` times. Partitioning is deterministic because resampling is seeded per partition."""
    weight = col(WEIGHT_COLUMN).cast("long")
    chunk_size = lit(INCIDENTS_PER_CHUNK)
    indexed_cells = examples.frame.withColumn("cell", monotonically_increasing_id())
    chunks = indexed_cells.withColumn(
        "first", explode(sequence(lit(0), weight - 1, chunk_size))
    )
    num_partitions = replace(examples.tally, cells=examples.tally.rows).tasks(
        TREE_TASK_COST * examples.rivals
    )
    partitioned = chunks.repartition(
        num_partitions, "cell", "first"
    ).sortWithinPartitions("cell", "first")
    copy_index = explode(sequence(lit(1), least(weight - col("first"), chunk_size)))
    return partitioned.select("features", "label", copy_index)


def _drop_training_summary(classifier: Model, examples: Examples) -> Model:
    """Drop the training summary, which references the session and would be serialised with every scoring task.

    A session that has used an ``Observation`` cannot be serialised, so scoring would fail.
    """
    classifier._java_obj.setSummary(
        examples.frame.sparkSession._jvm.scala.Option.empty()
    )
    return classifier


Hyperparams = tuple[float, float]


@dataclass(frozen=True)
class Grid:
    """A fit function and the candidate values for its two hyperparameters.

    Combinations that ``fitted_as`` maps to the same value produce the same model, which is fitted only once.
    """

    fit: Callable[[Examples, float, float], Model]
    first: tuple[float, ...]
    second: tuple[float, ...]
    fitted_as: Callable[[Hyperparams], Hyperparams] = tuple

    @property
    def settings(self) -> list[Hyperparams]:
        return list(product(self.first, self.second))


PARAM_GRIDS = {
    LOGISTIC: Grid(
        fit_logistic,
        (0.0, 0.1),
        (0.0, 0.5),
        lambda params: params if params[0] else (0.0, 0.0),
    ),
    FOREST: Grid(fit_forest, (3, 6), (1, 3)),
    BOOSTED: Grid(fit_boosted, (3, 5), (0.05, 0.1)),
}


def evaluate_auc(classifier: Model, examples: Examples) -> float | None:
    """Return a classifier's exact ROC AUC on encoded cells, or ``None`` if either class is missing."""
    if not examples.tally.has_both_labels:
        return None
    evaluator = BinaryClassificationEvaluator(weightCol=WEIGHT_COLUMN, numBins=0)
    return evaluator.evaluate(
        classifier.transform(examples.sized_for(LINEAR_TASK_COST))
    )


def build_pipeline_model(encoder: PipelineModel, classifier: Model) -> PipelineModel:
    """Combine the encoder and classifier into one pipeline that scores cleaned incidents."""
    return PipelineModel([*encoder.stages, classifier])


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with its feature encoding, overwriting any existing model."""
    model.write().overwrite().save(path)


def archive_model(spark: SparkSession, path: str) -> None:
    """Archive a stale model that has no replacement so that it is no longer used for scoring."""
    archive_output(spark, path)


def load_model(path: str) -> PipelineModel:
    """Load a model saved by ``save_model``."""
    return PipelineModel.load(path)


def with_probability(incidents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``probability`` of an arrest, or null without a model. Requires no shuffle and supports streaming."""
    if model is None:
        return incidents.withColumn("probability", lit(None).cast("double"))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(incidents).select(
        *map(exact_column, incidents.columns), probability
    )


def with_prediction(
    incidents: DataFrame, model: PipelineModel | None, model_name: str
) -> DataFrame:
    """Add ``probability`` and ``prediction``. A probability of exactly 0.5 predicts an arrest only for the baseline."""
    probability = col("probability")
    prediction = probability >= 0.5 if model_name == BASELINE else probability > 0.5
    return with_probability(incidents, model).withColumn(
        "prediction", prediction.cast("double")
    )
