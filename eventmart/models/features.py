"""Encode incidents as feature vectors for the classifiers.

Each vector contains ``domestic_int``, ``hour``, ``month`` and the night and weekend flags, followed by
one-hot encodings of the offence types, districts and beats seen in training, most frequent first.
Unseen categories are encoded as all zeros.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    desc,
    lit,
    sequence,
    size,
    unwrap_udt,
)

from eventmart.models.stages import build_time_flags_stage
from eventmart.operators.categories import count_categories
from eventmart.schema import CATEGORY_COLUMNS

NUMERIC_FEATURES = ("domestic_int", "hour", "month")
TIME_FEATURES = ("is_night", "is_weekend")

# The model stores every category and is sent to every executor, so a session config caps the vocabulary size.
MAX_CATEGORIES_SETTING = "spark.eventmart.maxCategories"
DEFAULT_MAX_CATEGORIES = 200_000

# Column name -> category -> training count, with categories in index order.
Vocabulary = dict[str, dict[str, int]]


def fit_vocabulary(train_df: DataFrame, weight: str | None = None) -> Vocabulary:
    """Build the category vocabulary from the training data. Raises ``ValueError`` rather than truncating it."""
    max_categories = int(
        train_df.sparkSession.conf.get(
            MAX_CATEGORIES_SETTING, str(DEFAULT_MAX_CATEGORIES)
        )
    )
    category_counts = (
        count_categories(train_df, weight=weight)
        .orderBy(desc("row_count"), "category")
        .take(max_categories + 1)
    )
    if len(category_counts) > max_categories:
        raise ValueError(
            f"There are over {max_categories} offence types, districts and beats; raise {MAX_CATEGORIES_SETTING}"
        )
    return {
        column: {
            row.category: row.row_count
            for row in category_counts
            if row.column_name == column
        }
        for column in CATEGORY_COLUMNS
    }


def build_encoder(
    vocabulary: Vocabulary, incidents: DataFrame, include_time_features: bool = True
) -> PipelineModel:
    """Build the pipeline that adds ``features``. Uses only the schema of ``incidents``, so no Spark job runs."""
    categories_by_column = {
        column: list(categories)
        for column, categories in vocabulary.items()
        if categories
    }
    index_columns = [f"{name}_number" for name in categories_by_column]
    one_hot_columns = [f"{name}_block" for name in categories_by_column]
    stages = [build_time_flags_stage()] if include_time_features else []
    # Use one indexer per column because the multi-column API pads shorter label lists with nulls.
    for (column, categories), index_column in zip(
        categories_by_column.items(), index_columns, strict=True
    ):
        stages.append(
            StringIndexerModel.from_labels(categories, column, index_column, "keep")
        )
    if categories_by_column:
        # Unseen categories get the last index, which the one-hot encoder drops.
        stages.append(
            OneHotEncoder(
                inputCols=index_columns, outputCols=one_hot_columns, dropLast=True
            )
        )
    scalar_columns = (
        NUMERIC_FEATURES + TIME_FEATURES if include_time_features else NUMERIC_FEATURES
    )
    stages.append(
        VectorAssembler(
            inputCols=[*scalar_columns, *one_hot_columns], outputCol="features"
        )
    )
    return Pipeline(stages=stages).fit(incidents)


def extract_sparse_components(vector: Column) -> list[Column]:
    """Extract ``vector_size``, ``feature_indices`` and ``feature_values`` from a sparse or dense vector."""
    vector_struct = unwrap_udt(vector)
    values = vector_struct["values"]
    nonzero_indices = F.filter(
        sequence(lit(0), size(values) - 1), lambda index: values[index] != 0
    )
    return [
        coalesce(vector_struct["size"], size(values)).alias("vector_size"),
        coalesce(vector_struct["indices"], nonzero_indices).alias("feature_indices"),
        array_remove(values, 0.0).alias("feature_values"),
    ]
