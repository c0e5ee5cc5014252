"""Jobs that prepare the stored incidents for the arrest classifiers: samples, splits and features.

The SQL in this module implements only the temporal split, not the random split fallback for very small tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventmart.models import features
from eventmart.models.stages import build_time_flags_stage
from eventmart.operators import categories, sampling, splits
from eventmart.schema import CATEGORY_COLUMNS, LABEL_COLUMN
from eventmart.sources.tables import read_incidents

SWEEP_FRACTIONS = (0.25, 0.5, 1.0)
MODEL_INPUTS = (*CATEGORY_COLUMNS, *features.NUMERIC_FEATURES, LABEL_COLUMN)


def _split_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.split_by_time(read_incidents(spark, tables_dir))


SPLIT_INCIDENTS_SQL = """
SELECT *, CASE WHEN age <= (span * 70 + 50) // 100 THEN 'train'
               WHEN age <= (span * 85 + 50) // 100 THEN 'val' ELSE 'test' END AS split,
       (hour >= 20 OR hour <= 5)::INT AS is_night, (isodow(date_ts) >= 6)::INT AS is_weekend
FROM (SELECT *, epoch_us(date_ts) - epoch_us(min(date_ts) OVER ()) AS age,
             epoch_us(max(date_ts) OVER ())::HUGEINT - epoch_us(min(date_ts) OVER ()) AS span FROM incident_store)
"""

SPLIT_CATEGORIES_SQL = f"""
FROM (SELECT id, split, primary_type, district, beat FROM ({SPLIT_INCIDENTS_SQL}))
UNPIVOT (category FOR column_name IN (primary_type, district, beat))
"""


def ml_sample(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = sampling.QUICK_SAMPLE_FRACTION,
) -> DataFrame:
    """Return a deterministic sample for quick training, or all incidents if the sample would be too small."""
    sample = sampling.sample_training_data(read_incidents(spark, tables_dir), fraction)
    return sample.select("id", "date_ts", "primary_type", LABEL_COLUMN, "sampled")


def sampled_arrest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate yearly arrest rates from 25%, 50% and 100% samples of the incidents."""
    return sampling.estimate_arrest_rates_by_fraction(
        read_incidents(spark, tables_dir), SWEEP_FRACTIONS
    )


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign incidents to reproducible random splits, the fallback when a temporal split is not possible."""
    return splits.split_randomly(read_incidents(spark, tables_dir)).select(
        "id", LABEL_COLUMN, "split"
    )


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split incidents chronologically so that test data is more recent than training data."""
    return _split_incidents(spark, tables_dir).select(
        "id", "date_ts", "split", "method"
    )


TEMPORAL_SPLIT_SQL = (
    f"SELECT id, date_ts, split, 'temporal' AS method FROM ({SPLIT_INCIDENTS_SQL})"
)


def split_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the row count, class balance and date range of the training, validation and test splits."""
    return splits.summarize_splits(_split_incidents(spark, tables_dir))


SPLIT_STATS_SQL = f"""
SELECT split, count(id) AS row_count, count(*) FILTER (arrest_label = 1) AS positive_rows,
       coalesce(avg(arrest_label), 0) AS positive_rate, min(date_ts) AS min_date, max(date_ts) AS max_date
FROM (VALUES ('train'), ('val'), ('test')) t(split) LEFT JOIN ({SPLIT_INCIDENTS_SQL}) USING (split)
GROUP BY split
"""


def training_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check for enough rows, labels and offence types to train on, per district and overall (district ``''``)."""
    return splits.check_training_readiness_by_district(
        _split_incidents(spark, tables_dir)
    )


TRAINING_GUARD_SQL = f"""
SELECT coalesce(s.district, '') AS district, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'test') AS test_rows,
       count(DISTINCT arrest_label) FILTER (split = 'train') AS train_labels,
       count(DISTINCT arrest_label) FILTER (split = 'test') AS test_labels,
       count(DISTINCT primary_type) FILTER (split = 'train') AS train_types,
       CASE WHEN train_rows < 200 OR train_labels < 2 OR train_types < 2 THEN 'not_trained_tiny_data'
            ELSE 'trainable' END AS tuned_status,
       CASE WHEN train_rows < 10 OR test_rows < 5 THEN 'insufficient_rows'
            WHEN train_labels < 2 OR test_labels < 2 THEN 'single_class_split'
            ELSE 'trainable' END AS baseline_status
FROM ({SPLIT_INCIDENTS_SQL}) s GROUP BY ROLLUP (s.district)
"""


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the night and weekend flags for each incident."""
    features_df = build_time_flags_stage().transform(read_incidents(spark, tables_dir))
    return features_df.select("id", "date_ts", "hour", *features.TIME_FEATURES)


TIME_FEATURES_SQL = (
    f"SELECT id, date_ts, hour, is_night, is_weekend FROM ({SPLIT_INCIDENTS_SQL})"
)


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build category indices for offence types, districts and beats from the training split."""
    return categories.index_categories(
        _split_incidents(spark, tables_dir).filter(col("split") == "train")
    )


CATEGORY_INDEX_SQL = f"""
SELECT column_name, category, count(*) AS train_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index
FROM ({SPLIT_CATEGORIES_SQL}) WHERE split = 'train' GROUP BY column_name, category
"""


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each incident as a feature vector, using the same encoder that is saved with the classifiers."""
    incidents = _split_incidents(spark, tables_dir)
    vocabulary = features.fit_vocabulary(incidents.filter(col("split") == "train"))
    encoded_df = features.build_encoder(vocabulary, incidents).transform(incidents)
    return encoded_df.select(
        "id", "split", *features.extract_sparse_components(col("features"))
    )


FEATURE_VECTORS_SQL = f"""
WITH incidents AS ({SPLIT_INCIDENTS_SQL}), places AS (
    SELECT column_name, category, 4 + row_number() OVER (
        ORDER BY list_position(['primary_type', 'district', 'beat'], column_name), category_index) AS place
    FROM ({CATEGORY_INDEX_SQL})
), entries AS (
    SELECT id, split, unnest(range(5)) AS place, unnest([domestic_int, hour, month, is_night, is_weekend]) AS v
    FROM incidents
    UNION ALL SELECT id, split, place, 1 FROM ({SPLIT_CATEGORIES_SQL}) JOIN places USING (column_name, category))
SELECT id, split, (SELECT 5 + count(*) FROM places)::INT AS vector_size,
       list(place::INT ORDER BY place) AS feature_indices, list(v::DOUBLE ORDER BY place) AS feature_values
FROM entries WHERE v <> 0 GROUP BY id, split
"""


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find offence types, districts and beats that occur only in holdout data. The models ignore these values."""
    return categories.find_unseen_categories(_split_incidents(spark, tables_dir))


UNSEEN_CATEGORIES_SQL = f"""
SELECT * FROM (
    SELECT split, column_name, category, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY split, column_name) * 100 AS split_share_pct
    FROM ({SPLIT_CATEGORIES_SQL}) GROUP BY split, column_name, category)
ANTI JOIN ({CATEGORY_INDEX_SQL}) USING (column_name, category)
"""


def split_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure distribution drift between the training and test splits for each feature and the label."""
    return categories.compute_category_drift(
        _split_incidents(spark, tables_dir), MODEL_INPUTS
    )


SPLIT_DRIFT_SQL = f"""
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({SPLIT_INCIDENTS_SQL}))
    UNPIVOT (v FOR column_name IN ({", ".join(MODEL_INPUTS)}))
), counts AS (
    SELECT column_name, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
    FROM cells GROUP BY column_name, v)
SELECT column_name, count(*) FILTER (a > 0) AS train_values, count(*) FILTER (b > 0) AS test_values,
       sum(shift) * 50 AS drift_pct, max(shift) * 100 AS largest_shift_pct
FROM (SELECT *, abs(a / nullif(sum(a) OVER own, 0) - b / nullif(sum(b) OVER own, 0)) AS shift
      FROM counts WINDOW own AS (PARTITION BY column_name))
GROUP BY column_name
"""
