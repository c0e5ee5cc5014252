"""Names and schemas of the tables that the library reads and writes."""

REQUIRED_COLUMNS = (
    "id",
    "date",
    "primary_type",
    "arrest",
    "domestic",
    "district",
    "beat",
)
CATEGORY_COLUMNS = ("primary_type", "district", "beat")
LABEL_COLUMN = "arrest_label"

# Columns present on every cleaned incident, in addition to any extra source columns.
INCIDENT_COLUMNS = (
    "id",
    "date_ts",
    "year",
    "month",
    "hour",
    *CATEGORY_COLUMNS,
    LABEL_COLUMN,
    "domestic_int",
)

# Among records with the same id, the one that sorts highest by VERSION_ORDER is current. Using the fact
# columns as tie-breakers makes deduplication independent of arrival order and partitioning.
FACT_COLUMNS = ("date_ts", *CATEGORY_COLUMNS, LABEL_COLUMN, "domestic_int")
VERSION_ORDER = ("updated_on", *FACT_COLUMNS)

SPLITS = ("train", "val", "test")

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "gbt"
BASELINE = "baseline_logistic"
TUNED_MODELS = (LOGISTIC, FOREST, BOOSTED)
EXPECTED_GAIN = "business_metric_expected_arrest_gain"

STRONG_SCALING = "strong_scaling"
WEAK_SCALING = "weak_scaling"

FEED_SCHEMA = (
    "id string, date string, primary_type string, arrest string, domestic string, district string, "
    "beat string, block string, location_description string, description string, "
    "updated_on timestamp_ntz, received_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "incident_store": (
        "id string, date_ts timestamp_ntz, year int, month int, hour int, primary_type string, "
        "district string, beat string, arrest_label double, domestic_int int, block string, "
        "location_description string, description string, updated_on timestamp_ntz"
    ),
    "crime_families": "primary_type string, crime_family string",
    "source_files": (
        "file_id bigint, load_id bigint, source string, fetched_at timestamp_ntz, content string, "
        "error string"
    ),
    "model_scores": (
        "run_id bigint, model_name string, id string, split string, arrest_label double, score double, "
        "prediction double, scored_at timestamp_ntz"
    ),
    "scaling_timings": (
        "run_id bigint, test_type string, workers int, data_fraction double, runtime_sec double, "
        "measured_at timestamp_ntz"
    ),
    "lineage_events": (
        "run_id bigint, step string, status string, source string, details string, ts timestamp_ntz"
    ),
}

# Downstream dashboards depend on these export names and schemas.
QUALITY_EXPORT = "dashboard1_data_quality"
MODEL_EXPORT = "dashboard2_model_performance"
BUSINESS_EXPORT = "dashboard3_business_insights"
SCALING_EXPORT = "dashboard4_scalability"
LOG_EXPORT = "lineage_log"
PROFILE_EXPORT = "performance_profile"

EXPORT_SCHEMAS = {
    QUALITY_EXPORT: (
        "year string, row_count bigint, distinct_ids bigint, duplicate_id_count bigint, "
        "null_date_count bigint, arrest_rate double, domestic_rate double, "
        "min_date timestamp_ntz, max_date timestamp_ntz"
    ),
    MODEL_EXPORT: (
        "model_name string, val_auc double, test_auc double, test_f1 double, test_precision double, "
        "test_recall double, framework string, model_status string, best_model int, auc_rank int, "
        "auc_gap_vs_best double, auc_lift_vs_logreg double, bootstrap_acc_ci_low double, "
        "bootstrap_acc_ci_high double, business_metric_expected_arrest_gain double, train_rows bigint, "
        "val_rows bigint, test_rows bigint, test_positive_rows bigint, train_positive_rate double, "
        "val_positive_rate double, test_positive_rate double, run_ts timestamp_ntz"
    ),
    BUSINESS_EXPORT: (
        "year int, primary_type string, crime_family string, crime_count bigint, arrest_rate double, "
        "domestic_rate double, crime_share_pct double, yoy_change_pct double, rank_in_year int"
    ),
    SCALING_EXPORT: (
        "test_type string, workers int, data_fraction double, runtime_sec double, cost_index double, "
        "bottleneck_hint string, speedup double, efficiency double, throughput_proxy double"
    ),
    LOG_EXPORT: "step string, status string, details string, ts timestamp_ntz, source string, run_id bigint",
    PROFILE_EXPORT: "query_name string, runtime_sec double",
}
