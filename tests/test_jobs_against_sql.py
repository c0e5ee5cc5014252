"""Compare every job expressible in SQL with its reference query on typical, edge-case and empty tables."""

import pytest

from eventmart.jobs import (
    business,
    dashboards,
    datasets,
    deliveries,
    evaluation,
    ingestion,
    monitoring,
    quality,
    runs,
    storage,
)
from tests.support import assert_matches_sql, get_physical_plan

SQL_BY_JOB = {
    runs.rerun_after_stop: runs.RECONCILED_YEARS_SQL,
    ingestion.ingest_validate: ingestion.CLEAN_INCIDENTS_SQL,
    ingestion.parse_incident_dates: ingestion.PARSED_DATES_SQL,
    ingestion.capped_scan: ingestion.CAPPED_SCAN_SQL,
    ingestion.quarantine_rejects: ingestion.REJECTED_RECORDS_SQL,
    ingestion.cleaning_funnel: ingestion.CLEANING_FUNNEL_SQL,
    deliveries.csv_header_check: deliveries.HEADER_CHECK_SQL,
    deliveries.csv_schema_inference: deliveries.INFERRED_TYPES_SQL,
    deliveries.delivery_yield: deliveries.DELIVERY_YIELD_SQL,
    deliveries.source_fallback: deliveries.CHOSEN_SOURCES_SQL,
    quality.quality_mart: quality.QUALITY_MART_SQL,
    quality.raw_quality_profile: quality.RAW_QUALITY_SQL,
    quality.flag_spellings: quality.FLAG_SPELLINGS_SQL,
    quality.spelling_variants: quality.SPELLING_VARIANTS_SQL,
    quality.duplicate_id_report: quality.DUPLICATE_IDS_SQL,
    quality.column_profile: quality.COLUMN_PROFILE_SQL,
    storage.store_incidents: storage.STORED_PARTITIONS_SQL,
    storage.raw_snapshot_roundtrip: storage.RAW_SNAPSHOT_SQL,
    storage.store_slice_read: storage.STORE_SLICE_SQL,
    storage.mart_typed_extract: storage.YEARLY_EXTRACT_SQL,
    storage.upsert_store: storage.MERGED_STORE_SQL,
    business.business_mart: business.BUSINESS_MART_SQL,
    business.refresh_business_mart: business.REFRESHED_MART_SQL,
    business.enrich_family: business.INCIDENT_FAMILIES_SQL,
    business.year_totals: business.YEAR_TOTALS_SQL,
    business.type_totals: business.TYPE_TOTALS_SQL,
    business.year_type_totals: business.YEAR_TYPE_TOTALS_SQL,
    business.top_types_per_year: business.TOP_TYPES_SQL,
    business.monthly_share_change_rank: business.MONTHLY_MART_SQL,
    business.beat_share_change_rank: business.BEAT_MART_SQL,
    business.year_to_date_change: business.YEAR_TO_DATE_SQL,
    dashboards.dashboard_quality_trends: dashboards.QUALITY_TRENDS_SQL,
    dashboards.dashboard_top_crimes: dashboards.TOP_CRIMES_SQL,
    dashboards.dashboard_crime_trend: dashboards.CRIME_TREND_SQL,
    dashboards.dashboard_crime_share: dashboards.CRIME_SHARE_SQL,
    dashboards.dashboard_model_auc: dashboards.MODEL_AUC_SQL,
    dashboards.dashboard_model_f1: dashboards.MODEL_F1_SQL,
    dashboards.dashboard_business_impact: dashboards.BUSINESS_IMPACT_SQL,
    dashboards.dashboard_strong_scaling: dashboards.STRONG_SCALING_SQL,
    dashboards.dashboard_weak_scaling: dashboards.WEAK_SCALING_SQL,
    dashboards.dashboard_cost_growth: dashboards.COST_GROWTH_SQL,
    dashboards.published_dashboards: dashboards.SHEET_MARKS_SQL,
    datasets.temporal_split: datasets.TEMPORAL_SPLIT_SQL,
    datasets.split_stats: datasets.SPLIT_STATS_SQL,
    datasets.training_guard: datasets.TRAINING_GUARD_SQL,
    datasets.time_features: datasets.TIME_FEATURES_SQL,
    datasets.category_index: datasets.CATEGORY_INDEX_SQL,
    datasets.feature_vectors: datasets.FEATURE_VECTORS_SQL,
    datasets.unseen_categories: datasets.UNSEEN_CATEGORIES_SQL,
    datasets.split_drift: datasets.SPLIT_DRIFT_SQL,
    evaluation.auc_exact: evaluation.EXACT_AUC_SQL,
    evaluation.positive_prf: evaluation.POSITIVE_CLASS_METRICS_SQL,
    evaluation.weighted_prf: evaluation.WEIGHTED_METRICS_SQL,
    evaluation.leaderboard: evaluation.LEADERBOARD_SQL,
    evaluation.best_model_by_validation: evaluation.VALIDATION_CHOICE_SQL,
    evaluation.accuracy_lift_significance: evaluation.PAIRED_ACCURACY_SQL,
    evaluation.threshold_sweep: evaluation.THRESHOLD_SWEEP_SQL,
    evaluation.score_calibration: evaluation.CALIBRATION_SQL,
    evaluation.model_metrics_by_district: evaluation.DISTRICT_RESULTS_SQL,
    monitoring.lineage_log: monitoring.EXPORTED_LOG_SQL,
    monitoring.scrub_paths: monitoring.SCRUBBED_ERRORS_SQL,
    monitoring.run_outcomes: monitoring.RUN_OUTCOMES_SQL,
    monitoring.step_durations: monitoring.STEP_DURATIONS_SQL,
    monitoring.scaling_metrics: monitoring.SCALING_METRICS_SQL,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "collect_list",
    "collect_set",
)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of each written DataFrame, since jobs that write files return only a file scan."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return plans


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job, tables_dir, written_plans):
    result_df = job(spark, tables_dir)
    assert_matches_sql(result_df, tables_dir, SQL_BY_JOB[job])
    plans = "".join([get_physical_plan(result_df), *written_plans])
    assert [name for name in UNSCALABLE_OPERATORS if name in plans] == []
