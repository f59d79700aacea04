"""Each job against its SQL specification, run by DuckDB on the sf0.01 tables."""

import pytest

from kilowatch.plans import features, modelling, profiling, quality, scores
from tests.compare import assert_same, duck

CASES = [
    (features.invoice_features, features.INVOICE_FEATURES_SQL),
    (features.client_features, features.CLIENT_FEATURES_SQL),
    (features.invoice_row_measures, features.INVOICE_ROW_MEASURES_SQL),
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.classification_report, scores.CLASSIFICATION_REPORT_SQL),
    (scores.roc_auc, scores.ROC_AUC_SQL),
    (scores.suspect_summary, scores.SUSPECT_SUMMARY_SQL),
    (scores.score_summary, scores.SCORE_SUMMARY_SQL),
    (scores.score_histogram, scores.SCORE_HISTOGRAM_SQL),
    (scores.rate_comparison, scores.RATE_COMPARISON_SQL),
    (scores.inspection_roi, scores.INSPECTION_ROI_SQL),
    (scores.risk_tier_counts, scores.RISK_TIER_COUNTS_SQL),
    (scores.top_suspects, scores.TOP_SUSPECTS_SQL),
    (scores.inspection_triage, scores.INSPECTION_TRIAGE_SQL),
    (scores.suspects_by_region, scores.SUSPECTS_BY_REGION_SQL),
    (scores.export_submission, scores.EXPORT_SUBMISSION_SQL),
    (scores.preview_rows, scores.PREVIEW_ROWS_SQL),
    (quality.status_value_parsing, quality.STATUS_VALUE_PARSING_SQL),
    (quality.invoice_date_validation, quality.INVOICE_DATE_VALIDATION_SQL),
    (quality.creation_date_validation, quality.CREATION_DATE_VALIDATION_SQL),
    (quality.clients_without_invoices, quality.CLIENTS_WITHOUT_INVOICES_SQL),
    (quality.orphan_invoices, quality.ORPHAN_INVOICES_SQL),
    (quality.duplicate_client_rows, quality.DUPLICATE_CLIENT_ROWS_SQL),
    (quality.duplicate_invoice_rows, quality.DUPLICATE_INVOICE_ROWS_SQL),
    (quality.shared_meter_numbers, quality.SHARED_METER_NUMBERS_SQL),
    (quality.meter_anomaly_counts, quality.METER_ANOMALY_COUNTS_SQL),
    (quality.invoice_coverage_summary, quality.INVOICE_COVERAGE_SUMMARY_SQL),
    (profiling.table_shapes, profiling.TABLE_SHAPES_SQL),
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    (profiling.describe_numeric_columns, profiling.DESCRIBE_NUMERIC_COLUMNS_SQL),
    (profiling.describe_features, profiling.DESCRIBE_FEATURES_SQL),
    (profiling.feature_null_total, profiling.FEATURE_NULL_TOTAL_SQL),
    (profiling.value_frequencies, profiling.VALUE_FREQUENCIES_SQL),
    (profiling.label_balance, profiling.LABEL_BALANCE_SQL),
    (profiling.fraud_rate_by_segment, profiling.FRAUD_RATE_BY_SEGMENT_SQL),
    (profiling.feature_means_by_label, profiling.FEATURE_MEANS_BY_LABEL_SQL),
    (profiling.fraud_rate_by_meter_changes, profiling.FRAUD_RATE_BY_METER_CHANGES_SQL),
    (profiling.meter_change_leaderboard, profiling.METER_CHANGE_LEADERBOARD_SQL),
    (modelling.category_vocabulary, modelling.CATEGORY_VOCABULARY_SQL),
    (modelling.train_feature_medians, modelling.TRAIN_FEATURE_MEDIANS_SQL),
    (modelling.scaling_statistics, modelling.SCALING_STATISTICS_SQL),
    (modelling.preprocess_features, modelling.PREPROCESS_FEATURES_SQL),
    (features.model_input_table, features.MODEL_INPUT_TABLE_SQL),
    (profiling.fraud_rate_by_meter_type, profiling.FRAUD_RATE_BY_METER_TYPE_SQL),
    (profiling.suspect_feature_profile, profiling.SUSPECT_FEATURE_PROFILE_SQL),
    (profiling.fraud_rate_by_tariff, profiling.FRAUD_RATE_BY_TARIFF_SQL),
    (features.monthly_consumption_profile, features.MONTHLY_CONSUMPTION_PROFILE_SQL),
    (scores.score_drift, scores.SCORE_DRIFT_SQL),
    (scores.threshold_tradeoff, scores.THRESHOLD_TRADEOFF_SQL),
    (scores.risk_tier_alerts, scores.RISK_TIER_ALERTS_SQL),
    (quality.meter_reading_breaks, quality.METER_READING_BREAKS_SQL),
    (profiling.neighbourhood_comparison, profiling.NEIGHBOURHOOD_COMPARISON_SQL),
    (scores.tier_history, scores.TIER_HISTORY_SQL),
    (profiling.feature_drift, profiling.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_specification(spark, sf001, job, sql):
    got = job(spark, sf001).toPandas()
    expected = duck(sf001).execute(sql).df()
    assert_same(got, expected[list(got.columns)] if set(got.columns) == set(expected.columns)
                else expected)
