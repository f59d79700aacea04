"""Catalogue of the runnable jobs by name, for the command line."""

from __future__ import annotations

from kilowatch.plans import features, ingest, modelling, profiling, quality, scores
from kilowatch.streaming import jobs as streaming

# Every job takes (spark, data_dir) and returns a DataFrame.
JOBS = {
    "status_value_parsing": quality.status_value_parsing,
    "invoice_date_validation": quality.invoice_date_validation,
    "creation_date_validation": quality.creation_date_validation,
    "clients_without_invoices": quality.clients_without_invoices,
    "orphan_invoices": quality.orphan_invoices,
    "duplicate_client_rows": quality.duplicate_client_rows,
    "duplicate_invoice_rows": quality.duplicate_invoice_rows,
    "shared_meter_numbers": quality.shared_meter_numbers,
    "meter_anomaly_counts": quality.meter_anomaly_counts,
    "invoice_coverage_summary": quality.invoice_coverage_summary,
    "confusion_matrix": scores.confusion_matrix,
    "classification_report": scores.classification_report,
    "roc_auc": scores.roc_auc,
    "suspect_summary": scores.suspect_summary,
    "score_summary": scores.score_summary,
    "score_histogram": scores.score_histogram,
    "rate_comparison": scores.rate_comparison,
    "inspection_roi": scores.inspection_roi,
    "risk_tier_counts": scores.risk_tier_counts,
    "top_suspects": scores.top_suspects,
    "inspection_triage": scores.inspection_triage,
    "suspects_by_region": scores.suspects_by_region,
    "export_submission": scores.export_submission,
    "preview_rows": scores.preview_rows,
    "approx_roc_auc": scores.approx_roc_auc,
    "approx_score_quantiles": scores.approx_score_quantiles,
    "invoice_row_measures": features.invoice_row_measures,
    "invoice_features": features.invoice_features,
    "client_features": features.client_features,
    "model_input_table": features.model_input_table,
    "table_shapes": profiling.table_shapes,
    "column_profile": profiling.column_profile,
    "describe_numeric_columns": profiling.describe_numeric_columns,
    "describe_features": profiling.describe_features,
    "feature_null_total": profiling.feature_null_total,
    "value_frequencies": profiling.value_frequencies,
    "label_balance": profiling.label_balance,
    "fraud_rate_by_segment": profiling.fraud_rate_by_segment,
    "feature_means_by_label": profiling.feature_means_by_label,
    "fraud_rate_by_meter_changes": profiling.fraud_rate_by_meter_changes,
    "meter_change_leaderboard": profiling.meter_change_leaderboard,
    "fraud_rate_by_meter_type": profiling.fraud_rate_by_meter_type,
    "suspect_feature_profile": profiling.suspect_feature_profile,
    "fraud_rate_by_tariff": profiling.fraud_rate_by_tariff,
    "monthly_consumption_profile": features.monthly_consumption_profile,
    "category_vocabulary": modelling.category_vocabulary,
    "train_feature_medians": modelling.train_feature_medians,
    "approx_feature_medians": modelling.approx_feature_medians,
    "scaling_statistics": modelling.scaling_statistics,
    "preprocess_features": modelling.preprocess_features,
    "stratified_split": modelling.stratified_split_job,
    "fit_fraud_model": modelling.fit_fraud_model,
    "holdout_evaluation": modelling.holdout_evaluation,
    "train_and_score_clients": modelling.train_and_score_clients,
    "feature_importance_ranking": modelling.feature_importance_ranking,
    "score_new_clients": modelling.score_new_clients,
    "approx_distinct_meters": features.approx_distinct_meters,
    "ingest_clients": ingest.ingest_clients,
    "ingest_invoices": ingest.ingest_invoices,
    "refresh_invoice_features": streaming.refresh_invoice_features,
    "stream_ingest_invoices": streaming.stream_ingest_invoices,
    "stream_invoice_features": streaming.stream_invoice_features,
    "stream_meter_signals": streaming.stream_meter_signals,
    "stream_risk_tiers": streaming.stream_risk_tiers,
    "score_drift": scores.score_drift,
    "threshold_tradeoff": scores.threshold_tradeoff,
    "risk_tier_alerts": scores.risk_tier_alerts,
    "meter_reading_breaks": quality.meter_reading_breaks,
    "linked_client_groups": quality.linked_client_groups,
    "neighbourhood_comparison": profiling.neighbourhood_comparison,
    "load_csv_extracts": ingest.load_csv_extracts,
    "fit_boosted_trees": modelling.fit_boosted_trees,
    "ensemble_scores": modelling.ensemble_scores,
    "balanced_training_set": modelling.balanced_training_set,
    "consumption_breaks": features.consumption_breaks,
    "suspect_dossiers": scores.suspect_dossiers,
    "stream_meter_alerts": streaming.stream_meter_alerts,
    "calibrate_scores": scores.calibrate_scores,
    "tier_history": scores.tier_history,
    "feature_drift": profiling.feature_drift,
    "random_audits": scores.random_audits,
}
