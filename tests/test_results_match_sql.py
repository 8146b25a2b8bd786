"""Check that every job expressible in SQL matches its DuckDB reference query on the same tables."""

import pytest

from fraudlens.plans import (
    activity,
    activity_sql,
    alerting,
    alerting_sql,
    archive,
    archive_sql,
    customers,
    customers_sql,
    data_quality,
    data_quality_sql,
    drift,
    drift_sql,
    endpoint,
    endpoint_sql,
    fairness,
    fairness_sql,
    model_quality,
    model_quality_sql,
    requests,
    requests_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_matches_sql

BATCH_JOBS = {
    activity.rolling_activity: activity_sql.EXACT_TRAILING_ACTIVITY,
    activity.bucketed_activity: activity_sql.HOURLY_TRAILING_ACTIVITY,
    activity.customer_activity_snapshot: activity_sql.ACTIVITY_SNAPSHOT,
    activity.activity_bootstrap: activity_sql.HISTORY_BUCKETS,
    customers.coerce_demographics: customers_sql.TYPED_CHANGES,
    customers.latest_demographics: customers_sql.CUSTOMER_SNAPSHOT,
    customers.enrich_demographics: customers_sql.ENRICHED_WITH_LATEST,
    customers.enrich_as_of: customers_sql.ENRICHED_AS_OF,
    scoring.validate_transactions: scoring_sql.TRANSACTION_ERRORS,
    scoring.encode_features: scoring_sql.TRANSACTION_FEATURES,
    scoring.batch_fraud_scoring: scoring_sql.TRANSACTION_SCORES,
    scoring.score_with_location_dictionary: scoring_sql.SCORES_ON_LOCATION_CODES,
    scoring.alert_candidates: scoring_sql.ALERTING_TRANSACTIONS,
    scoring.score_by_deployment: scoring_sql.SCORES_AS_DEPLOYED,
    scoring.score_with_supplied_model: scoring_sql.SCORECARD_SCORES,
    scoring.rescore_inference_log: scoring_sql.CANDIDATE_SCORES,
    requests.parse_requests: requests_sql.TYPED_REQUESTS,
    requests.validate_requests: requests_sql.REQUEST_ERRORS,
    alerting.write_alert_queue: alerting_sql.QUEUED_CAPTURES,
    alerting.parse_alert_messages: alerting_sql.TYPED_MESSAGES,
    alerting.handle_alert_batches: alerting_sql.RECORD_OUTCOMES,
    alerting.alert_failures: alerting_sql.BATCH_FAILURES,
    alerting.format_alert_fields: alerting_sql.ALERT_FIELDS,
    alerting.render_alerts: alerting_sql.ALERT_DOCUMENTS,
    alerting.batch_alerts: alerting_sql.DELIVERY_BATCHES,
    alerting.retry_dead_letter: alerting_sql.DELIVERY_STATUSES,
    alerting.dead_letter_alarm: alerting_sql.DEAD_LETTER_DEPTH,
    alerting.alert_funnel: alerting_sql.DAILY_FUNNEL,
    archive.validate_scores: archive_sql.INVALID_RESPONSES,
    archive.score_audit_lines: archive_sql.AUDIT_LINES,
    archive.apply_retention: archive_sql.RETENTION_COUNTS,
    training.prepare_training_table: training_sql.TRAINING_TABLE,
    training.label_distribution: training_sql.CLASS_BALANCE,
    training.location_dictionary: training_sql.LOCATION_CODES,
    training.apply_location_dictionary: training_sql.CODED_LOCATIONS,
    training.auc_by_boosting_round: training_sql.AUC_AFTER_EACH_TREE,
    data_quality.build_monitor_baseline: data_quality_sql.FEATURE_STATISTICS,
    data_quality.baseline_category_shares: data_quality_sql.CATEGORY_SHARES,
    data_quality.baseline_histograms: data_quality_sql.DECILE_BINS,
    data_quality.check_completeness: data_quality_sql.HOURLY_COMPLETENESS,
    data_quality.check_data_types: data_quality_sql.HOURLY_TYPE_MISMATCHES,
    data_quality.check_value_ranges: data_quality_sql.HOURLY_RANGES,
    data_quality.check_category_sets: data_quality_sql.UNSEEN_CATEGORIES,
    data_quality.data_quality_monitor: data_quality_sql.HOURLY_VIOLATIONS,
    drift.feature_drift_monitor: drift_sql.WEEKLY_STABILITY,
    drift.feature_ks: drift_sql.WEEKLY_KS_DISTANCES,
    drift.flag_rate_monitor: drift_sql.DAILY_FLAG_RATES,
    drift.sustained_breach: drift_sql.BREACH_RUNS,
    drift.score_distribution: drift_sql.WEEKLY_SCORE_HISTOGRAMS,
    drift.rolling_score_mean: drift_sql.ROLLING_SCORE_MEANS,
    drift.sustained_score_shift: drift_sql.SCORE_SHIFT_RUNS,
    model_quality.ground_truth_merge: model_quality_sql.CURRENT_LABELS,
    model_quality.join_ground_truth: model_quality_sql.LABELS_KNOWN_AT_CUTOFF,
    model_quality.roc_auc: model_quality_sql.AUC_BY_VERSION,
    model_quality.precision_recall: model_quality_sql.WEEKLY_CONFUSION,
    model_quality.score_calibration: model_quality_sql.CALIBRATION_GAPS,
    model_quality.alert_threshold_sweep: model_quality_sql.THRESHOLD_OUTCOMES,
    model_quality.model_quality_monitor: model_quality_sql.DAILY_MODEL_QUALITY,
    model_quality.compare_model_versions: model_quality_sql.VERSION_COMPARISON,
    fairness.bias_monitor: fairness_sql.WEEKLY_BIAS,
    fairness.group_imbalance: fairness_sql.WEEKLY_IMBALANCE,
    endpoint.latency_alarm: endpoint_sql.LATENCY_BY_MINUTE,
    endpoint.error_alarm: endpoint_sql.ERRORS_BY_MINUTE,
    endpoint.volume_drop_alarm: endpoint_sql.VOLUME_BY_PERIOD,
    endpoint.endpoint_health_monitor: endpoint_sql.INCIDENTS,
}

# These jobs run several micro-batches or write hourly partitions, so they use the smallest dataset.
FILE_HEAVY_JOBS = {
    streams.stream_fraud_scoring: streams_sql.LIVE_SCORES,
    streams.stream_scoring_resume: streams_sql.QUEUE_ACROSS_RESTART,
    streams.stream_model_rollout: streams_sql.LIVE_SCORES_AS_DEPLOYED,
    streams.replay_history: streams_sql.SCORES_AFTER_WARM_UP,
    streams.stream_transactions_to_alerts: streams_sql.POSTED_ALERTS,
    streams.stream_rolling_activity: streams_sql.ACTIVITY_ON_ARRIVAL,
    streams.stream_bootstrapped_activity: streams_sql.ACTIVITY_WITH_HISTORY,
    streams.stream_enrich_demographics: streams_sql.DEMOGRAPHICS_ON_ARRIVAL,
    streams.stream_demographics_upsert: streams_sql.CURRENT_CUSTOMERS,
    streams.stream_prediction_metrics: streams_sql.HOURLY_PREDICTIONS,
    streams.stream_endpoint_metrics: streams_sql.CALLS_BY_MINUTE,
    streams.stream_label_join: streams_sql.ON_TIME_LABELS,
    requests.score_request_bodies: requests_sql.REQUEST_RESPONSES,
    archive.archive_inference_log: archive_sql.ARCHIVED_HOURS,
    archive.scan_inference_log: archive_sql.CAPTURES_IN_RANGE,
}


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_job_matches_sql(spark, small, job):
    assert_matches_sql(job(spark, small), small, BATCH_JOBS[job])


@pytest.mark.parametrize("job", FILE_HEAVY_JOBS)
def test_file_heavy_job_matches_sql(spark, tiny, setting, job):
    setting("spark.sql.shuffle.partitions", 2)
    assert_matches_sql(job(spark, tiny), tiny, FILE_HEAVY_JOBS[job])
