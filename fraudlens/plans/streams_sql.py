"""DuckDB reference queries for :mod:`fraudlens.plans.streams`, written as batch queries over the full tables."""

from fraudlens.plans.activity_sql import HAS_ACTIVITY, activity_columns
from fraudlens.plans.alerting_sql import AMOUNT_TEXT, HEADLINE_TEXT
from fraudlens.plans.customers_sql import enrichment_sql, latest_changes_sql
from fraudlens.plans.inputs_sql import (
    CALLS,
    CAPTURES,
    DEMOGRAPHICS,
    TRANSACTIONS,
    VALID_LABELS,
    finite,
)
from fraudlens.plans.scoring_sql import deployed_scores_sql, scored_records


def _activity_on_arrival_sql(history: str) -> str:
    window_filter = "b.hour > a.hour - INTERVAL {hours} HOUR AND b.hour <= a.hour AND b.hour > a.newest - INTERVAL 720 HOUR"
    return f"""
WITH arrivals AS (
  SELECT *, date_trunc('hour', event_created_at_ts) AS hour,
         max(date_trunc('hour', event_created_at_ts)) OVER (PARTITION BY customer_id ORDER BY place) AS newest
  FROM (SELECT event_id, customer_id, event_created_at_ts, transaction_value,
               row_number() OVER (ORDER BY arrived_at, event_id) AS place FROM {TRANSACTIONS}
        UNION ALL SELECT NULL, customer_id, event_created_at, transaction_value, 0 FROM user_activity WHERE {history}))
SELECT a.event_id, a.customer_id, {activity_columns(window_filter, HAS_ACTIVITY)}
FROM arrivals a LEFT JOIN arrivals b ON a.customer_id = b.customer_id AND b.place <= a.place
WHERE a.event_id IS NOT NULL GROUP BY a.event_id, a.customer_id
"""


ACTIVITY_ON_ARRIVAL = _activity_on_arrival_sql(history="false")

ACTIVITY_WITH_HISTORY = _activity_on_arrival_sql(history="true")

_ENRICHED = enrichment_sql("c.arrived_at <= t.arrived_at")

DEMOGRAPHICS_ON_ARRIVAL = (
    f"SELECT event_id, customer_id, change_seq, {DEMOGRAPHICS} FROM {_ENRICHED}"
)

LIVE_SCORES = scored_records(_ENRICHED, ACTIVITY_ON_ARRIVAL)

LIVE_SCORES_AS_DEPLOYED = f"""
SELECT event_id, customer_id, deployment_id, status, fraud_flag, fraud_probability, model_version, tx_count_30d
FROM ({deployed_scores_sql(_ENRICHED, "model_version = 'v2'")}) JOIN ({ACTIVITY_ON_ARRIVAL}) USING (event_id)
"""

_WITH_ARRIVAL = f"({LIVE_SCORES}) JOIN (SELECT event_id, arrived_at FROM {TRANSACTIONS}) USING (event_id)"

SCORES_AFTER_WARM_UP = f"""
SELECT event_id, customer_id, fraud_flag, fraud_probability, model_version, COLUMNS('^tx_')
FROM {_WITH_ARRIVAL} WHERE arrived_at >= TIMESTAMP '2025-05-31'
"""

QUEUE_ACROSS_RESTART = f"""
SELECT event_id, CASE WHEN arrived_at < TIMESTAMP '2025-05-24' THEN 1 ELSE 2 END AS run_no, customer_id,
       subscription_type, fraud_probability, COLUMNS('^tx_')
FROM {_WITH_ARRIVAL} WHERE fraud_flag
"""

POSTED_ALERTS = f"""
SELECT event_id, {HEADLINE_TEXT} AS headline,
       CAST(3 + list_count([{AMOUNT_TEXT}, CAST(age AS VARCHAR), gender, location, channel_type, subscription_type,
                            income_bracket]) AS INT) AS field_count,
       {AMOUNT_TEXT} AS amount_text, customer_id AS customer_text, CAST(age AS VARCHAR) AS age_text
FROM (SELECT * REPLACE ({finite("transaction_value")} AS transaction_value) FROM ({LIVE_SCORES}))
WHERE fraud_probability >= 0.7
"""

CURRENT_CUSTOMERS = latest_changes_sql("true")

HOURLY_PREDICTIONS = f"""
SELECT date_trunc('hour', captured_at) AS hour_start, coalesce(model_version, 'unknown') AS model_version,
       count(*) AS captures, count(*) FILTER (fraud_flag) AS flagged, avg(CAST(fraud_flag AS INT)) AS flag_rate,
       avg(fraud_probability) FILTER (fraud_probability BETWEEN 0 AND 1) AS mean_probability
FROM {CAPTURES} GROUP BY 1, 2
"""

CALLS_BY_MINUTE = f"""
SELECT date_trunc('minute', called_at) AS minute_start, count(*) AS calls,
       count(*) FILTER (status_code // 100 = 4) AS rejected, count(*) FILTER (status_code // 100 = 5) AS server_errors,
       avg(latency_ms) FILTER (timed) AS mean_latency_ms, max(latency_ms) FILTER (timed) AS max_latency_ms,
       server_errors > 5 AS error_alarm
FROM (SELECT *, isfinite(latency_ms) AND latency_ms >= 0 AS timed FROM {CALLS}) GROUP BY 1
"""

ON_TIME_LABELS = f"""
SELECT inference_id, confirmed_at, label, fraud_probability,
       (epoch_us(confirmed_at) - epoch_us(captured_at)) / 1e6 AS delay_seconds
FROM {CAPTURES} JOIN {VALID_LABELS} USING (inference_id) WHERE delay_seconds BETWEEN 0 AND 48 * 3600
"""
