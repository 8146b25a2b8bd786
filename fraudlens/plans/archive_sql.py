"""DuckDB reference queries for :mod:`fraudlens.plans.archive`."""

from fraudlens.plans.alerting_sql import DELIVERY_STATUSES, SEND_TIMES
from fraudlens.plans.inputs_sql import CAPTURES, CHANGES, SCORES, TRANSACTIONS

ARCHIVED_HOURS = f"""
SELECT CAST(year(captured_at) AS INT) AS year, CAST(month(captured_at) AS INT) AS month,
       CAST(day(captured_at) AS INT) AS day, CAST(hour(captured_at) AS INT) AS hour, count(*) AS captures,
       count(*) FILTER (fraud_flag) AS flagged, min(inference_id) AS first_id, max(inference_id) AS last_id
FROM {CAPTURES} GROUP BY 1, 2, 3, 4
"""

CAPTURES_IN_RANGE = f"""
SELECT * FROM {CAPTURES}
WHERE captured_at >= TIMESTAMP '2025-03-10 06:30:00' AND captured_at < TIMESTAMP '2025-04-02 18:15:00'
"""

INVALID_RESPONSES = f"""
SELECT inference_id, captured_at, concat_ws(',',
  CASE WHEN fraud_flag IS NULL THEN 'fraud_flag' END,
  CASE WHEN fraud_probability IS NULL OR isnan(fraud_probability) OR fraud_probability < 0 OR fraud_probability > 1
       THEN 'fraud_probability' END,
  CASE WHEN model_version IS NULL THEN 'model_version' END) AS errors
FROM {CAPTURES} WHERE errors <> ''
"""

AUDIT_LINES = f"""
SELECT inference_id, printf('customer_id=%s fraud_probability=%.4f fraud_flag=%s', customer_id, fraud_probability,
                            CASE WHEN fraud_flag THEN 'True' ELSE 'False' END) AS line
FROM {SCORES} WHERE customer_id IS NOT NULL AND fraud_flag IS NOT NULL
"""

RETENTION_COUNTS = f"""
SELECT store, CAST(stored_at AS DATE) AS record_date,
       count(*) FILTER (stored_at + to_days(lifetime) > TIMESTAMP '2025-06-01 12:30:00') AS live,
       count(*) - live AS expired
FROM (SELECT 'inference_log' AS store, captured_at AS stored_at, 90 AS lifetime FROM {CAPTURES}
      UNION ALL SELECT 'transactions', arrived_at, 1 FROM {TRANSACTIONS}
      UNION ALL SELECT 'demographic_changes', arrived_at, 1 FROM {CHANGES}
      UNION ALL SELECT 'alert_queue', sent_at, 1 FROM ({SEND_TIMES})
      UNION ALL SELECT 'dead_letters', last_attempt_at, 14 FROM ({DELIVERY_STATUSES}) WHERE status = 'dead')
WHERE stored_at <= TIMESTAMP '2025-06-01 12:30:00' GROUP BY 1, 2
"""
