"""DuckDB reference queries for the jobs in :mod:`fraudlens.plans.model_quality`."""

from fraudlens.plans.inputs_sql import (
    CAPTURES,
    LABELLED_SCORES,
    LABELS,
    LATEST_LABEL_FILTER,
    SCORES,
    VALID_LABELS,
    WEEK_START,
    auc,
    encode_features_sql,
    predictions_sql,
)

_PRECISION_RECALL = """avg(label) FILTER (fraud_probability >= 0.5) AS "precision",
  avg(CAST(fraud_probability >= 0.5 AS INT)) FILTER (label = 1) AS recall"""

CURRENT_LABELS = f"SELECT * FROM {LABELS}"

LABELS_KNOWN_AT_CUTOFF = f"""
SELECT inference_id, fraud_probability, CASE WHEN label IS NULL THEN 'pending' ELSE 'confirmed' END AS state, label,
       confirmed_at
FROM {CAPTURES} LEFT JOIN (SELECT * FROM {VALID_LABELS} WHERE confirmed_at <= TIMESTAMP '2025-04-01' {LATEST_LABEL_FILTER})
  USING (inference_id)
WHERE captured_at <= TIMESTAMP '2025-04-01'
"""

AUC_BY_VERSION = (
    f"SELECT * FROM {auc(LABELLED_SCORES, 'model_version', 'fraud_probability')}"
)

AUC_BY_WEEK = f"""
SELECT * FROM {auc(f"(SELECT *, {WEEK_START} AS week_start FROM {LABELLED_SCORES})", "week_start", "fraud_probability")}
"""

WEEKLY_CONFUSION = f"""
SELECT {WEEK_START} AS week_start, model_version,
       count(*) FILTER (fraud_probability >= 0.5 AND label = 1) AS tp,
       count(*) FILTER (fraud_probability >= 0.5 AND label = 0) AS fp,
       count(*) FILTER (fraud_probability < 0.5 AND label = 1) AS fn,
       count(*) FILTER (fraud_probability < 0.5 AND label = 0) AS tn, {_PRECISION_RECALL}
FROM {LABELLED_SCORES} GROUP BY 1, 2
"""

CALIBRATION_GAPS = f"""
SELECT model_version, CAST(least(floor(fraud_probability * 10), 9) AS INT) AS bucket, count(*) AS labelled,
       avg(fraud_probability) AS mean_probability, avg(label) AS fraud_rate, fraud_rate - mean_probability AS gap,
       round(abs(gap), 9) > 0.1 AS alarm
FROM {LABELLED_SCORES} GROUP BY 1, 2
"""

THRESHOLD_OUTCOMES = f"""
SELECT threshold_pct, count(*) FILTER (alerted) AS alerts, count(*) FILTER (alerted AND label = 1) AS confirmed_fraud,
       count(*) FILTER (alerted AND label = 0) AS false_alerts, avg(label) FILTER (alerted) AS "precision",
       confirmed_fraud / nullif(count(*) FILTER (label = 1), 0) AS recall
FROM (SELECT *, fraud_flag AND fraud_probability >= threshold_pct / 100 AS alerted
      FROM (SELECT fraud_flag, fraud_probability, label, CAST(unnest(range(50, 101)) AS INT) AS threshold_pct
            FROM {SCORES} LEFT JOIN {LABELS} USING (inference_id)))
GROUP BY 1
"""

DAILY_MODEL_QUALITY = f"""
WITH scores AS (
  SELECT *, greatest(CAST(captured_at AS DATE), DATE '2025-01-19') AS capture_date
  FROM {LABELLED_SCORES}),
days AS (
  SELECT capture_date, labelled, auc, "precision", recall
  FROM (SELECT capture_date, count(*) AS labelled, {_PRECISION_RECALL} FROM scores GROUP BY 1)
  JOIN {auc("scores", "capture_date", "fraud_probability")} USING (capture_date))
SELECT d.*, CAST(len(list_filter([v.auc - d.auc, v."precision" - d."precision", v.recall - d.recall],
                                 lambda fall: round(fall, 13) > 0.05)) AS INT) AS violations, violations > 0 AS alarm
FROM days d LEFT JOIN days v ON v.capture_date = DATE '2025-01-19' WHERE d.capture_date > DATE '2025-01-19'
"""

_EVERY_VERSION = f"""(SELECT * EXCLUDE (model_version), unnest((SELECT list(DISTINCT model_version) FROM model_nodes))
  AS model_version FROM {CAPTURES})"""

VERSION_COMPARISON = f"""
WITH scores AS MATERIALIZED (
  SELECT * FROM {predictions_sql(encode_features_sql(_EVERY_VERSION, "inference_id AS id, model_version"))}
  LEFT JOIN {LABELS} ON id = inference_id)
SELECT model_version, flagged, alerts, mean_probability, auc, "precision", recall
FROM (SELECT model_version, count(*) FILTER (fraud_flag) AS flagged,
             count(*) FILTER (fraud_probability >= 0.7) AS alerts,
             avg(fraud_probability) AS mean_probability, {_PRECISION_RECALL} FROM scores GROUP BY 1)
LEFT JOIN {auc("(SELECT * FROM scores WHERE label IS NOT NULL)", "model_version", "margin")} USING (model_version)
"""
