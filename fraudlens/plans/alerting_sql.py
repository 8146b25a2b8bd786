"""DuckDB reference queries for :mod:`fraudlens.plans.alerting`."""

from fraudlens.operators.alerts import FIELD_TITLES, HEADLINE
from fraudlens.plans.inputs_sql import ATTEMPTS, CAPTURES, finite
from fraudlens.plans.requests_sql import JSON_OBJECT, json_number, json_text

_RECORDS = f"""(
SELECT *, {json_number("fraud_probability")} AS fraud_probability,
       {json_number("transaction_value")} AS transaction_value,
       CASE WHEN doc IS NULL THEN 'failed'
            WHEN NOT json_exists(doc, '$.fraud_probability') THEN 'suppressed'
            WHEN fraud_probability IS NULL THEN 'failed'
            WHEN fraud_probability < 0.7 THEN 'suppressed'
            WHEN transaction_value IS NULL AND json_type(doc, '$.transaction_value') <> 'NULL' THEN 'failed'
            ELSE 'alert' END AS outcome
FROM (SELECT *, {JSON_OBJECT} AS doc
      FROM (SELECT batch_id, make_timestamp(epoch_us(received_at)) AS received_at, CAST(place - 1 AS INT) AS record_no,
                   r.message_id AS message_id, make_timestamp(epoch_us(r.sent_at)) AS sent_at, r.body AS body
            FROM (SELECT batch_id, received_at, unnest(records) AS r, generate_subscripts(records, 1) AS place
                  FROM alert_batches))))"""

FIRST_RECORDS = f"""
SELECT * FROM {_RECORDS} WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, batch_id, record_no) = 1
"""

SEND_TIMES = f"""
SELECT message_id, min(sent_at) AS sent_at
FROM {_RECORDS} WHERE message_id IS NOT NULL AND sent_at IS NOT NULL GROUP BY 1
"""

QUEUED_CAPTURES = f"""
SELECT CAST(inference_id AS VARCHAR) AS message_id, customer_id, location,
       {finite("transaction_value")} AS transaction_value, {finite("fraud_probability")} AS fraud_probability,
       model_version
FROM {CAPTURES} WHERE fraud_flag
"""

TYPED_MESSAGES = f"""
SELECT batch_id, record_no, coalesce(message_id, 'unknown') AS message_id, sent_at, doc IS NOT NULL AS parsed,
       fraud_probability, transaction_value, {json_text("customer_id")} AS customer_id,
       {json_text("model_version")} AS model_version
FROM {_RECORDS}
"""

PERCENT_TEXT = "printf('%.1f%%', fraud_probability * 100)"
AMOUNT_TEXT = "printf('$%.2f', transaction_value)"
HEADLINE_TEXT = f"printf('{HEADLINE}', {PERCENT_TEXT})"

RECORD_OUTCOMES = f"""
SELECT batch_id, record_no, coalesce(message_id, 'unknown') AS message_id, outcome,
       CASE WHEN outcome = 'alert' THEN {HEADLINE_TEXT} END AS headline
FROM {_RECORDS}
"""

BATCH_FAILURES = f"""
SELECT batch_id, CAST(coalesce(len(records), 0) AS INT) AS record_count,
       CAST(coalesce(len(ids), 0) AS INT) AS failure_count, coalesce(ids, []) AS failed_ids
FROM alert_batches LEFT JOIN (
  SELECT batch_id, list(message_id ORDER BY record_no) AS ids
  FROM ({RECORD_OUTCOMES}) WHERE outcome = 'failed' GROUP BY 1)
  USING (batch_id)
"""

_PLAIN_VALUES = ", ".join(
    f"json_extract_string(doc, '$.{key}')" for key in list(FIELD_TITLES)[2:]
)

ALERT_FIELDS = f"""
SELECT * FROM (
  SELECT batch_id, record_no, CAST(unnest(range(1, 11)) AS INT) AS field_no,
         unnest({list(FIELD_TITLES.values())}) AS title,
         unnest([{PERCENT_TEXT}, {AMOUNT_TEXT}, {_PLAIN_VALUES}]) AS value
  FROM {_RECORDS} WHERE outcome = 'alert')
WHERE value IS NOT NULL
"""

ALERT_DOCUMENTS = f"""
SELECT batch_id, record_no, headline, CAST(count(*) AS INT) AS field_count,
       CAST(to_json({{'text': headline, 'attachments': [{{'color': 'danger',
         'fields': list({{'title': title, 'value': value, 'short': true}} ORDER BY field_no)}}]}}) AS VARCHAR)
         AS document
FROM ({ALERT_FIELDS}) JOIN ({RECORD_OUTCOMES}) USING (batch_id, record_no) GROUP BY 1, 2, 3
"""

DELIVERY_BATCHES = f"""
SELECT message_id, window_start, CAST(place // 10 AS INT) AS batch_no, CAST(place % 10 AS INT) AS slot
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY sent_at, message_id) - 1 AS place
      FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, sent_at) AS window_start FROM ({SEND_TIMES})))
"""

DELIVERY_STATUSES = f"""
SELECT message_id, CASE WHEN ok THEN 'delivered' WHEN n = 3 THEN 'dead' ELSE 'retry' END AS status,
       CAST(n AS INT) AS attempts, attempted_at AS last_attempt_at,
       CASE WHEN status = 'retry' THEN attempted_at + INTERVAL 30 SECOND END AS next_due_at
FROM (SELECT *, coalesce(http_status = 200, false) AS ok, count(*) OVER (PARTITION BY message_id) AS made,
             row_number() OVER (PARTITION BY message_id ORDER BY attempted_at, attempt_id) AS n FROM {ATTEMPTS})
WHERE ok OR n = 3 OR n = made
QUALIFY n = min(n) OVER (PARTITION BY message_id)
"""

DEAD_LETTER_DEPTH = f"""
WITH minutes AS (
  SELECT unnest(generate_series(date_trunc('minute', min(attempted_at)), max(attempted_at), INTERVAL 1 MINUTE))
         AS minute_start FROM {ATTEMPTS}),
entries AS (
  SELECT minute_start, count(message_id) AS arrivals
  FROM minutes LEFT JOIN (SELECT * FROM ({DELIVERY_STATUSES}) WHERE status = 'dead')
    ON date_trunc('minute', last_attempt_at) = minute_start GROUP BY 1)
SELECT *, CAST(sum(arrivals) OVER (ORDER BY minute_start ROWS 14 * 1440 - 1 PRECEDING) AS BIGINT) AS depth,
       depth > 0 AS alarm
FROM entries
"""

DAILY_FUNNEL = f"""
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS messages,
       count(*) FILTER (outcome = 'suppressed') AS suppressed, count(*) FILTER (outcome = 'failed') AS malformed,
       count(*) FILTER (outcome = 'alert' AND status = 'delivered') AS delivered,
       count(*) FILTER (outcome = 'alert' AND status = 'retry') AS retrying,
       count(*) FILTER (outcome = 'alert' AND status = 'dead') AS dead,
       count(*) FILTER (outcome = 'alert' AND status IS NULL) AS unattempted,
       avg(epoch_us(last_attempt_at) - epoch_us(received_at)) FILTER (outcome = 'alert' AND status = 'delivered') / 1e6
         AS mean_delivery_seconds
FROM ({FIRST_RECORDS}) LEFT JOIN ({DELIVERY_STATUSES}) USING (message_id) GROUP BY 1
"""
