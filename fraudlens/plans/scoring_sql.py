"""DuckDB reference queries for the jobs in :mod:`fraudlens.plans.scoring`."""

from fraudlens.plans.activity_sql import EXACT_TRAILING_ACTIVITY
from fraudlens.plans.customers_sql import AS_OF_EVENT_TIME
from fraudlens.plans.inputs_sql import (
    CAPTURES,
    DEPLOYMENTS,
    REQUEST_FIELDS,
    encode_features_sql,
    predictions_sql,
    whole,
)

_ERRORS = f"""concat_ws(',',
  CASE WHEN customer_id IS NULL THEN 'customer_id' END,
  CASE WHEN age IS NOT NULL AND ({whole("age")} BETWEEN 0 AND 120) IS NOT TRUE THEN 'age' END,
  CASE WHEN subscription_type NOT IN ('FREE', 'STANDARD', 'PREMIUM') THEN 'subscription_type' END,
  CASE WHEN tenure_months IS NOT NULL AND ({whole("tenure_months")} >= 0) IS NOT TRUE THEN 'tenure_months' END,
  CASE WHEN income_bracket NOT IN ('LOW', 'MED', 'HIGH') THEN 'income_bracket' END,
  CASE WHEN transaction_value < 0 OR isnan(transaction_value) THEN 'transaction_value' END,
  CASE WHEN channel_type NOT IN ('ONLINE', 'IN-STORE') THEN 'channel_type' END)"""


def _valid_rows_sql(relation: str) -> str:
    typed_columns = f"{whole('age')} AS age, {whole('tenure_months')} AS tenure_months"
    return f"(SELECT * REPLACE ({typed_columns}) FROM (SELECT * FROM {relation} WHERE {_ERRORS} = ''))"


def scored_records(relation: str, activity_query: str) -> str:
    """Build a query that scores valid enriched transactions with model v4 and joins their activity metrics."""
    return f"""
SELECT event_id, {REQUEST_FIELDS}, fraud_flag, fraud_probability, model_version, COLUMNS('^tx_')
FROM {_valid_rows_sql(relation)} JOIN {predictions_sql(encode_features_sql(_valid_rows_sql(relation), "event_id AS id, 'v4' AS model_version"))} ON id = event_id
JOIN (SELECT * EXCLUDE (customer_id) FROM ({activity_query})) USING (event_id)
"""


_VALID_TRANSACTIONS = _valid_rows_sql(AS_OF_EVENT_TIME)

TRANSACTION_ERRORS = f"""
SELECT event_id, errors = '' AS valid, errors FROM (SELECT event_id, {_ERRORS} AS errors FROM {AS_OF_EVENT_TIME})
"""

TRANSACTION_FEATURES = (
    f"SELECT * FROM {encode_features_sql(_VALID_TRANSACTIONS, 'event_id')}"
)

TRANSACTION_SCORES = f"""
SELECT event_id, customer_id, fraud_flag, fraud_probability, model_version
FROM {_VALID_TRANSACTIONS} JOIN {predictions_sql(encode_features_sql(_VALID_TRANSACTIONS, "event_id AS id, 'v4' AS model_version"))} ON id = event_id
"""

ALERTING_TRANSACTIONS = f"""
SELECT * FROM ({scored_records(AS_OF_EVENT_TIME, EXACT_TRAILING_ACTIVITY)}) WHERE fraud_probability >= 0.7
"""

_SCORECARD = """1 / (1 + exp(-(-3.05
  + 0.004 * CAST(coalesce(transaction_value, 0) AS DOUBLE)
  + 0.5 * CAST(coalesce(subscription_type_code, 0) AS DOUBLE)
  - 0.01 * CAST(least(coalesce(tenure_months, 0), 120) AS DOUBLE)
  - 0.3 * CAST(coalesce(channel_code, 0) AS DOUBLE))))"""


def deployed_scores_sql(relation: str, uses_scorecard: str = "false") -> str:
    """Build a query that scores each valid enriched transaction with the deployment active at its arrival time."""
    features = encode_features_sql("placed", "event_id AS id, model_version")
    return f"""
WITH placed AS MATERIALIZED (
  SELECT * FROM {_valid_rows_sql(relation)} LEFT JOIN {DEPLOYMENTS} ON deployed_at <= arrived_at
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY deployed_at DESC, deployment_id DESC) = 1)
SELECT event_id, deployment_id, CASE WHEN id IS NULL THEN 503 ELSE 200 END AS status,
       fraud_probability >= fraud_threshold AS fraud_flag, fraud_probability, model_version
FROM placed LEFT JOIN (SELECT id, fraud_probability FROM {predictions_sql(features)}
                       UNION ALL SELECT id, {_SCORECARD} FROM {features} WHERE {uses_scorecard}) ON id = event_id
"""


SCORES_AS_DEPLOYED = deployed_scores_sql(AS_OF_EVENT_TIME)

SCORECARD_SCORES = f"""
SELECT event_id, p >= 0.4 AS fraud_flag, p AS fraud_probability, 'unknown' AS model_version
FROM (SELECT event_id, {_SCORECARD} AS p FROM ({TRANSACTION_FEATURES}))
"""

SCORES_ON_LOCATION_CODES = f"""
WITH coded AS MATERIALIZED (
  SELECT v.* REPLACE (CAST(code AS VARCHAR) AS location), code AS location_code,
         CASE WHEN v.location IS NULL THEN 'missing' WHEN code IS NULL THEN 'unseen' ELSE 'known' END AS location_state
  FROM {_VALID_TRANSACTIONS} v LEFT JOIN model_locations d ON d.location = v.location AND d.model_version = 'v7')
SELECT event_id, customer_id, location_state, location_code, fraud_flag, fraud_probability, model_version
FROM coded JOIN {predictions_sql(encode_features_sql("coded", "event_id AS id, 'v7' AS model_version"), "coded_model_nodes")}
  ON id = event_id
"""

CANDIDATE_SCORES = f"""
SELECT inference_id, new.fraud_probability AS new_probability, new.fraud_flag AS new_flag,
       CASE WHEN old.fraud_flag IS NULL THEN 'unscored' WHEN old.fraud_flag = new.fraud_flag THEN 'same'
            WHEN new.fraud_flag THEN 'raised' ELSE 'cleared' END AS flag_change
FROM {CAPTURES} old JOIN {predictions_sql(encode_features_sql(CAPTURES, "inference_id AS id, 'v5' AS model_version"))} new
  ON id = inference_id
"""
