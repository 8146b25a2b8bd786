"""DuckDB reference queries for the jobs in :mod:`fraudlens.plans.requests`."""

from fraudlens.plans.inputs_sql import (
    REQUEST_FIELDS,
    encode_features_sql,
    predictions_sql,
    trim,
    whole,
)

JSON_OBJECT = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END"


def json_text(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN json_extract_string(doc, '$.{key}') END"


def json_number(key: str) -> str:
    value = f"CAST(json_extract_string(doc, '$.{key}') AS DOUBLE)"
    return f"CASE WHEN json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value} END"


def _count(key: str) -> str:
    number = json_number(key)
    return f"coalesce(CASE WHEN {number} % 1 = 0 THEN TRY_CAST({number} AS BIGINT) END, {whole(json_text(key))})"


def _field_error_sql(field: str, error_condition: str = "false") -> str:
    return f"CASE WHEN (json_type(doc, '$.{field}') <> 'NULL' AND {field} IS NULL) OR {error_condition} THEN '{field}' END"


_TYPED = rf"""(
SELECT request_id, doc, {json_text("customer_id")} AS customer_id, {_count("age")} AS age,
       {json_text("gender")} AS gender, {json_text("location")} AS location,
       {json_text("subscription_type")} AS subscription_type, {_count("tenure_months")} AS tenure_months,
       {json_text("income_bracket")} AS income_bracket,
       coalesce({json_number("event_created_at_ts")},
         CASE WHEN regexp_full_match(moment, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?') THEN
           epoch_us(TRY_CAST(moment || CASE WHEN regexp_matches(moment, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END
                             AS TIMESTAMPTZ)) / 1e6 END) AS event_created_at_ts,
       coalesce({json_number("transaction_value")},
         CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(amount AS DOUBLE) END)
         AS transaction_value,
       {json_text("channel_type")} AS channel_type
FROM (SELECT *, {json_text("event_created_at_ts")} AS moment, {trim(json_text("transaction_value"))} AS amount
      FROM (SELECT request_id, {JSON_OBJECT} AS doc FROM scoring_requests)))"""

_VALIDATED = f"""(
SELECT *, CASE WHEN doc IS NULL THEN 'body' ELSE concat_ws(',',
  {_field_error_sql("customer_id", "customer_id IS NULL")}, {_field_error_sql("age", "age < 0 OR age > 120")}, {_field_error_sql("gender")},
  {_field_error_sql("location")}, {_field_error_sql("subscription_type", "subscription_type NOT IN ('FREE', 'STANDARD', 'PREMIUM')")},
  {_field_error_sql("tenure_months", "tenure_months < 0")},
  {_field_error_sql("income_bracket", "income_bracket NOT IN ('LOW', 'MED', 'HIGH')")}, {_field_error_sql("event_created_at_ts")},
  {_field_error_sql("transaction_value", "transaction_value < 0")},
  {_field_error_sql("channel_type", "channel_type NOT IN ('ONLINE', 'IN-STORE')")}) END AS errors
FROM {_TYPED})"""

TYPED_REQUESTS = (
    f"SELECT request_id, {REQUEST_FIELDS} FROM {_TYPED} WHERE doc IS NOT NULL"
)

REQUEST_ERRORS = f"SELECT request_id, errors = '' AS valid, errors FROM {_VALIDATED}"

REQUEST_RESPONSES = f"""
WITH valid AS MATERIALIZED (SELECT * FROM {_VALIDATED} WHERE errors = '')
SELECT request_id, CASE WHEN id IS NULL THEN 422 ELSE 200 END AS status, customer_id, fraud_flag, fraud_probability,
       model_version
FROM scoring_requests LEFT JOIN valid USING (request_id)
LEFT JOIN {predictions_sql(encode_features_sql("valid", "request_id AS id, 'v4' AS model_version", "event_created_at_ts"))}
  ON id = request_id
"""
