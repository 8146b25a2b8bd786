"""Shared SQL fragments for the DuckDB reference queries, which are kept simple and share no logic with the jobs."""


def _deduplicate_sql(table: str, *timestamp_cols: str) -> str:
    utc_columns = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in timestamp_cols
    )
    return f"(SELECT DISTINCT * REPLACE ({utc_columns}) FROM {table})"


TRANSACTIONS = _deduplicate_sql("transactions", "arrived_at", "event_created_at_ts")
CHANGES = _deduplicate_sql("demographic_changes", "change_ts", "arrived_at")
CAPTURES = _deduplicate_sql("inference_log", "captured_at", "event_created_at_ts")
VALID_LABELS = f"(SELECT * FROM {_deduplicate_sql('ground_truth', 'confirmed_at')} WHERE label IN (0, 1))"
ATTEMPTS = _deduplicate_sql("delivery_attempts", "attempted_at")
CALLS = _deduplicate_sql("endpoint_calls", "called_at")
DEPLOYMENTS = _deduplicate_sql("model_deployments", "deployed_at")

WEEK_START = "CAST(date_trunc('week', captured_at) AS DATE)"
SCORES = f"(SELECT * FROM {CAPTURES} WHERE fraud_probability BETWEEN 0 AND 1 AND NOT isnan(fraud_probability))"
LATEST_LABEL_FILTER = "QUALIFY row_number() OVER (PARTITION BY inference_id ORDER BY confirmed_at DESC, label DESC) = 1"
LABELS = f"(SELECT * FROM {VALID_LABELS} {LATEST_LABEL_FILTER})"
LABELLED_SCORES = f"""(SELECT * REPLACE (coalesce(model_version, 'unknown') AS model_version)
  FROM {SCORES} JOIN {LABELS} USING (inference_id))"""

DEMOGRAPHICS = "age, gender, location, subscription_type, tenure_months, income_bracket"
REQUEST_FIELDS = (
    f"customer_id, {DEMOGRAPHICS}, event_created_at_ts, transaction_value, channel_type"
)
FEATURES = (
    "age, gender_code, location, subscription_type_code, tenure_months, income_bracket_code, event_created_at_ts, "
    "transaction_value, channel_code"
)


def trim(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def integer(expr: str, suffix_pattern: str = "") -> str:
    digits = f"replace(split_part({trim(expr)}, '.', 1), '_', '')"
    is_integer = (
        f"regexp_full_match({trim(expr)}, '[+-]?[0-9]+(_[0-9]+)*{suffix_pattern}')"
    )
    return f"CASE WHEN {is_integer} THEN TRY_CAST({digits} AS BIGINT) END"


def whole(expr: str) -> str:
    return integer(f"CAST({expr} AS VARCHAR)", r"(\.0+)?")


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def code(field: str, *categories: str) -> str:
    return f"list_position({list(categories)}, upper({trim(field)})) - 1"


ENCODED_COLUMNS = f"""
  CAST({whole("age")} AS FLOAT) AS age,
  CAST(CASE WHEN gender IS NOT NULL THEN coalesce(list_position(['male', 'female'], lower({trim("gender")})), 0) END
       AS FLOAT) AS gender_code,
  CAST({integer("location")} AS FLOAT) AS location,
  CAST({code("subscription_type", "FREE", "STANDARD", "PREMIUM")} AS FLOAT) AS subscription_type_code,
  CAST({whole("tenure_months")} AS FLOAT) AS tenure_months,
  CAST({code("income_bracket", "LOW", "MED", "HIGH")} AS FLOAT) AS income_bracket_code,
  CAST(seconds AS FLOAT) AS event_created_at_ts,
  CAST(CASE WHEN NOT isnan(transaction_value) THEN transaction_value END AS FLOAT) AS transaction_value,
  CAST({code("channel_type", "ONLINE", "IN-STORE")} AS FLOAT) AS channel_code"""


def encode_features_sql(
    relation: str,
    passthrough_cols: str,
    epoch_seconds: str = "epoch_us(event_created_at_ts) / 1e6",
) -> str:
    """Build a subquery that selects ``passthrough_cols`` and the nine encoded features of each request."""
    return f"(SELECT {passthrough_cols}, {ENCODED_COLUMNS} FROM (SELECT *, {epoch_seconds} AS seconds FROM {relation}))"


def leaves(relation: str, nodes_table: str = "model_nodes") -> str:
    """Build a subquery that finds the leaf each row reaches in every tree of its model version.

    ``relation`` must contain ``id``, ``model_version`` and the feature columns.
    """
    feature_value = (
        "CASE feature "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES.split(", "))
        + " END"
    )
    return f"""(
WITH RECURSIVE walk AS (
  SELECT id, {FEATURES}, model_version, tree_no, node_no
  FROM {relation} JOIN {nodes_table} USING (model_version) WHERE node_no = 0
  UNION ALL
  SELECT id, {FEATURES}, model_version, tree_no,
         CASE WHEN CASE WHEN x IS NULL THEN missing_left WHEN node_kind = 'number' THEN x < threshold
                        ELSE list_contains(CAST(categories AS DOUBLE[]), x) END THEN left_no ELSE right_no END
  FROM (SELECT *, CAST({feature_value} AS DOUBLE) AS x
        FROM walk JOIN {nodes_table} USING (model_version, tree_no, node_no) WHERE node_kind <> 'leaf'))
SELECT id, model_version, tree_no, leaf_value
FROM walk JOIN {nodes_table} USING (model_version, tree_no, node_no) WHERE node_kind = 'leaf')"""


def predictions_sql(relation: str, nodes_table: str = "model_nodes") -> str:
    """Build a subquery that computes the margin, fraud probability and fraud flag of each row.

    ``relation`` must contain ``id``, ``model_version`` and the feature columns.
    """
    return f"""(SELECT id, model_version, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS fraud_probability,
  fraud_probability >= 0.5 AS fraud_flag FROM {leaves(relation, nodes_table)} GROUP BY id, model_version)"""


def auc(relation: str, group_key: str, score_col: str) -> str:
    """Build a subquery that computes ROC AUC per group from the positives' mean ranks (the Mann-Whitney statistic)."""
    return f"""(
SELECT {group_key}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mean_rank) FILTER (label = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY {score_col})
                + (count(*) OVER (PARTITION BY {group_key}, {score_col}) - 1) / 2 AS mean_rank FROM {relation})
GROUP BY {group_key})"""
