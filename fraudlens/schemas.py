"""Table schemas and field groups shared across jobs."""

_NODE_SCHEMA = (
    "model_version string, tree_no int, node_no int, node_kind string, feature string, threshold double, "
    "categories array<bigint>, missing_left boolean, left_no int, right_no int, leaf_value double"
)

TABLE_SCHEMAS = {
    "transactions": (
        "event_id bigint, arrived_at timestamp, customer_id string, event_created_at_ts timestamp, "
        "transaction_value double, channel_type string"
    ),
    "user_activity": (
        "activity_id bigint, customer_id string, event_created_at timestamp_ntz, transaction_value double, "
        "channel_type string"
    ),
    "demographic_changes": (
        "change_seq bigint, change_ts timestamp, arrived_at timestamp, customer_id string, age string, gender string, "
        "location string, subscription_type string, tenure_months string, income_bracket string"
    ),
    "demographic_maps": "change_seq bigint, change_ts timestamp, arrived_at timestamp, attributes map<string, string>",
    "scoring_requests": "request_id bigint, received_at timestamp, body string",
    "inference_log": (
        "inference_id bigint, captured_at timestamp, customer_id string, age string, gender string, location string, "
        "subscription_type string, tenure_months string, income_bracket string, event_created_at_ts timestamp, "
        "transaction_value double, channel_type string, fraud_flag boolean, fraud_probability double, "
        "model_version string"
    ),
    "ground_truth": "inference_id bigint, label int, confirmed_at timestamp",
    "training_export": (
        "example_id bigint, customer_id string, age int, gender string, location string, subscription_type string, "
        "tenure_months int, income_bracket string, event_created_at_ts timestamp, transaction_value double, "
        "channel_type string, label int"
    ),
    "alert_batches": (
        "batch_id bigint, received_at timestamp, "
        "records array<struct<message_id: string, sent_at: timestamp, body: string>>"
    ),
    "delivery_attempts": "attempt_id bigint, message_id string, attempted_at timestamp, http_status int",
    "endpoint_calls": "call_id bigint, called_at timestamp, latency_ms double, status_code int",
    "model_nodes": _NODE_SCHEMA,
    "coded_model_nodes": _NODE_SCHEMA,
    "model_locations": "model_version string, location string, code int",
    "model_deployments": "deployment_id bigint, deployed_at timestamp, model_version string, fraud_threshold double",
}

# Deduplication key for each table with at-least-once delivery.
RECORD_ID_COLUMNS = {
    "transactions": "event_id",
    "demographic_changes": "change_seq",
    "inference_log": "inference_id",
    "delivery_attempts": "attempt_id",
    "endpoint_calls": "call_id",
}

DEMOGRAPHICS = (
    "age",
    "gender",
    "location",
    "subscription_type",
    "tenure_months",
    "income_bracket",
)
PAYMENT_FIELDS = ("event_created_at_ts", "transaction_value", "channel_type")
MONITORED_FIELDS = (*DEMOGRAPHICS, *PAYMENT_FIELDS)
REQUEST_FIELDS = ("customer_id", *MONITORED_FIELDS)
RESPONSE_FIELDS = ("fraud_flag", "fraud_probability", "model_version")

INTEGER_FIELDS = ("age", "tenure_months")
NUMERIC_FIELDS = (*INTEGER_FIELDS, "transaction_value")
TEXT_FIELDS = (
    "gender",
    "location",
    "subscription_type",
    "income_bracket",
    "channel_type",
)

# Model input features, in the order they are passed to a predictor.
FEATURES = (
    "age",
    "gender_code",
    "location",
    "subscription_type_code",
    "tenure_months",
    "income_bracket_code",
    "event_created_at_ts",
    "transaction_value",
    "channel_code",
)
CATEGORICAL_FEATURES = (
    "gender_code",
    "location",
    "subscription_type_code",
    "income_bracket_code",
    "channel_code",
)

HORIZON_HOURS = {"24h": 24, "7d": 168, "30d": 720}
ACTIVITY_COLUMNS = tuple(
    f"tx_{metric}_{horizon}"
    for horizon in HORIZON_HOURS
    for metric in ("count", "sum", "avg")
)
ACTIVITY_SCHEMA = ", ".join(
    f"tx_count_{h} bigint, tx_sum_{h} double, tx_avg_{h} double" for h in HORIZON_HOURS
)
