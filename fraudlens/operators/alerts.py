"""Convert flagged scores to chat alerts: queueing, triage, rendering and batching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraudlens.frames import extend, with_expensive_columns, aggregate_by
from fraudlens.functions import json_fields
from fraudlens.functions.clock import SECOND, truncate
from fraudlens.functions.literals import double_literal, text_literal
from fraudlens.functions.text import format_fixed_point
from fraudlens.operators.bodies import parse_bodies, token_column
from fraudlens.operators.ordered import materialize_with_running_aggregates

ALERT_THRESHOLD = 0.7
DISPLAY_ID = "coalesce(message_id, 'unknown')"

# Alert template: headline, colour, and each field's body key and title in display order.
HEADLINE = ":rotating_light: *Fraud Alert* — %s probability"
COLOR = "danger"
FIELD_TITLES = {
    "fraud_probability": "Fraud Probability",
    "transaction_value": "Transaction Value",
    "customer_id": "Customer ID",
    "age": "Age",
    "gender": "Gender",
    "location": "Location",
    "channel_type": "Channel",
    "subscription_type": "Subscription",
    "income_bracket": "Income Bracket",
    "model_version": "Model Version",
}

_TOKEN_COLUMNS = {key: token_column(key) for key in FIELD_TITLES}


def build_flagged_messages(
    scored: DataFrame,
    key_col: str,
    time_col: str,
    body_cols: Sequence[str],
    producer: str,
) -> DataFrame:
    """Build one queue message per flagged row, serializing ``body_cols`` as flat JSON."""
    return scored.filter("fraud_flag").selectExpr(
        f"string({key_col}) AS message_id",
        f"{time_col} AS sent_at",
        f"{json_fields.to_flat_json(body_cols, dict(scored.dtypes))} AS body",
        f"{text_literal(producer)} AS producer",
    )


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode queue batches into one row per record, with a zero-based ``record_no``."""
    records = batches.selectExpr(
        "batch_id", "received_at", "posexplode(records) AS (record_no, record)"
    )
    return records.selectExpr("batch_id", "received_at", "record_no", "record.*")


def deduplicate_records(
    records: DataFrame,
    order_by: Sequence[str] = ("received_at", "batch_id", "record_no"),
) -> DataFrame:
    """Keep the first record per ``message_id``, dropping records with a null id."""
    value_cols = [column for column in records.columns if column != "message_id"]
    first_record = (
        f"min_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))"
    )
    records_with_id = records.filter("message_id IS NOT NULL")
    return aggregate_by(
        records_with_id, ["message_id"], _first=first_record
    ).selectExpr("message_id", "_first.*")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``parsed`` and the body's probability, amount, customer, location and version (null on type mismatch)."""
    values = {
        key: json_fields.as_number(_TOKEN_COLUMNS[key])
        for key in ("fraud_probability", "transaction_value")
    }
    values |= {
        key: json_fields.as_string(_TOKEN_COLUMNS[key])
        for key in ("customer_id", "location", "model_version")
    }
    return extend(parse_bodies(messages, FIELD_TITLES), **values)


def triage_messages(
    messages: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Parse the messages and add their ``outcome``: alert, suppressed, or failed if the body is invalid.

    The alert threshold is an operational setting, independent of the model's. The fraud flag in the body is ignored.
    """
    has_probability = json_fields.has_key("body", "fraud_probability")
    outcome = f"""CASE
        WHEN NOT parsed THEN 'failed'
        WHEN fraud_probability IS NULL THEN IF({has_probability}, 'failed', 'suppressed')
        WHEN fraud_probability < {double_literal(threshold)} THEN 'suppressed'
        WHEN transaction_value IS NULL AND {_TOKEN_COLUMNS["transaction_value"]} IS NOT NULL THEN 'failed'
        ELSE 'alert' END"""
    return with_expensive_columns(parse_messages(messages), outcome=outcome)


def render(triaged: DataFrame) -> DataFrame:
    """Filter to alerts and add their ``fields``, ``headline`` and the JSON ``document`` to post."""
    values = {
        key: json_fields.as_display_string(token)
        for key, token in _TOKEN_COLUMNS.items()
    }
    values["fraud_probability"] = (
        f"concat({format_fixed_point('(fraud_probability * 100)', 1)}, '%')"
    )
    values["transaction_value"] = (
        f"concat('$', {format_fixed_point('transaction_value', 2)})"
    )
    entries = (
        f"struct({field_no} AS field_no, '{title}' AS title, {values[key]} AS value)"
        for field_no, (key, title) in enumerate(FIELD_TITLES.items(), start=1)
    )
    alerts = with_expensive_columns(
        triaged.filter("outcome = 'alert'"),
        fields=f"filter(array({', '.join(entries)}), f -> f.value IS NOT NULL)",
    )
    headline = f"format_string({text_literal(HEADLINE)}, fields[0].value)"
    attachment_fields = "transform(fields, f -> named_struct('title', f.title, 'value', f.value, 'short', true))"
    attachment = f"named_struct('color', '{COLOR}', 'fields', {attachment_fields})"
    document = (
        f"to_json(named_struct('text', {headline}, 'attachments', array({attachment})))"
    )
    return extend(alerts, headline=headline, document=document)


def parse_alert_documents(posts: DataFrame) -> DataFrame:
    """Parse each posted ``document``, adding its ``headline`` and a ``shown`` map of field title to value."""
    schema = "text string, attachments array<struct<fields: array<struct<title: string, value: string>>>>"
    parsed = with_expensive_columns(posts, _document=f"from_json(document, '{schema}')")
    values_by_title = "map_from_entries(_document.attachments[0].fields)"
    return extend(parsed, headline="_document.text", shown=values_by_title).drop(
        "_document"
    )


def build_batch_responses(batches: DataFrame, processed: DataFrame) -> DataFrame:
    """Build one response per batch listing its failed record ids in order, so only those are redelivered."""
    sorted_ids = f"sort_array(collect_list(struct(record_no, {DISPLAY_ID} AS id))).id"
    failures = aggregate_by(
        processed.filter("outcome = 'failed'"), ["batch_id"], failed_ids=sorted_ids
    )
    batch_sizes = batches.selectExpr(
        "batch_id", "coalesce(array_size(records), 0) AS record_count"
    )
    return batch_sizes.join(failures, "batch_id", "left").selectExpr(
        "batch_id",
        "record_count",
        "coalesce(array_size(failed_ids), 0) AS failure_count",
        "coalesce(failed_ids, array()) AS failed_ids",
    )


def build_delivery_batches(
    records: DataFrame, batch_size: int = 10, window_seconds: int = 5
) -> DataFrame:
    """Group messages into batches of at most ``batch_size`` within tumbling windows.

    High-volume windows are split into blocks for row numbering to avoid skew.
    """
    valid_records = records.filter("message_id IS NOT NULL AND sent_at IS NOT NULL")
    messages = aggregate_by(valid_records, ["message_id"], sent_at="min(sent_at)")
    windowed = extend(
        messages, window_start=truncate("sent_at", window_seconds * SECOND)
    )
    numbered = materialize_with_running_aggregates(
        windowed, ["window_start"], ["sent_at", "message_id"], sums={"place": "1"}
    )
    return numbered.selectExpr(
        "message_id",
        "window_start",
        f"int((place - 1) div {batch_size}) AS batch_no",
        f"int((place - 1) % {batch_size}) AS slot",
    )
