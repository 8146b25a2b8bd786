"""Batch jobs for queueing, consuming and delivering alerts."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import cached, extend, union_by_name
from fraudlens.operators import alerts, delivery
from fraudlens.operators.alerts import ALERT_THRESHOLD, DISPLAY_ID
from fraudlens.operators.delivery import SUCCEEDED, Sender
from fraudlens.schemas import REQUEST_FIELDS, RESPONSE_FIELDS
from fraudlens.session import resolve_output_dir
from fraudlens.sources.reports import replace_table
from fraudlens.sources.tables import read_deduplicated, read_table, spread
from fraudlens.sources.timed_table import alert_queue


def write_alert_queue(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Idempotently append flagged inference records to the durable ``alert_queue`` and return its parsed contents."""
    flagged_df = read_deduplicated(spark, data_dir, "inference_log", "fraud_flag")
    queue = alert_queue(f"{resolve_output_dir(spark, out)}/alert_queue")
    body_fields = (*REQUEST_FIELDS, *RESPONSE_FIELDS)
    queue.append(
        alerts.build_flagged_messages(
            flagged_df, "inference_id", "captured_at", body_fields, "backfill"
        )
    )
    return alerts.parse_messages(queue.read(spark)).selectExpr(
        "message_id",
        "customer_id",
        "location",
        "transaction_value",
        "fraud_probability",
        "model_version",
    )


def parse_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the queue's batches into one typed row per received message."""
    return alerts.parse_messages(_read_alert_records(spark, data_dir)).selectExpr(
        "batch_id",
        "record_no",
        f"{DISPLAY_ID} AS message_id",
        "sent_at",
        "parsed",
        "fraud_probability",
        "transaction_value",
        "customer_id",
        "model_version",
    )


def handle_alert_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    alert_threshold: float = ALERT_THRESHOLD,
    sender: Sender | None = None,
) -> DataFrame:
    """Triage queued records, post the alerts, and write the ``outcomes`` and per-batch ``batch_failures`` tables.

    A failed post affects only its own record. Accepted alerts are written to ``posted``. If no ``sender`` is given,
    all alerts are accepted.
    """
    out = resolve_output_dir(spark, out)
    record_cols = ("batch_id", "record_no", f"{DISPLAY_ID} AS message_id", "outcome")
    with cached(
        alerts.triage_messages(_read_alert_records(spark, data_dir), alert_threshold)
    ) as triaged_df:
        rendered_df = alerts.render(triaged_df).selectExpr(
            *record_cols, "headline", "document"
        )
        posted_df = delivery.post_alerts(rendered_df, sender or delivery.accept_all)
        post_results_df = extend(
            posted_df,
            outcome=f"IF({SUCCEEDED}, 'alert', 'failed')",
            headline=f"IF({SUCCEEDED}, headline, NULL)",
        )
        unposted_df = triaged_df.filter("outcome <> 'alert'").selectExpr(*record_cols)
        outcomes_df = replace_table(
            union_by_name(post_results_df, unposted_df), f"{out}/outcomes"
        )
    replace_table(
        outcomes_df.filter("outcome = 'alert'").selectExpr("message_id", "document"),
        f"{out}/posted",
    )
    replace_table(
        alerts.build_batch_responses(
            read_table(spark, data_dir, "alert_batches"), outcomes_df
        ),
        f"{out}/batch_failures",
    )
    return outcomes_df.selectExpr(
        "batch_id", "record_no", "message_id", "outcome", "headline"
    )


def alert_failures(
    spark: SparkSession, data_dir: str, *, alert_threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each batch's partial-failure response, listing the malformed messages that must be redelivered."""
    triaged_df = alerts.triage_messages(
        _read_alert_records(spark, data_dir), alert_threshold
    )
    return alerts.build_batch_responses(
        read_table(spark, data_dir, "alert_batches"), triaged_df
    )


def format_alert_fields(
    spark: SparkSession, data_dir: str, *, alert_threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each alert's display fields and their titles, one row per field."""
    rendered_df = alerts.render(
        alerts.triage_messages(_read_alert_records(spark, data_dir), alert_threshold)
    )
    return rendered_df.selectExpr("batch_id", "record_no", "inline(fields)")


def render_alerts(
    spark: SparkSession, data_dir: str, *, alert_threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Render each alert as the JSON payload that is posted to the chat channel."""
    rendered_df = alerts.render(
        alerts.triage_messages(_read_alert_records(spark, data_dir), alert_threshold)
    )
    return rendered_df.selectExpr(
        "batch_id",
        "record_no",
        "headline",
        "array_size(fields) AS field_count",
        "document",
    )


def batch_alerts(
    spark: SparkSession, data_dir: str, *, size: int = 10, seconds: int = 5
) -> DataFrame:
    """Regroup the queued messages into delivery batches that respect the receiver's rate limit."""
    return alerts.build_delivery_batches(
        alerts.explode_batches(read_table(spark, data_dir, "alert_batches")),
        size,
        seconds,
    )


def retry_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alert as delivered, due for retry or dead-lettered, based on its delivery attempts."""
    return delivery.delivery_status(
        read_deduplicated(spark, data_dir, "delivery_attempts")
    )


def dead_letter_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter queue depth per minute, with ``alarm`` set while the queue is not empty."""
    attempts_df = read_table(spark, data_dir, "delivery_attempts")
    return delivery.dead_letter_depth(attempts_df, retry_dead_letter(spark, data_dir))


def alert_funnel(
    spark: SparkSession, data_dir: str, *, alert_threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Count queued messages per day as suppressed, malformed, delivered, pending or dead-lettered."""
    messages_df = alerts.deduplicate_records(
        alerts.explode_batches(read_table(spark, data_dir, "alert_batches"))
    )
    return delivery.delivery_funnel(
        alerts.triage_messages(messages_df, alert_threshold),
        retry_dead_letter(spark, data_dir),
    )


def _read_alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.explode_batches(spread(read_table(spark, data_dir, "alert_batches")))
