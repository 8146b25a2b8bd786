"""Alert delivery, retry tracking and dead-letter queue metrics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.frames import extend, aggregate_by
from fraudlens.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    period_index,
    period_start,
    utc_date,
)
from fraudlens.operators.ordered import over_clause, with_running_aggregates
from fraudlens.operators.series import DenseSeries
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

# Queue concurrency, retry and retention policy.
MAX_SENDERS = 10
MAX_RECEIVES = 3
RETRY_SECONDS = 30
DEAD_LETTER_DAYS = 14
SUCCEEDED = "http_status <=> 200"

_RESPONSE_SCHEMA = pa.schema(
    {
        "http_status": pa.int32(),
        "error": pa.string(),
        "answered_at": pa.timestamp("us", "UTC"),
    }
)

Sender = Callable[[Mapping[str, Any]], int | None]
"""Posts one alert, given as a mapping with at least ``message_id`` and ``document``, and returns the HTTP status.

A sender that is also a context manager is entered once per task, so it can open a connection there. A retried task
posts its alerts again, so receivers that cannot tolerate duplicates should deduplicate on ``message_id``.
"""


def accept_all(_: Mapping[str, Any]) -> int:
    """Return HTTP 200 without sending, for dry runs. Spark writes the accepted documents, so any Spark sink works."""
    return 200


def post_alerts(
    alerts: DataFrame, sender: Sender, senders: int = MAX_SENDERS
) -> DataFrame:
    """Post each alert and add its ``http_status``, any ``error`` raised by the sender, and ``answered_at``.

    At most ``senders`` requests run concurrently. Every action on the result resends the alerts, so write it exactly once.
    """
    schema = StructType(
        [*alerts.schema.toNullable(), *from_arrow_schema(_RESPONSE_SCHEMA)]
    )
    return alerts.repartition(senders).mapInArrow(
        lambda batches: _post_batches(batches, sender), schema
    )


def _post_batches(
    batches: Iterator[pa.RecordBatch], sender: Sender
) -> Iterator[pa.RecordBatch]:
    with sender if isinstance(sender, AbstractContextManager) else nullcontext():
        for batch in batches:
            responses = pa.RecordBatch.from_pylist(
                [_post_alert(alert, sender) for alert in batch.to_pylist()],
                _RESPONSE_SCHEMA,
            )
            yield pa.record_batch(
                batch.columns + responses.columns,
                batch.column_names + responses.column_names,
            )


def _post_alert(alert: dict, sender: Sender) -> dict:
    try:
        status = sender(alert)
        response = {"http_status": None if status is None else int(status)}
    except Exception as error:
        response = {"error": repr(error)}
    return response | {"answered_at": datetime.now(UTC)}


def delivery_status(
    attempts: DataFrame,
    max_receives: int = MAX_RECEIVES,
    retry_seconds: int = RETRY_SECONDS,
) -> DataFrame:
    """Classify each message as delivered, dead-lettered or awaiting retry, given deduplicated attempts.

    Spark applies the attempt limit in each task before the shuffle, so messages with many attempts stay cheap.
    """
    ranked = extend(
        attempts,
        attempts=f"row_number() {over_clause(['message_id'], ['attempted_at', 'attempt_id'])}",
    )
    attempt_struct = "struct(attempts, attempted_at AS last_attempt_at)"
    status_expr = f"""CASE WHEN bool_or({SUCCEEDED}) THEN 'delivered'
        WHEN count(*) = {max_receives} THEN 'dead' ELSE 'retry' END"""
    messages = aggregate_by(
        ranked.where(f"attempts <= {max_receives}"),
        ["message_id"],
        status=status_expr,
        counted=f"coalesce(min({attempt_struct}) FILTER (WHERE {SUCCEEDED}), max({attempt_struct}))",
    )
    retry_at = f"timestamp_micros(unix_micros(counted.last_attempt_at) + {retry_seconds * SECOND})"
    return messages.selectExpr(
        "message_id",
        "status",
        "counted.*",
        f"IF(status = 'retry', {retry_at}, NULL) AS next_due_at",
    )


def dead_letter_depth(
    attempts: DataFrame, statuses: DataFrame, retention_days: int = DEAD_LETTER_DAYS
) -> DataFrame:
    """Compute dead-letter queue arrivals and depth for every minute from the first attempt to the last."""
    attempt_minutes = attempts.selectExpr(
        f"{period_index('attempted_at', MINUTE)} AS period", "0 AS dead"
    )
    dead_letters = statuses.where("status = 'dead'").selectExpr(
        f"{period_index('last_attempt_at', MINUTE)} AS period", "1 AS dead"
    )
    series = DenseSeries(
        aggregate_by(
            attempt_minutes.unionByName(dead_letters), ["period"], arrivals="sum(dead)"
        ),
        arrivals=0,
    )
    expiries = series.sparse.selectExpr(
        f"period + {retention_days * DAY // MINUTE} AS period", "arrivals AS expiries"
    )
    changes = series.rows.join(expiries.where("expiries > 0"), "period", "left")
    depths = with_running_aggregates(
        changes, series.cuts, sums={"depth": "arrivals - coalesce(expiries, 0)"}
    )
    return depths.selectExpr(
        f"{period_start('period', MINUTE)} AS minute_start",
        "arrivals",
        "depth",
        "depth > 0 AS alarm",
    )


def delivery_funnel(triaged: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count triaged messages by received date and delivery outcome."""
    outcome_expr = "CASE outcome WHEN 'alert' THEN coalesce(status, 'unattempted') ELSE outcome END"
    messages = extend(triaged.join(statuses, "message_id", "left"), fate=outcome_expr)
    delivery_seconds = "(unix_micros(last_attempt_at) - unix_micros(received_at)) / 1e6"
    return aggregate_by(
        messages,
        [f"{utc_date('received_at')} AS received_date"],
        messages="count(*)",
        suppressed="count_if(fate = 'suppressed')",
        malformed="count_if(fate = 'failed')",
        delivered="count_if(fate = 'delivered')",
        retrying="count_if(fate = 'retry')",
        dead="count_if(fate = 'dead')",
        unattempted="count_if(fate = 'unattempted')",
        mean_delivery_seconds=f"avg({delivery_seconds}) FILTER (WHERE fate = 'delivered')",
    )
