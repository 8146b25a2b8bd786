"""Entry points that run the streaming jobs as long-running services over file source directories.

Each returns its active queries and resumes from its checkpoint under ``out``. With an empty ``interval`` it stops after
processing all available data, which suits scheduled runs. Any other streaming DataFrame, such as one read from a
message broker, can be passed to the classes in :mod:`fraudlens.streaming` in the same way.

Each micro-batch reads the oldest unprocessed files up to ``batch_bytes``, and always at least one file. The remaining
files are deferred to later batches.
"""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudlens.models.ensemble import ModelError
from fraudlens.models.store import load_model
from fraudlens.operators.alerts import ALERT_THRESHOLD
from fraudlens.operators.delivery import RETRY_SECONDS, Sender, accept_all
from fraudlens.operators.scoring import (
    FRAUD_THRESHOLD,
    UNKNOWN_VERSION,
    Predictor,
    SuppliedModel,
)
from fraudlens.sources.tables import read_stream
from fraudlens.sources.timed_table import alert_queue
from fraudlens.streaming.change_feed import ChangeFeed
from fraudlens.streaming.consumer import ALERT_BATCH_BYTES, POLL_INTERVAL, AlertConsumer
from fraudlens.streaming.customers import CustomerStream, read_seed
from fraudlens.streaming.ingest import IngestJob
from fraudlens.streaming.labels import LABEL_WINDOW_HOURS, LabelJoin
from fraudlens.streaming.live_tables import LIVE_TABLES
from fraudlens.streaming.rollout import RolloutScorer
from fraudlens.streaming.runtime import CHECKPOINT_INTERVAL
from fraudlens.streaming.scoring import LiveScoringJob

BATCH_BYTES = 256 << 20


def live_ingest(
    spark: SparkSession,
    *,
    lines: str,
    out: str,
    batch_bytes: int = BATCH_BYTES,
    interval: str = CHECKPOINT_INTERVAL,
) -> list[StreamingQuery]:
    """Parse JSON event ``lines`` into the typed ``transactions`` table, writing malformed ones to ``broken_lines``."""
    return [
        IngestJob(out).start(
            spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(lines),
            interval,
        )
    ]


def live_change_feed(
    spark: SparkSession,
    *,
    maps: str,
    out: str,
    file_format: str = "parquet",
    batch_bytes: int = BATCH_BYTES,
    interval: str = CHECKPOINT_INTERVAL,
) -> list[StreamingQuery]:
    """Convert a feed of attribute ``maps`` into the ``demographic_changes`` log and the ``typed_customers`` table."""
    feed = read_stream(
        spark, maps, "demographic_maps", file_format, maxBytesPerTrigger=batch_bytes
    )
    return [ChangeFeed(out).start(feed, interval)]


def live_scoring(
    spark: SparkSession,
    *,
    transactions: str,
    changes: str,
    out: str,
    models: str | None = None,
    model_version: str = UNKNOWN_VERSION,
    predictor: Predictor | None = None,
    deployments: str | None = None,
    threshold: float = FRAUD_THRESHOLD,
    seed_buckets: str | None = None,
    emit_from: datetime | None = None,
    file_format: str = "parquet",
    batch_bytes: int = BATCH_BYTES,
    interval: str = CHECKPOINT_INTERVAL,
) -> list[StreamingQuery]:
    """Score live transactions, writing to ``inference_log``, ``quarantine`` and ``alert_queue``.

    ``model_version`` selects a tree ensemble in ``models``, or identifies the caller's ``predictor``. If a
    ``deployments`` table is given, it determines the live version and threshold instead, so releases need no restart.

    For a warm start, pass the ``out`` of a completed replay, or the bootstrap's ``seed_buckets`` on the first run. Only
    transactions are rate-limited, so they are never processed ahead of a demographic change that has already arrived.
    """
    if not models and (deployments or not predictor):
        raise ModelError("Name the models to score with")
    if deployments:
        model = RolloutScorer(
            deployments, models, {model_version: predictor} if predictor else None
        )
    else:
        model = (
            SuppliedModel(predictor, model_version)
            if predictor
            else load_model(spark, models, model_version)
        )
    customer_stream = CustomerStream(
        read_stream(
            spark,
            transactions,
            "transactions",
            file_format,
            maxBytesPerTrigger=batch_bytes,
        ),
        read_stream(spark, changes, "demographic_changes", file_format),
        read_seed(spark, seed_buckets) if seed_buckets else None,
    )
    return [
        LiveScoringJob(out).start(
            customer_stream,
            model,
            threshold=threshold,
            emit_from=emit_from,
            interval=interval,
        )
    ]


def live_alerts(
    spark: SparkSession,
    *,
    queue: str,
    out: str,
    sender: Sender | None = None,
    alert_threshold: float = ALERT_THRESHOLD,
    retry_seconds: float = RETRY_SECONDS,
    batch_bytes: int = ALERT_BATCH_BYTES,
    interval: str = POLL_INTERVAL,
) -> list[StreamingQuery]:
    """Deliver alerts from ``queue`` with retries and dead-lettering. Without a ``sender``, alerts are only recorded."""
    consumer = AlertConsumer(
        f"{out}/delivery", sender or accept_all, alert_threshold, retry_seconds
    )
    messages = alert_queue(queue).read_stream(spark, maxBytesPerTrigger=batch_bytes)
    if interval:
        return consumer.start(messages, ["sent_at"], interval)
    consumer.drain(messages, ["sent_at"])
    return []


def live_table(
    spark: SparkSession,
    *,
    name: str,
    source: str,
    out: str,
    batch_bytes: int = BATCH_BYTES,
    interval: str = CHECKPOINT_INTERVAL,
) -> list[StreamingQuery]:
    """Incrementally update ``customers``, ``prediction_metrics`` or ``endpoint_metrics`` from files in ``source``."""
    if name not in LIVE_TABLES:
        raise ValueError(
            f"There is no live table {name!r}; choose from {', '.join(LIVE_TABLES)}"
        )
    table = LIVE_TABLES[name]
    return [
        table.start(
            read_stream(spark, source, table.source, maxBytesPerTrigger=batch_bytes),
            out,
            interval,
        )
    ]


def live_label_join(
    spark: SparkSession,
    *,
    captures: str,
    verdicts: str,
    out: str,
    hours: int = LABEL_WINDOW_HOURS,
    batch_bytes: int = BATCH_BYTES,
    interval: str = CHECKPOINT_INTERVAL,
) -> list[StreamingQuery]:
    """Join captured scores to labels confirmed within ``hours`` and append the matches to ``label_matches``."""
    source_paths = {"inference_log": captures, "ground_truth": verdicts}
    streams = (
        read_stream(spark, path, name, maxBytesPerTrigger=batch_bytes)
        for name, path in source_paths.items()
    )
    return [LabelJoin(out, hours).start(*streams, interval)]
