"""Streaming alert consumer: deduplicate and post messages, retry failures, and dead-letter those that keep failing."""

import threading
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fraudlens.frames import computed, extend, union_by_name, aggregate_by
from fraudlens.operators.alerts import (
    ALERT_THRESHOLD,
    deduplicate_records,
    render,
    triage_messages,
)
from fraudlens.operators.delivery import (
    MAX_RECEIVES,
    MAX_SENDERS,
    RETRY_SECONDS,
    SUCCEEDED,
    Sender,
    post_alerts,
)
from fraudlens.sources.files import Folder
from fraudlens.sources.timed_table import DAY_PARTITION_COLUMNS, TimePartitionedTable
from fraudlens.streaming.runtime import start

POLL_INTERVAL = "5 seconds"
# Posts are recorded per batch, so small batches limit duplicate posts after a crash.
ALERT_BATCH_BYTES = 1 << 20
# Limits the number of recorded batch files that a retry query processes per trigger.
RETRY_FILES = 10_000
RECEIVE_SCHEMA = (
    "message_id string, identified boolean, receive_no int, handled_at timestamp, result string, posted boolean, "
    "http_status int, error string, document string"
)


@dataclass(frozen=True)
class AlertConsumer:
    """Delivers a stream of messages with ``message_id`` and ``body``. Other columns are passed through to the sender.

    Each receive (delivery attempt) has its own query. The first reads the queue, and each later one reads the failures
    recorded by the previous one. Retry delays therefore never block new alerts, and pending retries are plain files
    that survive a restart. A lock serializes posting across queries to enforce the sender concurrency limit.

    Messages that failed in the same batch are retried together, so retry batches never exceed the original batches in
    number or size.
    """

    path: str
    sender: Sender
    threshold: float = ALERT_THRESHOLD
    retry_seconds: float = RETRY_SECONDS
    max_receives: int = MAX_RECEIVES
    senders: int = MAX_SENDERS
    _turn: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @property
    def dead_letters(self) -> TimePartitionedTable:
        """Messages whose final delivery attempt failed, with their bodies."""
        schema = "message_id string, handled_at timestamp, body string, http_status int, error string"
        return TimePartitionedTable(
            f"{self.path}/dead_letters",
            schema,
            "message_id",
            "handled_at",
            DAY_PARTITION_COLUMNS,
        )

    def start(
        self, messages: DataFrame, order: Sequence[str], interval: str = POLL_INTERVAL
    ) -> list[StreamingQuery]:
        """Start continuous delivery, keeping the first record by ``order`` when a message is duplicated."""
        return list(self._queries(messages, order, interval))

    def drain(self, messages: DataFrame, order: Sequence[str]) -> None:
        """Deliver the currently queued messages and block until all retries finish."""
        for query in self._queries(messages, order, None):
            query.awaitTermination()

    def receives(self, spark: SparkSession) -> DataFrame:
        """Return all delivery attempts so far, with the HTTP outcome of those that were posted."""
        return (
            spark.read.schema(RECEIVE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(f"{self.path}/receives")
        )

    def delivered(self, spark: SparkSession) -> DataFrame:
        """Return the ``message_id`` and ``document`` of every successfully delivered alert."""
        return (
            self.receives(spark)
            .filter("result = 'delivered'")
            .selectExpr("message_id", "document")
        )

    def statuses(self, spark: SparkSession) -> DataFrame:
        """Return each message's status (delivered, suppressed, retry or dead), receive count and post count."""
        latest = "max_by(result, receive_no)"
        return aggregate_by(
            self.receives(spark),
            ["message_id", "identified"],
            status=f"IF({latest} <> 'failed', {latest}, IF(max(receive_no) < {self.max_receives}, 'retry', 'dead'))",
            receives="int(count(*))",
            posts="int(count_if(posted))",
        )

    def _queries(
        self, messages: DataFrame, order: Sequence[str], interval: str | None
    ) -> Iterator[StreamingQuery]:
        spark = messages.sparkSession
        # A message without an ID is still delivered, using a fallback ID hashed from its queue position and body.
        fallback_id = (
            f"concat('unknown-', sha2(to_json(struct({', '.join(order)}, body)), 256))"
        )
        with_ids = extend(
            messages,
            identified="message_id IS NOT NULL",
            message_id=f"coalesce(message_id, {fallback_id})",
        )
        failure_schema = StructType.fromDDL(RECEIVE_SCHEMA).add(
            "message", with_ids.schema
        )

        for receive_no in range(1, self.max_receives + 1):
            Folder(spark, self._receives_path(receive_no)).create()
            if receive_no == 1:
                writer = with_ids.writeStream.foreachBatch(
                    partial(self._receive_new, order)
                )
            else:
                reader = spark.readStream.schema("result string")
                reader = reader.options(
                    recursiveFileLookup=True, maxFilesPerTrigger=RETRY_FILES
                )
                failed = reader.parquet(self._receives_path(receive_no - 1)).filter(
                    "result = 'failed'"
                )
                waiting = failed.selectExpr("_metadata.file_path")
                writer = waiting.writeStream.foreachBatch(
                    partial(self._receive_again, receive_no, failure_schema)
                )
            yield start(
                spark, writer, f"{self.path}/checkpoints/receive-{receive_no}", interval
            )

    def _receive_new(
        self, order: Sequence[str], batch: DataFrame, batch_no: int
    ) -> None:
        self._receive(deduplicate_records(batch, order), 1, batch_no)

    def _receive_again(
        self, receive_no: int, schema: StructType, waiting: DataFrame, _: int
    ) -> None:
        batch_numbers = waiting.distinct().selectExpr(
            "bigint(regexp_extract(file_path, '/batch-([0-9]+)/[^/]+$', 1))"
        )
        for batch_no in sorted({number for (number,) in batch_numbers.collect()}):
            attempts = waiting.sparkSession.read.schema(schema).parquet(
                self._batch_path(receive_no - 1, batch_no)
            )
            failed = attempts.filter("result = 'failed'")
            last_failed_at = failed.selectExpr(
                "unix_micros(max(handled_at)) / 1e6"
            ).first()[0]
            time.sleep(max(0.0, last_failed_at + self.retry_seconds - time.time()))
            self._receive(failed.selectExpr("message.*"), receive_no, batch_no)

    def _receive(self, messages: DataFrame, receive_no: int, batch_no: int) -> None:
        """Process messages not yet recorded for this attempt, skipping late duplicates and replays after a crash."""
        spark = messages.sparkSession
        columns = messages.columns
        path = self._batch_path(receive_no, batch_no)
        processed = spark.read.schema(RECEIVE_SCHEMA).parquet(
            self._receives_path(receive_no), recursiveFileLookup=True
        )
        messages = messages.join(processed, "message_id", "left_anti")

        with computed(
            triage_messages(
                extend(messages, receive_no=str(receive_no)), self.threshold
            )
        ) as triaged, self._turn:
            output_cols = (*columns, "receive_no", "outcome")
            posted = post_alerts(
                render(triaged).selectExpr(*output_cols, "document"),
                self.sender,
                self.senders,
            )
            result = f"CASE WHEN outcome <> 'alert' THEN outcome WHEN {SUCCEEDED} THEN 'delivered' ELSE 'failed' END"
            outcomes = union_by_name(
                posted, triaged.filter("outcome <> 'alert'").selectExpr(*output_cols)
            ).selectExpr(
                "message_id",
                "identified",
                "receive_no",
                "coalesce(answered_at, current_timestamp()) AS handled_at",
                f"{result} AS result",
                "outcome = 'alert' AS posted",
                "http_status",
                "error",
                "document",
                f"IF({result} = 'failed', struct({', '.join(columns)}), NULL) AS message",
            )
            outcomes.write.mode("append").parquet(path)

        if receive_no == self.max_receives:
            attempts = spark.read.schema(outcomes.schema).parquet(path)
            self.dead_letters.append(
                extend(attempts.filter("result = 'failed'"), body="message.body")
            )

    def _receives_path(self, receive_no: int) -> str:
        return f"{self.path}/receives/receive-{receive_no}"

    def _batch_path(self, receive_no: int, batch_no: int) -> str:
        return f"{self._receives_path(receive_no)}/batch-{batch_no}"
