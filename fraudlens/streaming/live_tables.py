"""Streaming upserts into the customer table and the live metrics tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudlens.frames import cached, extend, aggregate_by
from fraudlens.functions.clock import HOUR, MINUTE, truncate
from fraudlens.operators.demographics import CHANGE_ORDER, SNAPSHOT_COLUMNS
from fraudlens.operators.endpoint import (
    IS_REJECTED,
    IS_SERVER_ERROR,
    IS_TIMED,
    MAX_SERVER_ERRORS,
)
from fraudlens.operators.predictions import HAS_SCORE, VERSION
from fraudlens.schemas import RECORD_ID_COLUMNS, RESPONSE_FIELDS, TABLE_SCHEMAS
from fraudlens.sources.keyed_table import KeyedTable
from fraudlens.sources.timed_table import (
    DAY_PARTITION_COLUMNS,
    RecordBounds,
    TimePartitionedTable,
)
from fraudlens.streaming.runtime import CHECKPOINT_INTERVAL, start


@dataclass(frozen=True)
class LiveTable:
    """A keyed table that upserts new or changed ``rows`` from a ``source`` stream on every micro-batch.

    The latest row per key by ``order`` is kept, so replaying a batch is idempotent. For metrics tables, ``counted``
    lists the required source columns, timestamp first. These are stored deduplicated by record ID, and each ``period``
    that a batch spans is recomputed, so duplicates are never double-counted however late they arrive.
    """

    name: str
    source: str
    rows: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    order: tuple[str, ...]
    counted: tuple[str, ...] = ()
    period: int = HOUR

    def table(self, spark: SparkSession, base_dir: str) -> KeyedTable:
        schema = self.rows(
            spark.read.schema(TABLE_SCHEMAS[self.source]).parquet()
        ).schema
        return KeyedTable(
            f"{base_dir}/{self.name}",
            schema.toNullable().toDDL(),
            self.keys,
            self.order,
        )

    def start(
        self,
        stream: DataFrame,
        base_dir: str,
        interval: str | None = CHECKPOINT_INTERVAL,
    ) -> StreamingQuery:
        table = self.table(stream.sparkSession, base_dir)
        checkpoint = f"{base_dir}/checkpoints/{self.name}"

        def upsert_batch(batch: DataFrame, _: int) -> None:
            if self.counted:
                self._count_again(batch, table, f"{checkpoint}/records")
            else:
                table.merge(self.rows(batch))

        if self.counted:
            stream = stream.selectExpr(RECORD_ID_COLUMNS[self.source], *self.counted)
        return start(
            stream.sparkSession,
            stream.writeStream.foreachBatch(upsert_batch),
            checkpoint,
            interval,
        )

    def _count_again(self, batch: DataFrame, table: KeyedTable, path: str) -> None:
        key = RECORD_ID_COLUMNS[self.source]
        ts_col = self.counted[0]
        records = TimePartitionedTable(
            path, batch.schema.toDDL(), key, ts_col, DAY_PARTITION_COLUMNS
        )
        with cached(batch.dropDuplicates([key])) as deduplicated:
            bounds = RecordBounds.of(deduplicated, ts_col)
            if not bounds.rows:
                return
            records.append(deduplicated, bounds)
            first, last = (
                bound - bound % self.period for bound in (bounds.first, bounds.last)
            )
            table.merge(
                self.rows(
                    records.between(batch.sparkSession, first, last + self.period - 1)
                )
            )


def hourly_predictions(captures: DataFrame) -> DataFrame:
    """Compute volume, flag rate and mean score per hour and model version. Late captures are always included."""
    return aggregate_by(
        captures,
        [
            f"{truncate('captured_at', HOUR)} AS hour_start",
            f"{VERSION} AS model_version",
        ],
        captures="count(*)",
        flagged="count_if(fraud_flag)",
        flag_rate="try_divide(count_if(fraud_flag), count(fraud_flag))",
        mean_probability=f"avg(IF({HAS_SCORE}, fraud_probability, NULL))",
    )


def calls_by_minute(calls: DataFrame) -> DataFrame:
    """Compute call counts, error counts and latency per minute. Late calls are always included."""
    metrics = aggregate_by(
        calls,
        [f"{truncate('called_at', MINUTE)} AS minute_start"],
        calls="count(*)",
        rejected=f"count_if({IS_REJECTED})",
        server_errors=f"count_if({IS_SERVER_ERROR})",
        mean_latency_ms=f"avg(IF({IS_TIMED}, latency_ms, NULL))",
        max_latency_ms=f"max(IF({IS_TIMED}, latency_ms, NULL))",
    )
    return extend(metrics, error_alarm=f"server_errors > {MAX_SERVER_ERRORS}")


CUSTOMERS = LiveTable(
    name="customers",
    source="demographic_changes",
    rows=lambda changes: changes.selectExpr(*SNAPSHOT_COLUMNS),
    keys=("customer_id",),
    order=CHANGE_ORDER,
)
PREDICTION_METRICS = LiveTable(
    name="prediction_metrics",
    source="inference_log",
    rows=hourly_predictions,
    keys=("hour_start", "model_version"),
    order=("captures",),
    counted=("captured_at", *RESPONSE_FIELDS),
)
ENDPOINT_METRICS = LiveTable(
    name="endpoint_metrics",
    source="endpoint_calls",
    rows=calls_by_minute,
    keys=("minute_start",),
    order=("calls",),
    counted=("called_at", "latency_ms", "status_code"),
    period=MINUTE,
)
LIVE_TABLES = {
    table.name: table for table in (CUSTOMERS, PREDICTION_METRICS, ENDPOINT_METRICS)
}
