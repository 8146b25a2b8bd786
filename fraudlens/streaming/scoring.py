"""Live scoring job: validate, score and log each enriched transaction, and enqueue alerts for flagged ones."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudlens.frames import computed, run_concurrently, extend
from fraudlens.functions.clock import in_time_range
from fraudlens.models.ensemble import Model
from fraudlens.operators.alerts import build_flagged_messages
from fraudlens.operators.demographics import coerce_numeric_fields
from fraudlens.operators.scoring import (
    FRAUD_THRESHOLD,
    SuppliedModel,
    encode,
    apply_to_valid_rows,
    score,
)
from fraudlens.operators.validation import IS_VALID, validate_fields
from fraudlens.schemas import (
    ACTIVITY_COLUMNS,
    ACTIVITY_SCHEMA,
    DEMOGRAPHICS,
    REQUEST_FIELDS,
    RESPONSE_FIELDS,
    TABLE_SCHEMAS,
)
from fraudlens.sources.tables import table_path
from fraudlens.sources.timed_table import (
    DAY_PARTITION_COLUMNS,
    RecordBounds,
    TimePartitionedTable,
    alert_queue,
)
from fraudlens.streaming.customers import CustomerStream
from fraudlens.streaming.rollout import RolloutScorer
from fraudlens.streaming.runtime import CHECKPOINT_INTERVAL

SCORED_RECORD_COLUMNS = (*REQUEST_FIELDS, *RESPONSE_FIELDS, *ACTIVITY_COLUMNS)


@dataclass(frozen=True)
class LiveScoringJob:
    """Streaming scoring job that stores its output tables and checkpoint under ``path``.

    The checkpoint holds only activity and demographics, so the model or threshold can change across restarts. Table
    appends are idempotent, so replaying a batch after a crash does not create duplicates.
    """

    path: str

    @property
    def log(self) -> TimePartitionedTable:
        """Log of all raw requests with activity and response. ``status`` is 200, 422 (invalid) or 503 (unscored)."""
        schema = f"{TABLE_SCHEMAS['inference_log']}, {ACTIVITY_SCHEMA}, deployment_id bigint, status int"
        return TimePartitionedTable(
            table_path(self.path, "inference_log"),
            schema,
            "inference_id",
            "captured_at",
        )

    @property
    def quarantine(self) -> TimePartitionedTable:
        """Invalid and unscored transactions with their raw values and the rejection reason in ``errors``."""
        schema = ", ".join(
            [
                TABLE_SCHEMAS["transactions"],
                *(f"{field} string" for field in (*DEMOGRAPHICS, "errors")),
            ]
        )
        return TimePartitionedTable(
            f"{self.path}/quarantine",
            schema,
            "event_id",
            "arrived_at",
            DAY_PARTITION_COLUMNS,
        )

    @property
    def queue(self) -> TimePartitionedTable:
        """Flagged records as flat JSON, for the alert consumer."""
        return alert_queue(f"{self.path}/alert_queue")

    def start(
        self,
        customer_stream: CustomerStream,
        model: Model | SuppliedModel | RolloutScorer,
        *,
        threshold: float = FRAUD_THRESHOLD,
        emit_from: datetime | None = None,
        producer: str = "live",
        interval: str | None = CHECKPOINT_INTERVAL,
    ) -> StreamingQuery:
        """Start or resume the query. Transactions that arrived before ``emit_from`` update state but are not emitted.

        ``threshold`` applies only to a single model; a rollout uses each deployment's own threshold.
        """

        def process_batch(enriched_df: DataFrame, bounds: RecordBounds) -> None:
            def score_valid_rows(encoded_df: DataFrame) -> DataFrame:
                if isinstance(model, RolloutScorer):
                    return model.score(encoded_df, bounds)
                return extend(
                    score(encoded_df, model, threshold),
                    deployment_id="bigint(NULL)",
                    status="200",
                )

            scored_df = apply_to_valid_rows(
                encode(validate_fields(enriched_df).drop("request")), score_valid_rows
            )
            with computed(
                extend(scored_df, status=f"IF({IS_VALID}, status, 422)")
            ) as result_df:
                run_concurrently(
                    enriched_df.sparkSession,
                    lambda: self.log.append(
                        extend(
                            result_df, inference_id="event_id", captured_at="arrived_at"
                        ),
                        bounds,
                    ),
                    lambda: self.queue.append(
                        _build_alert_messages(result_df, producer), bounds
                    ),
                    lambda: self.quarantine.append(
                        _get_rejected_records(result_df), bounds
                    ),
                )

        emit_condition = in_time_range("arrived_at", emit_from, None)
        return customer_stream.start(
            process_batch, f"{self.path}/checkpoints/scoring", interval, emit_condition
        )

    def scored_records(self, spark: SparkSession) -> DataFrame:
        """Return the transactions scored so far as flat records with typed request, response and activity columns."""
        scored_df = coerce_numeric_fields(
            self.log.read(spark).filter("fraud_probability IS NOT NULL")
        )
        return scored_df.selectExpr("inference_id AS event_id", *SCORED_RECORD_COLUMNS)


def _build_alert_messages(result_df: DataFrame, producer: str) -> DataFrame:
    return build_flagged_messages(
        coerce_numeric_fields(result_df),
        "event_id",
        "arrived_at",
        SCORED_RECORD_COLUMNS,
        producer,
    )


def _get_rejected_records(result_df: DataFrame) -> DataFrame:
    reason_expr = "CASE WHEN status = 422 THEN errors WHEN deployment_id IS NULL THEN 'no_deployment' ELSE 'no_model' END"
    return extend(result_df.filter("status <> 200"), errors=reason_expr)
