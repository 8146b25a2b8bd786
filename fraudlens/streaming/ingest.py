"""Ingest transaction events from JSON lines into a typed table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudlens.frames import cached, with_expensive_columns
from fraudlens.schemas import TABLE_SCHEMAS
from fraudlens.sources.files import Folder
from fraudlens.sources.tables import table_path
from fraudlens.sources.timed_table import DAY_PARTITION_COLUMNS, TimePartitionedTable
from fraudlens.streaming.runtime import CHECKPOINT_INTERVAL, start

# Timestamps arrive as epoch seconds. Parse them as decimals to preserve microsecond precision.
_EVENT_TYPE = (
    f"struct<{TABLE_SCHEMAS['transactions'].replace(' timestamp', ' decimal(18, 6)')}>"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'broken')"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON in ``value``. ``whole`` flags lines with one schema-valid event that has an ID and arrival time.

    The JSON reader stops after the first value, so each line is wrapped in an envelope to detect trailing content.
    """
    envelope = """concat('{"event":', value, ',"closed":true}')"""
    schema = f"event {_EVENT_TYPE}, closed boolean, broken string"
    parsed = with_expensive_columns(
        lines, json=f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})"
    )
    has_required_fields = (
        "json.event.event_id IS NOT NULL AND json.event.arrived_at IS NOT NULL"
    )
    return parsed.selectExpr(
        "value AS line",
        f"(json.broken IS NULL AND json.closed AND {has_required_fields}) IS TRUE AS whole",
        "json.event.event_id",
        "timestamp_seconds(json.event.arrived_at) AS arrived_at",
        "json.event.customer_id",
        "timestamp_seconds(json.event.event_created_at_ts) AS event_created_at_ts",
        "json.event.transaction_value",
        "json.event.channel_type",
    )


@dataclass(frozen=True)
class IngestJob:
    """Writes the parsed events, the malformed lines and the checkpoint under one directory."""

    path: str

    @property
    def events(self) -> TimePartitionedTable:
        """The events table, deduplicated across late redeliveries and replayed batches."""
        path = table_path(self.path, "transactions")
        return TimePartitionedTable(
            path,
            TABLE_SCHEMAS["transactions"],
            "event_id",
            "arrived_at",
            DAY_PARTITION_COLUMNS,
        )

    def broken_lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("line string, batch bigint").parquet(
            f"{self.path}/broken_lines"
        )

    def start(
        self, lines: DataFrame, interval: str | None = CHECKPOINT_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the query on a stream with one JSON line per row in ``value``."""
        writer = parse_lines(lines).writeStream.foreachBatch(self._store)
        return start(
            lines.sparkSession, writer, f"{self.path}/checkpoints/ingest", interval
        )

    def _store(self, batch: DataFrame, batch_no: int) -> None:
        spark = batch.sparkSession
        path = f"{self.path}/broken_lines/batch={batch_no}"
        with cached(batch):
            malformed = batch.filter("NOT whole").selectExpr("line")
            if Folder(spark, path).exists():
                malformed = malformed.exceptAll(
                    spark.read.schema(malformed.schema).parquet(path)
                )
            malformed.write.mode("append").parquet(path)
            self.events.append(batch.filter("whole").dropDuplicates(["event_id"]))
