"""Ingest the customer change feed from its source format, one string-to-string map per change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraudlens.frames import cached, run_concurrently
from fraudlens.operators.demographics import (
    CHANGE_ORDER,
    coerce_numeric_fields,
    from_attribute_map,
)
from fraudlens.schemas import TABLE_SCHEMAS
from fraudlens.sources.keyed_table import KeyedTable
from fraudlens.sources.tables import table_path
from fraudlens.sources.timed_table import (
    DAY_PARTITION_COLUMNS,
    RecordBounds,
    TimePartitionedTable,
)
from fraudlens.streaming.runtime import CHECKPOINT_INTERVAL, start

_TYPED_CUSTOMER_SCHEMA = (
    "customer_id string, change_seq bigint, change_ts timestamp, age bigint, gender string, location string, "
    "subscription_type string, tenure_months bigint, income_bracket string, errors string"
)


@dataclass(frozen=True)
class ChangeFeed:
    """Maintains the change log, the typed customer table and the checkpoint under one directory.

    Writes to both tables are idempotent, so ordering, batching, duplicates and restarts do not affect the result.
    """

    path: str

    @property
    def log(self) -> TimePartitionedTable:
        """All changes with their raw values. The live job can read this table as its change stream."""
        path = table_path(self.path, "demographic_changes")
        return TimePartitionedTable(
            path,
            TABLE_SCHEMAS["demographic_changes"],
            "change_seq",
            "arrived_at",
            DAY_PARTITION_COLUMNS,
        )

    @property
    def customers(self) -> KeyedTable:
        """The latest change per customer, with typed columns. Changes with a null ``customer_id`` are only logged."""
        return KeyedTable(
            f"{self.path}/typed_customers",
            _TYPED_CUSTOMER_SCHEMA,
            ("customer_id",),
            CHANGE_ORDER,
        )

    def start(
        self, feed: DataFrame, interval: str | None = CHECKPOINT_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the query on a stream of ``demographic_maps``."""
        writer = from_attribute_map(feed, "attributes").writeStream.foreachBatch(
            self._store
        )
        return start(
            feed.sparkSession, writer, f"{self.path}/checkpoints/change_feed", interval
        )

    def _store(self, batch: DataFrame, _: int) -> None:
        with cached(batch.distinct()) as changes:
            bounds = RecordBounds.of(changes, "arrived_at")
            run_concurrently(
                batch.sparkSession,
                lambda: self.log.append(changes, bounds),
                lambda: self.customers.merge(
                    coerce_numeric_fields(changes.filter("customer_id IS NOT NULL"))
                ),
            )
