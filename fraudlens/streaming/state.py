"""Streaming state persisted between micro-batches as typed Parquet tables alongside the checkpoint.

Spark's built-in deduplication either keeps every ID in its state store or drops late rows at a watermark. Here IDs are
stored in date partitions, never expire, and no rows are dropped for being late. A batch only reads state written by
*earlier* batches, so replaying it after a crash gives the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import extend
from fraudlens.sources.files import COMPRESSION_OPTIONS
from fraudlens.sources.timed_table import (
    DAY_PARTITION_COLUMNS,
    RecordBounds,
    TimePartitionedTable,
)
from fraudlens.sources.versions import CHANGES, SNAPSHOT, TableVersions

COMPACT_EVERY = 32


@dataclass(frozen=True)
class DeduplicationState:
    """Tracks each processed ``key``. Duplicates share the same ``time``, so only a batch's time range is scanned."""

    path: str
    key: str
    time: str

    def unseen(self, df: DataFrame, bounds: RecordBounds, batch_no: int) -> DataFrame:
        """Return the records not processed by an earlier batch, deduplicated by key."""
        return self.unseen_copies(df.dropDuplicates([self.key]), bounds, batch_no)

    def unseen_copies(
        self, df: DataFrame, bounds: RecordBounds, batch_no: int
    ) -> DataFrame:
        """Like :meth:`unseen`, but keep in-batch duplicates, for callers that deduplicate in their own shuffle."""
        return self._table.absent(df, bounds, f"batch_no < {batch_no}")

    def add(self, df: DataFrame, bounds: RecordBounds, batch_no: int) -> None:
        """Mark the records as processed. Safe to repeat in the same batch or a later one."""
        self.add_distinct(df.select(self.key, self.time).distinct(), bounds, batch_no)

    def add_distinct(self, df: DataFrame, bounds: RecordBounds, batch_no: int) -> None:
        """Like :meth:`add`, for records that are already deduplicated."""
        self._table.write(extend(df, batch_no=f"{batch_no}L"), bounds)

    @property
    def _table(self) -> TimePartitionedTable:
        schema = f"{self.key} bigint, {self.time} timestamp, batch_no bigint"
        return TimePartitionedTable(
            self.path, schema, self.key, self.time, DAY_PARTITION_COLUMNS
        )


@dataclass(frozen=True)
class IncrementalState:
    """State that each batch appends to, periodically compacted into a snapshot."""

    path: str
    schema: str

    def before(self, spark: SparkSession, batch_no: int) -> DataFrame:
        """Read the state as of the end of the previous batch."""
        return spark.read.schema(self.schema).parquet(
            *TableVersions(spark, self.path).current(_format_batch_label(batch_no))
        )

    def add(
        self, rows: DataFrame, batch_no: int, compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write a batch's rows unless an earlier attempt did. ``compact`` reduces state to the rows still needed."""
        spark = rows.sparkSession
        label = _format_batch_label(batch_no)
        versions = TableVersions(spark, self.path)
        previous_paths = versions.current(label)
        if versions.current() != previous_paths:
            return
        if len(previous_paths) >= COMPACT_EVERY:
            rows = compact(self.before(spark, batch_no).unionByName(rows))
            previous_paths = []
        versions.add(
            rows.write.options(**COMPRESSION_OPTIONS).parquet,
            CHANGES if previous_paths else SNAPSHOT,
            label,
        )


def _format_batch_label(batch_no: int) -> str:
    return f"batch{batch_no}"
