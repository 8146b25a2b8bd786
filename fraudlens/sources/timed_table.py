"""Append-only tables partitioned by UTC date and hour: the inference log, the alert queue and quarantine tables."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from fraudlens.frames import aggregate_by
from fraudlens.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    in_time_range,
    period_index,
    to_micros,
    utc_date,
)
from fraudlens.functions.literals import text_literal
from fraudlens.schemas import TABLE_SCHEMAS
from fraudlens.session import get_shuffle_partitions
from fraudlens.sources.files import COMPRESSION_OPTIONS, Folder

DAY_PARTITION_COLUMNS = ("year", "month", "day")
HOUR_PARTITION_COLUMNS = (*DAY_PARTITION_COLUMNS, "hour")

ROWS_PER_WRITER = 250_000
FOLDERS_PER_WRITER = 8
MAX_BROADCAST_KEYS = 500_000
QUEUE_SCHEMA = "message_id string, sent_at timestamp, body string, producer string"

# Parquet pages have their own checksums, so skip the extra checksum files in every partition on local disk.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class RecordBounds(NamedTuple):
    """Bounds on a set of records: minimum and maximum timestamp in epoch microseconds, and row count."""

    first: int
    last: int
    rows: int

    @classmethod
    def of(cls, records: DataFrame, ts_col: str) -> Self:
        return cls(
            *records.selectExpr(
                f"unix_micros(min({ts_col}))", f"unix_micros(max({ts_col}))", "count(*)"
            ).first()
        )


@dataclass(frozen=True)
class TimePartitionedTable:
    """A table with a unique ``key``, partitioned by ``year=/month=/day=[/hour=]`` of its ``time`` column."""

    path: str
    schema: str
    key: str | tuple[str, ...]
    time: str
    levels: tuple[str, ...] = HOUR_PARTITION_COLUMNS

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def append(self, records: DataFrame, bounds: RecordBounds | None = None) -> None:
        """Append records that are not already in the table, without modifying existing files.

        This makes reruns and micro-batch replays idempotent. Only existing keys within the records' time range are
        read. Pass ``bounds``, if known, to save a scan.
        """
        records = records.selectExpr(*self.columns)
        if Folder(records.sparkSession, self.path).exists():
            bounds = bounds or RecordBounds.of(records, self.time)
            records = self.absent(records, bounds)
        self.write(records, bounds)

    def absent(
        self, records: DataFrame, bounds: RecordBounds, predicate: str = "true"
    ) -> DataFrame:
        """Anti-join ``records`` by key against the existing rows that match ``predicate``.

        Consecutive batches share a partition but barely overlap in time. Spark would plan the join from the partition
        size and shuffle all records, so the overlapping rows are counted first to decide whether to broadcast.
        """
        spark = records.sparkSession
        if not bounds.rows or not (
            paths := self._folders(spark, bounds.first, bounds.last)
        ):
            return records
        existing = self._scan(spark, paths).filter(
            f"{self._within(bounds.first, bounds.last)} AND {predicate}"
        )
        if not (overlap_count := existing.count()):
            return records
        if overlap_count <= MAX_BROADCAST_KEYS:
            existing = broadcast(existing)
        return records.join(existing, self._keys, "left_anti").selectExpr(
            *records.columns
        )

    def write(self, records: DataFrame, bounds: RecordBounds | None = None) -> None:
        """Append without checking for existing keys. Large inputs are scanned twice, so cache expensive ones."""
        if bounds and not bounds.rows:
            return
        num_writers = get_shuffle_partitions(records.sparkSession)
        partition_exprs = (
            f"{expr} AS {level}" for level, expr in self._folder_numbers().items()
        )
        output = records.selectExpr(*self.columns, *partition_exprs)
        if bounds:
            partition_count = (bounds.last - bounds.first) // self._folder_length + 1
            # Each writer sorts its rows by partition, so cap rows per writer even if tasks must run in several waves.
            num_waves = math.ceil(bounds.rows / ROWS_PER_WRITER / num_writers)
            target_writers = math.ceil(
                max(partition_count / FOLDERS_PER_WRITER, bounds.rows / ROWS_PER_WRITER)
            )
            num_writers = (
                num_writers * num_waves
                if num_waves > 1
                else min(num_writers, target_writers)
            )
        if bounds and bounds.rows <= ROWS_PER_WRITER:
            repartitioned = output.repartition(num_writers, *self.levels)
        elif bounds:
            repartitioned = self._dealt_evenly(output, num_writers)
        else:
            # Range partitioning by time limits files per partition while splitting a skewed hour across tasks.
            repartitioned = output.repartitionByRange(
                num_writers, self.time, *self._keys
            )
        writer = repartitioned.write.options(
            **_NO_CHECKSUM_FILES, **COMPRESSION_OPTIONS
        )
        writer.parquet(self.path, mode="append", partitionBy=list(self.levels))

    def between(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        """Read records from ``first`` to ``last`` (epoch microseconds, inclusive), without the partition columns."""
        first = max(first, to_micros(datetime.min))
        last = min(last, to_micros(datetime.max))
        return (
            self._scan(spark, self._folders(spark, first, last))
            .filter(self._within(first, last))
            .drop(*self.levels)
        )

    def read(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read records in ``[start, end)``, pruning other partitions before listing files."""
        paths = self._folders(
            spark, to_micros(start or datetime.min), to_micros(end or datetime.max) - 1
        )
        return self._scan(spark, paths).filter(in_time_range(self.time, start, end))

    def has_folders(self, spark: SparkSession) -> bool:
        """Return whether the path contains partition directories in this layout."""
        return any(self._children(spark, self.path, ()))

    def read_stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read the table as a stream, even if no records have been written yet."""
        Folder(spark, self.path).create()
        return (
            spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, **options)
            .parquet(self.path)
        )

    def expired_folders(self, records: DataFrame, cutoff: datetime) -> DataFrame:
        """Return the records' leaf partition paths that cannot contain rows later than ``cutoff``."""
        retention_start = (
            (to_micros(cutoff) + 1) // self._folder_length * self._folder_length
        )
        segments = ", ".join(
            f"concat('{level}=', {expr})"
            for level, expr in self._folder_numbers().items()
        )
        expired = records.filter(f"{self.time} < timestamp_micros({retention_start})")
        return expired.selectExpr(
            f"concat_ws('/', {text_literal(self.path)}, {segments}) AS folder"
        ).distinct()

    @property
    def _keys(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key)

    def _dealt_evenly(self, records: DataFrame, num_writers: int) -> DataFrame:
        """Balance rows across writers in contiguous partition ranges, splitting skewed partitions by key hash.

        Counting rows per partition reads one column, whereas sampling for range partitioning materializes full rows.
        """
        period = period_index(self.time, self._folder_length)
        sizes = (
            aggregate_by(records, [f"{period} AS _folder"], _size="count(*)")
            .toArrow()
            .sort_by("_folder")
        )
        *offsets, total = accumulate(sizes["_size"].to_pylist(), initial=0)
        if not total:
            return records
        row_ranges = records.sparkSession.createDataFrame(
            sizes.append_column("_start", pa.array(offsets))
        )
        joined = records.join(
            broadcast(row_ranges), F.expr(f"{period} <=> _folder"), "left"
        )
        writer_id = f"int((_start + pmod(xxhash64({', '.join(self._keys)}), _size)) * {num_writers} div {total}) AS _writer"
        return (
            joined.selectExpr(*records.columns, writer_id)
            .repartitionById(num_writers, "_writer")
            .drop("_writer")
        )

    def _within(self, first: int, last: int) -> str:
        return f"{self.time} BETWEEN timestamp_micros({first}) AND timestamp_micros({last})"

    @property
    def _folder_length(self) -> int:
        return HOUR if "hour" in self.levels else DAY

    def _folder_numbers(self) -> dict[str, str]:
        hour = f"int(pmod({period_index(self.time, HOUR)}, 24))"
        return {
            level: hour if level == "hour" else f"{level}({utc_date(self.time)})"
            for level in self.levels
        }

    def _position(self, micros: int) -> tuple[int, ...]:
        timestamp = EPOCH + timedelta(microseconds=micros)
        return tuple(getattr(timestamp, level) for level in self.levels)

    def _children(
        self, spark: SparkSession, path: str, position: tuple[int, ...]
    ) -> Iterator[tuple[str, tuple]]:
        prefix = f"{self.levels[len(position)]}="
        for name in Folder(spark, path).names(prefix):
            yield f"{path}/{name}", (*position, int(name.removeprefix(prefix)))

    def _folders(self, spark: SparkSession, first: int, last: int) -> list[str]:
        """Return the fewest partition paths covering a time range, descending only into boundary directories."""
        low = self._position(first)
        high = self._position(last)

        def walk(path: str, position: tuple[int, ...]) -> Iterator[str]:
            for child_path, partition_values in self._children(spark, path, position):
                boundaries = (
                    low[: len(partition_values)],
                    high[: len(partition_values)],
                )
                if partition_values in boundaries and len(partition_values) < len(
                    self.levels
                ):
                    yield from walk(child_path, partition_values)
                elif boundaries[0] <= partition_values <= boundaries[1]:
                    yield child_path

        return list(walk(self.path, ()))

    def _scan(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        schema = ", ".join([self.schema, *(f"{level} int" for level in self.levels)])
        reader = spark.read.schema(schema)
        return (
            reader.option("basePath", self.path).parquet(*folders)
            if folders
            else reader.parquet()
        )


def get_inference_archive(path: str) -> TimePartitionedTable:
    """Return the table of raw requests and responses read by the monitors, partitioned by capture hour."""
    return TimePartitionedTable(
        path, TABLE_SCHEMAS["inference_log"], "inference_id", "captured_at"
    )


def alert_queue(path: str) -> TimePartitionedTable:
    """Return the durable queue between scoring and alerting. ``producer`` identifies the run that queued a message."""
    return TimePartitionedTable(
        path, QUEUE_SCHEMA, "message_id", "sent_at", DAY_PARTITION_COLUMNS
    )
