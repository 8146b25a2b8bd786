"""Replay stored tables as streams, in arrival order and in bounded micro-batches."""

import hashlib
import math
import time
from collections.abc import Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from fraudlens.frames import union_by_name
from fraudlens.sources.files import COMPRESSION_OPTIONS, Folder
from fraudlens.sources.versions import TableVersions

ROWS_PER_FILE = 2_000_000
# Each file is written and read by a single task, so use one file per core per batch unless files would be smaller than this.
MIN_ROWS_PER_FILE = 50_000

# Arrival timestamp column and tie-breaker column for each table.
ARRIVAL_ORDER = {
    "transactions": ("arrived_at", "event_id"),
    "demographic_changes": ("arrived_at", "change_seq"),
    "inference_log": ("captured_at", "inference_id"),
    "ground_truth": ("confirmed_at", "inference_id"),
    "alert_batches": ("received_at", "batch_id"),
    "endpoint_calls": ("called_at", "call_id"),
}


class Backlog:
    """A landing directory that replays one or more tables as synchronized streams.

    The tables are unioned and range-partitioned by arrival, so each file covers one time range across all tables. Every
    stream reads the same files in the same order, so they stay aligned regardless of the number of files per batch.
    There are about ``batches`` micro-batches, or more if a batch would otherwise exceed one file per core.
    """

    def __init__(self, spark: SparkSession, path: str, batches: int = 3):
        self._spark = spark
        self._path = path
        self._batches = batches
        self._schemas: dict[str, StructType] = {}
        self._files_per_batch = 1
        self.rows_landed = 0

    def land(self, tables: Mapping[str, DataFrame], load_id: str) -> Self:
        """Append rows to the backlog. Ties on arrival time are broken by the order of ``tables``.

        ``load_id`` is an idempotency key: a load landed by an earlier run is not rewritten or streamed again.
        """
        self._schemas = {name: df.schema for name, df in tables.items()}
        merged_df = union_by_name(
            *(df.selectExpr(f"struct(*) AS {name}") for name, df in tables.items())
        )
        row_count = merged_df.count()
        load_hash = hashlib.sha256(load_id.encode()).hexdigest()[:16]
        # File streams ignore names starting with an underscore, so staged files are invisible until they are moved.
        staging_path = f"{self._path}/_drafts/{load_hash}"
        if Folder(self._spark, staging_path).remember("rows", row_count) != row_count:
            raise ValueError(
                f"{load_id} has changed since it was streamed; land only the new rows, under another name"
            )

        num_cores = self._spark.sparkContext.defaultParallelism
        rows_per_batch = math.ceil(row_count / self._batches)
        target_files_per_batch = max(
            1,
            math.ceil(rows_per_batch / ROWS_PER_FILE),
            min(num_cores, rows_per_batch // MIN_ROWS_PER_FILE),
        )
        num_files = self._batches * target_files_per_batch
        partitioned_df = merged_df.repartitionByRange(
            num_files, *_arrival_order(list(tables))
        )
        staging = TableVersions(self._spark, staging_path)
        landing_dir = Folder(self._spark, f"{self._path}/{load_hash}")
        (version_path,) = staging.current() or [
            staging.add(partitioned_df.write.options(**COMPRESSION_OPTIONS).parquet)
        ]
        _move_in_order(Folder(self._spark, version_path), landing_dir)

        self.rows_landed += row_count
        files_per_batch = math.ceil(len(landing_dir.names()) / self._batches)
        self._files_per_batch = max(1, min(files_per_batch, num_cores))
        return self

    def stream(self, table_name: str) -> DataFrame:
        """Return a landed table as a streaming DataFrame."""
        stream_df = (
            self._spark.readStream.schema(
                StructType().add(table_name, self._schemas[table_name])
            )
            .options(recursiveFileLookup=True, maxFilesPerTrigger=self._files_per_batch)
            .parquet(self._path)
        )
        return stream_df.filter(f"{table_name} IS NOT NULL").selectExpr(
            f"{table_name}.*"
        )


def _arrival_order(table_names: list[str]) -> list[Column]:
    """Return the sort keys (arrival time, table index, tie-breaker) as expressions, to avoid shuffling extra columns."""
    arrival_time, tie_breaker = (
        coalesce(*(f"{name}.{ARRIVAL_ORDER[name][i]}" for name in table_names))
        for i in (0, 1)
    )
    table_index = coalesce(
        *(when(col(name).isNotNull(), i) for i, name in enumerate(table_names))
    )
    return [arrival_time, table_index, tie_breaker]


def _move_in_order(staging_dir: Folder, landing_dir: Folder) -> None:
    """Move staged files to the landing directory in partition order, setting strictly increasing modification times.

    File streams read in mtime order, but tasks finish in any order. Object stores ignore the set time and use the move time.
    """
    landing_dir.create()
    mtime_ms = 0
    for partition_id, name in sorted(
        (int(name.split("-")[1]), name) for name in staging_dir.names("part-")
    ):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        staging_dir.set_modified_at(name, mtime_ms)
        staging_dir.move(name, landing_dir, f"{partition_id:010d}.parquet")
