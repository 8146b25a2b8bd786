"""Streaming join of ground-truth labels to model scores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraudlens.frames import run_concurrently, extend, union_by_name
from fraudlens.functions.clock import HOUR
from fraudlens.operators.labels import IS_VALID_LABEL
from fraudlens.operators.skew import find_split_points, salted_left_join
from fraudlens.sources.timed_table import (
    DAY_PARTITION_COLUMNS,
    RecordBounds,
    TimePartitionedTable,
)
from fraudlens.streaming.runtime import CHECKPOINT_INTERVAL, start

LABEL_WINDOW_HOURS = 48

_LABEL_SCHEMA = "inference_id bigint, confirmed_at timestamp, label int"
_LABEL_KEY = ("inference_id", "confirmed_at", "label")


@dataclass(frozen=True)
class LabelJoin:
    """Appends each distinct label confirmed within ``hours`` of its capture to ``label_matches``, with the score.

    Both sides are stored in date-partitioned tables, and a batch reads only the partitions its rows can match. Captures
    outside the join window are neither held in state nor reread, yet late rows are never dropped and either stream may
    run arbitrarily far ahead. All appends are idempotent, so duplicates and replayed batches add no rows.
    """

    path: str
    hours: int = LABEL_WINDOW_HOURS

    @property
    def matches(self) -> TimePartitionedTable:
        schema = f"{_LABEL_SCHEMA}, fraud_probability double, delay_seconds double"
        return TimePartitionedTable(
            f"{self.path}/label_matches",
            schema,
            _LABEL_KEY,
            "confirmed_at",
            DAY_PARTITION_COLUMNS,
        )

    @property
    def scores(self) -> TimePartitionedTable:
        schema = "inference_id bigint, captured_at timestamp, fraud_probability double"
        return TimePartitionedTable(
            f"{self._checkpoint}/scores",
            schema,
            "inference_id",
            "captured_at",
            DAY_PARTITION_COLUMNS,
        )

    @property
    def verdicts(self) -> TimePartitionedTable:
        return TimePartitionedTable(
            f"{self._checkpoint}/verdicts",
            _LABEL_SCHEMA,
            _LABEL_KEY,
            "confirmed_at",
            DAY_PARTITION_COLUMNS,
        )

    def start(
        self,
        captures: DataFrame,
        labels: DataFrame,
        interval: str | None = CHECKPOINT_INTERVAL,
    ) -> StreamingQuery:
        """Start or resume the label join query."""
        stream = union_by_name(
            captures.selectExpr(*self.scores.columns), labels.filter(IS_VALID_LABEL)
        )
        return start(
            stream.sparkSession,
            stream.writeStream.foreachBatch(self._match),
            self._checkpoint,
            interval,
        )

    @property
    def _checkpoint(self) -> str:
        return f"{self.path}/checkpoints/label_matches"

    def _match(self, batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        window_micros = self.hours * HOUR

        def append_rows(table: TimePartitionedTable, lookahead: int) -> list[int]:
            """Append the batch's rows for ``table`` and return the ``confirmed_at`` range of their possible matches."""
            rows = batch.filter(f"{table.time} IS NOT NULL").selectExpr(*table.columns)
            bounds = RecordBounds.of(rows, table.time)
            table.append(rows.distinct(), bounds)
            return [bounds.first, bounds.last + lookahead] if bounds.rows else []

        score_range, label_range = run_concurrently(
            spark,
            lambda: append_rows(self.scores, window_micros),
            lambda: append_rows(self.verdicts, 0),
        )
        if not (timestamps := score_range + label_range):
            return
        labels = self.verdicts.between(spark, min(timestamps), max(timestamps))
        scores = self.scores.between(
            spark, min(timestamps) - window_micros, max(timestamps)
        )
        bounds = RecordBounds.of(labels, "confirmed_at")
        joined = salted_left_join(
            labels,
            scores,
            find_split_points(labels, ["inference_id"], ["confirmed_at"], bounds.rows),
        )
        delay = "(unix_micros(confirmed_at) - unix_micros(captured_at))"
        within_window = joined.filter(f"{delay} BETWEEN 0 AND {window_micros}")
        self.matches.append(
            extend(within_window, delay_seconds=f"{delay} / 1e6"), bounds
        )
