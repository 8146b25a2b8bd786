"""Enrich streaming transactions with each customer's rolling activity and current demographics.

The usual design routes all of a customer's events through one stateful function, which puts a hot customer on a single
task and costs a Python call per customer. Here the state is three typed tables in the checkpoint: event IDs, hourly
buckets and demographic changes. Each batch scans the last two for its customers, enriches its events using the
skew-aware batch operators, and appends its own aggregates. No state is held in Python.
Events are shuffled once, into shards by customer, where they are deduplicated, enriched and aggregated.

Results do not depend on batch boundaries, or on how far the change stream runs ahead of the transactions.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from fraudlens.frames import (
    cached,
    computed,
    run_concurrently,
    extend,
    union_by_name,
    aggregate_by,
)
from fraudlens.functions.clock import HOUR, period_index
from fraudlens.operators.activity import RETAINED_HOURS
from fraudlens.operators.arrival_activity import (
    CONTRIBUTION,
    MEASURES,
    with_activity_on_arrival,
    arrival_cuts,
    to_sum_units,
)
from fraudlens.operators.demographics import CHANGE_ORDER, enrich_on_arrival
from fraudlens.operators.ordered import get_latest_records
from fraudlens.operators.skew import BLOCK, SHARD, SplitPoints
from fraudlens.schemas import TABLE_SCHEMAS
from fraudlens.sources.reports import read_result
from fraudlens.sources.timed_table import RecordBounds
from fraudlens.streaming.runtime import start
from fraudlens.streaming.state import IncrementalState, DeduplicationState

# A batch's customers are broadcast as 8-byte hashes if there are at most this many, and shuffled otherwise.
MAX_BROADCAST_CUSTOMERS = 4_000_000
# A batch of at least BULK_ROWS uses the full state if the state is at most BULK_STATE_FACTOR times the batch size.
# Such a batch covers most customers anyway, so filtering the state would cost more than it saves.
BULK_ROWS = 500_000
BULK_STATE_FACTOR = 4

_BUCKET_SCHEMA = "customer_id string, hour bigint, tx_count bigint, value_count bigint, value_sum double"

BatchHandler = Callable[[DataFrame, RecordBounds], None]
"""Callback that receives a micro-batch's enriched transactions and bounds on their arrival times and row count."""


@dataclass(frozen=True)
class CustomerStream:
    """A stream of ``transactions`` with an optional stream of demographic ``changes``.

    Historical buckets from ``seed`` are added to the state in the first batch only, so a restart never adds them again.
    """

    transactions: DataFrame
    changes: DataFrame | None = None
    seed: DataFrame | None = None
    with_activity: bool = True

    def start(
        self,
        handler: BatchHandler,
        checkpoint: str,
        interval: str | None,
        emit_filter: str = "true",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``handler``. Transactions that fail ``emit_filter`` only warm up the state."""
        stream = (
            self.transactions
            if self.changes is None
            else union_by_name(self.transactions, self.changes)
        )
        writer = stream.writeStream.foreachBatch(
            partial(self._advance, f"{checkpoint}/customers", handler, emit_filter)
        )
        return start(stream.sparkSession, writer, checkpoint, interval)

    def _advance(
        self,
        state: str,
        handler: BatchHandler,
        emit_filter: str,
        batch: DataFrame,
        batch_no: int,
    ) -> None:
        spark = batch.sparkSession
        seen_ids = DeduplicationState(f"{state}/ids", "event_id", "arrived_at")
        buckets = IncrementalState(f"{state}/buckets", _BUCKET_SCHEMA)
        changes = IncrementalState(
            f"{state}/changes", TABLE_SCHEMAS["demographic_changes"]
        )
        size, bounds, emit_bounds = _compute_batch_stats(batch, emit_filter)
        raw_events = batch.filter("event_id IS NOT NULL").selectExpr(
            *self.transactions.columns
        )
        seed = [self.seed] if self.seed is not None and batch_no == 0 else []

        def update_buckets(events: DataFrame, *within: str) -> None:
            if self.with_activity:
                new_buckets = union_by_name(
                    _aggregate_buckets(extend(events, **CONTRIBUTION), *within), *seed
                )
                buckets.add(new_buckets, batch_no, _drop_expired_buckets)

        change_writes, state_tables = [], {}
        if self.with_activity:
            state_tables["buckets"] = union_by_name(
                buckets.before(spark, batch_no), *seed
            )
        if self.changes is not None:
            new_changes = batch.filter("change_seq IS NOT NULL").selectExpr(
                *self.changes.columns
            )
            compact = partial(_prune_superseded_changes, bounds.first)
            change_writes.append(
                partial(changes.add, new_changes.distinct(), batch_no, compact)
            )
            state_tables["changes"] = union_by_name(
                changes.before(spark, batch_no), new_changes
            )
        if not emit_bounds.rows:
            bucket_write = partial(
                update_buckets, seen_ids.unseen(raw_events, bounds, batch_no)
            )
            run_concurrently(
                spark,
                partial(seen_ids.add, raw_events, bounds, batch_no),
                bucket_write,
                *change_writes,
            )
            return

        new_events = seen_ids.unseen_copies(raw_events, bounds, batch_no)
        with ExitStack() as caches:
            lookups = (
                state_tables
                if _is_bulk(size, state_tables)
                else _narrowed(state_tables, raw_events, bounds.rows, caches)
            )
            count_actions = [df.count for df in lookups.values()]
            splits, *sizes = run_concurrently(
                spark,
                partial(arrival_cuts, batch, size),
                *count_actions,
                *change_writes,
            )
            size += sum(sizes[: len(lookups)])

            enriched = events = caches.enter_context(
                computed(
                    _shard_and_enrich_events(
                        new_events, lookups.get("changes"), splits, size
                    )
                )
            )
            if self.with_activity:
                enriched = with_activity_on_arrival(
                    events, lookups["buckets"], splits, size
                )
            publish = partial(
                handler, enriched.drop(SHARD, BLOCK).filter(emit_filter), emit_bounds
            )
            run_concurrently(spark, publish, partial(update_buckets, events, SHARD))
            # Write the IDs last, because doing so invalidates every cache derived from them.
            seen_ids.add_distinct(events, bounds, batch_no)


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the historical buckets and convert them to the state schema for seeding."""
    hour = period_index("bucket_start", HOUR)
    value_sum = to_sum_units("value_sum")
    return read_result(spark, path).selectExpr(
        "customer_id",
        f"{hour} AS hour",
        "tx_count",
        "value_count",
        f"{value_sum} AS value_sum",
    )


def _compute_batch_stats(
    batch: DataFrame, emit_filter: str
) -> tuple[int, RecordBounds, RecordBounds]:
    """Return the batch size and the bounds of all transactions and of those to emit, including duplicates."""
    time_exprs = (
        f"IF(event_id IS NOT NULL AND ({cond}), unix_micros(arrived_at), NULL)"
        for cond in ("true", emit_filter)
    )
    size, *bounds = batch.selectExpr(
        "count(*)",
        *(f"{agg}({ts})" for ts in time_exprs for agg in ("min", "max", "count")),
    ).first()
    return size, RecordBounds(*bounds[:3]), RecordBounds(*bounds[3:])


def _is_bulk(size: int, state: dict[str, DataFrame]) -> bool:
    return (
        size >= BULK_ROWS
        and sum(df.count() for df in state.values()) <= BULK_STATE_FACTOR * size
    )


def _narrowed(
    state: dict[str, DataFrame], events: DataFrame, size: int, caches: ExitStack
) -> dict[str, DataFrame]:
    """Filter each state table to the customers in ``events`` and cache the results until ``caches`` closes."""
    customers = caches.enter_context(
        cached(events.selectExpr("xxhash64(customer_id) AS _customer").distinct())
    )
    if size <= MAX_BROADCAST_CUSTOMERS or customers.count() <= MAX_BROADCAST_CUSTOMERS:
        customers = broadcast(customers)
    join_cond = expr("xxhash64(customer_id) = _customer")
    return {
        name: caches.enter_context(cached(df.join(customers, join_cond, "left_semi")))
        for name, df in state.items()
    }


def _shard_and_enrich_events(
    events: DataFrame, changes: DataFrame | None, splits: SplitPoints, size: int
) -> DataFrame:
    """Shard and deduplicate events, adding demographics if ``changes`` is provided."""
    return (
        splits.deal_distinct(events, size)
        if changes is None
        else enrich_on_arrival(events, changes, splits, size)
    )


def _aggregate_buckets(rows: DataFrame, *within: str) -> DataFrame:
    """Sum by customer and hour. Sums are additive, so grouping ``within`` the partitioning columns avoids a shuffle."""
    sums = {measure: f"sum({measure})" for measure in MEASURES}
    return aggregate_by(
        rows.filter("hour IS NOT NULL"), [*within, "customer_id", "hour"], **sums
    ).drop(*within)


def _drop_expired_buckets(buckets: DataFrame) -> DataFrame:
    with_age = extend(
        _aggregate_buckets(buckets),
        _age="max(hour) OVER (PARTITION BY customer_id) - hour",
    )
    return with_age.filter(f"_age < {RETAINED_HOURS}").drop("_age")


def _prune_superseded_changes(position: int | None, changes: DataFrame) -> DataFrame:
    """Drop a superseded change only once the transaction stream has reached its replacement's arrival time."""
    if position is None:
        return changes.distinct()
    has_arrived = f"arrived_at <= timestamp_micros({position})"
    return get_latest_records(
        changes.filter(has_arrived), ["customer_id"], CHANGE_ORDER
    ).union(changes.filter(f"NOT {has_arrived}").distinct())
