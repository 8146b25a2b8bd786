"""Customer activity with the streaming job's semantics: hourly buckets updated in arrival order.

A late transaction counts only the events that have already arrived for the hours leading up to its event time. No
window frame can express a range over both arrival time and event time, so Spark partitions the events into bounded
shards and NumPy computes the range sums within each.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.frames import extend, union_by_name, aggregate_by
from fraudlens.functions.clock import HOUR, period_index
from fraudlens.operators.activity import (
    AMOUNT,
    HAS_CUSTOMER_AND_EVENT_TIME,
    RETAINED_HOURS,
)
from fraudlens.operators.ordered import CUMULATIVE_FRAME, over_clause
from fraudlens.operators.skew import BLOCK, SHARD, SplitPoints, find_split_points
from fraudlens.schemas import ACTIVITY_SCHEMA, HORIZON_HOURS
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

MEASURES = ("tx_count", "value_count", "value_sum")
# Buckets store amounts in this unit so sums of finite values cannot overflow. Scaling by a power of two is exact.
SUM_UNIT = 2.0**64


def to_sum_units(amount: str) -> str:
    """Convert an amount to ``SUM_UNIT`` units. Null becomes 0; an overflowed total overflows again when scaled back."""
    return f"least(greatest(coalesce({amount}, 0D) / {SUM_UNIT!r}D, -1e300D), 1e300D)"


# A transaction's contribution to its customer's bucket. The hour is null if the customer or event time is missing.
CONTRIBUTION = {
    "hour": f"IF({HAS_CUSTOMER_AND_EVENT_TIME}, {period_index('event_created_at_ts', HOUR)}, NULL)",
    "tx_count": "1L",
    "value_count": f"IF({AMOUNT} IS NULL, 0L, 1L)",
    "value_sum": to_sum_units(AMOUNT),
}


def arrival_cuts(events: DataFrame, row_count: int | None = None) -> SplitPoints:
    """Find split points for skewed customers in arrival order."""
    return find_split_points(
        events, ["customer_id"], ["arrived_at", "event_id"], row_count
    )


def with_activity_on_arrival(
    events: DataFrame, initial_buckets: DataFrame, splits: SplitPoints, row_count: int
) -> DataFrame:
    """Add the nine activity columns to deduplicated events.

    ``initial_buckets`` holds the state before the first event, as ``customer_id``, ``hour`` and the three measures.
    ``row_count`` is the combined size of both inputs. Events already sharded by ``splits`` for that row count are not
    reshuffled.
    """
    bucket_cols = ["customer_id", BLOCK, "hour", *MEASURES]
    sharded = extend(splits.deal(events, row_count), **CONTRIBUTION)
    # A null arrival time assigns a bucket to its customer's first block.
    unassigned = extend(
        initial_buckets, arrived_at="timestamp(NULL)", event_id="bigint(NULL)"
    )
    buckets = splits.assign(unassigned).select(*bucket_cols)
    if splits.points:
        is_skewed = col("customer_id").isin(
            list({point.get("customer_id") for point in splits.points})
        )
        buckets = union_by_name(
            buckets,
            _initial_block_buckets(
                union_by_name(buckets.where(is_skewed), sharded.select(*bucket_cols))
            ),
        )

    schema = StructType(
        [
            *events.drop(SHARD, BLOCK).schema.toNullable(),
            *StructType.fromDDL(ACTIVITY_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    shards = sharded.groupBy(SHARD).cogroup(
        splits.deal(buckets, row_count).groupBy(SHARD)
    )
    return shards.applyInArrow(
        lambda shard_events, shard_buckets: _compute_shard_activity(
            shard_events, shard_buckets, arrow_schema
        ),
        schema,
    )


def _initial_block_buckets(df: DataFrame) -> DataFrame:
    """Carry a skewed customer's unexpired bucket totals forward as the initial state of each later block."""
    bucket_keys = ["customer_id", "hour"]
    skewed = df.where(f"{BLOCK} IS NOT NULL AND hour IS NOT NULL")
    block_totals = aggregate_by(
        skewed,
        [*bucket_keys, BLOCK],
        **{measure: f"sum({measure})" for measure in MEASURES},
    )
    next_update_block = f"coalesce(lead({BLOCK}) {over_clause(bucket_keys, [BLOCK])}, max({BLOCK}) OVER (PARTITION BY customer_id))"
    expiry_frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {RETAINED_HOURS}L PRECEDING"
    expiry_block = (
        f"min({BLOCK}) {over_clause(['customer_id'], ['hour DESC'], expiry_frame)}"
    )
    running_totals = extend(
        block_totals,
        **{
            measure: f"sum({measure}) {over_clause(bucket_keys, [BLOCK], CUMULATIVE_FRAME)}"
            for measure in MEASURES
        },
        _until=f"least({next_update_block}, {expiry_block})",
    )
    target_blocks = f"sequence({BLOCK} + 2 - {BLOCK} % 2, _until, 2)"
    return running_totals.where(f"{BLOCK} < _until").selectExpr(
        *bucket_keys, *MEASURES, f"explode({target_blocks}) AS {BLOCK}"
    )


def _compute_shard_activity(
    events: pa.Table, initial_buckets: pa.Table, schema: pa.Schema
) -> pa.Table:
    if not len(events):
        return schema.empty_table()
    is_valid = events["hour"].is_valid().to_numpy()
    arrivals = events.select(
        ["customer_id", BLOCK, "hour", *MEASURES, "arrived_at", "event_id"]
    )
    arrivals = arrivals.append_column("place", pa.array(np.arange(len(events)))).filter(
        is_valid
    )
    arrivals = arrivals.sort_by(
        [("arrived_at", "ascending"), ("event_id", "ascending")],
        null_placement="at_start",
    )
    combined = pa.concat_tables(
        [initial_buckets.filter(initial_buckets["hour"].is_valid()), arrivals],
        promote_options="permissive",
    )

    group_ids = _assign_group_ids(combined)
    order = np.argsort(group_ids, kind="stable")
    # Pack group id and hour into one key, spacing groups far enough apart that no window overlaps another group.
    slots = ((group_ids << 34) + combined["hour"].to_numpy())[order]
    weights = np.column_stack(
        [combined[measure].to_numpy()[order] for measure in MEASURES]
    )
    event_indices = combined["place"].fill_null(-1).to_numpy()[order]
    is_event = event_indices >= 0

    # Initial buckets need no totals of their own, so their ranges are empty.
    retention_start = np.where(
        is_event, np.maximum.accumulate(slots) - (RETAINED_HOURS - 1), slots + 1
    )
    starts = np.stack(
        [
            np.maximum(slots - (hours - 1), retention_start)
            for hours in HORIZON_HOURS.values()
        ]
    )
    totals = np.zeros((len(HORIZON_HOURS), len(events), len(MEASURES)))
    totals[:, event_indices[is_event]] = running_range_sums(slots, weights, starts)[
        :, is_event
    ]

    result = events
    for horizon, horizon_totals in zip(HORIZON_HOURS, totals):
        tx_count, value_count, scaled_sum = horizon_totals.T
        with np.errstate(over="ignore"):
            total, mean = (
                scaled_sum * SUM_UNIT,
                scaled_sum / np.maximum(value_count, 1) * SUM_UNIT,
            )
        result = result.append_column(
            f"tx_count_{horizon}", pa.array(tx_count.astype(np.int64), mask=~is_valid)
        )
        result = result.append_column(
            f"tx_sum_{horizon}", pa.array(total, mask=value_count == 0)
        )
        result = result.append_column(
            f"tx_avg_{horizon}", pa.array(mean, mask=value_count == 0)
        )
    return result.select(schema.names).cast(schema)


def _assign_group_ids(table: pa.Table) -> np.ndarray:
    """Assign a group id to each unsplit customer and to each block of a split customer."""
    customer_codes = (
        table["customer_id"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    blocks = table[BLOCK].fill_null(0).to_numpy().astype(np.int64)
    return np.where(blocks > 0, len(table) + blocks, customer_codes)


def running_range_sums(
    slots: np.ndarray, weights: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For each horizon and row, sum the weights of that row and earlier rows with slots in ``[start, row's slot]``.

    Each range is decomposed into dyadic intervals of 1, 2, 4, ... slots, one length per iteration. No subtraction is
    used, so a very large amount outside a range cannot affect the precision of its sum.
    """
    row_count = len(slots)
    totals = np.zeros((weights.shape[1], starts.size))
    range_ids = np.flatnonzero(starts <= slots)
    row_ids = range_ids % max(row_count, 1)
    low = starts.take(range_ids)
    high = slots[row_ids] + 1
    while len(range_ids):
        order = np.argsort(slots, kind="stable")
        sorted_slots = slots[order]
        is_run_start = np.concatenate([[True], sorted_slots[1:] != sorted_slots[:-1]])
        run_slots = sorted_slots[is_run_start]
        run_ids = is_run_start.cumsum() - 1
        by_run = pd.Categorical.from_codes(
            run_ids, pd.RangeIndex(len(run_slots)), validate=False
        )
        run_totals = (
            pd.DataFrame(weights.take(order, axis=0))
            .groupby(by_run, observed=False)
            .cumsum()
            .to_numpy()
            .T
        )
        arrival_keys = run_ids * row_count + order

        for bound, step in ((low, 1), (high, -1)):
            odd = np.flatnonzero(bound & 1)
            targets = bound[odd] + min(step, 0)
            last = (
                arrival_keys.searchsorted(
                    run_slots.searchsorted(targets) * row_count + row_ids[odd],
                    side="right",
                )
                - 1
            )
            matches = np.flatnonzero((last >= 0) & (sorted_slots[last] == targets))
            matched_ranges = range_ids[odd[matches]]
            last = last[matches]
            for total, run_total in zip(totals, run_totals):
                total[matched_ranges] += run_total[last]
        slots = slots >> 1
        low = (low + 1) >> 1
        high = high >> 1
        if not (uncovered := low < high).all():
            range_ids = range_ids[uncovered]
            row_ids = row_ids[uncovered]
            low = low[uncovered]
            high = high[uncovered]
    return totals.T.reshape(*starts.shape, weights.shape[1])
