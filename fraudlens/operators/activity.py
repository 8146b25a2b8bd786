"""Customer activity over the trailing 24 hours, 7 days and 30 days of event time."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fraudlens.frames import extend, materialize, union_by_name, aggregate_by
from fraudlens.functions.clock import (
    DAY,
    HOUR,
    assume_utc,
    floor_div,
    to_timestamp_literal,
    period_index,
    truncate,
)
from fraudlens.functions.numbers import finite
from fraudlens.operators.ordered import CUMULATIVE_FRAME, over_clause
from fraudlens.operators.skew import BLOCK, SplitPoints, find_split_points
from fraudlens.schemas import ACTIVITY_COLUMNS, HORIZON_HOURS

RETAINED_HOURS = max(HORIZON_HOURS.values())
BUCKET_SCHEMA = "customer_id string, bucket_start timestamp, tx_count bigint, value_count bigint, value_sum double"
HAS_CUSTOMER_AND_EVENT_TIME = (
    "(customer_id IS NOT NULL AND event_created_at_ts IS NOT NULL)"
)
AMOUNT = finite("transaction_value")

MAX_BROADCAST_CELLS = 500_000

# An amount is an outlier if its binary exponent is more than the margin beyond the quantile at either tail fraction.
_EXPONENT = f"floor(log2(abs({AMOUNT})))"
_OUTLIER_FRACTION = 0.005
_OUTLIER_MARGIN_BITS = 24


def history_as_transactions(user_activity: DataFrame) -> DataFrame:
    """Map the database export of historical transactions to the stream's column names. Its timestamps are UTC."""
    event_time = assume_utc("event_created_at")
    return user_activity.selectExpr(
        "customer_id", f"{event_time} AS event_created_at_ts", "transaction_value"
    )


def hourly_buckets(transactions: DataFrame) -> DataFrame:
    """Aggregate counts and sums by customer and hour, for the 720 hours up to each customer's latest transaction."""
    buckets = aggregate_by(
        transactions.filter(HAS_CUSTOMER_AND_EVENT_TIME),
        ["customer_id", f"{truncate('event_created_at_ts', HOUR)} AS bucket_start"],
        tx_count="count(*)",
        value_count=f"count({AMOUNT})",
        value_sum=f"sum({AMOUNT})",
    )
    age = "max(unix_micros(bucket_start)) OVER (PARTITION BY customer_id) - unix_micros(bucket_start)"
    return (
        extend(buckets, _age=age).filter(f"_age < {RETAINED_HOURS * HOUR}").drop("_age")
    )


def in_lookback_window(as_of: datetime, hours: int = RETAINED_HOURS) -> str:
    """Return a SQL predicate matching event times in the ``hours`` up to and including ``as_of``."""
    start = as_of - timedelta(hours=hours)
    return f"event_created_at_ts > {to_timestamp_literal(start)} AND event_created_at_ts <= {to_timestamp_literal(as_of)}"


def activity_as_of(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute point-in-time activity for every customer with a transaction in the 30 days up to ``as_of``."""
    measures = {}
    for horizon, hours in HORIZON_HOURS.items():
        in_window = in_lookback_window(as_of, hours)
        measures[f"tx_count_{horizon}"] = f"count_if({in_window})"
        measures[f"tx_sum_{horizon}"] = f"sum(IF({in_window}, {AMOUNT}, NULL))"
        measures[f"tx_avg_{horizon}"] = f"avg(IF({in_window}, {AMOUNT}, NULL))"
    return aggregate_by(
        transactions.filter(f"customer_id IS NOT NULL AND {in_lookback_window(as_of)}"),
        ["customer_id"],
        **measures,
    )


def with_trailing_activity(transactions: DataFrame, grain: int = 1) -> DataFrame:
    """Add the nine activity columns to each distinct transaction, counting the row itself and ties ordered before it.

    Transactions expire in ticks of ``grain`` microseconds: 1 gives exact windows, and one hour matches the streaming
    job. Each window is the difference of two running totals, so all three horizons need only one sort and one pass.

    Skewed customers are split into blocks by *time of day*, not by date. Horizons are whole days, so a window starts
    and ends in the same block. Any other block's transactions for a given day are then entirely inside or entirely
    outside the window, and can be added from a small table of daily totals per block.

    Exact sums need more accumulators as the range of magnitudes grows. The few customers with outlier amounts are
    therefore processed separately, so they do not increase the cost for all other customers.
    """
    if DAY % grain:
        raise ValueError("The grain must divide a day")
    day = f"coalesce({period_index('event_created_at_ts', DAY)}, 0) AS day"
    histogram = aggregate_by(
        transactions, [day, f"{_EXPONENT} AS power"], size="count(*)"
    )
    row_count, day_count, exponents, (low, high) = histogram.selectExpr(
        "coalesce(sum(size), 0)",
        "count(DISTINCT day)",
        "collect_set(power)",
        f"coalesce(percentile(power, array({_OUTLIER_FRACTION}D, {1 - _OUTLIER_FRACTION}D), size), array(0D, 0D))",
    ).first()
    compute_activity = partial(
        _compute_window_activity, grain=grain, day_count=day_count
    )
    low, high = low - _OUTLIER_MARGIN_BITS, high + _OUTLIER_MARGIN_BITS
    inlier_exponents = [exponent for exponent in exponents if low <= exponent <= high]
    if len(inlier_exponents) == len(exponents):
        return compute_activity(transactions, exponents, row_count)

    outliers = transactions.filter(f"{_EXPONENT} NOT BETWEEN {low} AND {high}")
    outlier_customers = outliers.selectExpr(
        "xxhash64(customer_id) AS _freak"
    ).distinct()
    if 2 * _OUTLIER_FRACTION * row_count <= MAX_BROADCAST_CELLS:
        outlier_customers = broadcast(outlier_customers)
    join_condition = expr("xxhash64(customer_id) = _freak")
    isolated, regular = (
        transactions.join(outlier_customers, join_condition, how)
        for how in ("semi", "anti")
    )
    isolated = materialize(isolated)
    return compute_activity(regular, inlier_exponents, row_count).union(
        compute_activity(isolated, exponents, isolated.count())
    )


def _compute_window_activity(
    transactions: DataFrame,
    exponents: list[int],
    row_count: int,
    grain: int,
    day_count: int,
) -> DataFrame:
    ticks_per_day = DAY // grain
    spans = {horizon: hours * HOUR // grain for horizon, hours in HORIZON_HOURS.items()}
    df = transactions.selectExpr(
        "*",
        f"IF({HAS_CUSTOMER_AND_EVENT_TIME}, customer_id, NULL) AS _customer",
        f"coalesce({period_index('event_created_at_ts', grain)}, 0) AS _tick",
        f"pmod(_tick, {ticks_per_day}L) AS _time_of_day",
    )
    derived_cols = (
        f"{AMOUNT} AS _amount",
        f"{floor_div('_tick', ticks_per_day)} AS _day",
    )

    limbs = _split_amount_into_limbs(exponents, row_count)
    tiebreakers = ["event_created_at_ts", "event_id"]
    splits = _align_with_ticks(
        find_split_points(df, ["_customer"], ["_time_of_day", *tiebreakers], row_count)
    )

    measures = {"_count": "1L", "_valued": "IF(_amount IS NULL, 0L, 1L)"}
    measures |= {f"_piece{i}": limb for i, limb in enumerate(limbs)}
    df = extend(
        splits.gather_distinct(df, ["_tick", *tiebreakers]).selectExpr(
            "*", *derived_cols
        ),
        **measures,
    )
    block_sums = _window_sums(["_customer", BLOCK], tiebreakers, measures, spans)
    summed = extend(df, **block_sums)

    if splits.points:
        cross_block_totals = _cross_block_totals(df, measures, spans)
        if 2 * len(splits.points) * day_count <= MAX_BROADCAST_CELLS:
            cross_block_totals = broadcast(cross_block_totals)
        joined = summed.join(cross_block_totals, ["_customer", BLOCK, "_day"], "left")
        summed = extend(
            joined,
            **{
                column: f"{column} + coalesce(_other{column}, 0)"
                for column in block_sums
            },
        )

    return summed.selectExpr(
        *transactions.columns, *_activity_columns(list(limbs.values()))
    )


def with_activity_for_subset(subset: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add exact activity columns to a small ``subset`` of transactions that has extra columns, such as a score.

    Subset rows pass through the window as duplicates of their transactions, which avoids shuffling the activity of all
    other rows for a join. Customers with no rows in the subset are filtered out before windowing.
    """
    base_cols = ("event_id", "customer_id", "event_created_at_ts", "transaction_value")
    copies = materialize(subset.selectExpr(*base_cols, "struct(*) AS _chosen"))
    customers = copies.selectExpr("xxhash64(customer_id) AS _wanted").distinct()
    if copies.count() <= MAX_BROADCAST_CELLS:
        customers = broadcast(customers)
    history = transactions.selectExpr(*base_cols).join(
        customers, expr("xxhash64(customer_id) = _wanted"), "semi"
    )
    activity = with_trailing_activity(materialize(union_by_name(history, copies)))
    return activity.filter("_chosen IS NOT NULL").selectExpr(
        "_chosen.*", *ACTIVITY_COLUMNS
    )


def _activity_columns(limb_scales: list[str]) -> Iterator[str]:
    """Yield expressions that derive the nine activity columns from the window sums, given each limb's scale factor."""
    for horizon in HORIZON_HOURS:
        total = " + ".join(
            f"_piece{i}_{horizon} * {scale}" for i, scale in enumerate(limb_scales)
        )
        total = f"IF(_customer IS NOT NULL AND _valued_{horizon} > 0, {total}, NULL)"
        yield f"IF(_customer IS NOT NULL, _count_{horizon}, NULL) AS tx_count_{horizon}"
        yield f"{total} AS tx_sum_{horizon}"
        yield f"try_divide({total}, _valued_{horizon}) AS tx_avg_{horizon}"


def _split_amount_into_limbs(exponents: list[int], row_count: int) -> dict[str, str]:
    """Split ``_amount`` into fixed-width integer limbs, as ``{limb expression: scale}``, most significant first.

    With running totals of doubles, one outlier would destroy the precision of all later sums. Limb totals are exact and
    cannot overflow. Limbs are only generated for bits that can be set in amounts with the given binary ``exponents``.
    """
    width = 62 - row_count.bit_length()
    bits = {
        bit
        for exponent in exponents or [0]
        for bit in range(max(exponent - 54, -1074), min(exponent + 2, 1024))
    }
    min_bit = min(bits)
    offsets = sorted({bit - (bit - min_bit) % width for bit in bits}, reverse=True)
    return {
        f"bigint(_amount % pow(2, {offset + width}) / pow(2, {offset}))": f"pow(2, {offset})"
        for offset in offsets
    }


def _align_with_ticks(splits: SplitPoints) -> SplitPoints:
    """Align each split point to the start of its tick, since transactions in the same tick expire together.

    A time of day with multiple split points keeps them, and gets boundaries that isolate it from adjacent ticks.
    """
    points = []
    for (customer, time), group in groupby(
        splits.points, lambda point: (point.get("_customer"), point["_time_of_day"])
    ):
        start, end = (
            {"_customer": customer, "_time_of_day": time + offset} for offset in (0, 1)
        )
        if points[-1:] != [start]:
            points.append(start)
        if len(tick_points := list(group)) > 1:
            points += [*tick_points, end]
    return replace(splits, points=points)


def _window_sums(
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    measures: Sequence[str],
    spans: dict[str, int],
) -> dict:
    """Build a window sum expression for each measure and horizon: the running total minus the expired total."""
    running_window = over_clause(keys, ["_tick", *tiebreakers], CUMULATIVE_FRAME)
    sums = {}
    for horizon, span in spans.items():
        expired_window = over_clause(
            keys, ["_tick"], f"RANGE BETWEEN UNBOUNDED PRECEDING AND {span}L PRECEDING"
        )
        for measure in measures:
            sums[f"{measure}_{horizon}"] = (
                f"coalesce(sum({measure}) {running_window}, 0) - coalesce(sum({measure}) {expired_window}, 0)"
            )
    return sums


def _cross_block_totals(
    df: DataFrame, measures: Sequence[str], spans: dict[str, int]
) -> DataFrame:
    """For each block and day of a skewed customer, compute the other blocks' contribution to its window sums."""
    keys = ["_customer", BLOCK, "_day"]
    aggregates = {measure: f"sum({measure})" for measure in measures}
    daily_totals = aggregate_by(
        df.filter(f"{BLOCK} IS NOT NULL"), keys, _tick="min(_tick)", **aggregates
    )
    customer_sums = _window_sums(["_customer"], [BLOCK], measures, spans)
    block_sums = _window_sums(["_customer", BLOCK], [], measures, spans)
    return daily_totals.selectExpr(
        *keys,
        *(
            f"({customer_sums[column]}) - ({block_sums[column]}) AS _other{column}"
            for column in block_sums
        ),
    )
