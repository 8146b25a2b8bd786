"""Customer demographics: change log compaction and transaction enrichment.

Each change replaces the customer's whole row, so it is propagated as a single struct, which preserves its nulls. The
struct starts with the commit time and log position, so the latest change is simply the maximum.
"""

from pyspark.sql import DataFrame

from fraudlens.frames import extend, union_by_name
from fraudlens.functions.text import join_failed_check_names, parse_integer
from fraudlens.operators.ordered import get_latest_records, with_running_aggregates
from fraudlens.operators.skew import (
    BLOCK,
    SHARD,
    SplitPoints,
    find_split_points,
    salted_left_join,
)
from fraudlens.schemas import DEMOGRAPHICS, INTEGER_FIELDS

CHANGE_ORDER = ("change_ts", "change_seq")
CHANGE_STRUCT = f"struct({', '.join([*CHANGE_ORDER, *DEMOGRAPHICS])})"
SNAPSHOT_COLUMNS = ("customer_id", "change_seq", "change_ts", *DEMOGRAPHICS)


def from_attribute_map(changes: DataFrame, map_col: str) -> DataFrame:
    """Spread a feed's ``map<string, string>`` of attributes into the six demographic columns.

    Unless the records have a ``customer_id`` beside the map, that is read from it too. Keys match exactly.
    """
    fields = (
        DEMOGRAPHICS
        if "customer_id" in changes.columns
        else ("customer_id", *DEMOGRAPHICS)
    )
    return extend(
        changes, **{field: f"try_element_at({map_col}, '{field}')" for field in fields}
    ).drop(map_col)


def coerce_numeric_fields(changes: DataFrame) -> DataFrame:
    """Parse age and tenure as integers.

    Unparseable values become null and their fields are listed in ``errors``. Missing values are not errors.
    """
    parsed = {
        field: parse_integer(field, zero_fraction=True) for field in INTEGER_FIELDS
    }
    errors = join_failed_check_names(
        {
            field: f"{field} IS NOT NULL AND {value} IS NULL"
            for field, value in parsed.items()
        }
    )
    return extend(changes, **parsed, errors=errors)


def snapshot(changes: DataFrame) -> DataFrame:
    """Return the latest change for each customer."""
    return get_latest_records(
        changes.selectExpr(*SNAPSHOT_COLUMNS), ["customer_id"], CHANGE_ORDER
    )


def enrich_current(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate transactions and left join them to a customer snapshot."""
    split_points = find_split_points(transactions, ["customer_id"], ["event_id"])
    return salted_left_join(
        transactions.dropDuplicates(["event_id"]),
        customers.drop("change_ts"),
        split_points,
    )


def enrich_as_of(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate transactions and as-of join them to customer changes on event time, falling back to arrival time."""
    timestamped = extend(
        transactions, _time="coalesce(event_created_at_ts, arrived_at)"
    )
    timeline = _build_timeline(timestamped, changes, "change_ts AS _time")
    split_points = find_split_points(
        timeline, ["customer_id"], ["_time", "event_id", "change_seq"]
    )
    return _forward_fill(
        split_points.gather_distinct(timeline), split_points, transactions.columns
    )


def enrich_on_arrival(
    events: DataFrame, changes: DataFrame, split_points: SplitPoints, row_count: int
) -> DataFrame:
    """Deduplicate events and enrich each with the latest change that arrived at or before it.

    ``split_points`` must follow arrival order. Events stay in the shards that they assign for ``row_count`` rows.
    """
    timeline = split_points.deal_distinct(
        _build_timeline(events, changes, "arrived_at"), row_count, ["change_seq"]
    )
    return _forward_fill(timeline, split_points, [*events.columns, SHARD, BLOCK])


def _build_timeline(
    events: DataFrame, changes: DataFrame, change_time: str
) -> DataFrame:
    """Union events and changes, avoiding a join that would fan out each event to multiple changes.

    Changes have a null event id, so they sort before events with the same timestamp.
    """
    return union_by_name(
        events,
        changes.selectExpr(
            "customer_id", change_time, "change_seq", f"{CHANGE_STRUCT} AS _change"
        ),
    )


def _forward_fill(
    timeline: DataFrame, split_points: SplitPoints, columns: list[str]
) -> DataFrame:
    filled = with_running_aggregates(
        timeline,
        split_points,
        maxima={"_current": "_change"},
        contributing="change_seq IS NOT NULL",
    )
    current_fields = (f"_current.{field}" for field in ("change_seq", *DEMOGRAPHICS))
    return filled.filter("event_id IS NOT NULL").selectExpr(*columns, *current_fields)
