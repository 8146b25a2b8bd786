import math
import random
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.functions.clock import HOUR, to_micros
from fraudlens.operators.activity import with_trailing_activity
from fraudlens.operators.arrival_activity import (
    SUM_UNIT,
    with_activity_on_arrival,
    arrival_cuts,
    running_range_sums,
)
from fraudlens.operators.demographics import (
    coerce_numeric_fields,
    enrich_as_of,
    from_attribute_map,
)
from fraudlens.plans import customers, customers_sql
from fraudlens.schemas import ACTIVITY_COLUMNS, HORIZON_HOURS
from tests.awkward import make_edge_case_changes, make_edge_case_transactions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_rows,
    write_tables,
)


def compute_expected_activity(event, events, is_in_window):
    """Return the expected activity row for ``event``, using ``is_in_window`` to select each horizon's events."""
    row = {"event_id": event["event_id"], **dict.fromkeys(ACTIVITY_COLUMNS)}
    if event["customer_id"] is None or event["event_created_at_ts"] is None:
        return row
    customer_events = [
        other
        for other in events
        if other["customer_id"] == event["customer_id"] and other["event_created_at_ts"]
    ]
    for name, hours in HORIZON_HOURS.items():
        values = [
            other["transaction_value"]
            for other in customer_events
            if is_in_window(other, hours)
        ]
        amounts = [
            value for value in values if value is not None and math.isfinite(value)
        ]
        row[f"tx_count_{name}"] = len(values)
        if amounts:
            row[f"tx_sum_{name}"], row[f"tx_avg_{name}"] = math.fsum(
                amounts
            ), math.fsum(amounts) / len(amounts)
    return row


def get_time_bucket(event, grain):
    return to_micros(event["event_created_at_ts"]) // grain


def distinct(transactions):
    return list({row["event_id"]: row for row in transactions}.values())


def test_window_boundaries_and_ties(spark):
    events = [(0, 10.0), (1, 20.0), (1, 30.0), (24, 40.0), (169, None), (721, 60.0)]
    rows = [
        (event_id, timestamp_at(), "c", timestamp_at(hours=hours), amount)
        for event_id, (hours, amount) in enumerate(events)
    ]
    result = with_trailing_activity(make_df(spark, "transactions", rows)).orderBy(
        "event_id"
    )
    assert result.select(
        *(column for column in ACTIVITY_COLUMNS if "avg" not in column)
    ).collect() == [
        (1, 10, 1, 10, 1, 10),
        (2, 30, 2, 30, 2, 30),
        (3, 60, 3, 60, 3, 60),
        (3, 90, 4, 100, 4, 100),
        (1, None, 2, 40, 5, 100),
        (1, 60, 1, 60, 3, 100),
    ]


@pytest.mark.parametrize("grain", [1, HOUR], ids=["exact", "hourly"])
def test_trailing_activity_matches_brute_force(spark, any_blocks, grain):
    transactions = make_edge_case_transactions(900)
    events = distinct(transactions)

    def compute_expected_row(event):
        def is_in_window(other, hours):
            is_at_or_before = (get_time_bucket(other, 1), other["event_id"]) <= (
                get_time_bucket(event, 1),
                event["event_id"],
            )
            return (
                is_at_or_before
                and get_time_bucket(other, grain)
                > get_time_bucket(event, grain) - hours * HOUR // grain
            )

        return compute_expected_activity(event, events, is_in_window)

    result = with_trailing_activity(make_df(spark, "transactions", transactions), grain)
    assert_same_rows(
        collect_rows(result.select("event_id", *ACTIVITY_COLUMNS)),
        map(compute_expected_row, events),
    )


def test_extreme_amounts_do_not_affect_sums_after_leaving_window(spark):
    amounts = [1e300, 5e-300, 1e15, 0.1, -0.1]
    rows = [
        (day, timestamp_at(), "c", timestamp_at(days=min(day, 3)), amount)
        for day, amount in enumerate(amounts)
    ]
    sums = [
        row.tx_sum_24h
        for row in with_trailing_activity(make_df(spark, "transactions", rows))
        .orderBy("event_id")
        .collect()
    ]
    assert sums == pytest.approx([1e300, 5e-300, 1e15, 0.1, 0.0], rel=1e-12, abs=0)


def test_customers_with_extreme_amounts_are_summed_separately_without_precision_loss(
    spark,
):
    normal_rows = [
        (n, timestamp_at(), str(n % 50), timestamp_at(minutes=n), 2.5)
        for n in range(1000)
    ]
    outlier_rows = [
        (-1, timestamp_at(), "0", timestamp_at(hours=-20), 1e60),
        (-2, timestamp_at(), "alone", timestamp_at(), 3e-40),
        (-3, timestamp_at(), None, timestamp_at(), 1e50),
    ]
    result = with_trailing_activity(
        make_df(spark, "transactions", normal_rows + outlier_rows)
    )
    expected = {
        n: 1e60 if n % 50 == 0 and n < 240 else 2.5 * (n // 50 + 1) for n in range(1000)
    }
    sums = dict(result.select("event_id", "tx_sum_24h").collect())
    assert sums.pop(-3) is None
    assert sums == pytest.approx(expected | {-1: 1e60, -2: 3e-40}, rel=1e-12, abs=0)


def test_activity_on_arrival_matches_sequential_processing(spark, any_blocks):
    events = sorted(
        distinct(make_edge_case_transactions(900)),
        key=lambda event: (event["arrived_at"], event["event_id"]),
    )
    historical_event = {
        "customer_id": "hot",
        "event_created_at_ts": timestamp_at(hours=-3),
        "transaction_value": 7.5,
    }
    state, expected = [historical_event], []
    for event in events:
        if event["event_created_at_ts"]:
            state.append(event)
            latest_hour = max(
                get_time_bucket(other, HOUR)
                for other in state
                if other["customer_id"] == event["customer_id"]
            )
            state = [
                e
                for e in state
                if e["customer_id"] != event["customer_id"]
                or get_time_bucket(e, HOUR) > latest_hour - 720
            ]
        expected.append(
            compute_expected_activity(
                event,
                state,
                lambda other, hours: 0
                <= get_time_bucket(event, HOUR) - get_time_bucket(other, HOUR)
                < hours,
            )
        )

    transactions_df = make_df(
        spark, "transactions", random.Random(0).sample(events, len(events))
    )
    schema = "customer_id string, hour bigint, tx_count bigint, value_count bigint, value_sum double"
    initial_state_df = make_df(
        spark,
        schema,
        [("hot", get_time_bucket(historical_event, HOUR), 1, 1, 7.5 / SUM_UNIT)],
    )
    result = with_activity_on_arrival(
        transactions_df, initial_state_df, arrival_cuts(transactions_df), len(events)
    )
    assert_same_rows(
        collect_rows(result.select("event_id", *ACTIVITY_COLUMNS)), expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-40, 40), st.integers(-3, 50), st.integers(-9, 9)),
        max_size=40,
    )
)
def test_running_range_sums_match_brute_force(rows):
    slots, widths, weights = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    totals = running_range_sums(
        slots, weights[:, None].astype(float), (slots - widths)[None]
    )
    expected = [
        sum(w for s, _, w in rows[: i + 1] if slot - width <= s <= slot)
        for i, (slot, width, _) in enumerate(rows)
    ]
    assert totals[0, :, 0].tolist() == expected


def test_change_takes_effect_at_its_timestamp_and_replaces_whole_row(spark):
    changes = [
        {
            "change_seq": 2,
            "change_ts": timestamp_at(hours=1),
            "customer_id": "c",
            "subscription_type": "FREE",
            "income_bracket": "LOW",
        },
        {
            "change_seq": 1,
            "change_ts": timestamp_at(hours=3),
            "customer_id": "c",
            "subscription_type": "PREMIUM",
        },
    ]
    event_times = [
        datetime(1970, 1, 1, tzinfo=UTC),
        timestamp_at(hours=1),
        timestamp_at(hours=4),
        None,
    ]
    transactions_df = make_df(
        spark,
        "transactions",
        [
            (event_id, timestamp_at(hours=2), "c", event_time)
            for event_id, event_time in enumerate(event_times)
        ],
    )
    result = enrich_as_of(
        transactions_df, make_df(spark, "demographic_changes", changes)
    ).orderBy("event_id")
    expected = [(None, None), ("FREE", "LOW"), ("PREMIUM", None), ("FREE", "LOW")]
    assert result.select("subscription_type", "income_bracket").collect() == expected


def test_enrichment_matches_sql_with_skewed_customer_keys(
    spark, tmp_path, small_blocks
):
    data_dir = write_tables(
        tmp_path,
        transactions=make_edge_case_transactions(900),
        demographic_changes=make_edge_case_changes(40),
    )
    assert_matches_sql(
        customers.enrich_as_of(spark, data_dir), data_dir, customers_sql.ENRICHED_AS_OF
    )
    assert_matches_sql(
        customers.enrich_demographics(spark, data_dir),
        data_dir,
        customers_sql.ENRICHED_WITH_LATEST,
    )


def test_parses_changes_from_string_attribute_maps(spark):
    changes_df = make_df(
        spark,
        "attributes map<string, string>",
        [([("age", "35"), ("tenure_months", "long"), ("hobby", "x")],)],
    )
    (row,) = coerce_numeric_fields(
        from_attribute_map(changes_df, "attributes")
    ).collect()
    assert (row.age, row.tenure_months, row.gender, row.errors) == (
        35,
        None,
        None,
        "tenure_months",
    )
