"""Synthetic edge-case rows: a skewed customer key, ties, duplicates, late arrivals and invalid or extreme values."""

import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import timestamp_at

_CUSTOMERS = ["hot"] * 6 + ["a", "b", "B", "", "rare"]


def make_edge_case_transactions(size: int) -> list[dict]:
    rng, rows = random.Random(size), []
    for event_id in rng.sample(range(2**62, 2**62 + 10 * size), size):
        arrived_at = timestamp_at(
            hours=6 * rng.randrange(200), minutes=rng.choice([0, 0, 20, 59])
        )
        delay_hours = rng.choice([0, 0, 0, 0, -5, 1, 24, 168, 719, 720, 900])
        event_time = arrived_at - timedelta(
            hours=delay_hours, microseconds=rng.choice([0, 0, 1])
        )
        rows.append(
            {
                "event_id": event_id,
                "arrived_at": arrived_at,
                "customer_id": rng.choice([*_CUSTOMERS, None]),
                "event_created_at_ts": rng.choice(
                    [event_time] * 8
                    + [None, datetime(1969, 12, 31, 23, 30, tzinfo=UTC)]
                ),
                "transaction_value": rng.choice(
                    [rng.randrange(-99, 9999) / 8] * 8 + [None, math.nan, math.inf, 0.0]
                ),
                "channel_type": rng.choice(
                    ["ONLINE", "ONLINE", "IN-STORE", "KIOSK", None]
                ),
            }
        )
    return rows + rng.choices(rows, k=size // 5)


def make_edge_case_changes(size: int) -> list[dict]:
    rng, rows = random.Random(size), []
    for change_seq in rng.sample(range(2**62, 2**62 + size), size):
        committed_at = timestamp_at(hours=24 * rng.randrange(50))
        rows.append(
            {
                "change_seq": change_seq,
                "change_ts": committed_at,
                "arrived_at": committed_at
                + timedelta(hours=rng.choice([0, 0, 6, 240])),
                "customer_id": rng.choice(_CUSTOMERS[:-1]),
                "age": rng.choice(["30", " 44 ", "29.0", "61", "n/a", None]),
                "gender": rng.choice(["male", "\tfemale\n", "", None]),
                "location": rng.choice(["42", 'The "Old" Zan\\Gate', "霧ノ谷町", None]),
                "subscription_type": rng.choice(["FREE", "PREMIUM", "PREMIUM", None]),
                "tenure_months": rng.choice(["0", "2", "60", None]),
                "income_bracket": rng.choice(["LOW", "HIGH", None]),
            }
        )
    return rows + rng.choices(rows, k=size // 5)
