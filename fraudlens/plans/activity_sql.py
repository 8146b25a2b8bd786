"""DuckDB reference queries for :mod:`fraudlens.plans.activity`."""

from fraudlens.plans.inputs_sql import TRANSACTIONS, finite

HORIZONS = {"24h": 24, "7d": 168, "30d": 720}


def activity_columns(in_window: str, has_activity: str = "true") -> str:
    """Build the nine activity aggregates over the rows of ``b`` that match ``in_window``.

    ``in_window`` is a predicate template with an ``{hours}`` placeholder for the window length.
    """
    amount = finite("b.transaction_value")
    return ",\n".join(
        f"CASE WHEN {has_activity} THEN count(b.customer_id) FILTER ({in_window.format(hours=hours)}) END AS tx_count_{suffix}, "
        f"sum({amount}) FILTER ({in_window.format(hours=hours)}) AS tx_sum_{suffix}, "
        f"avg({amount}) FILTER ({in_window.format(hours=hours)}) AS tx_avg_{suffix}"
        for suffix, hours in HORIZONS.items()
    )


HAS_ACTIVITY = (
    "bool_and(a.customer_id IS NOT NULL AND a.event_created_at_ts IS NOT NULL)"
)


def _trailing_activity_sql(in_window: str) -> str:
    return f"""
SELECT a.event_id, a.customer_id, {activity_columns(in_window, HAS_ACTIVITY)}
FROM {TRANSACTIONS} a LEFT JOIN {TRANSACTIONS} b
  ON a.customer_id = b.customer_id AND (b.event_created_at_ts, b.event_id) <= (a.event_created_at_ts, a.event_id)
GROUP BY a.event_id, a.customer_id
"""


EXACT_TRAILING_ACTIVITY = _trailing_activity_sql(
    "b.event_created_at_ts > a.event_created_at_ts - INTERVAL {hours} HOUR"
)

HOURLY_TRAILING_ACTIVITY = _trailing_activity_sql(
    "date_trunc('hour', b.event_created_at_ts) > date_trunc('hour', a.event_created_at_ts) - INTERVAL {hours} HOUR"
)

ACTIVITY_SNAPSHOT = f"""
SELECT customer_id, {activity_columns("happened > TIMESTAMP '2025-05-05 12:00:00' - INTERVAL {hours} HOUR")}
FROM (SELECT customer_id, event_created_at AS happened, transaction_value FROM user_activity
      UNION ALL SELECT customer_id, event_created_at_ts, transaction_value FROM {TRANSACTIONS}) b
WHERE customer_id IS NOT NULL AND happened <= TIMESTAMP '2025-05-05 12:00:00'
GROUP BY customer_id HAVING tx_count_30d > 0
"""

HISTORY_BUCKETS = f"""
SELECT * FROM (
  SELECT customer_id, date_trunc('hour', event_created_at) AS bucket_start, count(*) AS tx_count,
         count({finite("transaction_value")}) AS value_count, sum({finite("transaction_value")}) AS value_sum
  FROM user_activity WHERE customer_id IS NOT NULL AND event_created_at IS NOT NULL GROUP BY 1, 2)
QUALIFY bucket_start > max(bucket_start) OVER (PARTITION BY customer_id) - INTERVAL 720 HOUR
"""
