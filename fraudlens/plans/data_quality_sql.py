"""DuckDB reference queries for the jobs in :mod:`fraudlens.plans.data_quality`."""

from fraudlens.plans.inputs_sql import CAPTURES, finite, whole

_FEATURE_PARSERS = {
    "age": ("integral", whole("age")),
    "tenure_months": ("integral", whole("tenure_months")),
    "transaction_value": ("fractional", finite("transaction_value")),
    "event_created_at_ts": ("fractional", "epoch_us(event_created_at_ts) / 1e6"),
    **dict.fromkeys(
        ["gender", "location", "subscription_type", "income_bracket", "channel_type"],
        ("string", "NULL"),
    ),
}


def _unpivot_sql(source: str, id_columns: str) -> str:
    """Build SQL that unpivots features into ``raw`` text and a ``number`` (null if unparseable or non-finite)."""
    selects = (
        f"SELECT {id_columns}, '{feature}' AS feature, '{data_type}' AS data_type, CAST({feature} AS VARCHAR) AS raw, "
        f"CAST({numeric_expr} AS DOUBLE) AS number FROM {source}"
        for feature, (data_type, numeric_expr) in _FEATURE_PARSERS.items()
    )
    return f"({' UNION ALL '.join(selects)})"


BASE_VALUES = _unpivot_sql("training_export", "example_id")
LIVE_VALUES = _unpivot_sql(
    CAPTURES, "captured_at, date_trunc('hour', captured_at) AS hour_start"
)
IS_NUMERIC = "feature IN ('age', 'tenure_months', 'transaction_value')"

FEATURE_STATISTICS = f"""
SELECT feature, data_type, count(raw) AS present, count(raw) / count(*) AS completeness, avg(number) AS mean,
       stddev_pop(number) AS stddev, min(number) AS min_value, max(number) AS max_value,
       CASE WHEN data_type = 'string' THEN count(DISTINCT raw) END AS distinct_values
FROM {BASE_VALUES} GROUP BY 1, 2
"""

CATEGORY_SHARES = f"""
SELECT feature, raw AS value, count(*) AS examples, examples / (SELECT count(*) FROM training_export) AS share
FROM {BASE_VALUES} WHERE data_type = 'string' AND raw IS NOT NULL GROUP BY 1, 2
"""

DECILES = f"""(
SELECT feature, k, ordered[(k * len(ordered) + 9) // 10] AS edge
FROM (SELECT *, unnest(range(1, 11)) AS k
      FROM (SELECT feature, list(number ORDER BY number) AS ordered FROM {BASE_VALUES}
            WHERE {IS_NUMERIC} AND number IS NOT NULL GROUP BY 1)))"""

DECILE_BINS = f"""
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY upper_edge) - 1 AS INT) AS bin_no, upper_edge,
       count(*) AS examples, examples / sum(examples) OVER (PARTITION BY feature) AS share
FROM (SELECT feature, min(edge) AS upper_edge FROM {BASE_VALUES} JOIN {DECILES} USING (feature)
      WHERE number <= edge GROUP BY feature, example_id)
GROUP BY feature, upper_edge
"""

HOURLY_COMPLETENESS = f"""
SELECT hour_start, feature, captures, present, present / captures AS completeness,
       base_present / base_rows AS baseline_completeness, present * base_rows < base_present * captures AS violation
FROM (SELECT hour_start, feature, count(*) AS captures, count(raw) AS present FROM {LIVE_VALUES} GROUP BY 1, 2)
JOIN (SELECT feature, count(*) AS base_rows, count(raw) AS base_present FROM {BASE_VALUES} GROUP BY 1) USING (feature)
"""

HOURLY_TYPE_MISMATCHES = f"""
SELECT hour_start, feature, data_type AS expected_type, count(raw) AS present,
       count(raw) FILTER (number IS NULL) AS mismatched, mismatched > 0 AS violation
FROM {LIVE_VALUES} WHERE {IS_NUMERIC} GROUP BY 1, 2, 3
"""

HOURLY_RANGES = f"""
SELECT hour_start, feature, min(number) AS live_min, max(number) AS live_max,
       count(*) FILTER (number < min_value) AS below, count(*) FILTER (number > max_value) AS above,
       below + above > 0 AS violation
FROM {LIVE_VALUES} JOIN ({FEATURE_STATISTICS}) USING (feature)
WHERE feature IN ('age', 'transaction_value') GROUP BY 1, 2
"""

UNSEEN_CATEGORIES = f"""
SELECT hour_start, feature, raw AS value, count(*) AS captures
FROM {LIVE_VALUES} ANTI JOIN {BASE_VALUES} USING (feature, raw)
WHERE feature IN ('channel_type', 'gender', 'income_bracket') AND raw IS NOT NULL GROUP BY 1, 2, 3
"""


def _violations(check_sql: str, check_name: str) -> str:
    count_expr = f"CAST(count(*) FILTER (violation) AS INT) AS {check_name}_violations"
    return f"(SELECT hour_start, {count_expr} FROM ({check_sql}) GROUP BY 1)"


HOURLY_VIOLATIONS = f"""
SELECT * EXCLUDE (unseen), CAST(coalesce(unseen, 0) AS INT) AS category_violations,
       completeness_violations + type_violations + range_violations + category_violations > 0 AS alarm
FROM (SELECT date_trunc('hour', captured_at) AS hour_start, count(*) AS captures FROM {CAPTURES} GROUP BY 1)
JOIN {_violations(HOURLY_COMPLETENESS, "completeness")} USING (hour_start)
JOIN {_violations(HOURLY_TYPE_MISMATCHES, "type")} USING (hour_start)
JOIN {_violations(HOURLY_RANGES, "range")} USING (hour_start)
LEFT JOIN (SELECT hour_start, count(DISTINCT feature) AS unseen FROM ({UNSEEN_CATEGORIES}) GROUP BY 1)
  USING (hour_start)
"""
