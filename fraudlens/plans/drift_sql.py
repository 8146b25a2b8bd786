"""DuckDB reference queries for the jobs in :mod:`fraudlens.plans.drift`."""

from fraudlens.plans.data_quality_sql import (
    BASE_VALUES,
    DECILES,
    IS_NUMERIC,
    LIVE_VALUES,
)
from fraudlens.plans.inputs_sql import CAPTURES, SCORES, WEEK_START

_PSI_TERM = "(greatest(live, 1e-6) - greatest(base, 1e-6)) * ln(greatest(live, 1e-6) / greatest(base, 1e-6))"


def _live_and_baseline_sql(period_expr: str) -> str:
    """Build SQL that unions each period's live values with a copy of the baseline values."""
    return f"""(
SELECT {period_expr} AS period, feature, data_type, raw, number, 1 AS live, 0 AS base FROM {LIVE_VALUES}
UNION ALL
SELECT period, feature, data_type, raw, number, 0, n
FROM (SELECT feature, data_type, raw, number, count(*) AS n FROM {BASE_VALUES} GROUP BY ALL)
JOIN (SELECT DISTINCT {period_expr} AS period, feature FROM {LIVE_VALUES}) USING (feature))"""


WEEKLY_STABILITY = f"""
WITH edges AS (SELECT feature, list(DISTINCT edge) AS edges FROM {DECILES} WHERE k < 10 GROUP BY 1),
bins AS (
  SELECT period, feature, sum(live) AS live_rows, sum(base) AS base_rows,
         CASE WHEN data_type = 'string' THEN raw
              WHEN number IS NOT NULL THEN CAST(len(list_filter(edges, lambda e: e < number)) AS VARCHAR) END AS bin
  FROM {_live_and_baseline_sql(WEEK_START)} LEFT JOIN edges USING (feature)
  WHERE feature <> 'event_created_at_ts' GROUP BY period, feature, bin),
shares AS (
  SELECT period, feature, live_rows / sum(live_rows) OVER w AS live, base_rows / sum(base_rows) OVER w AS base
  FROM bins WINDOW w AS (PARTITION BY period, feature))
SELECT period AS week_start, feature, sum({_PSI_TERM}) AS psi,
       CASE WHEN psi > 0.2 THEN 'alert' WHEN psi >= 0.1 THEN 'investigate' ELSE 'ok' END AS status
FROM shares GROUP BY 1, 2
"""


def _ks_distances_sql(period_expr: str, period_alias: str) -> str:
    return f"""
SELECT period AS {period_alias}, feature, CAST(live_count AS BIGINT) AS live_count,
       CAST(base_count AS BIGINT) AS baseline_count,
       max(abs(live_so_far / nullif(live_count, 0) - base_so_far / nullif(base_count, 0))) AS ks
FROM (SELECT period, feature, sum(l) OVER rising AS live_so_far, sum(b) OVER rising AS base_so_far,
             sum(l) OVER everything AS live_count, sum(b) OVER everything AS base_count
      FROM (SELECT *, if(number IS NULL, 0, live) AS l, if(number IS NULL, 0, base) AS b
            FROM {_live_and_baseline_sql(period_expr)} WHERE {IS_NUMERIC})
      WINDOW everything AS (PARTITION BY period, feature), rising AS (PARTITION BY period, feature ORDER BY number))
GROUP BY ALL
"""


WEEKLY_KS_DISTANCES = _ks_distances_sql(WEEK_START, "week_start")

DAILY_KS_DISTANCES = _ks_distances_sql("CAST(captured_at AS DATE)", "capture_date")

DAILY_FLAG_RATES = f"""
SELECT CAST(captured_at AS DATE) AS capture_date, count(fraud_flag) AS decided, count(*) FILTER (fraud_flag) AS flagged,
       flagged / nullif(decided, 0) AS flag_rate,
       CASE WHEN decided = 0 THEN 'no_data' WHEN flagged * 200 < decided THEN 'low'
            WHEN flagged * 20 > decided THEN 'high' ELSE 'ok' END AS status
FROM {CAPTURES} GROUP BY 1
"""


def _date_spine_sql(source: str) -> str:
    date_series = "generate_series(date_trunc('day', min(captured_at)), max(captured_at), INTERVAL 1 DAY)"
    return f"(SELECT CAST(unnest({date_series}) AS DATE) AS capture_date FROM {source})"


BREACH_RUNS = f"""
SELECT capture_date, breach,
       CAST(count(*) FILTER (breach) OVER (PARTITION BY calm_days ORDER BY capture_date) AS INT) AS run_days,
       run_days > 14 AS sustained
FROM (SELECT capture_date, coalesce(status IN ('low', 'high'), false) AS breach,
             count(*) FILTER (NOT breach) OVER (ORDER BY capture_date) AS calm_days
      FROM {_date_spine_sql(CAPTURES)} LEFT JOIN ({DAILY_FLAG_RATES}) USING (capture_date))
"""

ROLLING_SCORE_MEANS = f"""
SELECT capture_date, count(p) FILTER (day = capture_date) AS scores, avg(p) FILTER (day = capture_date) AS day_mean,
       count(p) AS scores_7d, avg(p) AS mean_7d
FROM {_date_spine_sql(SCORES)} LEFT JOIN (SELECT CAST(captured_at AS DATE) AS day, fraud_probability AS p FROM {SCORES})
  ON day BETWEEN capture_date - 6 AND capture_date
GROUP BY 1
"""

SCORE_SHIFT_RUNS = f"""
SELECT capture_date, mean_7d, baseline_mean, shifted,
       CAST(count(*) FILTER (shifted) OVER (PARTITION BY calm_days ORDER BY capture_date) AS INT) AS run_days,
       run_days > 14 AS sustained
FROM (SELECT *, coalesce(abs(mean_7d - baseline_mean) > 0.25 * baseline_mean, false) AS shifted,
             count(*) FILTER (NOT shifted) OVER (ORDER BY capture_date) AS calm_days
      FROM (SELECT *, (SELECT avg(fraud_probability) FROM {SCORES} WHERE captured_at < TIMESTAMP '2025-01-20')
                      AS baseline_mean
            FROM ({ROLLING_SCORE_MEANS}) WHERE capture_date >= DATE '2025-01-20'))
"""

WEEKLY_SCORE_HISTOGRAMS = f"""
WITH scores AS (
  SELECT {WEEK_START} AS week_start, captured_at < TIMESTAMP '2025-01-20' AS early, fraud_probability AS p,
         least(floor(fraud_probability * 10), 9) AS own, CAST(unnest(range(10)) AS INT) AS bucket FROM {SCORES}),
weeks AS (
  SELECT week_start, bucket, count(*) FILTER (own = bucket) AS captures, captures / count(*) AS live, avg(p) AS mean
  FROM scores WHERE NOT early GROUP BY 1, 2),
baseline AS (
  SELECT bucket, count(*) FILTER (own = bucket) / count(*) AS base, avg(p) AS base_mean
  FROM scores WHERE early GROUP BY 1)
SELECT week_start, bucket, captures, live AS live_share, base AS baseline_share, mean - base_mean AS mean_shift,
       CASE WHEN base IS NOT NULL THEN sum({_PSI_TERM}) OVER (PARTITION BY week_start) END AS psi
FROM weeks LEFT JOIN baseline USING (bucket)
"""
