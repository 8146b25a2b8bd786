"""DuckDB reference queries for the jobs in :mod:`fraudlens.plans.endpoint`."""

from fraudlens.plans.inputs_sql import CALLS

TIMED_CALLS = f"(SELECT * FROM {CALLS} WHERE isfinite(latency_ms) AND latency_ms >= 0)"

LATENCY_BY_MINUTE = f"""
SELECT *, count(*) FILTER (breach) OVER (ORDER BY minute_start RANGE INTERVAL 2 MINUTE PRECEDING) = 3 AS alarm
FROM (SELECT date_trunc('minute', called_at) AS minute_start, count(*) AS timed_calls,
             list(latency_ms ORDER BY latency_ms)[(99 * timed_calls + 99) // 100] AS p99_ms, p99_ms > 500 AS breach
      FROM {TIMED_CALLS} GROUP BY 1)
"""

ERRORS_BY_MINUTE = f"""
SELECT date_trunc('minute', called_at) AS minute_start, count(*) AS calls,
       count(*) FILTER (status_code // 100 = 5) AS server_errors, server_errors > 5 AS alarm
FROM {CALLS} GROUP BY 1
"""

VOLUME_BY_PERIOD = f"""
SELECT *, count(*) FILTER (breach) OVER (ORDER BY period_start ROWS 2 PRECEDING) = 3 AS alarm
FROM (SELECT period_start, count(call_id) AS calls, calls < 10 AS breach
      FROM (SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(called_at)), max(called_at),
              INTERVAL 5 MINUTE))
                   AS period_start FROM {CALLS})
      LEFT JOIN {CALLS} ON time_bucket(INTERVAL 5 MINUTE, called_at) = period_start GROUP BY 1)
"""

INCIDENTS = f"""
SELECT alarm_name, min(began) AS started_at, max(began + to_minutes(length)) AS ended_at, count(*) AS periods
FROM (SELECT *, began - to_minutes(length * row_number() OVER (PARTITION BY alarm_name ORDER BY began)) AS stretch
      FROM (SELECT 'latency' AS alarm_name, minute_start AS began, 1 AS length FROM ({LATENCY_BY_MINUTE}) WHERE alarm
            UNION ALL SELECT 'errors', minute_start, 1 FROM ({ERRORS_BY_MINUTE}) WHERE alarm
            UNION ALL SELECT 'volume_drop', period_start, 5 FROM ({VOLUME_BY_PERIOD}) WHERE alarm))
GROUP BY alarm_name, stretch
"""
