"""Alarms on the scoring service's call metrics."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import computed, run_concurrently, union_by_name
from fraudlens.operators import endpoint
from fraudlens.operators.endpoint import (
    ERROR_ALARM,
    IS_TIMED,
    LATENCY_ALARM,
    MAX_P99_MS,
    MAX_SERVER_ERRORS,
    MIN_CALLS,
    VOLUME_DROP_ALARM,
)
from fraudlens.session import resolve_output_dir
from fraudlens.sources.keyed_table import KeyedTable
from fraudlens.sources.tables import read_deduplicated

INCIDENT_SCHEMA = (
    "alarm_name string, started_at timestamp, ended_at timestamp, periods bigint"
)


def latency_alarm(
    spark: SparkSession, data_dir: str, *, max_p99_ms: float = MAX_P99_MS
) -> DataFrame:
    """Compute exact p99 latency per minute and alarm when it exceeds ``max_p99_ms`` for three consecutive minutes."""
    latencies = endpoint.compute_latency_by_period(
        read_deduplicated(spark, data_dir, "endpoint_calls", IS_TIMED), max_p99_ms
    )
    return LATENCY_ALARM.evaluate(latencies).selectExpr(
        "period_start AS minute_start", "timed_calls", "p99_ms", "breach", "alarm"
    )


def error_alarm(
    spark: SparkSession, data_dir: str, *, max_errors: int = MAX_SERVER_ERRORS
) -> DataFrame:
    """Count server errors per minute and alarm when the count exceeds ``max_errors``."""
    error_counts = endpoint.count_errors_by_period(
        read_deduplicated(spark, data_dir, "endpoint_calls"), max_errors
    )
    return error_counts.selectExpr(
        "period_start AS minute_start", "calls", "server_errors", "breach AS alarm"
    )


def volume_drop_alarm(
    spark: SparkSession, data_dir: str, *, min_calls: int = MIN_CALLS
) -> DataFrame:
    """Alarm on three consecutive five-minute periods below ``min_calls``, which indicates an upstream failure."""
    call_counts = endpoint.compute_volume_by_period(
        read_deduplicated(spark, data_dir, "endpoint_calls"), min_calls
    )
    return VOLUME_DROP_ALARM.evaluate(call_counts).selectExpr(
        "period_start", "calls", "breach", "alarm"
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 latency for every hour."""
    return endpoint.compute_hourly_latency(
        read_deduplicated(spark, data_dir, "endpoint_calls", IS_TIMED)
    )


def endpoint_health_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    max_p99_ms: float = MAX_P99_MS,
    max_errors: int = MAX_SERVER_ERRORS,
    min_calls: int = MIN_CALLS,
) -> DataFrame:
    """Upsert one record per latency, error or volume incident into ``incidents``.

    Reruns extend the records of ongoing incidents without creating duplicates.
    """
    with computed(
        read_deduplicated(spark, data_dir, "endpoint_calls").drop("call_id")
    ) as calls:
        incidents = run_concurrently(
            spark,
            lambda: LATENCY_ALARM.incidents(
                endpoint.find_breach_runs(
                    endpoint.compute_latency_by_period(calls, max_p99_ms)
                )
            ),
            lambda: ERROR_ALARM.incidents(
                endpoint.find_breach_runs(
                    endpoint.count_errors_by_period(calls, max_errors)
                )
            ),
            lambda: VOLUME_DROP_ALARM.incidents(
                endpoint.find_low_volume_runs(calls, min_calls)
            ),
        )
    path = f"{resolve_output_dir(spark, out)}/incidents"
    table = KeyedTable(
        path, INCIDENT_SCHEMA, keys=("alarm_name", "started_at"), order=("ended_at",)
    )
    table.merge(union_by_name(*incidents))
    return table.read(spark)
