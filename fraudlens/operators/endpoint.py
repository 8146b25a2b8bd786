"""Scoring endpoint health metrics from deduplicated calls: latency, server errors and volume drops.

The three public ``*_by_period`` functions return a ``period`` index and a ``breach`` flag, which is true when that
period alone violates the threshold.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fraudlens.frames import extend, materialize, aggregate_by
from fraudlens.functions.clock import HOUR, MINUTE, period_index, period_start, truncate
from fraudlens.functions.literals import double_literal
from fraudlens.operators.baseline import SKETCH_ACCURACY
from fraudlens.operators.ordered import (
    materialize_with_running_aggregates,
    compute_cumulative_counts,
    is_quantile_row,
)
from fraudlens.operators.series import DenseSeries

IS_TIMED = "(latency_ms >= 0 AND latency_ms < double('inf'))"
IS_SERVER_ERROR = "status_code BETWEEN 500 AND 599"
IS_REJECTED = "status_code BETWEEN 400 AND 499"

MAX_P99_MS = 500.0
MAX_SERVER_ERRORS = 5
MIN_CALLS = 10


@dataclass(frozen=True)
class AlarmRule:
    """An alarm that fires once ``periods`` consecutive clock-aligned periods of ``length`` microseconds all breach."""

    name: str
    length: int
    periods: int

    def evaluate(self, metrics: DataFrame) -> DataFrame:
        """Add ``period_start`` and ``alarm``. Missing periods count as not breaching and add no processing cost."""
        metrics = materialize(metrics)
        window_ends = (
            f"explode(sequence(period, period + {self.periods - 1})) AS period"
        )
        alarms = aggregate_by(
            metrics.filter("breach").selectExpr(window_ends),
            ["period"],
            alarm=f"count(*) = {self.periods}",
        )
        joined = metrics.join(alarms, "period", "left")
        return extend(
            joined,
            period_start=period_start("period", self.length),
            alarm="alarm IS TRUE",
        )

    def incidents(self, runs: DataFrame) -> DataFrame:
        """Return one row per continuous alarm interval, given breach runs spanning ``first`` to ``last``."""
        return runs.filter(f"last - first + 1 >= {self.periods}").selectExpr(
            f"'{self.name}' AS alarm_name",
            f"{period_start(f'first + {self.periods - 1}', self.length)} AS started_at",
            f"{period_start('last + 1', self.length)} AS ended_at",
            f"last - first + 2 - {self.periods} AS periods",
        )


LATENCY_ALARM = AlarmRule("latency", MINUTE, 3)
ERROR_ALARM = AlarmRule("errors", MINUTE, 1)
VOLUME_DROP_ALARM = AlarmRule("volume_drop", 5 * MINUTE, 3)


def compute_latency_by_period(
    calls: DataFrame, max_p99_ms: float = MAX_P99_MS
) -> DataFrame:
    """Compute the exact p99 latency for each minute that has calls with a valid latency."""
    latencies = calls.filter(IS_TIMED).selectExpr(
        f"{period_index('called_at', LATENCY_ALARM.length)} AS period", "latency_ms"
    )
    p99_by_minute = compute_cumulative_counts(
        latencies, ["period"], "latency_ms"
    ).filter(is_quantile_row(99, 100))
    breach_expr = f"latency_ms > {double_literal(max_p99_ms)} AS breach"
    return p99_by_minute.selectExpr(
        "period", "total AS timed_calls", "latency_ms AS p99_ms", breach_expr
    )


def count_errors_by_period(
    calls: DataFrame, max_errors: int = MAX_SERVER_ERRORS
) -> DataFrame:
    """Count calls and server errors for each minute that has calls."""
    period_expr = f"{period_index('called_at', ERROR_ALARM.length)} AS period"
    counts = aggregate_by(
        calls,
        [period_expr],
        calls="count(*)",
        server_errors=f"count_if({IS_SERVER_ERROR})",
    )
    return extend(
        counts,
        period_start=period_start("period", ERROR_ALARM.length),
        breach=f"server_errors > {max_errors}",
    )


def compute_volume_by_period(calls: DataFrame, min_calls: int = MIN_CALLS) -> DataFrame:
    """Count calls per five-minute period. Empty periods are zero-filled so that outages are detected."""
    return extend(
        DenseSeries(_count_calls_by_period(calls), calls=0).rows,
        breach=f"calls < {min_calls}",
    )


def find_breach_runs(metrics: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` period of each maximal run of consecutive breaches."""
    ranked = materialize_with_running_aggregates(
        metrics.filter("breach").selectExpr("period"),
        [],
        ["period"],
        sums={"place": "1"},
    )
    return aggregate_by(
        ranked, ["period - place AS run"], first="min(period)", last="max(period)"
    )


def find_low_volume_runs(calls: DataFrame, min_calls: int = MIN_CALLS) -> DataFrame:
    """Find low-volume runs as the gaps between healthy periods.

    Yields the runs of :func:`find_breach_runs` over :func:`compute_volume_by_period`, without generating empty periods.
    """
    volumes = materialize(_count_calls_by_period(calls))
    sentinels = aggregate_by(
        volumes, [], ends="array(min(period) - 1, max(period) + 1)"
    ).selectExpr("explode(ends) AS period")
    healthy_periods = (
        volumes.filter(f"calls >= {min_calls}").selectExpr("period").union(sentinels)
    )
    # Emit two boundaries per healthy period: one ends the previous gap and one starts the next.
    boundaries = healthy_periods.selectExpr(
        "period", "explode(array(false, true)) AS opens"
    )
    gaps = materialize_with_running_aggregates(
        boundaries,
        [],
        ["period", "opens"],
        maxima={"first": "IF(opens, period + 1, NULL)"},
    )
    return gaps.filter(f"NOT opens AND first < period AND 0 < {min_calls}").selectExpr(
        "first", "period - 1 AS last"
    )


def _count_calls_by_period(calls: DataFrame) -> DataFrame:
    return aggregate_by(
        calls,
        [f"{period_index('called_at', VOLUME_DROP_ALARM.length)} AS period"],
        calls="count(*)",
    )


def compute_hourly_latency(calls: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per hour using mergeable sketches."""
    hourly_stats = aggregate_by(
        calls.filter(IS_TIMED),
        [f"{truncate('called_at', HOUR)} AS hour_start"],
        timed_calls="count(*)",
        ms=f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {SKETCH_ACCURACY})",
    )
    return hourly_stats.selectExpr(
        "hour_start",
        "timed_calls",
        "ms[0] AS p50_ms",
        "ms[1] AS p95_ms",
        "ms[2] AS p99_ms",
    )
