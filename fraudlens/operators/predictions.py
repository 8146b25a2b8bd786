"""Prediction monitors that do not require labels. All expect deduplicated captures."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fraudlens.frames import extend, materialize, aggregate_by
from fraudlens.functions.clock import (
    DAY,
    epoch_day_to_date,
    to_timestamp_literal,
    period_index,
    utc_date,
    week_start,
)
from fraudlens.functions.literals import double_literal
from fraudlens.functions.numbers import compare_ratios, is_probability
from fraudlens.operators.drift import psi_term
from fraudlens.operators.evaluation import SCORE_BUCKET
from fraudlens.operators.scoring import UNKNOWN_VERSION
from fraudlens.operators.series import DenseSeries

HAS_SCORE = is_probability("fraud_probability")
VERSION = f"coalesce(model_version, '{UNKNOWN_VERSION}')"

# Expected range for the share of flagged transactions.
MIN_FLAG_RATE = 0.005
MAX_FLAG_RATE = 0.05


def flag_rates(
    captures: DataFrame,
    period_expr: str,
    min_rate: float = MIN_FLAG_RATE,
    max_rate: float = MAX_FLAG_RATE,
) -> DataFrame:
    """Compute the flag rate and status per period. ``low`` suggests a degraded model and ``high`` an attack."""
    counts = aggregate_by(
        captures,
        [period_expr],
        decided="count(fraud_flag)",
        flagged="count_if(fraud_flag)",
    )
    rate = ("flagged", "decided")
    status_expr = f"""CASE WHEN decided = 0 THEN 'no_data'
        WHEN {compare_ratios(rate, min_rate)} < 0 THEN 'low'
        WHEN {compare_ratios(rate, max_rate)} > 0 THEN 'high' ELSE 'ok' END"""
    return extend(counts, flag_rate="try_divide(flagged, decided)", status=status_expr)


def find_breach_runs(
    captures: DataFrame,
    days: int,
    min_rate: float = MIN_FLAG_RATE,
    max_rate: float = MAX_FLAG_RATE,
) -> DataFrame:
    """For each day, count consecutive days with an out-of-range flag rate. Runs over ``days`` are ``sustained``."""
    rates = flag_rates(
        captures, f"{period_index('captured_at', DAY)} AS period", min_rate, max_rate
    )
    return (
        DenseSeries(rates)
        .with_run_length("status IN ('low', 'high')")
        .selectExpr(
            f"{epoch_day_to_date('period')} AS capture_date",
            "run_length > 0 AS breach",
            "int(run_length) AS run_days",
            f"run_length > {days} AS sustained",
        )
    )


def compute_rolling_mean(scores: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each day's mean valid score and the rolling mean over the ``window_days`` ending on that day."""
    day_expr = f"{period_index('captured_at', DAY)} AS period"
    daily_df = aggregate_by(
        scores, [day_expr], scores="count(*)", total="sum(fraud_probability)"
    )
    series = DenseSeries(daily_df, scores=0)
    window_ends = f"explode(sequence(period, period + {window_days - 1})) AS period"
    exploded_df = series.sparse.selectExpr(window_ends, "scores", "total")
    windows = aggregate_by(
        exploded_df,
        ["period"],
        window_scores="sum(scores)",
        window_mean="sum(total) / sum(scores)",
    )
    return series.rows.join(windows, "period", "left").selectExpr(
        f"{epoch_day_to_date('period')} AS capture_date",
        "scores",
        "try_divide(total, scores) AS day_mean",
        f"coalesce(window_scores, 0) AS scores_{window_days}d",
        f"window_mean AS mean_{window_days}d",
    )


def find_mean_shift_runs(
    scores: DataFrame,
    baseline_end: datetime,
    tolerance: float = 0.25,
    days: int = 14,
    since: datetime | None = None,
) -> DataFrame:
    """For each day from ``since``, count consecutive days the 7-day mean score has deviated from the baseline.

    The baseline is the mean score before ``baseline_end``, and ``tolerance`` is relative to it. A shift is
    ``sustained`` once it has lasted more than ``days``.
    """
    baseline = scores.filter(
        f"captured_at < {to_timestamp_literal(baseline_end)}"
    ).selectExpr("avg(fraud_probability)")
    means = compute_rolling_mean(scores).filter(
        f"capture_date >= {utc_date(to_timestamp_literal(since))}" if since else "true"
    )
    series = DenseSeries(
        extend(means, period="unix_date(capture_date)").withColumn(
            "baseline_mean", baseline.scalar()
        )
    )
    is_shifted = (
        f"abs(mean_7d - baseline_mean) > {double_literal(tolerance)} * baseline_mean"
    )
    return series.with_run_length(is_shifted).selectExpr(
        "capture_date",
        "mean_7d",
        "baseline_mean",
        "run_length > 0 AS shifted",
        "int(run_length) AS run_days",
        f"run_length > {days} AS sustained",
    )


def compute_score_histograms(scores: DataFrame, baseline_end: datetime) -> DataFrame:
    """Compare weekly ten-bucket score histograms from ``baseline_end`` onwards with that of all earlier scores."""
    week_expr = f"IF(captured_at >= {to_timestamp_literal(baseline_end)}, {week_start('captured_at')}, NULL) AS week_start"
    count_exprs = ", ".join(
        f"count_if({SCORE_BUCKET} = {bucket})" for bucket in range(10)
    )
    weekly_df = aggregate_by(
        scores,
        [week_expr],
        counts=f"array({count_exprs})",
        size="count(*)",
        mean="avg(fraud_probability)",
    )
    buckets = materialize(weekly_df).selectExpr(
        "week_start", "posexplode(counts) AS (bucket, captures)", "size", "mean"
    )
    baseline = buckets.filter("week_start IS NULL").selectExpr(
        "bucket", "captures / size AS baseline_share", "mean AS base_mean"
    )
    psi_expr = f"sum({psi_term('captures / size', 'baseline_share')}) OVER (PARTITION BY week_start)"
    return (
        buckets.filter("week_start IS NOT NULL")
        .join(broadcast(baseline), "bucket", "left")
        .selectExpr(
            "week_start",
            "bucket",
            "captures",
            "captures / size AS live_share",
            "baseline_share",
            "mean - base_mean AS mean_shift",
            f"IF(baseline_share IS NULL, NULL, {psi_expr}) AS psi",
        )
    )
