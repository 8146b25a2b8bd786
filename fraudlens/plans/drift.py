"""Feature and prediction drift monitors. None of them requires labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fraudlens.functions.clock import DAY, WEEK, expand_to_full_periods
from fraudlens.operators import drift, predictions
from fraudlens.operators.predictions import HAS_SCORE, MAX_FLAG_RATE, MIN_FLAG_RATE
from fraudlens.plans.inputs import VALIDATION_END, captures, resolve_baseline
from fraudlens.session import resolve_output_dir
from fraudlens.sources.reports import overwrite_periods
from fraudlens.sources.tables import read_table


def feature_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    baseline: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write each feature's weekly population stability index to ``feature_drift``, overwriting the processed weeks."""
    histograms, categories = resolve_baseline(
        spark, data_dir, baseline, "histograms", "categories"
    )
    time_range = expand_to_full_periods(start, end, WEEK)
    psi = drift.population_stability(
        captures(spark, data_dir, within=time_range),
        "week_start",
        histograms,
        categories,
    )
    return overwrite_periods(
        psi, f"{resolve_output_dir(spark, out)}/feature_drift", "week_start", time_range
    )


def feature_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's exact weekly Kolmogorov-Smirnov distance from the training export."""
    return drift.compute_exact_ks(
        captures(spark, data_dir),
        "week_start",
        read_table(spark, data_dir, "training_export"),
    )


def approx_feature_ks(
    spark: SparkSession, data_dir: str, *, baseline: str | None = None
) -> DataFrame:
    """Approximate daily Kolmogorov-Smirnov distances to within 0.003, using 500 baseline quantiles per feature."""
    (quantiles,) = resolve_baseline(spark, data_dir, baseline, "quantiles")
    return drift.compute_approx_ks(captures(spark, data_dir), "capture_date", quantiles)


def flag_rate_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    lowest: float = MIN_FLAG_RATE,
    highest: float = MAX_FLAG_RATE,
) -> DataFrame:
    """Check daily flag rates against thresholds and write them to ``flag_rates``, overwriting the processed days."""
    time_range = expand_to_full_periods(start, end, DAY)
    rates = predictions.flag_rates(
        captures(spark, data_dir, within=time_range), "capture_date", lowest, highest
    )
    return overwrite_periods(
        rates,
        f"{resolve_output_dir(spark, out)}/flag_rates",
        "capture_date",
        time_range,
    )


def sustained_breach(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 14,
    lowest: float = MIN_FLAG_RATE,
    highest: float = MAX_FLAG_RATE,
) -> DataFrame:
    """Detect sustained flag rate breaches by counting consecutive days outside the allowed range."""
    return predictions.find_breach_runs(
        captures(spark, data_dir), days, lowest, highest
    )


def score_distribution(
    spark: SparkSession, data_dir: str, *, baseline_end: datetime = VALIDATION_END
) -> DataFrame:
    """Compare each week's score histogram and mean with those of scores logged before ``baseline_end``."""
    return predictions.compute_score_histograms(
        captures(spark, data_dir, HAS_SCORE), baseline_end
    )


def rolling_score_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and trailing seven-day mean fraud probability."""
    return predictions.compute_rolling_mean(captures(spark, data_dir, HAS_SCORE))


def sustained_score_shift(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_end: datetime = VALIDATION_END,
    tolerance: float = 0.25,
    days: int = 14,
) -> DataFrame:
    """Alarm on sustained drift of the rolling mean score from its baseline, which can long precede flag changes."""
    scores = captures(spark, data_dir, HAS_SCORE)
    return predictions.find_mean_shift_runs(
        scores, baseline_end, tolerance, days, since=baseline_end
    )
