"""Weekly fairness monitors over gender and income groups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fraudlens.functions.clock import WEEK, expand_to_full_periods
from fraudlens.operators import fairness
from fraudlens.operators.fairness import GROUP
from fraudlens.plans.inputs import captures
from fraudlens.session import resolve_output_dir
from fraudlens.sources.reports import overwrite_periods
from fraudlens.sources.tables import read_table


def bias_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compare each group's weekly flag rate with the rest and overwrite the processed weeks in ``bias_report``."""
    time_range = expand_to_full_periods(start, end, WEEK)
    metrics = fairness.compute_group_metrics(
        captures(spark, data_dir, within=time_range)
    )
    report = fairness.with_bias_alarm(metrics).selectExpr(
        *GROUP, "n_group", "n_rest", "dppl", "disparate_impact", "tvd", "alarm"
    )
    return overwrite_periods(
        report,
        f"{resolve_output_dir(spark, out)}/bias_report",
        "week_start",
        time_range,
    )


def group_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's share of weekly traffic with its share of the training export."""
    return _compute_metrics_with_baseline(spark, data_dir).selectExpr(
        *GROUP, "n_group", "n_rest", "imbalance", "baseline_imbalance", "alarm"
    )


def bias_bootstrap_interval(
    spark: SparkSession, data_dir: str, *, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute bootstrap intervals for fairness metrics, alarming only if one is entirely outside its allowed range."""
    return fairness.compute_bootstrap_intervals(
        _compute_metrics_with_baseline(spark, data_dir), resamples, seed
    )


def _compute_metrics_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = fairness.compute_group_metrics(captures(spark, data_dir))
    return fairness.with_imbalance_alarm(
        metrics, read_table(spark, data_dir, "training_export")
    )
