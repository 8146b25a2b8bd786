"""Jobs that build the monitoring baseline and run hourly data quality checks of captured traffic against it.

The ``baseline`` parameter is the directory of a stored baseline. If omitted, one is built from the training export.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fraudlens.frames import aggregate_by
from fraudlens.functions.clock import HOUR, expand_to_full_periods
from fraudlens.operators import baseline as baselines
from fraudlens.operators import quality
from fraudlens.plans.inputs import captures, resolve_baseline, logged
from fraudlens.session import resolve_output_dir
from fraudlens.sources.baseline_store import BaselineStore
from fraudlens.sources.reports import overwrite_periods
from fraudlens.sources.tables import read_table


def build_monitor_baseline(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the training export's statistics and constraints to ``baseline`` and return a per-feature summary."""
    store = BaselineStore(f"{resolve_output_dir(spark, out)}/baseline")
    profile, categories, *_ = store.write(
        read_table(spark, data_dir, "training_export")
    )
    distinct_counts = aggregate_by(categories, ["feature"], _values="count(value)")
    profile = profile.drop("examples")
    return profile.join(broadcast(distinct_counts), "feature", "left").selectExpr(
        *profile.columns,
        "IF(data_type = 'string', coalesce(_values, 0), NULL) AS distinct_values",
    )


def baseline_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw categorical value's share of all training rows."""
    training_df = read_table(spark, data_dir, "training_export")
    category_counts = baselines.categories(training_df).filter("value IS NOT NULL")
    return category_counts.selectExpr(
        "*", f"try_divide(examples, {training_df.count()}) AS share"
    )


def baseline_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric training feature using exact decile bins."""
    return baselines.histograms(read_table(spark, data_dir, "training_export")).drop(
        "first_decile"
    )


def approx_baseline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles 1 to 99 of the numeric training features, for exports too large to sort."""
    quantiles = baselines.approximate_quantiles(
        read_table(spark, data_dir, "training_export"), 100
    )
    exploded = quantiles.selectExpr(
        "feature",
        "value_count",
        "posexplode(slice(quantiles, 1, 99)) AS (step, quantile_value)",
    )
    return exploded.selectExpr(
        "feature", "step + 1 AS percent", "value_count", "quantile_value"
    )


def check_completeness(
    spark: SparkSession, data_dir: str, *, baseline: str | None = None
) -> DataFrame:
    """Compare each feature's hourly non-null rate with the baseline."""
    (profile,) = resolve_baseline(spark, data_dir, baseline, "profile")
    return quality.run_check(
        captures(spark, data_dir), quality.build_completeness_check(profile)
    )


def check_data_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured values per hour that do not match their feature's data type."""
    return quality.run_check(captures(spark, data_dir), quality.build_type_check())


def check_value_ranges(
    spark: SparkSession, data_dir: str, *, baseline: str | None = None
) -> DataFrame:
    """Count, per hour, the ages and amounts outside the range seen in training."""
    (profile,) = resolve_baseline(spark, data_dir, baseline, "profile")
    return quality.run_check(
        captures(spark, data_dir), quality.build_range_check(profile)
    )


def check_category_sets(
    spark: SparkSession, data_dir: str, *, baseline: str | None = None
) -> DataFrame:
    """List, per hour, the captured channels, genders and income brackets absent from the training data."""
    (categories,) = resolve_baseline(spark, data_dir, baseline, "categories")
    return quality.find_unseen_categories(captures(spark, data_dir), categories)


def data_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    baseline: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Run all four checks on the hours from ``start`` to ``end``, and alarm on any violation.

    Writes violations to ``data_quality_report`` by hour, feature and check. Reruns overwrite the processed hours.
    """
    profile, categories = resolve_baseline(
        spark, data_dir, baseline, "profile", "categories"
    )
    time_range = expand_to_full_periods(start, end, HOUR)
    report = quality.build_hourly_report(
        logged(spark, data_dir, time_range), profile, categories
    )
    saved_report = overwrite_periods(
        report,
        f"{resolve_output_dir(spark, out)}/data_quality_report",
        "hour_start",
        time_range,
    )
    return quality.count_violations(saved_report)
