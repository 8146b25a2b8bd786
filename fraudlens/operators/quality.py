"""Hourly data-quality checks of deduplicated captures against a baseline's profile and known categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fraudlens.frames import extend, melt, aggregate_by
from fraudlens.functions.clock import HOUR, truncate
from fraudlens.functions.encoding import finite_number
from fraudlens.functions.literals import double_literal
from fraudlens.functions.numbers import compare_ratios
from fraudlens.operators.baseline import DATA_TYPES
from fraudlens.schemas import MONITORED_FIELDS, NUMERIC_FIELDS

RANGE_CHECK_FIELDS = ("age", "transaction_value")
CATEGORY_CHECK_FIELDS = ("channel_type", "gender", "income_bracket")
HOUR_START = f"{truncate('captured_at', HOUR)} AS hour_start"

Check = dict[str, dict[str, str]]
"""Maps each feature to the hourly aggregate expressions that a check reports. The last is named ``violation``."""


def build_completeness_check(profile: DataFrame) -> Check:
    """Build a check that each feature's non-null rate is at least the baseline's."""
    check = {}
    for field, baseline in _collect_constraints(profile).items():
        rate = (f"count({field})", "count(*)")
        baseline_rate = (f"{baseline.present}L", f"{baseline.examples}L")
        check[field] = {
            "captures": "count(*)",
            "present": f"count({field})",
            "completeness": " / ".join(rate),
            "baseline_completeness": f"try_divide({', '.join(baseline_rate)})",
            "violation": f"({compare_ratios(rate, 0, baseline_rate)} < 0) IS TRUE",
        }
    return check


def build_type_check() -> Check:
    """Build a check that every non-null value of a numeric feature parses as the baseline's type."""
    return {
        field: {
            "expected_type": f"'{DATA_TYPES[field]}'",
            "present": f"count({field})",
            "mismatched": f"count({field}) - count(_{field})",
            "violation": f"count({field}) > count(_{field})",
        }
        for field in NUMERIC_FIELDS
    }


def build_range_check(profile: DataFrame) -> Check:
    """Build a check that every parseable age and transaction value is within the baseline's range."""
    constraints = _collect_constraints(profile)
    check = {}
    for field in RANGE_CHECK_FIELDS:
        bounds = (constraints[field].min_value, constraints[field].max_value)
        low, high = (
            "double(NULL)" if bound is None else double_literal(bound)
            for bound in bounds
        )
        below_count = f"count_if(_{field} < {low})"
        above_count = f"count_if(_{field} > {high})"
        check[field] = {
            "live_min": f"min(_{field})",
            "live_max": f"max(_{field})",
            "below": below_count,
            "above": above_count,
            "violation": f"{below_count} + {above_count} > 0",
        }
    return check


def run_check(captures: DataFrame, check: Check) -> DataFrame:
    """Return one check result per hour and feature. Aggregates first, so only the hourly rows are unpivoted."""
    agg_exprs = {
        f"{field}_{name}": expr
        for field, columns in check.items()
        for name, expr in columns.items()
    }
    columns_by_feature = {
        field: {name: f"{field}_{name}" for name in columns}
        for field, columns in check.items()
    }
    return melt(
        _aggregate_by_hour(captures, agg_exprs),
        ["hour_start"],
        "feature",
        columns_by_feature,
    )


def find_unseen_categories(captures: DataFrame, categories: DataFrame) -> DataFrame:
    """Return category values missing from the baseline, with their capture counts per hour and feature."""
    values = melt(
        captures,
        [HOUR_START],
        "feature",
        {field: {"value": field} for field in CATEGORY_CHECK_FIELDS},
    )
    counts = aggregate_by(
        values.filter("value IS NOT NULL"),
        ["hour_start", "feature", "value"],
        captures="count(*)",
    )
    known_categories = categories.filter(col("feature").isin(*CATEGORY_CHECK_FIELDS))
    return counts.join(known_categories, ["feature", "value"], "left_anti").selectExpr(
        *counts.columns
    )


def build_hourly_report(
    capture_log: DataFrame, profile: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per hour, with ``violations`` listing the feature and check of each failure.

    ``capture_log`` may contain duplicates. They are dropped for count-based checks, and do not affect which
    categories are unseen.
    """
    checks = {
        "completeness": build_completeness_check(profile),
        "type": build_type_check(),
        "range": build_range_check(profile),
    }
    failure_exprs = (
        f"IF({columns['violation']}, named_struct('feature', '{field}', 'check', '{name}'), NULL)"
        for name, check in checks.items()
        for field, columns in check.items()
    )
    captures = capture_log.dropDuplicates(["inference_id"])
    hourly_df = _aggregate_by_hour(
        captures,
        {"captures": "count(*)", "failed": f"array({', '.join(failure_exprs)})"},
    )
    unseen_expr = (
        "sort_array(collect_set(named_struct('feature', feature, 'check', 'category')))"
    )
    unseen_df = aggregate_by(
        find_unseen_categories(capture_log, categories),
        ["hour_start"],
        unseen=unseen_expr,
    )
    return hourly_df.join(unseen_df, "hour_start", "left").selectExpr(
        "hour_start",
        "captures",
        "concat(array_compact(failed), coalesce(unseen, array())) AS violations",
    )


def count_violations(report: DataFrame) -> DataFrame:
    """Count the features that fail each check in the hourly report, and set ``alarm`` if there are any."""
    count_exprs = (
        f"array_size(filter(violations, v -> v.`check` = '{name}')) AS {name}_violations"
        for name in ("completeness", "type", "range", "category")
    )
    return report.selectExpr(
        "hour_start", "captures", *count_exprs, "array_size(violations) > 0 AS alarm"
    )


def _collect_constraints(profile: DataFrame) -> dict:
    return {row.feature: row for row in profile.take(len(MONITORED_FIELDS))}


def _aggregate_by_hour(captures: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
    dtypes = dict(captures.dtypes)
    parsed_df = extend(
        captures,
        **{f"_{field}": finite_number(field, dtypes) for field in NUMERIC_FIELDS},
    )
    return aggregate_by(parsed_df, [HOUR_START], **agg_exprs)
