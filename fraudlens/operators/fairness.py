"""Fairness metrics for fraud flags. Each demographic group is compared with the other groups of its attribute."""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from fraudlens.frames import extend, melt, aggregate_by
from fraudlens.functions.clock import week_start
from fraudlens.functions.encoding import CATEGORY_CODES, GENDER_CODES, gender_code
from fraudlens.functions.literals import text_literal
from fraudlens.functions.numbers import compare_ratios
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

# The allowed difference in flag rates, the four-fifths rule, and the allowed shift in a group's representation.
RATE_GAP_LIMIT = 0.1
DISPARATE_IMPACT_LIMIT = 0.8
IMBALANCE_LIMIT = 0.1

GROUP = ("week_start", "attribute", "group_name")

_GENDER_CASES = " ".join(
    f"WHEN {code} THEN '{name}'" for name, code in GENDER_CODES.items()
)
_INCOME_BRACKETS = ", ".join(map(text_literal, CATEGORY_CODES["income_bracket"]))
_PROTECTED_ATTRIBUTES = {
    "gender": {
        "group_name": f"CASE {gender_code('gender')} {_GENDER_CASES} WHEN 0 THEN 'other' END"
    },
    "income_bracket": {
        "group_name": f"IF(income_bracket IN ({_INCOME_BRACKETS}), income_bracket, NULL)"
    },
}


def compute_group_metrics(captures: DataFrame) -> DataFrame:
    """Compute group-vs-rest counts and fairness metrics per week, attribute and group from deduplicated captures."""
    decisions = captures.where("fraud_flag IS NOT NULL")
    unpivoted_df = melt(
        decisions,
        [f"{week_start('captured_at')} AS week_start", "fraud_flag"],
        "attribute",
        _PROTECTED_ATTRIBUTES,
    )
    members = unpivoted_df.where("group_name IS NOT NULL")
    counts = aggregate_by(
        members, GROUP, n_group="count(*)", f_group="count_if(fraud_flag)"
    )
    window = "OVER (PARTITION BY week_start, attribute)"
    counts = extend(
        counts,
        n_rest=f"sum(n_group) {window} - n_group",
        f_rest=f"sum(f_group) {window} - f_group",
    )
    rate_gap = "try_divide(f_rest, n_rest) - f_group / n_group"
    return extend(
        counts,
        dppl=rate_gap,
        disparate_impact="try_divide(f_group / n_group, try_divide(f_rest, n_rest))",
        tvd=f"abs({rate_gap})",
        imbalance="(n_rest - n_group) / (n_rest + n_group)",
    )


def with_bias_alarm(metrics: DataFrame) -> DataFrame:
    """Add ``alarm``, true if the flag rate gap reaches its limit or the four-fifths rule is breached."""
    group_rate = ("f_group", "n_group")
    rest_rate = ("f_rest", "n_rest")
    impact_ratio = (
        "CAST(f_group AS decimal(18, 0)) * n_rest",
        "CAST(f_rest AS decimal(18, 0)) * n_group",
    )
    breach_conditions = (
        f"{compare_ratios(group_rate, RATE_GAP_LIMIT, rest_rate)} >= 0",
        f"{compare_ratios(rest_rate, RATE_GAP_LIMIT, group_rate)} >= 0",
        f"{compare_ratios(impact_ratio, DISPARATE_IMPACT_LIMIT)} < 0",
    )
    return extend(metrics, alarm=f"({' OR '.join(breach_conditions)}) IS TRUE")


def with_imbalance_alarm(metrics: DataFrame, export: DataFrame) -> DataFrame:
    """Add each group's ``baseline_imbalance`` from the training data, and alarm if its representation has shifted."""
    members = melt(export, [], "attribute", _PROTECTED_ATTRIBUTES).where(
        "group_name IS NOT NULL"
    )
    group_sizes = aggregate_by(members, ["attribute", "group_name"], size="count(*)")
    sizes_by_attribute = aggregate_by(
        group_sizes,
        ["attribute"],
        _sizes="map_from_entries(collect_list(struct(group_name, size)))",
        _all="sum(size)",
    )
    live = ("n_rest - n_group", "n_rest + n_group")
    baseline = ("_all - 2 * coalesce(try_element_at(_sizes, group_name), 0)", "_all")
    is_shifted = f"{compare_ratios(live, IMBALANCE_LIMIT, baseline)} > 0 OR {compare_ratios(baseline, IMBALANCE_LIMIT, live)} > 0"
    joined_df = metrics.join(broadcast(sizes_by_attribute), "attribute", "left")
    return extend(
        joined_df,
        baseline_imbalance=f"({baseline[0]}) / _all",
        alarm=f"({is_shifted}) IS TRUE",
    ).drop("_sizes", "_all")


def compute_bootstrap_intervals(
    metrics: DataFrame, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute a 95% bootstrap interval for each group and metric. ``metrics`` must have ``baseline_imbalance``.

    The metrics depend only on four counts: flagged or not, in the group or the rest. Resampling rows with replacement
    is equivalent to drawing those counts from a multinomial, so the captures are never copied or rescanned.
    """
    metric_names = ("dppl", "disparate_impact", "tvd", "imbalance")
    id_columns = [
        *GROUP,
        "n_group",
        "f_group",
        "n_rest",
        "f_rest",
        "baseline_imbalance",
    ]
    estimates = melt(
        metrics,
        id_columns,
        "metric",
        {name: {"estimate": name} for name in metric_names},
    )

    def with_bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bounds = np.reshape(
                [
                    _bootstrap_interval(row, resamples, seed)
                    for row in batch.itertuples()
                ],
                (-1, 2),
            )
            yield batch.assign(low=bounds[:, 0], high=bounds[:, 1])

    schema = StructType(
        [*estimates.schema.toNullable(), *StructType.fromDDL("low double, high double")]
    )
    is_outside_limits = f"""CASE metric
        WHEN 'dppl' THEN high <= -{RATE_GAP_LIMIT}D OR low >= {RATE_GAP_LIMIT}D
        WHEN 'disparate_impact' THEN high < {DISPARATE_IMPACT_LIMIT}D
        WHEN 'tvd' THEN low >= {RATE_GAP_LIMIT}D
        ELSE high < baseline_imbalance - {IMBALANCE_LIMIT}D OR low > baseline_imbalance + {IMBALANCE_LIMIT}D END"""
    intervals = estimates.mapInPandas(with_bounds, schema)
    return intervals.selectExpr(
        *GROUP,
        "metric",
        "estimate",
        "low",
        "high",
        f"({is_outside_limits}) IS TRUE AS alarm",
    )


def _bootstrap_interval(row, resamples: int, seed: int) -> tuple[float, float]:
    if pd.isna(row.estimate):
        return np.nan, np.nan
    counts = np.array(
        [row.f_group, row.n_group - row.f_group, row.f_rest, row.n_rest - row.f_rest]
    )
    rng = np.random.default_rng(
        [
            seed,
            zlib.crc32(f"{row.week_start} {row.attribute} {row.group_name}".encode()),
        ]
    )
    resampled = rng.multinomial(counts.sum(), counts / counts.sum(), resamples)
    group_flagged, group_unflagged, rest_flagged, rest_unflagged = resampled.T
    group_size = group_flagged + group_unflagged
    rest_size = rest_flagged + rest_unflagged
    with np.errstate(divide="ignore", invalid="ignore"):
        group_rate = group_flagged / group_size
        rest_rate = rest_flagged / rest_size
        estimates = {
            "dppl": rest_rate - group_rate,
            "disparate_impact": group_rate / rest_rate,
            "tvd": np.abs(rest_rate - group_rate),
            "imbalance": (rest_size - group_size) / (rest_size + group_size),
        }[row.metric]
    finite_estimates = estimates[np.isfinite(estimates)]
    return (
        tuple(np.percentile(finite_estimates, [2.5, 97.5]))
        if len(finite_estimates)
        else (row.estimate, row.estimate)
    )
