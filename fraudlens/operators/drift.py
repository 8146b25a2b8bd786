"""Feature drift between deduplicated captures and the baseline: PSI and Kolmogorov-Smirnov (KS) distance.

``period_col`` is the column by which captures are grouped, such as their week.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fraudlens.frames import extend, materialize, melt, union_by_name, aggregate_by
from fraudlens.functions.encoding import finite_number
from fraudlens.functions.literals import double_literal
from fraudlens.functions.numbers import count_at_most, snap_to_zero
from fraudlens.operators.baseline import unpivot_numeric_features
from fraudlens.operators.ordered import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    over_clause,
    with_running_aggregates,
)
from fraudlens.operators.skew import find_split_points
from fraudlens.schemas import MONITORED_FIELDS, NUMERIC_FIELDS, TEXT_FIELDS

MIN_BIN_PROPORTION = 1e-6
PSI_INVESTIGATE_THRESHOLD = 0.1
PSI_ALERT_THRESHOLD = 0.2


def psi_term(live_share: str, base_share: str) -> str:
    """Return SQL for one bin's PSI term. Shares, including null ones, are floored at ``MIN_BIN_PROPORTION``."""
    live, baseline = (
        f"greatest({share}, {MIN_BIN_PROPORTION:e})"
        for share in (live_share, base_share)
    )
    return f"(({live} - {baseline}) * ln({live} / {baseline}))"


def population_stability(
    captures: DataFrame, period_col: str, histograms: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) and ``status`` per period.

    Numeric features are binned at the baseline deciles and text features by exact value.

    The index is initialized as if every baseline bin had no live rows, then each live bin corrects its own term. This
    avoids cross joining high-cardinality baseline values with the periods. Bins with the same live and baseline counts
    have the same term and are pre-aggregated, so millions of rare values reach a period's task as only a few rows.
    """
    deciles = histograms.filter("first_decile < 10").take(9 * len(NUMERIC_FIELDS))
    dtypes = dict(captures.dtypes)
    bin_exprs = {field: {"value": field} for field in TEXT_FIELDS}
    for field in NUMERIC_FIELDS:
        edge_checks = [
            f"int(_{field} > {double_literal(row.upper_edge)})"
            for row in deciles
            if row.feature == field
        ]
        bin_exprs[field] = {
            "value": f"string({' + '.join(edge_checks) or f'IF(_{field} IS NULL, NULL, 0)'})"
        }
    typed = extend(
        captures,
        **{f"_{field}": finite_number(field, dtypes) for field in NUMERIC_FIELDS},
    )
    live = aggregate_by(
        melt(typed, [period_col], "feature", bin_exprs),
        [period_col, "feature", "value"],
        captures="count(*)",
    )

    baseline = _baseline_bins(histograms, categories)
    empty_bin_term = psi_term("0D", "base_share")
    initial_psi = aggregate_by(baseline, ["feature"], start=f"sum({empty_bin_term})")
    joined = live.join(
        baseline,
        [live.feature == baseline.feature, live.value.eqNullSafe(baseline.value)],
        "left",
    )
    group_keys = [period_col, "feature"]
    merged_bins = aggregate_by(
        joined.drop(baseline.feature),
        [*group_keys, "captures", "base_share"],
        bins="count(*)",
    )
    corrections = aggregate_by(
        extend(
            merged_bins,
            total=f"sum(bins * captures) OVER (PARTITION BY {', '.join(group_keys)})",
        ),
        group_keys,
        correction=f"sum(bins * ({psi_term('captures / total', 'base_share')} - {empty_bin_term}))",
    )
    psi_scores = corrections.join(broadcast(initial_psi), "feature", "left").selectExpr(
        period_col,
        "feature",
        f"{snap_to_zero('coalesce(start, 0) + correction', 1e-12)} AS psi",
    )
    status_expr = f"""CASE WHEN psi > {PSI_ALERT_THRESHOLD}D THEN 'alert'
        WHEN psi >= {PSI_INVESTIGATE_THRESHOLD}D THEN 'investigate' ELSE 'ok' END"""
    return extend(psi_scores, status=status_expr)


def _baseline_bins(histograms: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute each bin's share of all baseline rows. A numeric feature's null bin holds rows not in its histogram."""
    row_count = (
        categories.filter(f"feature = '{TEXT_FIELDS[0]}'")
        .selectExpr("coalesce(sum(examples), 0)")
        .first()[0]
    )
    field_literals = ", ".join(f"'{field}'" for field in NUMERIC_FIELDS)
    counts = union_by_name(
        categories,
        histograms.selectExpr("feature", "string(bin_no) AS value", "examples"),
        histograms.selectExpr("feature", "-examples AS examples"),
        categories.sparkSession.sql(
            f"SELECT explode(array({field_literals})) AS feature, {row_count}L AS examples"
        ),
    )
    return aggregate_by(
        counts,
        ["feature", "value"],
        base_share=f"try_divide(sum(examples), {row_count})",
    )


def compute_exact_ks(
    captures: DataFrame, period_col: str, export: DataFrame
) -> DataFrame:
    """Compute the exact KS distance per numeric feature and period, with ``live_count`` and ``baseline_count``.

    The maximum CDF difference occurs at or just below a live value. One pass in value order evaluates the baseline CDF
    at the live values of all periods, and a second computes each period's own CDF.
    """
    values = union_by_name(
        unpivot_numeric_features(captures, period_col, "true AS live"),
        unpivot_numeric_features(export, "false AS live"),
    )
    counts = materialize(
        aggregate_by(
            values, [period_col, "live", "feature", "value"], ties="count(value)"
        )
    )
    row_count = counts.count()
    base_ties = "IF(live, 0, ties)"
    with_baseline_cdf = with_running_aggregates(
        counts,
        find_split_points(counts, ["feature"], ["value", "live"], row_count),
        sums={"base_at_most": base_ties},
        maxima={"base_last": "IF(live, NULL, struct(value, ties))"},
        totals={"baseline_count": base_ties},
    )
    split_points = find_split_points(
        counts.filter("live"), [period_col, "feature"], ["value"], row_count
    )
    live = with_running_aggregates(
        with_baseline_cdf.filter("live"),
        split_points,
        sums={"at_most": "ties"},
        totals={"live_count": "ties"},
    )
    base_below = "base_at_most - IF(base_last.value = value, base_last.ties, 0)"
    return aggregate_by(
        live,
        [period_col, "feature", "live_count", "baseline_count"],
        ks=_max_cdf_gap_expr(
            "try_divide(base_at_most, baseline_count)",
            f"try_divide({base_below}, baseline_count)",
        ),
    )


def compute_approx_ks(
    captures: DataFrame, period_col: str, quantiles: DataFrame
) -> DataFrame:
    """Approximate the KS distance from evenly spaced baseline quantiles, with an error of at most one quantile step.

    Each live value is reduced to the number of quantiles below it and the number at or below it. This bounds each
    task's shuffle output and handles ties exactly.
    """
    grids = {
        row.feature: row.quantiles for row in quantiles.take(len(MONITORED_FIELDS))
    }
    dtypes, feature_exprs = dict(captures.dtypes), {}
    for field in NUMERIC_FIELDS:
        grid = grids.get(field, [])
        grid_expr = f"from_json('{grid}', 'array<double>')"
        feature_exprs[field] = {
            "readable": f"_{field} IS NOT NULL",
            "base_at_most": f"try_divide({count_at_most(grid_expr, len(grid), f'_{field}')}, {len(grid)})",
            "base_below": f"try_divide({count_at_most(grid_expr, len(grid), f'_{field}', strict=True)}, {len(grid)})",
        }
    typed = extend(
        captures,
        **{f"_{field}": finite_number(field, dtypes) for field in NUMERIC_FIELDS},
    )
    group_keys = [period_col, "feature"]
    order_cols = ["base_at_most", "base_below"]
    bin_counts = aggregate_by(
        melt(typed, [period_col], "feature", feature_exprs),
        [*group_keys, *order_cols],
        ties="count_if(readable)",
    )
    live = extend(
        bin_counts,
        at_most=f"sum(ties) {over_clause(group_keys, order_cols, CUMULATIVE_FRAME)}",
        live_count=f"sum(ties) {over_clause(group_keys, order_cols, UNBOUNDED_FRAME)}",
    )
    return aggregate_by(
        live,
        [*group_keys, "live_count"],
        ks=_max_cdf_gap_expr("base_at_most", "base_below"),
    )


def _max_cdf_gap_expr(base_at_most: str, base_below: str) -> str:
    gap_at_value = f"abs(try_divide(at_most, live_count) - {base_at_most})"
    gap_below_value = f"abs(try_divide(at_most - ties, live_count) - {base_below})"
    return f"max(greatest({gap_at_value}, {gap_below_value}))"
