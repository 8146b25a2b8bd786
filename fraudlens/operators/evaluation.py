"""Model quality from scores and 0/1 labels: AUC, precision, recall, calibration and threshold sweeps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, struct

from fraudlens.frames import extend, materialize, union_by_name, aggregate_by
from fraudlens.functions.literals import double_literal
from fraudlens.functions.numbers import compare_ratios, snap_to_zero
from fraudlens.models.ensemble import Model
from fraudlens.operators.ordered import PRECEDING_FRAME, CUMULATIVE_FRAME, over_clause
from fraudlens.operators.scoring import (
    FRAUD_THRESHOLD,
    margin,
    probability,
    with_encoded_locations,
)
from fraudlens.operators.skew import BLOCK, SplitPoints, find_split_points

SCORE_BUCKET = "int(least(floor(fraud_probability * 10), 9))"

# Each metric as an exact (numerator, denominator) pair over the output columns of `compute_quality_counts`.
METRICS = {
    "auc": ("half_wins", "2 * CAST(positives AS decimal(19, 0)) * negatives"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "positives"),
}


def metric(name: str) -> str:
    """Return SQL for a metric as a double aliased to ``name``, or null if its denominator is zero."""
    numerator, denominator = METRICS[name]
    return f"try_divide(double({numerator}), double({denominator})) AS {name}"


def count_auc_pairs(
    scored: DataFrame,
    keys: Sequence[str],
    score: str,
    split_points: SplitPoints | None = None,
    **totals: str,
) -> DataFrame:
    """Compute the per-group counts needed for exact AUC: ``positives``, ``negatives`` and ``half_wins``.

    ``half_wins`` is twice the Mann-Whitney U statistic: each positive adds 2 per lower-scored negative and 1 per tie.
    Pairs are never materialized: equal scores are aggregated before the shuffle, pairs are counted within score blocks,
    and the same aggregation is then applied across blocks.

    ``totals`` are additional counts or sums to include. Unlabelled rows contribute only to these. If ``split_points``
    over ``score`` are not given, the per-score counts are materialized and sampled to find them.
    """
    totals = {
        "positives": "count_if(label = 1)",
        "negatives": "count_if(label = 0)",
        **totals,
    }
    score_counts = aggregate_by(scored, [*keys, score], **totals)
    if split_points is None:
        score_counts = materialize(score_counts)
        split_points = find_split_points(score_counts, keys, [score])
    pair_count_template = (
        "CAST(positives AS decimal(18, 0)) * CAST({} AS decimal(18, 0))"
    )

    def merge_counts(
        partial_counts: DataFrame, group_keys: Sequence[str], order_col: str
    ) -> DataFrame:
        cumulative = extend(
            partial_counts,
            _below=f"coalesce(sum(negatives) {over_clause(group_keys, [order_col], PRECEDING_FRAME)}, 0)",
        )
        sums = {name: f"coalesce(sum({name}), 0)" for name in totals}
        return aggregate_by(
            cumulative,
            group_keys,
            half_wins=f"sum(half_wins + {pair_count_template.format('2 * _below')})",
            **sums,
        )

    partial_counts = extend(
        score_counts, half_wins=pair_count_template.format("negatives")
    )
    if not split_points.points:
        return merge_counts(partial_counts, keys, score)
    return merge_counts(
        merge_counts(split_points.assign(partial_counts), [*keys, BLOCK], score),
        keys,
        BLOCK,
    )


def compute_quality_counts(
    labelled: DataFrame, keys: Sequence[str], threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Compute the per-group counts needed for all :data:`METRICS`."""
    is_flagged = f"fraud_probability >= {double_literal(threshold)}"
    count_exprs = {
        "tp": f"count_if({is_flagged} AND label = 1)",
        "fp": f"count_if({is_flagged} AND label = 0)",
    }
    return count_auc_pairs(labelled, keys, "fraud_probability", **count_exprs)


def build_quality_constraints(
    validation_counts: DataFrame, tolerance: float
) -> DataFrame:
    """Build one constraint per metric, holding its exact fraction and the tolerance.

    ``validation_counts`` is the output of :func:`compute_quality_counts` for a validation period.
    """
    structs = (
        f"struct('{name}' AS metric, CAST(coalesce({numerator}, 0) AS decimal(38, 0)) AS numerator, "
        f"CAST({denominator} AS decimal(38, 0)) AS denominator, {double_literal(tolerance)} AS tolerance)"
        for name, (numerator, denominator) in METRICS.items()
    )
    return validation_counts.selectExpr(f"inline(array({', '.join(structs)}))")


def with_violated_metrics(counts: DataFrame, constraints: DataFrame) -> DataFrame:
    """Add ``violated``, an array of the metrics that fall below their constraint by more than its tolerance."""
    checks = []
    for rule in constraints.take(len(METRICS)):
        comparison = compare_ratios(
            (f"{rule.numerator}BD", f"{rule.denominator}BD"),
            rule.tolerance,
            METRICS[rule.metric],
        )
        checks.append(f"IF({comparison} > 0, '{rule.metric}', NULL)")
    return extend(
        counts,
        violated=f"array_compact(CAST(array({', '.join(checks)}) AS array<string>))",
    )


def compare_models(
    encoded: DataFrame,
    models: Sequence[Model],
    threshold: float,
    alert_threshold: float,
) -> DataFrame:
    """Score and compare all models in one pass.

    Flag counts, alert counts and mean scores cover all rows. Quality metrics cover only rows with a ``label``.
    """
    encoded = extend(encoded, _plain="features")
    margins = []
    for index, model in enumerate(models):
        features_col = f"_features{index}"
        encoded = extend(
            with_encoded_locations(extend(encoded, features="_plain"), model.locations),
            **{features_col: "features"},
        )
        margins.append(
            struct(
                lit(model.version).alias("model_version"),
                margin(model, features_col).alias("margin"),
            )
        )
    scored = encoded.select("label", array(*margins).alias("margins")).selectExpr(
        "label", "inline(margins)"
    )
    is_flagged, is_alert = (
        f"{probability('margin')} >= {double_literal(cutoff)}"
        for cutoff in (threshold, alert_threshold)
    )
    counts = count_auc_pairs(
        extend(scored, ranked="IF(label IS NULL, NULL, margin)"),
        ["model_version"],
        "ranked",
        scored_rows="count(*)",
        flagged=f"count_if({is_flagged})",
        alerts=f"count_if({is_alert})",
        probability_sum=f"sum({probability('margin')})",
        tp=f"count_if({is_flagged} AND label = 1)",
        fp=f"count_if({is_flagged} AND label = 0)",
    )
    return counts.selectExpr(
        "model_version",
        "flagged",
        "alerts",
        "probability_sum / scored_rows AS mean_probability",
        *map(metric, METRICS),
    )


def compute_approx_auc(
    labelled: DataFrame, keys: Sequence[str], num_quantiles: int = 1000
) -> DataFrame:
    """Approximate AUC to within ``1 / num_quantiles + 0.0002`` in one pass using mergeable sketches.

    Each class is represented by ``num_quantiles`` evenly spaced quantiles of its scores. This shifts its CDF by at most
    half a quantile step plus the sketch error, however skewed the scores are, and preserves ties.
    """
    probabilities = f"array({', '.join(f'{(i + 0.5) / num_quantiles!r}D' for i in range(num_quantiles))})"
    sketches = aggregate_by(
        labelled,
        [*keys, "label"],
        size="count(*)",
        scores=f"percentile_approx(fraud_probability, {probabilities}, 10000)",
    )
    quantile_scores = sketches.selectExpr(
        *keys, "label", "size", "posexplode(scores) AS (position, score)"
    )
    class_counts = {
        name: f"sum(IF(position = 0 AND label = {label}, size, 0))"
        for label, name in enumerate(("_others", "_frauds"))
    }
    counts = count_auc_pairs(
        quantile_scores,
        keys,
        "score",
        SplitPoints(tuple(keys), ("score",)),
        **class_counts,
    )
    return counts.selectExpr(
        *keys, "_frauds AS positives", "_others AS negatives", metric("auc")
    )


def compute_confusion_matrix(
    labelled: DataFrame, keys: Sequence[str], threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each group."""
    is_flagged = f"fraud_probability >= {double_literal(threshold)}"
    counts = aggregate_by(
        labelled,
        keys,
        tp=f"count_if({is_flagged} AND label = 1)",
        fp=f"count_if({is_flagged} AND label = 0)",
        fn=f"count_if(NOT {is_flagged} AND label = 1)",
        tn=f"count_if(NOT {is_flagged} AND label = 0)",
    )
    return extend(
        counts, precision="try_divide(tp, tp + fp)", recall="try_divide(tp, tp + fn)"
    )


def compute_calibration(
    labelled: DataFrame, keys: Sequence[str], tolerance: float = 0.1
) -> DataFrame:
    """Compare the confirmed fraud rate with the mean score for each group in ten equal-width score buckets."""
    buckets = aggregate_by(
        labelled,
        [*keys, f"{SCORE_BUCKET} AS bucket"],
        labelled="count(*)",
        mean_probability="avg(fraud_probability)",
        fraud_rate="avg(label)",
    )
    gaps = extend(buckets, gap=snap_to_zero("fraud_rate - mean_probability"))
    return extend(gaps, alarm=f"round(abs(gap), 9) > {double_literal(tolerance)}")


def sweep_thresholds(captures: DataFrame, min_threshold_pct: int = 50) -> DataFrame:
    """Compute alert counts, precision and recall at each whole-percent threshold. Labels may be null.

    Each capture is counted once, in the bucket of the highest threshold it meets. A cumulative sum over the 102 buckets
    then gives the totals.
    """
    nearest_pct = "int(rint(fraud_probability * 100))"
    bucket_expr = f"IF(fraud_flag, IF(fraud_probability >= {nearest_pct} / 100D, {nearest_pct}, {nearest_pct} - 1), -1)"
    count_exprs = {
        "alerts": "count(*)",
        "confirmed_fraud": "count_if(label = 1)",
        "false_alerts": "count_if(label = 0)",
    }
    thresholds = captures.sparkSession.range(
        min_threshold_pct, 101, numPartitions=1
    ).selectExpr("int(id) AS threshold_pct")
    bucket_counts = aggregate_by(
        union_by_name(
            aggregate_by(captures, [f"{bucket_expr} AS threshold_pct"], **count_exprs),
            thresholds,
        ),
        ["threshold_pct"],
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )
    cumulative = extend(
        bucket_counts,
        _frauds="sum(confirmed_fraud) OVER ()",
        **{
            name: f"sum({name}) {over_clause([], ['threshold_pct DESC'], CUMULATIVE_FRAME)}"
            for name in count_exprs
        },
    )
    return cumulative.filter(f"threshold_pct >= {min_threshold_pct}").selectExpr(
        "threshold_pct",
        *count_exprs,
        "try_divide(confirmed_fraud, confirmed_fraud + false_alerts) AS precision",
        "try_divide(confirmed_fraud, _frauds) AS recall",
    )
