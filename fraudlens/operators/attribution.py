"""Shapley value feature attribution and attribution drift monitoring."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fraudlens.frames import extend, materialize, melt, union_by_name, aggregate_by
from fraudlens.functions.clock import DAY, FIRST_MONDAY, epoch_day_to_date
from fraudlens.functions.literals import double_literal
from fraudlens.functions.numbers import snap_to_zero
from fraudlens.models.ensemble import OUTCOMES, Model, sum_table_lookups, feature_matrix
from fraudlens.models.shapley import contribution_tables
from fraudlens.operators.ordered import compute_cumulative_counts, is_quantile_row
from fraudlens.operators.scoring import make_arrow_udf
from fraudlens.operators.series import DenseSeries
from fraudlens.schemas import CATEGORICAL_FEATURES, FEATURES

EXPLANATION_COLUMNS = (
    "margin",
    "base_margin",
    *(f"phi_{feature}" for feature in FEATURES),
)


def compute_reference_row(encoded: DataFrame) -> np.ndarray:
    """Return the lower median of each numeric feature and the mode (smallest on ties) of each categorical feature."""
    values = melt(
        encoded,
        [],
        "feature",
        {feature: {"value": f"features.{feature}"} for feature in FEATURES},
    )
    stats = aggregate_by(
        compute_cumulative_counts(values, ["feature"], "value"),
        ["feature"],
        median=f"min(value) FILTER (WHERE {is_quantile_row(1, 2)})",
        mode="min_by(value, struct(-ties, value))",
    )
    reference = {
        row.feature: row.mode if row.feature in CATEGORICAL_FEATURES else row.median
        for row in stats.collect()
    }
    return np.array(
        [reference.get(feature, np.nan) for feature in FEATURES], dtype=np.float32
    )


def row_background(model: Model, row: np.ndarray) -> np.ndarray:
    """Build a background distribution from a single row."""
    return (model.coder.outcomes(row[np.newaxis]) == OUTCOMES).astype(np.float64)


def population_background(model: Model, encoded: DataFrame) -> np.ndarray:
    """Build a background distribution from all rows, as the relative frequency of each outcome byte.

    The size of the result depends only on the model, not on the row count.
    """
    coder = model.coder
    shape = model.leaf_values.shape

    def count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for total, outcome in zip(
                counts, coder.outcomes(feature_matrix(batch["features"]))
            ):
                total += np.bincount(outcome, minlength=shape[1])
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "examples": counts.ravel()[nonzero_indices]}
        )

    partial_counts = encoded.selectExpr("features").mapInArrow(
        count_outcomes, "cell bigint, examples bigint"
    )
    cell_counts = aggregate_by(
        partial_counts, ["cell"], examples="sum(examples)"
    ).toArrow()
    if not cell_counts.num_rows:
        return row_background(model, np.full(len(FEATURES), np.nan))
    counts = np.zeros(shape)
    counts.put(cell_counts["cell"].to_numpy(), cell_counts["examples"].to_numpy())
    return counts / counts.sum(axis=1, keepdims=True)


def explain(encoded: DataFrame, model: Model, background: np.ndarray) -> DataFrame:
    """Replace ``features`` with the row's margin, the background's base margin and the nine Shapley values."""
    coder = model.coder
    field_names = EXPLANATION_COLUMNS
    base_margin = (model.leaf_values * background).sum(axis=1).cumsum()[-1]
    tables = np.concatenate(
        [model.leaf_values[..., np.newaxis], contribution_tables(model, background)],
        axis=2,
    )

    def compute_shapley_values(features: pa.Array) -> pa.Array:
        margin, *contributions = sum_table_lookups(
            tables, coder.outcomes(feature_matrix(features))
        ).T
        return pa.StructArray.from_arrays(
            [margin, np.full(len(margin), base_margin), *contributions], field_names
        )

    result_type = (
        f"struct<{', '.join(f'{name}: double' for name in EXPLANATION_COLUMNS)}>"
    )
    explained = encoded.withColumn(
        "features", make_arrow_udf(compute_shapley_values, result_type)("features")
    )
    return explained.selectExpr(
        *(column for column in encoded.columns if column != "features"), "features.*"
    )


def attribution_drift(
    live: DataFrame,
    period_col: str,
    training: DataFrame,
    model: Model,
    tolerance: float = 0.1,
) -> DataFrame:
    """Compare each feature's mean absolute Shapley value per period with the training baseline.

    Both inputs must be encoded. Both are explained against the reference row of the training data.
    """
    combined = union_by_name(
        live.selectExpr(period_col, "features"), training.selectExpr("features")
    )
    explained = explain(
        combined, model, row_background(model, compute_reference_row(training))
    )
    means = aggregate_by(
        explained,
        [period_col],
        **{name: snap_to_zero(f"avg(abs(phi_{name}))") for name in FEATURES},
    )
    means = melt(
        materialize(means),
        [period_col],
        "feature",
        {name: {"live_mean": name} for name in FEATURES},
    )
    baseline_means = means.filter(f"{period_col} IS NULL").selectExpr(
        "feature", "live_mean AS baseline_mean"
    )
    return (
        means.filter(f"{period_col} IS NOT NULL")
        .join(broadcast(baseline_means), "feature", "left")
        .selectExpr(
            period_col,
            "feature",
            "live_mean",
            "baseline_mean",
            f"(abs(live_mean - baseline_mean) > {double_literal(tolerance)}) IS TRUE AS alarm",
        )
    )


def top_features(drift: DataFrame, period_col: str, top_n: int = 3) -> DataFrame:
    """Rank the top features by attribution per period and flag rankings that differ from the training baseline."""

    def top_features_expr(mean_col: str) -> str:
        return f"slice(sort_array(collect_list(struct(-round({mean_col}, 9) AS weight, feature))).feature, 1, {top_n})"

    return aggregate_by(
        drift,
        [period_col],
        live=top_features_expr("live_mean"),
        base=top_features_expr("baseline_mean"),
    ).selectExpr(
        period_col,
        "array_join(live, ',') AS live_top",
        "array_join(base, ',') AS baseline_top",
        "live <> base AS changed",
        "array_join(array_except(live, base), ',') AS newcomers",
    )


def top_feature_change_streaks(rankings: DataFrame, max_weeks: int) -> DataFrame:
    """For each week, count the consecutive weeks in which :func:`top_features` has differed from the baseline.

    A week without captures resets the streak.
    """
    first_monday_day = FIRST_MONDAY // DAY
    series = DenseSeries(
        extend(rankings, period=f"(unix_date(week_start) - {first_monday_day}) div 7")
    )
    return series.with_run_length("changed").selectExpr(
        f"{epoch_day_to_date(f'period * 7 + {first_monday_day}')} AS week_start",
        "live_top",
        "run_length > 0 AS changed",
        "int(run_length) AS run_weeks",
        f"run_length > {max_weeks} AS sustained",
    )
