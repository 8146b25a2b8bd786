"""Baseline statistics of the raw training data, used by the data quality and drift monitors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraudlens.frames import extend, melt, aggregate_by
from fraudlens.functions.encoding import finite_number
from fraudlens.operators.ordered import compute_cumulative_counts, over_clause
from fraudlens.schemas import (
    INTEGER_FIELDS,
    MONITORED_FIELDS,
    NUMERIC_FIELDS,
    TEXT_FIELDS,
)

DATA_TYPES = {
    field: (
        "string"
        if field in TEXT_FIELDS
        else "integral" if field in INTEGER_FIELDS else "fractional"
    )
    for field in MONITORED_FIELDS
}
SKETCH_ACCURACY = 10_000


def unpivot_numeric_features(
    df: DataFrame, *id_cols: str, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Unpivot numeric fields into ``feature`` and ``value`` columns. Non-finite values become null."""
    dtypes = dict(df.dtypes)
    return melt(
        df,
        id_cols,
        "feature",
        {field: {"value": finite_number(field, dtypes)} for field in fields},
    )


def profile(export: DataFrame) -> DataFrame:
    """Compute each feature's type, completeness, moments and range in one pass, without shuffling input rows."""
    dtypes = dict(export.dtypes)
    agg_funcs = {
        "mean": "avg",
        "stddev": "stddev_pop",
        "min_value": "min",
        "max_value": "max",
    }
    numeric_fields = [field for field in MONITORED_FIELDS if field not in TEXT_FIELDS]
    values = extend(
        export,
        **{f"_{field}": finite_number(field, dtypes) for field in numeric_fields},
    )
    feature_exprs = {
        field: {
            "data_type": f"'{DATA_TYPES[field]}'",
            "examples": "count(*)",
            "present": f"count({field})",
            "completeness": f"try_divide(count({field}), count(*))",
            **{
                name: f"{func}(_{field})" if field in numeric_fields else "double(NULL)"
                for name, func in agg_funcs.items()
            },
        }
        for field in MONITORED_FIELDS
    }
    return melt(values, [], "feature", feature_exprs)


def categories(export: DataFrame) -> DataFrame:
    """Count rows per raw ``value`` of each text ``feature``, including nulls."""
    values = melt(
        export, [], "feature", {field: {"value": field} for field in TEXT_FIELDS}
    )
    return aggregate_by(values, ["feature", "value"], examples="count(*)")


def histograms(export: DataFrame) -> DataFrame:
    """Compute exact decile bins for each numeric feature.

    Deciles with the same edge are merged into one bin, and ``first_decile`` is the lowest of them.
    """
    counts = compute_cumulative_counts(
        unpivot_numeric_features(export), ["feature"], "value"
    )
    edges = extend(counts, first_decile="int(((at_most - ties) * 10) div total + 1)")
    window = over_clause(["feature"], ["value"])
    bin_count_expr = f"(at_most - coalesce(lag(at_most) {window}, 0))"
    return edges.filter("at_most * 10 >= total * first_decile").selectExpr(
        "feature",
        f"row_number() {window} - 1 AS bin_no",
        "value AS upper_edge",
        f"{bin_count_expr} AS examples",
        f"{bin_count_expr} / total AS share",
        "first_decile",
    )


def approximate_quantiles(
    export: DataFrame, steps: int, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Estimate each numeric feature's ``quantiles`` at 1/steps, 2/steps, ... using fixed-size mergeable sketches."""
    probabilities = ", ".join(f"{step / steps!r}D" for step in range(1, steps + 1))
    return aggregate_by(
        unpivot_numeric_features(export, fields=fields).filter("value IS NOT NULL"),
        ["feature"],
        value_count="count(*)",
        quantiles=f"percentile_approx(value, array({probabilities}), {SKETCH_ACCURACY})",
    )
