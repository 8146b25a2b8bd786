"""Exact order-dependent operations on groups of any size: latest records, running totals and quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fraudlens.frames import extend, materialize, union_by_name, aggregate_by
from fraudlens.operators.skew import BLOCK, SHARD, SplitPoints, find_split_points

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over_clause(keys: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    """Build the SQL ``OVER`` clause for a window function."""
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(order_by)} {frame})"


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's entire last row by ``order_by``, nulls included. Pre-aggregates before the shuffle."""
    other_columns = [
        column for column in rows.columns if column not in (*keys, *order_by)
    ]
    latest_df = aggregate_by(
        rows, keys, _row=f"max(struct({', '.join([*order_by, *other_columns])}))"
    )
    return latest_df.selectExpr(
        *(column if column in keys else f"_row.{column}" for column in rows.columns)
    )


def with_running_aggregates(
    rows: DataFrame,
    split_points: SplitPoints,
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    contributing: str = "true",
) -> DataFrame:
    """Add window aggregates over the keys and order of ``split_points``, each given as ``{new column: expression}``.

    ``sums`` and ``maxima`` are cumulative and include the current row; ``totals`` sum the whole group. Skewed groups
    are windowed per block, then combined with carry-over aggregates from the group's other blocks. The carry-over has
    one row per block, so it is broadcast. If only some rows have values, pass a ``contributing`` predicate to exclude
    the others from the second scan.

    Input already sharded by ``split_points`` is not reshuffled, and keeps its shard and block columns.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    exprs = {**sums, **maxima, **totals}
    agg_functions = {name: "max" if name in maxima else "sum" for name in exprs}

    def build_window_exprs(
        keys: Sequence[str],
        order_by: Sequence[str],
        inputs: Mapping[str, str],
        frame: str,
    ) -> dict[str, str]:
        return {
            name: f"{agg_functions[name]}({expr}) {over_clause(keys, order_by, UNBOUNDED_FRAME if name in totals else frame)}"
            for name, expr in inputs.items()
        }

    is_sharded = SHARD in rows.columns
    block_keys = (
        [SHARD, *split_points.keys, BLOCK]
        if is_sharded
        else [*split_points.keys, BLOCK]
    )
    if not split_points.points:
        return extend(
            rows,
            **build_window_exprs(
                block_keys if is_sharded else split_points.keys,
                split_points.order,
                exprs,
                CUMULATIVE_FRAME,
            ),
        )

    rows = split_points.assign(rows)
    contributions = rows.filter(f"{BLOCK} IS NOT NULL AND {contributing}").selectExpr(
        *split_points.keys,
        BLOCK,
        *(f"{expr} AS {name}" for name, expr in exprs.items()),
    )
    block_aggregates = aggregate_by(
        union_by_name(contributions, split_points.blocks(rows.sparkSession)),
        [*split_points.keys, BLOCK],
        **{name: f"{agg_functions[name]}({name})" for name in exprs},
    )
    carry_exprs = build_window_exprs(
        split_points.keys, [BLOCK], {name: name for name in exprs}, PRECEDING_FRAME
    )
    carry_df = block_aggregates.selectExpr(
        BLOCK, *(f"{expr} AS _carried_{name}" for name, expr in carry_exprs.items())
    )

    windowed_df = extend(
        rows,
        **build_window_exprs(block_keys, split_points.order, exprs, CUMULATIVE_FRAME),
    )
    combined_df = extend(
        windowed_df.join(broadcast(carry_df), BLOCK, "left"),
        **{
            name: f"coalesce({name} + _carried_{name}, {name}, _carried_{name})"
            for name in sums
        },
        **{name: f"greatest({name}, _carried_{name})" for name in maxima},
        **{name: f"coalesce(_carried_{name}, {name})" for name in totals},
    ).drop(*(f"_carried_{name}" for name in exprs))
    return combined_df if is_sharded else combined_df.drop(BLOCK)


def materialize_with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Mapping[str, str],
) -> DataFrame:
    """Materialize an expensive input once, sample it for skewed groups, and apply :func:`with_running_aggregates`."""
    rows = materialize(rows)
    return with_running_aggregates(
        rows, find_split_points(rows, keys, order_by), **aggregates
    )


def compute_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Count each group's rows per non-null value (``ties``), cumulatively (``at_most``) and overall (``total``)."""
    counts = aggregate_by(
        rows.filter(f"{column} IS NOT NULL"), [*keys, column], ties="count(*)"
    )
    return materialize_with_running_aggregates(
        counts, keys, [column], sums={"at_most": "ties"}, totals={"total": "ties"}
    )


def is_quantile_row(numerator: int | str, denominator: int) -> str:
    """Build a filter for the :func:`compute_cumulative_counts` row at rank ``ceil(total * numerator / denominator)``."""
    target = f"total * {numerator}"
    return f"(at_most * {denominator} >= {target} AND (at_most - ties) * {denominator} < {target})"
