"""Skew handling: split hot keys into blocks so no task holds all rows of a high-volume customer, minute or model.

A bounded sample identifies the groups that are too large for one task and picks split points along their sort order.
The split points are embedded in the query plan as literals, so a row's block depends only on the row, and a task that
is retried after executor loss assigns the same blocks. A poor sample can unbalance blocks but never affects
correctness.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fraudlens.frames import extend, with_expensive_columns, aggregate_by
from fraudlens.functions.literals import text_literal
from fraudlens.functions.numbers import binary_search_steps
from fraudlens.session import get_shuffle_partitions

BLOCK = "_block"
SHARD = "_shard"

# Session config key for the row count below which a block is not worth splitting further.
MIN_BLOCK_ROWS_SETTING = "spark.fraudlens.minBlockRows"
MIN_BLOCK_ROWS = 20_000
TARGET_BLOCK_ROWS = 1_000_000
# These two limits bound the sample, the split points and all per-block broadcasts, regardless of data volume.
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 32
ROWS_PER_TASK = 500_000
# Shards are hash-partitioned across tasks, so each task needs several for the load to be balanced.
SHARDS_PER_TASK = 16

_JSON_OPTIONS = f"""map('timestampFormat', {text_literal("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")}, 'timeZone', 'UTC')"""


@dataclass(frozen=True)
class SplitPoints:
    """The boundaries at which skewed groups are split into blocks, in ascending order.

    Each point holds a group's ``keys`` and a position in its sort ``order``. Omitted columns are null and sort first.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    point_type: str = ""
    points: list[dict] = field(default_factory=list)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``_block`` column, which is null for groups that are not split.

        Each block belongs to one group, and block IDs increase with the group's sort order. The first block has an odd
        ID; blocks that start at a split point take the even IDs after it.
        """
        if BLOCK in df.columns:
            return df
        if not self.points:
            return extend(df, **{BLOCK: "int(NULL)"})

        # Unroll the binary search into columns so that it stays inside whole-stage code generation. Each step lists
        # only the split points it can reach, so every point appears in the plan once.
        step_exprs = {"_point": f"struct({', '.join([*self.keys, *self.order])})"}
        position = "0"
        key_matches, lower_bound_matches = [], []
        for stride in binary_search_steps(len(self.points)):
            pivot = f"_cut{stride}"
            candidates = self.points[stride - 1 :: 2 * stride]
            step_exprs[pivot] = (
                f"get({_array_literal(candidates, self.point_type)}, shiftright({position}, {stride.bit_length()}))"
            )
            step_exprs[f"_passed{stride}"] = (
                f"{position} | IF({pivot} <= _point, {stride}, 0)"
            )
            position = f"_passed{stride}"
            key_matches.append(_keys_match_expr(self.keys, "", pivot))
            lower_bound_matches.append(
                f"({position} & {stride}) > 0 AND {key_matches[-1]}"
            )

        block_expr = f"""CASE WHEN {" OR ".join(lower_bound_matches)} THEN 2 * {position}
            WHEN {" OR ".join(key_matches)} THEN 2 * {position} + 1 END"""
        search_df = df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in step_exprs.items())
        )
        return with_expensive_columns(search_df, **{BLOCK: block_expr}).drop(
            *step_exprs
        )

    def gather_distinct(
        self, df: DataFrame, window_order: Sequence[str] | None = None
    ) -> DataFrame:
        """Assign blocks and deduplicate, reusing the shuffle and sort that a window over the blocks already requires.

        Duplicates are rows that match on the keys and on ``window_order``, which defaults to ``order``. Non-null values
        take precedence when duplicates are merged. A repeated split point indicates that the duplicates of one record
        would fill a block; only then does deduplication get an extra shuffle.
        """
        sort_cols = window_order or self.order
        partition_cols = [*self.keys, BLOCK] if self.points else self.keys
        return _deduplicate(
            self.assign(self._thinned(df, sort_cols)).repartition(*partition_cols),
            [*partition_cols, *sort_cols],
        )

    def deal(self, df: DataFrame, row_count: int) -> DataFrame:
        """Repartition into shards of whole blocks and unsplit groups, unless ``_shard`` is already present.

        DataFrames sharded with the same ``row_count`` are co-partitioned. Windows, aggregations and cogroups that
        include the shard in their keys need no further shuffle.
        """
        if SHARD in df.columns:
            return df
        shuffle_partitions = get_shuffle_partitions(df.sparkSession)
        num_tasks = shuffle_partitions * max(
            1, math.ceil(row_count / ROWS_PER_TASK / shuffle_partitions)
        )
        shard_expr = f"int(pmod(xxhash64({', '.join(self.keys)}, {BLOCK}), {num_tasks * SHARDS_PER_TASK}))"
        return extend(self.assign(df), **{SHARD: shard_expr}).repartition(
            num_tasks, SHARD
        )

    def deal_distinct(
        self, df: DataFrame, row_count: int, tiebreakers: Sequence[str] = ()
    ) -> DataFrame:
        """Shard like :meth:`deal` and deduplicate like :meth:`gather_distinct`, also matching on ``tiebreakers``."""
        sort_cols = [*self.order, *tiebreakers]
        return _deduplicate(
            self.deal(self._thinned(df, sort_cols), row_count),
            [SHARD, *self.keys, BLOCK, *sort_cols],
        )

    def _thinned(self, df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        has_repeated_point = any(
            point == next_point for point, next_point in pairwise(self.points)
        )
        return _deduplicate(df, [*self.keys, *sort_cols]) if has_repeated_point else df

    def blocks(self, spark: SparkSession) -> DataFrame:
        """Return one row per block with its group's keys. There are at most two rows per split point."""
        blocks = []
        for index, point in enumerate(self.points):
            group_key = {key: point.get(key) for key in self.keys}
            if not blocks or blocks[-1]["owner"] != group_key:
                blocks.append({"owner": group_key, BLOCK: 2 * index + 1})
            blocks.append({"owner": group_key, BLOCK: 2 * index + 2})
        blocks_literal = _array_literal(
            blocks, f"struct<owner: {self.point_type}, {BLOCK}: int>"
        )
        return spark.sql(f"SELECT inline({blocks_literal})").selectExpr(
            *(f"owner.{key}" for key in self.keys), BLOCK
        )


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    row_count: int | None = None,
) -> SplitPoints:
    """Sample ``df`` to find split points for groups that exceed the block size.

    The input is scanned twice, so pass a table or a materialized result.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    target_blocks = max(
        4 * get_shuffle_partitions(spark), math.ceil(row_count / TARGET_BLOCK_ROWS)
    )
    max_useful_blocks = row_count // int(
        spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS))
    )
    return compute_even_split_points(
        df, keys, sort_cols, row_count, min(target_blocks, max_useful_blocks)
    )


def compute_even_split_points(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    row_count: int,
    num_blocks: int,
) -> SplitPoints:
    """Compute points that split groups larger than ``row_count / num_blocks`` rows into blocks of about that size."""
    num_blocks = min(num_blocks, MAX_BLOCKS, row_count)
    if num_blocks < 2:
        return SplitPoints(tuple(keys), tuple(sort_cols))

    points_df = df.selectExpr(f"struct({', '.join([*keys, *sort_cols])}) AS point")
    point_type = points_df.schema[0].dataType.simpleString()
    sample_df = points_df.sample(
        min(1.0, num_blocks * SAMPLES_PER_BLOCK / row_count), seed=0
    )
    # Take evenly spaced candidates from the sorted sample, keeping only those whose group spans an adjacent candidate.
    adjacent_matches = (
        _keys_match_expr(keys, "p.", f"get(points, i {sign} {SAMPLES_PER_BLOCK})")
        for sign in "-+"
    )
    splits_expr = f"filter(points, (p, i) -> i > 0 AND i % {SAMPLES_PER_BLOCK} = 0 AND ({' OR '.join(adjacent_matches)}))"
    # JSON serialization alters some values, such as malformed strings, so sort the split points after a round trip.
    round_trip_expr = f"from_json(to_json({splits_expr}, {_JSON_OPTIONS}), 'array<{point_type}>', {_JSON_OPTIONS})"
    sorted_df = sample_df.selectExpr("sort_array(collect_list(point)) AS points")
    (splits_json,) = sorted_df.selectExpr(
        f"to_json(sort_array({round_trip_expr}), {_JSON_OPTIONS})"
    ).first()
    return SplitPoints(
        tuple(keys), tuple(sort_cols), point_type, json.loads(splits_json)
    )


def salted_left_join(
    fact_df: DataFrame, dim_df: DataFrame, split_points: SplitPoints
) -> DataFrame:
    """Left-join a dimension table that is unique on ``split_points.keys``, salting hot keys with their block ID.

    Spark broadcasts the dimension table if it is small enough. Otherwise it uses a shuffle join, and only the dimension
    rows of hot keys are replicated, once per block.
    """
    join_keys = list(split_points.keys)
    if not split_points.points:
        return fact_df.join(dim_df, join_keys, "left")
    salted_dim_df = dim_df.join(
        broadcast(split_points.blocks(fact_df.sparkSession)), join_keys, "left"
    )
    salted_fact_df, salted_dim_df = (
        df.fillna({BLOCK: 0}) for df in (split_points.assign(fact_df), salted_dim_df)
    )
    return salted_fact_df.join(salted_dim_df, [*join_keys, BLOCK], "left").drop(BLOCK)


def _deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on ``keys``.

    Unlike ``dropDuplicates``, this sorts by the columns in the order given, so a window can reuse the sort.
    """
    agg_exprs = {
        column: f"first({column}) IGNORE NULLS"
        for column in df.columns
        if column not in keys
    }
    return aggregate_by(df, keys, **agg_exprs) if agg_exprs else df.distinct()


def _array_literal(values: list[dict], element_type: str) -> str:
    return f"from_json({text_literal(json.dumps(values))}, 'array<{element_type}>', {_JSON_OPTIONS})"


def _keys_match_expr(keys: Sequence[str], prefix: str, point: str) -> str:
    return " AND ".join(
        [f"{point} IS NOT NULL", *(f"{point}.{key} <=> {prefix}{key}" for key in keys)]
    )
