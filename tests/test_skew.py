import random
from collections import Counter
from itertools import accumulate

import pytest

from fraudlens.operators.ordered import (
    compute_cumulative_counts,
    is_quantile_row,
    with_running_aggregates,
)
from fraudlens.operators.series import DenseSeries
from fraudlens.operators.skew import (
    BLOCK,
    SplitPoints,
    find_split_points,
    salted_left_join,
)
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "key string, position bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: a third share one hot key and another third have a null key."""
    rng = random.Random(1)
    keys = ["it's ${hot}", None, None]
    return [
        (
            keys[position % 3] if position % 3 < 2 else f"cold {rng.randrange(200)}",
            position,
            rng.choice([None, *range(-9, 99)]),
        )
        for position in rng.sample(range(3000), 3000)
    ]


def compute_expected_running_aggregates(rows):
    for key in {row[0] for row in rows}:
        group = sorted(row[1:] for row in rows if row[0] == key)
        values = [value for _, value in group]

        def accumulate_non_null(agg_func):
            return list(
                accumulate(
                    values,
                    lambda acc, x: (
                        acc if x is None else x if acc is None else agg_func((acc, x))
                    ),
                )
            )

        for (position, value), running_sum, running_max in zip(
            group, accumulate_non_null(sum), accumulate_non_null(max)
        ):
            yield {
                "key": key,
                "position": position,
                "value": value,
                "sum": running_sum,
                "max": running_max,
                "rows": len(group),
            }


def test_hot_keys_are_split_into_balanced_blocks(spark, rows, small_blocks):
    df = make_df(spark, SCHEMA, rows)
    assigned_rows = collect_rows(
        find_split_points(df, ["key"], ["position"]).assign(df)
    )
    block_sizes = Counter((row["key"], row[BLOCK]) for row in assigned_rows)
    assert max(block_sizes.values()) < len(rows) / 15
    assert all(
        block is None for key, block in block_sizes if key and key.startswith("cold")
    )


def test_running_aggregates(spark, rows, any_blocks):
    df = make_df(spark, SCHEMA, rows)
    split_points = find_split_points(df, ["key"], ["position"])
    result_df = with_running_aggregates(
        df,
        split_points,
        sums={"sum": "value"},
        maxima={"max": "value"},
        totals={"rows": "1"},
    )
    assert_same_rows(collect_rows(result_df), compute_expected_running_aggregates(rows))


def test_running_aggregates_are_independent_of_split_points(spark, rows):
    points = [
        {"position": 7},
        {"position": 7},
        {"position": 8},
        {"position": 10**9},
        {"key": "absent"},
    ]
    points += [{"key": "cold 5", "position": -1}, {"key": "cold 6", "position": 1500}]
    split_points = SplitPoints(
        ("key",), ("position",), "struct<key:string,position:bigint>", points
    )
    result_df = with_running_aggregates(
        make_df(spark, SCHEMA, rows),
        split_points,
        sums={"sum": "value"},
        maxima={"max": "value"},
        totals={"rows": "1"},
    )
    assert_same_rows(collect_rows(result_df), compute_expected_running_aggregates(rows))


def test_salted_join_does_not_drop_or_duplicate_rows(spark, rows, any_blocks):
    df = make_df(spark, SCHEMA, rows)
    names_by_key = {"it's ${hot}": "busy", "cold 1": "quiet", "unused": "spare"}
    joined_df = salted_left_join(
        df,
        make_df(spark, "key string, name string", names_by_key.items()),
        find_split_points(df, ["key"], ["position"]),
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (*row, names_by_key.get(row[0])) for row in rows
    )


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (1500, 2)])
def test_deduplication_adds_a_shuffle_only_for_heavily_duplicated_rows(
    spark, rows, small_blocks, copies, shuffles
):
    df = make_df(spark, SCHEMA, rows + rows[:1] * copies)
    distinct_df = find_split_points(df, ["key"], ["position"]).gather_distinct(df)
    assert (
        distinct_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == shuffles
    )
    assert distinct_df.count() == len(rows)


def test_invalid_utf8_strings_are_ranked_exactly(spark, small_blocks):
    # Synthetic byte sequences. Most are invalid UTF-8, which JSON cannot represent.
    df = spark.range(0, 65536, 50).selectExpr(
        "id", "string(unhex(lpad(hex(id), 4, '0'))) AS text"
    )
    ranked_df = with_running_aggregates(
        df, find_split_points(df, [], ["text"]), sums={"place": "1"}
    )
    assert ranked_df.filter("place <> id / 50 + 1").count() == 0


def test_exact_quantiles_with_ties(spark, rows, any_blocks):
    counts_df = compute_cumulative_counts(
        make_df(spark, SCHEMA, rows), ["key"], "value"
    )
    values_by_key = {
        key: sorted(row[2] for row in rows if row[0] == key and row[2] is not None)
        for key, *_ in rows
    }
    expected = {
        key: values[-(-len(values) * 9 // 10) - 1]
        for key, values in values_by_key.items()
        if values
    }
    assert Counter(
        counts_df.filter(is_quantile_row(9, 10)).select("key", "value").collect()
    ) == Counter(expected.items())


def test_run_length_continues_across_block_boundaries(spark):
    series = DenseSeries(
        make_df(spark, "period bigint, calls int", [(-5, 0), (3, 1), (70_000, 0)]),
        calls=0,
    )
    assert series.cuts.points
    run_lengths_df = (
        series.with_run_length("calls = 0")
        .filter("period IN (-5, 2, 3, 4, 70000)")
        .select("period", "run_length")
    )
    assert dict(run_lengths_df.collect()) == {-5: 1, 2: 8, 3: 0, 4: 1, 70_000: 69_997}
