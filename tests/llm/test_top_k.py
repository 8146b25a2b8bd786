import math
import random

import pytest
from pyspark.sql.functions import col

from fraudlens.llm import jobs, jobs_sql, top_k
from tests.llm.support import assert_matches_sql, add_decoy_columns
from tests.support import make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        scores = [
            (max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for score, vec_id in products
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield query_id, rank, vec_id, score


def search(spark, queries, candidates, k):
    input_dfs = (
        add_decoy_columns(make_df(spark, VECTOR_SCHEMA, rows), "score", "wanted")
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, top_k.top_inner_products(*input_dfs, k).collect()))


@pytest.mark.parametrize(("spread", "k"), [(1, 7), (5000, 3), (30, 500)])
def test_search_matches_brute_force_with_multiple_tiles_and_ties(
    spark, monkeypatch, spread, k
):
    monkeypatch.setattr(top_k, "TILE_VECTORS", 16)
    rng = random.Random(spread)
    rows = [
        (n, [rng.randint(-spread, spread) for _ in range(6)] if n % 3 else [spread] * 6)
        for n in range(-50, 250)
    ]
    assert search(spark, rows[::7], rows, k) == list(
        brute_force_top_k(rows[::7], rows, k)
    )


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    large_value_rows = [
        (5, [2**62, 2**62]),
        (6, [-(2**63), 1]),
        (7, [2**30 + 1, 2**30 + 3]),
        (8, [2**30 + 5, 1]),
    ]
    valid_rows = [(1, []), (2, [3]), (3, [1, 2, 3]), (4, [-1, -1]), *large_value_rows]
    rows = [*valid_rows, valid_rows[2], (None, [1]), (9, None), (10, [1, None])]
    assert search(spark, rows, rows, 7) == list(
        brute_force_top_k(valid_rows, [*valid_rows, valid_rows[2]], 7)
    )


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    single_row = [(1, [1])]
    assert (
        search(spark, [], single_row, 5)
        == search(spark, single_row, [], 5)
        == search(spark, single_row, single_row, 5)
        == []
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.999, -0.001],),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        (None,),
        ([1e300],),
    ]
    quantized_df = make_df(spark, "embedding array<double>", rows).select(
        top_k.quantize(col("embedding"))
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [255, -1],
        None,
        None,
        None,
        None,
        [2**63 - 1],
    ]


def test_job_matches_sql(spark, small):
    assert_matches_sql(
        jobs.nearest_vectors(spark, small), small, jobs_sql.TOP_INNER_PRODUCTS_SQL
    )
