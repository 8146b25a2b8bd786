import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from fraudlens.llm import jobs, mixing
from tests.llm.support import get_executed_plan, add_decoy_columns, words_of
from tests.support import make_df, collect_rows, read_table_rows

SIZED_DOC_SCHEMA = "doc_id long, source string, tokens long"


def collect_mixed_rows(docs, weights, **kwargs):
    return collect_rows(
        mixing.mix_sources(docs, weights, size=col("tokens"), **kwargs).orderBy(
            "doc_id"
        )
    )


def assert_near_targets(rows):
    for source in {row["source"] for row in rows}:
        source_rows = [row for row in rows if row["source"] == source]
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0]["target"])
            <= max(row["size"] for row in source_rows) / 2
        )
        assert (
            max(row["copies"] for row in source_rows)
            - min(row["copies"] for row in source_rows)
            <= 1
        )


def test_excess_over_cap_is_fully_redistributed(spark):
    sizes = {"B": 10, "a": 120, "é": 400, None: 470}
    docs = make_df(
        spark,
        SIZED_DOC_SCHEMA,
        [(n, source, size) for n, (source, size) in enumerate(sizes.items())],
    )
    rows = collect_mixed_rows(docs, mixing.round_robin_weights([5, 2, 1]), budget=1.5)
    # With a budget of 1500, "B" and "a" are capped at 20 and 240. Null would get 5/6 of the rest but is capped at 940.
    assert [row["target"] for row in rows] == pytest.approx([20, 240, 300, 940])
    assert [row["copies"] for row in rows] == [2, 2, 1, 2]


def test_mixes_are_near_targets_monotonic_in_budget_and_plan_independent(
    spark, monkeypatch
):
    rng = random.Random(0)
    docs = make_df(
        spark,
        SIZED_DOC_SCHEMA,
        [(n, rng.choice("aaabc"), rng.randrange(50)) for n in range(60_000)],
    )
    weights = mixing.weights_by_source({"a": 1, "b": 2}, others=0.5)
    small_mix = collect_mixed_rows(docs, weights, budget=0.5)
    large_mix = collect_mixed_rows(docs, weights, budget=0.6)
    assert_near_targets(small_mix)
    assert all(
        small_row["copies"] <= large_row["copies"]
        for small_row, large_row in zip(small_mix, large_mix, strict=True)
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert collect_mixed_rows(docs.repartition(5), weights, budget=0.5) == small_mix


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, "a b"),
        (1, "x", None),
        (2, "y", "a " * 500_000),
        (3, "z", "a"),
        (3, "z", "a"),
        (4, "off", "a"),
    ]
    docs = add_decoy_columns(
        make_df(spark, "doc_id long, source string, text string", rows),
        "size",
        "key",
        "draw",
        "row",
    )
    mixed_df = mixing.mix_sources(
        docs, mixing.weights_by_source({"off": 0}, others=1), budget=3
    )
    result = [
        (row.size, row.target, row.copies, row.key)
        for row in mixed_df.orderBy("doc_id").collect()
    ]
    expected = [
        (2, 4, 2),
        (0, 0, 0),
        (500_000, 1_000_000, 2),
        (1, 4, 2),
        (1, 4, 2),
        (1, 0, 0),
    ]
    assert result == [(*row, "key") for row in expected]
    copy_counts = Counter(
        map(tuple, mixing.explode_copies(mixed_df).select("doc_id", "epoch").collect())
    )
    assert copy_counts == {
        (None, 0): 1,
        (None, 1): 1,
        (2, 0): 1,
        (2, 1): 1,
        (3, 0): 2,
        (3, 1): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_mixed_rows(
            make_df(spark, SIZED_DOC_SCHEMA, []), mixing.round_robin_weights([1])
        )
        == []
    )


def test_job_allocates_150_percent_of_corpus_size_without_sorting(spark, small):
    result = jobs.source_mix(spark, small)
    rows = collect_rows(result)
    sizes = {
        doc["doc_id"]: len(words_of(doc["text"]))
        for doc in read_table_rows(small, "documents")
    }
    assert "Sort" not in get_executed_plan(result)
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    assert all(row["taken"] <= 2 * row["size"] for row in rows)
    assert_near_targets(rows)

    sources = sorted(
        {(row["source"], row["source_size"], row["target"]) for row in rows}
    )
    assert sum(target for _, _, target in sources) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    target_per_weight = max(
        target / (5, 2, 1)[index % 3] for index, (_, _, target) in enumerate(sources)
    )
    for index, (_, size, target) in enumerate(sources):
        assert target == pytest.approx(
            min(2 * size, target_per_weight * (5, 2, 1)[index % 3])
        )
