import random
from fractions import Fraction
from itertools import combinations

import pytest

from fraudlens.llm import jaccard, jobs, jobs_sql, verification
from fraudlens.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_column_by_id,
    documents,
    make_random_text,
    add_decoy_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df, collect_rows


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


def find_similar_pairs(
    texts: list[str | None], shingle_size: int, threshold: float
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    min_similarity = Fraction(str(threshold))
    edges = {}
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        if (
            overlap
            and overlap * min_similarity.denominator
            >= min_similarity.numerator * union_size
        ):
            edges[left, right] = overlap / union_size
    return edges


def find_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = make_random_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def make_near_duplicates(seed: int) -> list[str | None]:
    """Generate successive edits of texts of varied length, so many pairs are near the threshold or cross size bands."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    for size in [*range(1, 40), *range(40, 400, 12)]:
        texts.append(make_random_text(rng, size, vocabulary=rng.choice([6, 100_000])))
        for _ in range(5):
            texts.append(
                apply_random_edits(rng, texts[-1], rng.randrange(2 + size // 25))
            )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("length", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5)])
def test_similar_pairs_and_duplicates_match_brute_force(spark, length, threshold):
    texts = make_near_duplicates(length)
    expected = find_similar_pairs(texts, length, threshold)
    canonical_ids = find_connected_components(
        len(texts), [pair for pair, similarity in expected.items() if similarity == 1]
    )
    edges_df, duplicates = jaccard.similar_pairs(
        documents(spark, texts), length, threshold
    )
    duplicates = dict(duplicates.collect())
    assert duplicates == {
        doc_id: canonical_id
        for doc_id, canonical_id in enumerate(canonical_ids)
        if canonical_id != doc_id
    }
    expected_edges = [
        (*pair, similarity)
        for pair, similarity in expected.items()
        if not duplicates.keys() & pair
    ]
    assert (
        sorted(map(tuple, edges_df.collect())) == expected_edges
        and len(expected_edges) > 100
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_similarity_classes_match_brute_force_when_clusters_span_many_blocks(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    rng, texts = random.Random(1), make_near_duplicates(0)
    for size in (60, 200):
        original = make_random_text(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1, 6)) for _ in range(250)
        ]
    edges = find_similar_pairs(texts, 5, 0.8)
    result_df = jaccard.similarity_classes(
        documents(spark, texts), count_links=count_links
    )
    assert collect_column_by_id(result_df, "component_id") == find_connected_components(
        len(texts), edges
    )
    assert collect_column_by_id(result_df, "n_shingles") == [
        len(shingles(text, 5)) for text in texts
    ]
    if count_links:
        endpoints = [node for pair in edges for node in pair]
        assert collect_column_by_id(result_df, "n_links") == list(
            map(endpoints.count, range(len(texts)))
        )


def test_tile_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    tile_counts = []
    original_forests = verification.forests
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    monkeypatch.setattr(
        verification,
        "forests",
        lambda *args: tile_counts.append(args[0].count()) or original_forests(*args),
    )
    rng = random.Random(2)
    words = make_random_text(rng, 150).split()
    texts = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(3200)
    ]
    assert set(
        collect_column_by_id(
            jaccard.similarity_classes(documents(spark, texts)), "component_id"
        )
    ) == {0}
    assert sum(tile_counts) <= 3 * len(texts) / 16


def test_similarity_threshold_is_inclusive(spark):
    words = make_random_text(random.Random(3), 23).split()
    texts = [" ".join(words), " ".join(words[:20]).upper(), " ".join(words[4:])]
    result_df = jaccard.similarity_classes(documents(spark, texts), 4, 0.85)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 16, 2),
    ]


def test_deduplication_handles_null_and_duplicate_ids_long_texts_and_column_collisions(
    spark,
):
    long_text = make_random_text(random.Random(4), 300_000)
    expected = [
        (None, "a b"),
        (None, "a b"),
        (1, long_text),
        (1, long_text),
        (3, None),
        (4, None),
        (5, ""),
        (6, "c"),
        (6, "d"),
    ]
    decoy_cols = ("size", "digest", "component_id", "id", "private")
    docs_df = add_decoy_columns(
        make_df(
            spark,
            "doc_id long, text string",
            [*expected, (2, f"x {long_text}"), (7, "D")],
        ),
        *decoy_cols,
    )
    assert_same_rows(
        collect_rows(jaccard.drop_near_duplicates(docs_df)),
        [dict(zip(docs_df.columns, row + decoy_cols)) for row in expected],
    )


def test_empty_input_returns_no_similarity_classes(spark):
    assert jaccard.similarity_classes(documents(spark, [])).collect() == []


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    path = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 900)),
        (250, 251),
        (251, 250),
        (260, 260),
    ]
    expected = {
        node: label
        for node, label in enumerate(find_connected_components(1000, edges))
        if label != node
    }
    assert (
        dict(
            connected_components(make_df(spark, "id long, other long", edges)).collect()
        )
        == expected
    )


def test_job_matches_sql(spark, small):
    assert_matches_sql(
        jobs.jaccard_components(spark, small), small, jobs_sql.SHINGLE_COMPONENTS_SQL
    )
