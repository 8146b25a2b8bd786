import random

import pytest

from fraudlens.llm import jobs, jobs_sql
from fraudlens.llm.line_dedup import delete_repeated_runs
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

PASSAGE = make_random_text(random.Random(0), 50)


def remove_repeated_runs(texts: list[str], min_lines: int, min_words: int) -> list[str]:
    """Remove repeated line runs by brute force, checking all runs, not just those around lines chosen by winnowing."""
    seen, results = set(), []
    for lines in (text.split("\n") for text in texts):
        nonblank_indices, deleted_indices = [
            i for i, line in enumerate(lines) if words_of(line)
        ], set()
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(lines[i] for i in nonblank_indices[first : last + 1])
                if run in seen and (
                    len(run) >= min_lines or len(words_of(" ".join(run))) >= min_words
                ):
                    deleted_indices.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in deleted_indices)
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(2, 1), (3, 7), (5, 9)])
def test_winnowing_finds_all_repeated_runs(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        *(make_random_text(rng, n_words) for n_words in (1, 1, 1, 1, 2, 3, 4, 9)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    result_df = delete_repeated_runs(documents(spark, texts), min_lines, min_words)
    assert collect_column_by_id(result_df, "text") == remove_repeated_runs(
        texts, min_lines, min_words
    )


def test_removes_long_duplicates_with_adjacent_matches_and_keeps_short_lines(spark):
    texts = [
        f"menu\nintro\n{PASSAGE}\nsigned",
        f"menu\nother\n{PASSAGE}\nsigned\nend",
        "menu\nintro\nfresh",
    ]
    result_df = delete_repeated_runs(documents(spark, texts))
    assert collect_column_by_id(result_df, "text") == [
        texts[0],
        "menu\nother\nend",
        texts[2],
    ]
    assert collect_column_by_id(result_df, "n_deleted_lines") == [0, 2, 0]


def test_handles_edge_case_long_and_heavily_duplicated_texts(spark):
    long_text = "\n".join(f"line {number}" for number in range(60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"new\n{long_text}",
        "\n".join(["spam"] * 20_000),
        *[PASSAGE] * 3000,
    ]
    expected = [*EDGE_CASE_TEXTS, long_text, "new", "spam", PASSAGE, *[""] * 2999]
    assert (
        collect_column_by_id(delete_repeated_runs(documents(spark, texts)), "text")
        == expected
    )


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [
        (None, PASSAGE),
        (None, PASSAGE),
        (1, f"{PASSAGE}\na"),
        (1, f"{PASSAGE}\na"),
        (1, "b\nc"),
    ]
    decoy_cols = ("document", "runs", "row", "lines", "fingerprint", "a.b")
    docs_df = add_decoy_columns(
        make_df(spark, "doc_id long, text string", rows), "n_deleted_lines", *decoy_cols
    )
    expected = [
        (None, PASSAGE, 0),
        (None, PASSAGE, 0),
        (1, "a", 1),
        (1, "a", 1),
        (1, "b\nc", 0),
    ]
    assert_same_rows(
        collect_rows(delete_repeated_runs(docs_df)),
        [dict(zip(docs_df.columns, row + decoy_cols)) for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(documents(spark, [])).collect() == []


def test_job_matches_sql(spark, small):
    assert_matches_sql(
        jobs.deduplicated_lines(spark, small), small, jobs_sql.LINE_DEDUP_SQL
    )
