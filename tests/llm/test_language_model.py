import math
import random
from collections import Counter

import pytest

from fraudlens.llm import jobs, jobs_sql, language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    make_random_text,
    add_decoy_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df, collect_rows


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    """Count n-grams up to length ``order``. The empty n-gram holds the total word count."""
    return Counter(
        tuple(words[end - length : end])
        for words in map(words_of, texts)
        for end in range(1, len(words) + 1)
        for length in range(min(order, end) + 1)
    )


def score_document(
    doc_id: int | None, text: str | None, counts: Counter, order: int
) -> dict:
    words = words_of(text)
    log_score = 0.0
    n_backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        while len(ngram) > 1 and not counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        smoothing = len(ngram) == 1
        log_score += math.log(
            (counts[ngram] + smoothing) / (counts[ngram[:-1]] + smoothing)
        )
    log_score += n_backoffs * math.log(0.4)
    perplexity = math.exp(-log_score / len(words)) if words else None
    return dict(
        doc_id=doc_id,
        n_words=len(words),
        log_score=log_score,
        perplexity=perplexity,
        n_backoffs=n_backoffs,
    )


def test_score_matches_hand_computed_value_across_backoff_levels(spark):
    counts = language_model.count_ngrams(documents(spark, ["a b c", "a b d", "c d"]))
    (row,) = language_model.score(documents(spark, ["A b c d new"]), counts).collect()
    assert row.log_score == pytest.approx(
        math.log(3 / 9 * 2 / 2 * 1 / 2 * (0.4 * 1 / 2) * (0.4 * 0.4 * 1 / 9))
    )
    assert (row.n_words, row.n_backoffs) == (5, 3)


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_brute_force(spark, order):
    rng = random.Random(order)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_random_text(rng, rng.randrange(60), 8) for _ in range(60)),
            ]
        )
    )
    rows += [(None, "w1 w2 w3"), (20, "w1 w2"), (20, "w1 w2"), (99, "w1 w2 " * 100_000)]
    docs_df = add_decoy_columns(
        make_df(spark, "doc_id long, text string", rows), "block", "shard", "n_words"
    )
    corpus_counts = count_ngrams([text for _, text in rows], order)
    expected = [
        score_document(doc_id, text, corpus_counts - count_ngrams([text], order), order)
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(language_model.score_leave_one_out(docs_df, order)), expected
    )


def test_handles_empty_corpora(spark):
    assert language_model.score_leave_one_out(documents(spark, [])).collect() == []
    empty_counts = language_model.count_ngrams(documents(spark, [None]))
    result_df = language_model.score(documents(spark, ["a b", None]), empty_counts)
    assert_same_rows(
        collect_rows(result_df),
        [score_document(0, "a b", Counter(), 3), score_document(1, None, Counter(), 3)],
    )


def test_job_matches_sql(spark, small):
    assert_matches_sql(
        jobs.backoff_scores(spark, small), small, jobs_sql.LEAVE_ONE_OUT_SCORES_SQL
    )
