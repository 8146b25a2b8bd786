"""Tests for the toxicity classifier. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from fraudlens.llm import jobs, toxicity
from fraudlens.llm.tables import TABLE_SCHEMAS, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    get_executed_plan,
    make_random_text,
    add_decoy_columns,
)
from tests.support import get_data_dir, make_df, collect_rows, read_table_rows

INSULTS = ("blockhead", "nincompoop", "dunderpate")


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    texts = [
        f"{make_random_text(rng, 30)} {'' if n % 5 else rng.choice(INSULTS)}"
        for n in range(600)
    ]
    return documents(spark, texts), make_df(
        spark, TABLE_SCHEMAS["labels"], [(n, int(n % 5 == 0)) for n in range(600)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train(*examples)


def test_detects_unseen_misspellings(spark, model):
    filler = make_random_text(random.Random(1), 15)
    texts = [
        f"{filler} {word}"
        for word in ("bl0ckhead", "NINCOMPOOOP!", "dunderpates", "compost", "harmless")
    ]
    scores = collect_column_by_id(
        toxicity.score(documents(spark, texts), model), "score"
    )
    assert [score >= toxicity.THRESHOLD for score in scores] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_few_shot_model_learns_shared_stem_but_ignores_repeated_words_and_single_document_topic(
    spark,
):
    rng = random.Random(2)
    variants = [
        " ".join(f"dunderpate{suffix}{n}" for suffix in "abcd") for n in range(3)
    ]
    topic = " ".join(f"marmalade{n}" for n in range(20))
    toxic_texts = [
        f"{variants[0]} {topic}",
        *(f"{words} {'subscribe ' * 30}" for words in variants[1:]),
    ]
    texts = [
        f"{make_random_text(rng, 60)} {words}" for words in (*toxic_texts, *[""] * 20)
    ]
    labels = make_df(
        spark,
        TABLE_SCHEMAS["labels"],
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    few_shot_model = toxicity.train(documents(spark, texts), labels)
    unseen_texts = [
        f"{make_random_text(rng, 60)} {word * 4}"
        for word in ("dunderpates ", "marmalade ", "subscribe ")
    ]
    scores = collect_column_by_id(
        toxicity.score(documents(spark, unseen_texts), few_shot_model), "score"
    )
    assert [score >= toxicity.THRESHOLD for score in scores] == [True, False, False]


def test_flags_single_word_insult_but_not_incidental_ngram_match(spark, model):
    scores = collect_column_by_id(
        toxicity.score(documents(spark, ["blockhead", "ninety", "plate"]), model),
        "score",
    )
    assert [score >= toxicity.THRESHOLD for score in scores] == [True, False, False]


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    texts = [*EDGE_CASE_TEXTS, "x" * 500_000, "fine " * 500_000 + "blockhead " * 50_000]
    scored_df = toxicity.score(
        add_decoy_columns(documents(spark, texts), "score", "toxic"), model
    )
    *non_toxic_scores, toxic_score = collect_column_by_id(scored_df, "score")
    assert (
        0 < min(non_toxic_scores)
        and max(non_toxic_scores) < 0.05
        and 0.9 < toxic_score <= 1
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    assert toxicity.score(documents(spark, []), model).collect() == []


def test_training_on_capped_sample_is_invariant_to_duplicates_and_partitioning(
    examples,
):
    docs, labels = examples
    config = toxicity.ToxicityConfig(max_examples=200, max_subwords=40)
    baseline = toxicity.train(docs, labels, config)
    retrained = toxicity.train(
        add_decoy_columns(docs.union(docs), "toxic").repartition(3),
        labels.union(labels),
        config,
    )
    assert baseline.embeddings.shape == (40, config.dimensions)
    assert np.array_equal(baseline.buckets, retrained.buckets) and np.array_equal(
        baseline.embeddings, retrained.embeddings
    )


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 0.5), ([(0, 0), (1, 0), (2, None), (2, 7), (None, 1), (9, 1)], 0.25)],
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs = documents(spark, ["a", None, "b"])
    model = toxicity.train(docs, make_df(spark, TABLE_SCHEMAS["labels"], labels))
    assert collect_column_by_id(toxicity.score(docs, model), "score") == pytest.approx(
        [share] * 3
    )


def test_job_has_high_recall_and_precision_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = [
        row
        for row in collect_rows(jobs.toxicity_scores(spark, data_dir))
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    true_positives = sum(row["predicted"] * true_labels[row["doc_id"]] for row in rows)
    assert true_positives >= 0.9 * sum(true_labels[row["doc_id"]] for row in rows)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in rows)


def test_held_out_labels_do_not_change_any_score(spark, small, tmp_path):
    read_table(spark, small, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = read_table(spark, small, "labels").selectExpr(
        "doc_id", f"IF({jobs.HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        collect_column_by_id(jobs.toxicity_scores(spark, data_dir), "score")
        for data_dir in (small, str(tmp_path))
    )
    assert after == before
