"""Tests for the corpus pipeline. The corpus, including its insult, is synthetic test data."""

import random

import pytest

import corpus_pipeline
from fraudlens.llm import bpe
from fraudlens.llm.dataflow import checkpoint_to_scratch
from fraudlens.llm.tables import TABLE_SCHEMAS
from tests.llm.support import (
    collect_column_by_id,
    make_random_text,
    add_decoy_columns,
    words_of,
)
from tests.support import make_df, collect_rows


def write_corpus(spark, data_dir, docs, labels) -> str:
    make_df(spark, TABLE_SCHEMAS["documents"], docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, TABLE_SCHEMAS["labels"], labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        n: f"{make_random_text(rng, 80)}{' nincompoop' * 3 * (n % 10 == 0)}"
        for n in range(300)
    }
    texts |= {
        300: texts[1],
        301: f"own line\n{texts[2]}",
        302: f"{texts[3]} more",
        303: None,
        304: "",
    }
    texts |= {305: make_random_text(rng, 1000)}
    rows = [
        (n, text, None, ("a", "b", "c", None)[n % 4], len(text or ""))
        for n, text in texts.items()
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 10 == 0)) for n in range(200)]
    )
    decoy_columns = (
        "score",
        "size",
        "copies",
        "original",
        "n_deleted_lines",
        "token_ids",
        "decoded",
        "lossless",
    )
    docs = add_decoy_columns(
        make_df(spark, TABLE_SCHEMAS["documents"], [*rows, rows[5]]), *decoy_columns
    )

    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_to_scratch(stage(spark, docs, data_dir))
        results.append(collect_rows(docs.orderBy("doc_id")))
    non_toxic, line_deduped, doc_deduped, mixed, _ = (
        {row["doc_id"]: row for row in result} for result in results
    )

    assert texts.keys() - non_toxic.keys() == set(range(0, 300, 10))
    assert non_toxic.keys() - line_deduped.keys() == {300}
    assert (line_deduped[301]["text"], line_deduped[301]["n_chars"]) == ("own line", 8)
    assert all(row == non_toxic[n] for n, row in line_deduped.items() if n != 301)
    assert line_deduped.keys() - doc_deduped.keys() == {302}
    assert all(
        row == line_deduped[n] and row["score"] == "score" for n, row in mixed.items()
    )
    words_before, words_after = (
        sum(len(words_of(row["text"])) for row in result) for result in results[2:4]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    decoded_df = bpe.decode(docs, bpe.load_tokenizer()).orderBy("doc_id")
    assert [row["decoded"] for row in collect_rows(decoded_df)] == [
        row["text"] or "" for row in results[3]
    ]
    assert all(row["lossless"] for row in results[4])


def test_text_that_fails_token_round_trip_is_kept_and_flagged(spark, tmp_path):
    # The last text is deliberately invalid UTF-8.
    raw_df = make_df(
        spark,
        "doc_id long, text binary",
        enumerate([None, "café".encode(), b"caf\xe9"]),
    )
    docs = add_decoy_columns(
        raw_df.selectExpr("doc_id", "string(text) AS text"), "lang", "source"
    )
    assert collect_column_by_id(
        corpus_pipeline.encode(spark, docs, str(tmp_path)), "lossless"
    ) == [True, True, False]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "lossless",
    ]
    assert result.collect() == []


def test_drop_toxic_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    rows = [(1, "some words", "en", "a", 10)]
    data_dir = write_corpus(spark, tmp_path, rows, [])
    assert (
        corpus_pipeline.drop_toxic(
            spark, make_df(spark, TABLE_SCHEMAS["documents"], rows), data_dir
        ).count()
        == 1
    )
