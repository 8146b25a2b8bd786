import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fraudlens.llm import fingerprints, jobs
from fraudlens.llm.fingerprints import fingerprint, with_fingerprint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    get_executed_plan,
    add_decoy_columns,
)
from tests.support import make_df, read_table_rows


def summed_vectors(text: str | None) -> list[int]:
    total = np.zeros(128, np.int64)
    for paragraph, count in Counter(filter(None, (text or "").split("\n"))).items():
        hex_digest = hashlib.sha512(paragraph.encode()).hexdigest()
        total += count * np.array([2 * int(digit, 16) - 15 for digit in hex_digest])
    return total.astype(np.int16).tolist()


def make_numbered_paragraphs(start: int, end: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, end))


def test_fingerprint_sums_paragraph_vectors_with_int16_wraparound(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "again\n" * 30_000,
        make_numbered_paragraphs(0, 5000),
        "x" * 3_000_000,
    ]
    result_df = with_fingerprint(
        add_decoy_columns(documents(spark, texts), "fingerprint", "x", "start")
    )
    assert collect_column_by_id(result_df, "fingerprint") == list(
        map(summed_vectors, texts)
    )
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    original, reordered, duplicated = collect_column_by_id(
        with_fingerprint(documents(spark, ["a\nb", "b\n\na\n", "a\nb\na"])),
        "fingerprint",
    )
    assert original == reordered != duplicated


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    stored_df = documents(spark, ["a\nb\nc"]).select(
        fingerprints.to_hex(fingerprint(col("text"))).alias("hex")
    )
    updated_col = fingerprints.delete(
        fingerprints.insert(fingerprints.from_hex(stored_df.hex), lit("d\ne")), lit("b")
    )
    assert stored_df.select(updated_col).first()[0] == summed_vectors("e\na\nc\nd")


def test_group_fingerprint_matches_concatenated_texts(spark):
    rows = [("one", "a\nb"), ("one", "c"), ("one", None), (None, "c\na"), (None, "b")]
    docs_df = with_fingerprint(make_df(spark, "shard string, text string", rows))
    fingerprints_by_shard = dict(
        fingerprints.aggregate_fingerprints(docs_df, ["shard"]).collect()
    )
    assert fingerprints_by_shard == dict.fromkeys(
        ["one", None], summed_vectors("a\nb\nc")
    )


def test_tanimoto_similarity_estimates_paragraph_overlap(spark):
    pairs = [
        (make_numbered_paragraphs(0, 40), make_numbered_paragraphs(shift, 40 + shift))
        for shift in (0, 4, 20, 40)
    ] + [("", None), ("", "a")]
    df = make_df(spark, "one string, other string", pairs)
    similarities = [
        row[0]
        for row in df.select(
            fingerprints.tanimoto_similarity(*map(fingerprint, (df.one, df.other)))
        ).collect()
    ]
    assert similarities[:4] == pytest.approx([1, 36 / 44, 20 / 60, 0], abs=0.12)
    assert (similarities[0], similarities[4], similarities[5]) == (1, 1, 0) and min(
        similarities
    ) >= 0


def test_job_distinguishes_texts_without_python_udfs_or_shuffles(spark, tiny):
    result_df = jobs.document_fingerprints(spark, tiny)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    multisets = {
        tuple(sorted(filter(None, doc["text"].split("\n"))))
        for doc in read_table_rows(tiny, "documents")
    }
    assert len(set(collect_column_by_id(result_df, "fingerprint"))) == len(multisets)
