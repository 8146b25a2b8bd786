import hashlib
import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm import bpe, jobs
from fraudlens.llm.bpe_automaton import TokenAutomaton
from fraudlens.llm.vocabulary import read_vocabulary, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    get_executed_plan,
    add_decoy_columns,
)
from tests.support import make_df, collect_rows, read_table_rows

FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "  ",
    "\n",
    " ",
    "a",
    "é",
    "1",
    "-",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(resolve_tokenizer_path())


def apply_merges_sequentially(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == merge:
                tokens[i : i + 2] = [b"".join(merge)]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_sequential_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) <= 7:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = [bytes([byte]) for byte in range(256)] + tokens[2:]
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    words = [
        bytes(word) for length in range(1, 9) for word in product(b"ab", repeat=length)
    ]
    words += [b"a" * 41, bytes(rng.choices(b"ab", k=200))]
    encoded = automaton.encode(pa.array(words)).to_pylist()
    assert [[vocab[token_id] for token_id in ids] for ids in encoded] == [
        apply_merges_sequentially(word, merges) for word in words
    ]


def test_automaton_has_no_transition_between_mergeable_tokens(library):
    automaton = bpe.load_tokenizer().automaton
    t_id, he_id, the_id = (library.token_to_id(token) for token in ("Ġt", "he", "Ġthe"))
    assert automaton.has_arc(
        automaton.target[[t_id, the_id]], np.array([he_id, the_id])
    ).tolist() == [False, True]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encode_matches_tokenizers_library(library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        bpe.load_tokenizer().encode(pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def test_edge_case_and_long_texts_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200_001,
        " " * 50_000 + "x",
        "many words in one text " * 150_000,
    ]
    docs_df = add_decoy_columns(documents(spark, texts), "token_ids", "decoded", "a.b")
    result_df = bpe.decode(
        bpe.encode(docs_df, bpe.load_tokenizer()), bpe.load_tokenizer()
    )
    assert result_df.columns == docs_df.columns and "Exchange" not in get_executed_plan(
        result_df
    )
    for text, row in zip(texts, collect_rows(result_df), strict=True):
        assert (
            row["token_ids"] == library.encode(text or "", add_special_tokens=False).ids
        )
        assert (row["decoded"], row["a.b"]) == (text or "", "a.b")


def test_decode_replaces_invalid_utf8_and_skips_unknown_ids(spark, library):
    rng = random.Random(0)
    id_sequences = [[rng.randrange(400) for _ in range(12)] for _ in range(200)] + [
        [50256, 60_000, 64]
    ]
    df = make_df(
        spark,
        "doc_id long, token_ids array<int>",
        enumerate([*id_sequences, None, [None, -1, 64]]),
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert collect_column_by_id(bpe.decode(df, bpe.load_tokenizer()), "decoded") == [
        *expected,
        "",
        "a",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), bpe.load_tokenizer()), bpe.load_tokenizer()
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "other.json").write_text(json.dumps({"model": {"type": "Unigram"}}))
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_vocabulary(str(tmp_path / "other.json"))


def test_job_digests_match_tokenizers_library(spark, small, library):
    rows_by_id = {
        row["doc_id"]: row for row in collect_rows(jobs.bpe_round_trip(spark, small))
    }
    for doc in read_table_rows(small, "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        assert rows_by_id.pop(doc["doc_id"]) == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
    assert not rows_by_id
