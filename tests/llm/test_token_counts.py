import random
from itertools import product

import pyarrow as pa
import pytest
import tokenizers

from fraudlens.llm import jobs
from fraudlens.llm.token_counts import count_tokens, load_counter
from fraudlens.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    get_executed_plan,
    add_decoy_columns,
)
from tests.support import read_table_rows


@pytest.fixture(scope="module")
def greedy_count():
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path())
    vocab = tokenizer.get_vocab()

    def count_word_tokens(word: str) -> int:
        start = count = 0
        while start < len(word):
            start = next(
                end
                for end in range(min(len(word), start + 128), start, -1)
                if word[start:end] in vocab
            )
            count += 1
        return count

    def count_text_tokens(text: str | None) -> int:
        parts = (text or "").split("<|endoftext|>")
        words = (
            word
            for part in parts
            for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(part)
        )
        return len(parts) - 1 + sum(map(count_word_tokens, words))

    return count_text_tokens


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_wordpiece_for_random_vocabularies(tmp_path, seed):
    rng = random.Random(seed)
    vocab = {
        rng.choice(["", "##"]) + "".join(rng.choices("abé", k=rng.randint(1, 4)))
        for _ in range(30)
    }
    (tmp_path / "pieces.txt").write_text("\n".join(["[UNK]", *vocab]), encoding="utf-8")
    model = tokenizers.models.WordPiece.from_file(str(tmp_path / "pieces.txt"))
    counter = load_counter(str(tmp_path / "pieces.txt"))
    words = [
        "".join(word)
        for length in range(1, 7)
        for word in product("abé", repeat=length)
    ]
    words += ["".join(rng.choices("abé", k=40)) for _ in range(5)]
    assert counter.count(pa.array(words)).to_pylist() == [
        len(model.tokenize(word)) for word in words
    ]


def test_counts_edge_case_and_long_texts_without_truncation(spark, greedy_count):
    texts = [*EDGE_CASE_TEXTS, "a" * 100_001, "many words in one text " * 100_000]
    counts_df = count_tokens(
        add_decoy_columns(documents(spark, texts), "n_tokens", "words"), load_counter()
    )
    assert counts_df.columns == [
        "doc_id",
        "text",
        "n_tokens",
        "words",
    ] and "Exchange" not in get_executed_plan(counts_df)
    assert collect_column_by_id(counts_df, "n_tokens") == list(map(greedy_count, texts))


def test_handles_empty_table_and_null_or_empty_text(spark):
    assert count_tokens(documents(spark, []), load_counter()).collect() == []
    assert collect_column_by_id(
        count_tokens(documents(spark, [None, ""]), load_counter()), "n_tokens"
    ) == [0, 0]


def test_job_matches_brute_force_greedy_counts(spark, tiny, greedy_count):
    texts = [
        doc["text"]
        for doc in sorted(
            read_table_rows(tiny, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert collect_column_by_id(
        jobs.greedy_token_counts(spark, tiny), "n_tokens"
    ) == list(map(greedy_count, texts))
