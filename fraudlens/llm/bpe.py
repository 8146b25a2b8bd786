"""Byte-level BPE encoding and decoding of DataFrames using a tokenization automaton. Neither requires a shuffle."""

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fraudlens.llm.arrays import (
    unflatten_bytes,
    unflatten_values,
    flat_bytes,
    flatten_values,
)
from fraudlens.llm.bpe_automaton import TokenAutomaton
from fraudlens.llm.dataflow import limit_arrow_batches, with_text_kernel_column
from fraudlens.llm.vocabulary import Vocabulary, read_vocabulary, resolve_tokenizer_path
from fraudlens.llm.words import ByteLevelSplitter
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)


class Tokenizer:
    """BPE tokenizer compiled from a vocabulary. It is serialized with tasks; its size is independent of the corpus."""

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = TokenAutomaton(vocabulary.tokens, vocabulary.merges)
        self.special_tokens = vocabulary.special_tokens
        self.split = ByteLevelSplitter(list(self.special_tokens))
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary.tokens | self.special_tokens).items()
        }
        self.arc_labels = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words = self.split(texts)
        special_token_ids = pa.array(
            [[token_id] for token_id in self.special_tokens.values()],
            pa.list_(pa.int32()),
        )
        special_indices = pc.index_in(
            words.vocabulary, pa.array(list(self.special_tokens), pa.large_binary())
        )
        word_token_ids = pc.coalesce(
            special_token_ids.take(special_indices),
            self.automaton.encode(words.vocabulary),
        )
        ids, word_offsets = flatten_values(word_token_ids.take(words.codes))
        return unflatten_values(ids, word_offsets[words.offsets])


@lru_cache(maxsize=4)
def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and compile a tokenizer. See :func:`~fraudlens.llm.vocabulary.resolve_tokenizer_path` for the default."""
    return Tokenizer(read_vocabulary(resolve_tokenizer_path(path)))


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``token_ids`` by tokenizing ``text`` without truncation.

    Special tokens in the text are recognised, but none are added. Null or empty text produces no tokens.
    Rows are processed independently: duplicates and other columns are preserved, and empty input gives empty output.
    """
    return with_text_kernel_column(docs, "token_ids", "array<int>", tokenizer.encode)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded`` by converting ``token_ids`` back to text.

    Null and unknown IDs are skipped, and a null list decodes to an empty string. Invalid UTF-8, such as a sequence
    truncated mid-character, is replaced with U+FFFD.
    """
    limit_arrow_batches(df.sparkSession)
    token_bytes = tokenizer.arc_labels

    @arrow_udf("string")
    def decode_tokens(token_ids: pa.Array) -> pa.Array:
        return _decode_paths(token_bytes, token_ids)

    return df.withColumn("decoded", decode_tokens("token_ids"))


def _decode_paths(token_bytes: pa.Array, token_ids: pa.Array) -> pa.Array:
    ids, id_offsets = flatten_values(token_ids)
    ids = ids.fill_null(-1).to_numpy()
    data, byte_offsets = flat_bytes(
        token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    )
    texts = unflatten_bytes(data, byte_offsets[id_offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
