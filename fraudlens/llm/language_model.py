"""Stupid Backoff language model scoring (Brants et al., 2007), implemented as a count, a join and a sum.

A word's score is ``count(n-gram) / count(context)`` for the longest observed n-gram ending in it, multiplied by
``backoff`` for each longer unseen n-gram. The unigram fallback is ``(count(word) + 1) / (total words + 1)``. Text is
split on ASCII whitespace, with A-Z lowercased, and n-grams are identified by 64-bit hashes.

1. Tokenize the documents once, into checkpointed blocks of a few megabytes.
2. Explode the blocks into n-grams and hash-partition them into shards. Counts are pre-aggregated within each block, so
   even the most frequent n-gram is shuffled only once per block.
3. Aggregate each shard to build the count table, which is never collected or broadcast.
4. Join the exploded n-grams to the count table by shard.
5. Join the counts back to the blocks and sum the scores per document.

N-grams are packed into one row per block and shard, because a Spark row costs far more than an array element.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from fraudlens.frames import union_by_name
from fraudlens.llm import arrays
from fraudlens.llm.dataflow import (
    limit_arrow_batches,
    sanitize_text,
    checkpoint_to_scratch,
)
from fraudlens.llm.words import extend_ngram_hashes, lower_case_words
from fraudlens.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

ORDER = 3
BACKOFF = 0.4

BLOCK_BYTES = 4 << 20
NGRAMS_PER_SHARD = 2_000_000
# The exploded n-grams are larger than the input text, so process shards in several passes to limit peak disk usage.
NUM_PASSES = 4

_SCORES_SCHEMA = (
    "doc_id long, n_words long, log_score double, perplexity double, n_backoffs long"
)


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts. ``table`` has one row per ``shard``, with sorted ``ngrams`` of all orders and their ``counts``."""

    table: DataFrame
    order: int
    shards: int
    n_words: int


def count_ngrams(docs_df: DataFrame, order: int = ORDER) -> NgramCounts:
    """Count all n-grams of up to ``order`` words in the corpus. N-grams do not cross document boundaries."""
    blocks_df, n_words, shards = _tokenize(docs_df, order)
    count_dfs = [
        checkpoint_to_scratch(_count(exploded_df, at_least=1))
        for exploded_df in _explode_in_passes(blocks_df, order, shards)
    ]
    return NgramCounts(union_by_name(*count_dfs), order, shards, n_words)


def score(
    docs_df: DataFrame, counts: NgramCounts, backoff: float = BACKOFF
) -> DataFrame:
    """Score each row's full ``text`` against n-gram counts from a reference corpus, such as a trusted dataset.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum of natural logarithms), ``perplexity`` and ``n_backoffs``.
    Text that is null or has no words gets a log score of 0 and a null perplexity. Every row is scored, even if its id
    is null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    blocks_df, _, _ = _tokenize(docs_df, counts.order)
    exploded_dfs = _explode_in_passes(blocks_df, counts.order, counts.shards)
    count_dfs = (
        counts.table.filter(f"shard % {NUM_PASSES} = {pass_index}")
        for pass_index in range(NUM_PASSES)
    )
    lookup_dfs = [
        checkpoint_to_scratch(_lookup_counts(exploded_df, counts_df))
        for exploded_df, counts_df in zip(exploded_dfs, count_dfs)
    ]
    return _score_blocks(
        blocks_df,
        union_by_name(*lookup_dfs),
        partial(_score_block, counts.order, backoff, counts.n_words, False),
    )


def score_leave_one_out(
    docs_df: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Like :func:`score`, but score each row against the counts of all other rows, including its duplicates."""
    blocks_df, n_words, shards = _tokenize(docs_df, order)
    # N-grams that occur once have a leave-one-out count of 0, so they can be pruned from the count table.
    exploded_dfs = _explode_in_passes(blocks_df, order, shards)
    lookup_dfs = [
        checkpoint_to_scratch(
            _lookup_counts(exploded_df, _count(exploded_df, at_least=2))
        )
        for exploded_df in exploded_dfs
    ]
    return _score_blocks(
        blocks_df,
        union_by_name(*lookup_dfs),
        partial(_score_block, order, backoff, n_words, True),
    )


def _tokenize(docs_df: DataFrame, order: int) -> tuple[DataFrame, int, int]:
    """Tokenize documents and return the checkpointed blocks, total word count and required number of shards."""
    if order < 1:
        raise ValueError("The order must be at least 1")
    limit_arrow_batches(docs_df.sparkSession)
    texts_df = docs_df.select(
        docs_df.doc_id.cast("long"), sanitize_text().alias("text")
    )
    schema = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, codes binary"
    blocks_df = checkpoint_to_scratch(
        texts_df.mapInArrow(_tokenize_batches, schema).withColumn(
            "block", monotonically_increasing_id()
        )
    )
    n_words = blocks_df.agg(F.sum("n_words")).first()[0] or 0
    shards_per_pass = max(
        math.ceil(order * n_words / (NUM_PASSES * NGRAMS_PER_SHARD)),
        get_shuffle_partitions(docs_df.sparkSession),
    )
    return blocks_df, n_words, NUM_PASSES * shards_per_pass


def _explode_in_passes(
    blocks_df: DataFrame, order: int, shards: int
) -> Iterator[DataFrame]:
    schema = "shard int, block long, ngrams array<long>, counts array<int>"
    return (
        blocks_df.mapInArrow(
            partial(_explode_ngrams, order, shards, pass_index), schema
        )
        for pass_index in range(NUM_PASSES)
    )


def _count(exploded_df: DataFrame, at_least: int) -> DataFrame:
    def count_shard(rows: pa.Table) -> pa.Table:
        ngrams = _flatten_column(rows, "ngrams")
        counts = _flatten_column(rows, "counts").astype(np.int64)
        sort_indices = arrays.argsort_hashes(ngrams.view(np.uint64))
        offsets = arrays.run_offsets(arrays.run_starts(ngrams[sort_indices]))
        totals = arrays.segment_sums(counts[sort_indices], offsets)
        keep_mask = totals >= at_least
        columns = {
            "ngrams": ngrams[sort_indices[offsets[:-1][keep_mask]]],
            "counts": totals[keep_mask],
        }
        list_columns = {
            name: arrays.unflatten_values(values, [0, len(values)])
            for name, values in columns.items()
        }
        return pa.table({"shard": rows["shard"][:1], **list_columns})

    return exploded_df.groupBy("shard").applyInArrow(
        count_shard, "shard int, ngrams array<long>, counts array<long>"
    )


def _lookup_counts(exploded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Look up the ``counts`` of each exploded row's n-grams, defaulting to 0 for those not in the count table."""

    def join_shard(rows: pa.Table, shard_counts: pa.Table) -> pa.Table:
        known_ngrams = np.append(
            _flatten_column(shard_counts, "ngrams"), np.iinfo(np.int64).max
        )
        counts = np.append(_flatten_column(shard_counts, "counts"), 0)
        compressed_counts = []
        for ngrams in (row.values.to_numpy() for row in rows["ngrams"]):
            indices = np.searchsorted(known_ngrams, ngrams)
            compressed_counts.append(
                _compress_ints(
                    np.where(known_ngrams[indices] == ngrams, counts[indices], 0)
                )
            )
        return rows.select(["block", "shard"]).append_column(
            "counts", pa.array(compressed_counts, pa.binary())
        )

    by_shard = exploded_df.groupBy("shard").cogroup(counts_df.groupBy("shard"))
    return by_shard.applyInArrow(join_shard, "block long, shard int, counts binary")


def _score_blocks(
    blocks_df: DataFrame, found: DataFrame, score_block: partial
) -> DataFrame:
    by_block = blocks_df.groupBy("block").cogroup(found.groupBy("block"))
    return by_block.applyInArrow(
        lambda block, counts: score_block(block, counts), _SCORES_SCHEMA
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in arrays.iter_chunk_slices(batch["text"], BLOCK_BYTES)
    ):
        words = lower_case_words(docs["text"])
        yield pa.record_batch(
            {
                "doc_ids": arrays.unflatten_values(docs["doc_id"], [0, len(docs)]),
                "lengths": arrays.unflatten_values(
                    np.diff(words.offsets), [0, len(docs)]
                ),
                "n_words": [len(words.codes)],
                "vocabulary": [words.vocabulary_hashes().tobytes()],
                "codes": [_compress_ints(words.codes)],
            }
        )


def _hash_ngrams(block: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an (order, word) mask of the n-gram end positions in a block, and the non-negative n-gram hashes."""
    word_hashes = np.frombuffer(block["vocabulary"], np.uint64)[
        _decompress_ints(block["codes"])
    ]
    hashes = np.tile(word_hashes, (order, 1))
    for order_index in range(order - 1):
        hashes[order_index + 1, 1:] = extend_ngram_hashes(
            hashes[order_index, :-1], word_hashes[1:]
        )
    valid_mask = (
        arrays.concat_ranges(0, np.array(block["lengths"])) >= np.arange(order)[:, None]
    )
    return valid_mask, (hashes[valid_mask] >> 1).view(np.int64)


def _assign_shards(ngrams: np.ndarray, shards: int) -> np.ndarray:
    """Assign shards by hash range, so that sorting n-grams also sorts them by shard."""
    return (ngrams >> 32) * shards >> 31


def _explode_ngrams(
    order: int, shards: int, wave: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    in_pass = np.arange(shards) % NUM_PASSES == wave
    for block in (block for batch in batches for block in batch.to_pylist()):
        _, ngrams = _hash_ngrams(block, order)
        ngrams = np.sort(ngrams[in_pass[_assign_shards(ngrams, shards)]])
        ngram_offsets = arrays.run_offsets(arrays.run_starts(ngrams))
        ngrams = ngrams[ngram_offsets[:-1]]
        shard_ids = _assign_shards(ngrams, shards).astype(np.int32)
        shard_offsets = arrays.run_offsets(arrays.run_starts(shard_ids))
        yield pa.record_batch(
            {
                "shard": shard_ids[shard_offsets[:-1]],
                "block": np.full(len(shard_offsets) - 1, block["block"]),
                "ngrams": arrays.unflatten_values(ngrams, shard_offsets),
                "counts": arrays.unflatten_values(
                    np.diff(ngram_offsets).astype(np.int32), shard_offsets
                ),
            }
        )


def _score_block(
    order: int,
    backoff: float,
    total: int,
    leave_out: bool,
    rows: pa.Table,
    found: pa.Table,
) -> pa.Table:
    (block,) = rows.to_pylist()
    lengths = np.array(block["lengths"])
    offsets = arrays.lengths_to_offsets(lengths)
    doc_indices = arrays.offsets_to_segment_ids(offsets)
    valid_mask, ngrams = _hash_ngrams(block, order)

    # Concatenated in shard order, the looked-up counts align with the block's distinct n-grams in ascending order.
    distinct_ngram_counts = np.concatenate(
        [
            np.empty(0, np.int64),
            *map(_decompress_ints, found.sort_by("shard")["counts"].to_pylist()),
        ]
    )
    sort_indices = arrays.argsort_hashes(ngrams.view(np.uint64))
    flat_indices = np.flatnonzero(valid_mask)[sort_indices]
    is_new_ngram = arrays.run_starts(ngrams[sort_indices])
    corpus_counts = distinct_ngram_counts[np.cumsum(is_new_ngram) - 1]
    if leave_out:
        in_doc_counts = np.diff(
            arrays.run_offsets(
                is_new_ngram
                | arrays.run_starts(np.tile(doc_indices, order)[flat_indices])
            )
        )
        corpus_counts = np.maximum(
            corpus_counts - np.repeat(in_doc_counts, in_doc_counts), 0
        )
        total = total - lengths[doc_indices]
    counts = np.zeros(valid_mask.shape, np.int64)
    counts.ravel()[flat_indices] = corpus_counts

    ratio = (counts[0] + 1) / (total + 1)
    backoffs = np.zeros(len(doc_indices), np.int64)
    for order_index in range(1, order):
        hits = np.flatnonzero(counts[order_index])
        ratio[hits] = counts[order_index, hits] / np.maximum(
            counts[order_index - 1, hits - 1], counts[order_index, hits]
        )
        backoffs += valid_mask[order_index] & (counts[order_index] == 0)

    log_score = arrays.segment_sums(
        np.log(ratio) + backoffs * math.log(backoff), offsets
    )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_words": lengths,
            "log_score": log_score,
            "perplexity": pa.array(
                np.exp(-log_score / np.maximum(lengths, 1)), mask=lengths == 0
            ),
            "n_backoffs": arrays.segment_sums(backoffs, offsets),
        }
    )


def _flatten_column(rows: pa.Table, column: str) -> np.ndarray:
    return rows[column].combine_chunks().flatten().to_numpy()


def _compress_ints(values: np.ndarray) -> bytes:
    """Encode non-negative integers as a header (count and byte width) followed by zstd-compressed byte planes."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.tobytes()
    return (
        len(values).to_bytes(4)
        + bytes([downcast.itemsize])
        + pa.compress(byte_planes, "zstd", asbytes=True)
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:4])
    width = packed[4]
    byte_planes = np.frombuffer(
        pa.decompress(packed[5:], count * width, "zstd", asbytes=True), np.uint8
    )
    return np.frombuffer(
        byte_planes.reshape(width, count).T.tobytes(), f"u{width}"
    ).astype(np.int64)
