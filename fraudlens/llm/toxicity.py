"""Toxicity classifier that applies a linear softmax layer to mean-pooled subword embeddings.

Subwords are character n-grams, so an unseen misspelling shares most of its embeddings with the original word.
Toxic content is often a few words among hundreds, and a model that embeds every n-gram overfits to the rest.
Spark therefore first selects the subwords significantly associated with toxicity. Only those get an embedding; all
others map to the zero vector. The embeddings and softmax layer are then trained jointly in NumPy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, greatest, lit, ln, pmod, xxhash64

from fraudlens.frames import aggregate_by
from fraudlens.llm.arrays import iter_chunk_slices, unflatten_values, flatten_values
from fraudlens.llm.dataflow import (
    limit_arrow_batches,
    sanitize_text,
    checkpoint_to_scratch,
    with_text_kernel_column,
)
from fraudlens.llm.subwords import (
    BUCKETS,
    EmbeddingBags,
    Subwords,
    fit_softmax,
    softmax,
)
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

THRESHOLD = 0.3
_COUNTING_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. ``max_examples`` caps the labelled rows used and ``max_subwords`` caps the embedding table.

    Together they bound the data fitted in a single process: at most one value per example and subword, and no raw text.
    """

    max_examples: int = 20_000
    max_subwords: int = 2048
    # Minimum toxic-to-clean frequency ratio and G statistic (p < 0.0001) for selecting a subword.
    min_lift: float = 5.0
    min_evidence: float = 15.14
    # A subword that is frequent in only one text reflects that text's topic rather than toxicity.
    min_toxic_texts: int = 2
    # Pad each mean with zero vectors (this fraction of the median example size) so one n-gram can't skew a short text.
    padding: float = 0.25
    dimensions: int = 16
    steps: int = 300
    decay: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Model:
    """Trained classifier. Row ``i`` of ``embeddings`` is the vector for subwords that hash to ``buckets[i]``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    padding: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        subwords = Subwords.of(texts)
        rows = self._rows[subwords.buckets]
        # Mean pooling is linear, so apply the output layer once per embedding instead of once per text.
        logits = self.embeddings @ self.output
        pooled_logits = [
            subwords.means(np.append(class_logits, 0)[rows], self.padding)
            for class_logits in logits.T
        ]
        return pa.array(softmax(self.bias + np.column_stack(pooled_logits))[:, 1])

    @cached_property
    def _rows(self) -> np.ndarray:
        return _build_bucket_lookup(self.buckets)


def train(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> Model:
    """Train using only the full ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Above ``config.max_examples``, examples are sampled deterministically by id hash. Null text is treated as empty, and
    repeated ids are deduplicated to their maximum label and text. Unless both classes are present, the model predicts
    the smoothed toxic rate for every text, which is 0.5 if there are no examples.
    """
    limit_arrow_batches(docs.sparkSession)
    examples = _sample_training_examples(docs, labels, config)
    buckets = _select_informative_buckets(examples, config)
    schema = "doc_id long, toxic int, size long, rows array<int>, counts array<int>"
    table = (
        examples.mapInArrow(partial(_build_embedding_bags, buckets), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    (rows, offsets), (counts, _) = (
        flatten_values(table[name].combine_chunks()) for name in ("rows", "counts")
    )
    sizes = table["size"].to_numpy()
    padding = config.padding * float(np.median(sizes)) if len(sizes) else 0.0
    bags = EmbeddingBags(
        rows.to_numpy(),
        counts.to_numpy() / np.repeat(sizes + padding, np.diff(offsets)),
        offsets,
    )
    steps = config.steps if len(buckets) else 0
    fitted_params = fit_softmax(
        bags,
        table["toxic"].to_numpy(),
        len(buckets),
        config.dimensions,
        steps,
        config.decay,
        config.seed,
    )
    return Model(buckets, *fitted_params, padding)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add or replace ``score``, the probability that the full, untruncated ``text`` is toxic. Does not shuffle.

    Null or empty text scores the same as text with no informative subwords. Rows are scored independently: duplicates
    are kept, other columns pass through, and empty input gives empty output.
    """
    return with_text_kernel_column(docs, "score", "double", model.probabilities)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig
) -> DataFrame:
    valid_labels = aggregate_by(
        labels.filter("toxic IN (0, 1)"),
        ["bigint(doc_id) AS doc_id"],
        toxic="int(max(toxic))",
    )
    valid_labels = checkpoint_to_scratch(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_key = pmod(xxhash64("doc_id", lit(config.seed)), lit(1 << 52)) / (1 << 52)
    # Pre-filter so the single task that takes the smallest keys doesn't have to read every row.
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() <= 2 * config.max_examples + 100
    )
    sampled = candidates.orderBy(sample_key, "doc_id").limit(config.max_examples)
    texts = docs.select(docs.doc_id.cast("long"), sanitize_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return checkpoint_to_scratch(
        aggregate_by(texts, ["doc_id", "toxic"], text="max(text)")
    )


def _select_informative_buckets(
    examples: DataFrame, config: ToxicityConfig
) -> np.ndarray:
    """Select the buckets most associated with toxicity, using the two-corpus G-test (Rayson and Garside, 2000).

    Frequencies are counted over each text's distinct words. Each variant of an insult therefore adds evidence for the
    shared stem, repeated lines add none, and incidental words in a long text are not overweighted.
    """
    task_counts = examples.mapInArrow(
        _count_buckets, "bucket long, clean int, toxic int, toxic_texts int"
    )
    counts = checkpoint_to_scratch(
        aggregate_by(
            task_counts,
            ["bucket"],
            **{name: f"sum({name})" for name in task_counts.columns[1:]},
        )
    )
    total_toxic, total_clean = counts.selectExpr("sum(toxic)", "sum(clean)").first()
    if not total_toxic or not total_clean:
        return np.array([], np.int64)

    def deviance(observed: Column, class_total: int) -> Column:
        expected = (counts.toxic + counts.clean) * (
            class_total / (total_toxic + total_clean)
        )
        return 2 * observed * ln(greatest(observed, lit(1)) / expected)

    g_statistic = deviance(counts.toxic, total_toxic) + deviance(
        counts.clean, total_clean
    )
    informative = counts.filter(
        (counts.toxic_texts >= config.min_toxic_texts)
        & (counts.toxic / total_toxic > config.min_lift * counts.clean / total_clean)
        & (g_statistic >= config.min_evidence)
    )
    top_buckets = informative.orderBy(g_statistic.desc(), "bucket").limit(
        config.max_subwords
    )
    return np.array([row.bucket for row in top_buckets.collect()], np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each bucket's clean and toxic occurrences in a partition, and the toxic texts that contain it."""
    occurrences = np.zeros((BUCKETS, 2), np.int32)
    toxic_texts = np.zeros(BUCKETS, np.int32)
    for examples in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], _COUNTING_CHUNK_BYTES)
    ):
        subwords = Subwords.of(examples["text"])
        text_indices, buckets, counts = subwords.bags(
            np.ones(len(subwords.buckets), bool), count_repeats=False
        )
        labels = examples["toxic"].to_numpy()[text_indices]
        np.add.at(occurrences.ravel(), 2 * buckets + labels, counts.astype(np.int32))
        np.add.at(toxic_texts, buckets[labels == 1], np.int32(1))
    seen = np.flatnonzero(occurrences[:, 0] | occurrences[:, 1])
    yield pa.record_batch(
        {
            "bucket": seen,
            "clean": occurrences[seen, 0],
            "toxic": occurrences[seen, 1],
            "toxic_texts": toxic_texts[seen],
        }
    )


def _build_embedding_bags(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bucket_to_row = _build_bucket_lookup(buckets)
    for examples in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        subwords = Subwords.of(examples["text"])
        text_indices, matched_buckets, counts = subwords.bags(
            bucket_to_row[subwords.buckets] >= 0
        )
        offsets = np.searchsorted(text_indices, np.arange(len(examples) + 1))
        yield pa.record_batch(
            {
                "doc_id": examples["doc_id"],
                "toxic": examples["toxic"],
                "size": pa.array(subwords.sizes(), pa.int64()),
                "rows": unflatten_values(
                    bucket_to_row[matched_buckets].astype(np.int32), offsets
                ),
                "counts": unflatten_values(counts.astype(np.int32), offsets),
            }
        )


def _build_bucket_lookup(buckets: np.ndarray) -> np.ndarray:
    """Map each bucket to its row in the embedding table, or -1 if it has none."""
    bucket_to_row = np.full(BUCKETS, -1, np.min_scalar_type(-len(buckets) - 1))
    bucket_to_row[buckets] = np.arange(len(buckets))
    return bucket_to_row
