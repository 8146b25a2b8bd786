"""Hashed bag-of-subwords features and a softmax classifier over their mean embedding (Joulin et al., 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudlens.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from fraudlens.llm.words import (
    WHITE_SPACE,
    Words,
    extend_ngram_hashes,
    lower_case_words,
)
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 23
BUCKETS = 1 << BUCKET_BITS
# Symbols such as @, $ and * are not separators because they are often substituted for letters.
SEPARATORS = WHITE_SPACE + b'.,;:!?"()[]{}<>'


@dataclass(frozen=True)
class Subwords:
    """Hashed subwords for a batch of texts. Distinct word ``i`` maps to ``buckets[offsets[i]:offsets[i + 1]]``."""

    words: Words
    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Subwords":
        """Extract and hash lowercase subwords: each word itself and the character n-grams of ``<word>``."""
        words = lower_case_words(pc.utf8_lower(texts), SEPARATORS)
        delimited_words = pc.binary_join_element_wise(
            "<", words.vocabulary.cast(pa.string()), ">", ""
        )
        utf32_bytes = (
            flat_bytes(delimited_words)[0].tobytes().decode().encode("utf-32-le")
        )
        code_points = np.frombuffer(
            utf32_bytes + bytes(4 * NGRAM_LENGTHS.stop), np.uint32
        ).astype(np.uint64)
        starts = lengths_to_offsets(pc.utf8_length(delimited_words).to_numpy())
        n_chars = starts[-1]
        remaining_chars = np.repeat(starts[1:], np.diff(starts)) - np.arange(n_chars)

        buckets = np.zeros((n_chars, 1 + len(NGRAM_LENGTHS)), np.int32)
        is_valid = np.zeros(buckets.shape, bool)
        buckets[starts[:-1], 0], is_valid[starts[:-1], 0] = (
            words.vocabulary_hashes() >> (64 - BUCKET_BITS),
            True,
        )
        ngrams = code_points[:n_chars]
        for length in range(2, NGRAM_LENGTHS.stop):
            ngrams = extend_ngram_hashes(
                ngrams, code_points[length - 1 : length - 1 + n_chars]
            )
            if length in NGRAM_LENGTHS:
                column = 1 + NGRAM_LENGTHS.index(length)
                buckets[:, column], is_valid[:, column] = (
                    ngrams >> (64 - BUCKET_BITS),
                    remaining_chars >= length,
                )
        subword_counts = 1 + sum(
            np.maximum(np.diff(starts) - length + 1, 0) for length in NGRAM_LENGTHS
        )
        return cls(words, buckets[is_valid], lengths_to_offsets(subword_counts))

    def sizes(self) -> np.ndarray:
        """Return the number of subwords in each text."""
        return segment_sums(np.diff(self.offsets)[self.words.codes], self.words.offsets)

    def means(self, values: np.ndarray, padding: float) -> np.ndarray:
        """Average ``values`` (aligned with ``buckets``) and ``padding`` zeros per text. Texts without words get 0."""
        sums = segment_sums(
            segment_sums(values, self.offsets)[self.words.codes], self.words.offsets
        )
        return sums / np.maximum(self.sizes() + padding, 1)

    def bags(
        self, mask: np.ndarray, count_repeats: bool = True
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, buckets and counts for the entries of ``buckets`` selected by ``mask``, sorted by text.

        If ``count_repeats`` is false, each word is counted at most once per text.
        """
        buckets = self.buckets[mask]
        offsets = lengths_to_offsets(mask)[self.offsets]
        text_word_keys, word_counts = np.unique(
            offsets_to_segment_ids(self.words.offsets) << 32 | self.words.codes,
            return_counts=True,
        )
        text_ids = text_word_keys >> 32
        word_ids = text_word_keys & 0xFFFFFFFF
        lengths = np.diff(offsets)[word_ids]
        flat_indices = (
            np.repeat(text_ids, lengths) * BUCKETS
            + buckets[concat_ranges(offsets[word_ids], lengths)]
        )
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        counts = np.bincount(
            inverse, np.repeat(word_counts, lengths) if count_repeats else None
        )
        return flat_indices >> BUCKET_BITS, flat_indices & (BUCKETS - 1), counts


@dataclass(frozen=True)
class EmbeddingBags:
    """Sparse CSR matrix. Text ``i`` has embedding ``rows`` and weights (``shares``) at ``offsets[i]:offsets[i + 1]``."""

    rows: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray


def fit_softmax(
    bags: EmbeddingBags,
    labels: np.ndarray,
    n_rows: int,
    dimensions: int,
    steps: int,
    weight_decay: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly fit embeddings, output weights and biases using Adam on cross-entropy loss with weight decay."""
    rng = np.random.default_rng(seed)
    example_ids = offsets_to_segment_ids(bags.offsets)
    targets = np.eye(2)[labels]
    # An informative subword is a tiny fraction of its text. Scale by the median weight so one step size works well.
    scale = np.median(bags.shares) if len(bags.shares) else 1.0
    features = bags.shares / scale
    embeddings = rng.normal(0, 0.01, (n_rows, dimensions))
    output_weights = rng.normal(0, 0.1, (dimensions, 2))
    bias = np.log(targets.sum(axis=0) + 1)

    parameters = [embeddings, output_weights, bias]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        # Averaging is linear, so applying the output layer to the embeddings first gives the same logits at lower cost.
        class_scores = (embeddings @ output_weights).T
        logits = bias + np.column_stack(
            [
                segment_sums(row[bags.rows] * features, bags.offsets)
                for row in class_scores
            ]
        )
        errors = softmax(logits) - targets
        score_grads = np.column_stack(
            [
                np.bincount(bags.rows, error[example_ids] * features, n_rows)
                for error in errors.T
            ]
        )
        gradients = [
            score_grads @ output_weights.T + weight_decay * embeddings,
            embeddings.T @ score_grads + weight_decay * output_weights,
            errors.sum(axis=0),
        ]
        learning_rate = 0.05 * (1 - (step - 1) / steps)
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                learning_rate
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return embeddings / scale, output_weights, bias


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
