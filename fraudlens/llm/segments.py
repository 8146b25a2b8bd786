"""Shingle sets and pigeonhole partitioning (Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact
Set Similarity Joins", 2015).

Sets are grouped into bands by size, and each band partitions the hash space into segments. Two similar sets are
compared in the band of the smaller one. They differ in fewer shingles than :meth:`SegmentPartitioner.steps_needed`, so
if one set allocates that many probe steps to its segments, at most two per segment, the sets must either match exactly
on a segment with one step or be at most one deletion apart on a segment with two.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fraudlens.llm.arrays import splitmix64, sorted_distinct
from fraudlens.llm.words import extend_ngram_hashes, lower_case_words
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

# The low bits of a signature store its band.
BAND_MASK = 63
BAND_RATIO = Fraction(8, 5)
_MAX_SET_SIZE = 1 << 31


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with fewer than ``shingle_words`` words produces one shingle, or none if it has no words.
    """
    words = lower_case_words(texts)
    hashes = words.vocabulary_hashes()[words.codes]
    ngrams_by_length = [hashes[:0], hashes]
    for position in range(1, shingle_words):
        ngrams_by_length.append(
            extend_ngram_hashes(ngrams_by_length[-1][:-1], hashes[position:])
        )
    for start, end in pairwise(words.offsets.tolist()):
        length = min(shingle_words, end - start)
        yield sorted_distinct(ngrams_by_length[length][start : end - length + 1])


class SegmentPartitioner:
    """Partitions shingle sets into size bands and segments for a given Jaccard similarity threshold."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
        self.shared = threshold_ratio.numerator
        self.out_of = threshold_ratio.denominator
        self.band_tops = [1]
        while self.band_tops[-1] < _MAX_SET_SIZE:
            self.band_tops.append(
                math.ceil(self.band_tops[-1] * max(BAND_RATIO, 1 / threshold_ratio))
            )

    def similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return self.out_of * intersection >= self.shared * union

    def bands(self, size: int) -> range:
        """Return the band for a set of this size, plus the band below if it could contain a match."""
        min_match_size = -(-size * self.shared // self.out_of)
        return range(
            bisect_left(self.band_tops, min_match_size),
            bisect_left(self.band_tops, size) + (size > 0),
        )

    def steps_needed(self, size: int, band: int) -> int:
        """Return one more than the maximum number of shingles by which a set can differ from a match in ``band``."""
        return (
            min(size, self.band_tops[band]) * (self.out_of - self.shared) // self.shared
            + 1
        )

    def segments(self, band: int) -> int:
        """Return the band's segment count, with headroom so that each set can skip empty and frequent segments."""
        return self.steps_needed(_MAX_SET_SIZE, band) * 9 // 8 + 3

    def signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return a hash of the set's shingles in each segment."""
        return _make_signatures(self._sums(shingles, band)[1], band)

    def deletions(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment id and that segment's signature with the shingle removed."""
        segment_ids, sums = self._sums(shingles, band)
        return segment_ids, _make_signatures(sums[segment_ids] - shingles, band)

    def _sums(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        n_segments = self.segments(band)
        segment_ids = ((shingles >> 32) * n_segments >> 32).view(np.int64)
        sums = np.arange(n_segments, dtype=np.uint64)
        np.add.at(sums, segment_ids, shingles)
        return segment_ids, sums


def _make_signatures(sums: np.ndarray, band: int) -> np.ndarray:
    return splitmix64(sums).view(np.int64) & ~BAND_MASK | band
