"""Split batches of texts into dictionary-encoded words, so each distinct word is processed only once."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Regex, normalizers

from fraudlens.llm.arrays import unflatten_bytes, flat_bytes, splitmix64
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Suffixes that byte-level tokenizers split off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )


def lower_case_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on the separator bytes and lowercase ASCII letters."""
    data, offsets = flat_bytes(texts)
    in_word = ~np.isin(np.arange(256), list(separators))[data]
    after_boundary = np.ones(len(data) + 1, bool)
    after_boundary[1:] = ~in_word
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]
    word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    words = unflatten_bytes(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return Words.of(words, np.searchsorted(np.flatnonzero(is_start), offsets))


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return splitmix64(ngram_hashes * 0x9E3779B97F4A7C15 + word_hashes)


class ByteLevelSplitter:
    """Cuts texts where byte-level BPE tokenizers do, losing no byte.

    A word is a special token, a contraction, a run of white space, or a run of letters, of numbers or of other signs
    together with one space before it.
    """

    def __init__(self, special_tokens: Sequence[bytes] = ()):
        self._kinds = _build_char_class_table()
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def __call__(self, texts: pa.Array) -> Words:
        data, offsets = flat_bytes(texts)
        raw = data.tobytes()
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        char_to_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        special_spans = np.searchsorted(char_to_byte, self._special_spans(raw, offsets))

        # Splitting rules never look across the boundary of a text or a special token.
        is_boundary = np.zeros(len(char_to_byte), bool)
        is_boundary[np.searchsorted(char_to_byte, offsets)] = is_boundary[
            special_spans
        ] = True
        is_start = self._word_starts(code_points, is_boundary)
        for start, end in special_spans.tolist():
            is_start[start + 1 : end] = False

        word_offsets = char_to_byte[is_start]
        return Words.of(
            unflatten_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        if not (self._special and self._special.search(raw)):
            return []
        return [
            match.span()
            for bounds in pairwise(offsets.tolist())
            for match in self._special.finditer(raw, *bounds)
        ]

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds[code_points]
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        # Split the last whitespace character before a word off from the rest of its run.
        is_start[:-2] |= (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:-1]
        )
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start


@cache
def _build_char_class_table() -> np.ndarray:
    """Map code points to character classes using the tokenizers library's own tables, as Unicode versions differ."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        char_classes[np.frombuffer(matched_chars.encode("utf-32-le"), np.uint32)] = (
            char_class
        )
    return char_classes
