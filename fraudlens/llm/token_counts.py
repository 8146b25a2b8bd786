"""Count greedy longest-match word pieces in linear time, without materializing the pieces.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021). Each word is matched against a vocabulary
trie. When the next byte has no edge, matching resumes at the node's failure link, and a precomputed count gives the
number of pieces popped by that transition. Matching never backtracks.
"""

from collections import deque
from collections.abc import Callable, Collection
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudlens.llm.arrays import flat_bytes, segment_sums
from fraudlens.llm.dataflow import with_text_kernel_column
from fraudlens.llm.trie import NO_NODE, Trie
from fraudlens.llm.vocabulary import read_vocabulary, resolve_tokenizer_path
from fraudlens.llm.words import ByteLevelSplitter, Words, lower_case_words
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

# Trie roots for word-initial pieces and continuation pieces.
FIRST, LATER = 0, 1
# Matching is vectorized across words. Once at most this many long words remain, a scalar loop is faster.
MIN_VECTORIZED_WORDS = 64


class PieceCounter:
    """Counts word pieces using a vocabulary's matching automaton and its pre-tokenizer."""

    def __init__(
        self,
        first: Collection[bytes],
        continuations: Collection[bytes],
        split: Callable[[pa.Array], Words],
    ):
        trie = Trie(roots=2)
        terminal_nodes = {
            trie.add(piece, root)
            for root, group in ((FIRST, first), (LATER, continuations))
            for piece in group
        }
        failure_links = [NO_NODE] * len(trie.children)
        pop_counts = [0] * len(trie.children)
        queue = deque([FIRST, LATER])
        while queue:
            parent = queue.popleft()
            for byte, node in trie.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = LATER, 1
                    continue
                link = failure_links[parent]
                count = pop_counts[parent]
                while link != NO_NODE and byte not in trie.children[link]:
                    link, count = failure_links[link], count + pop_counts[link]
                if link != NO_NODE:
                    failure_links[node], pop_counts[node] = (
                        trie.children[link][byte],
                        count,
                    )
        self.split, self.edges = split, trie.edges()
        self.failure = np.array(failure_links, np.int32)
        self.popped = np.array(pop_counts, np.int32)

    def count(self, texts: pa.Array) -> pa.Array:
        words = self.split(texts)
        return pa.array(
            segment_sums(self.count_words(words.vocabulary)[words.codes], words.offsets)
        )

    def count_words(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each word, or 1 for a word that cannot be tokenized."""
        data, offsets = flat_bytes(words)
        counts = np.zeros(len(words), np.int64)
        active = np.arange(len(words))
        positions = offsets[:-1]
        nodes = np.full(len(words), FIRST, np.int32)
        while len(active) > MIN_VECTORIZED_WORDS:
            has_input = positions < offsets[active + 1]
            children = self.edges.follow(nodes, data.take(positions, mode="clip"))
            matched = has_input & (children != NO_NODE)
            counts[active] += np.where(matched, 0, self.popped[nodes])
            nodes = np.where(matched, children, self.failure[nodes])
            counts[active[nodes == NO_NODE]] = 1
            unfinished = (nodes != NO_NODE) & (has_input | (nodes != LATER))
            active = active[unfinished]
            positions = (positions + matched)[unfinished]
            nodes = nodes[unfinished]
        for word_id, position, node in zip(
            active.tolist(), positions.tolist(), nodes.tolist()
        ):
            counts[word_id] = self._finish(
                data[position : offsets[word_id + 1]].tobytes(),
                node,
                int(counts[word_id]),
            )
        return counts

    def _finish(self, suffix: bytes, node: int, count: int) -> int:
        base = self.edges.base.data
        owner = self.edges.owner.data
        child = self.edges.child.data
        failure_links = self.failure.data
        pop_counts = self.popped.data
        position = 0
        while node != NO_NODE and (position < len(suffix) or node != LATER):
            if (
                position < len(suffix)
                and owner[slot := base[node] + suffix[position]] == node
                and child[slot] != NO_NODE
            ):
                node, position = child[slot], position + 1
            else:
                node, count = failure_links[node], count + pop_counts[node]
        return 1 if node == NO_NODE else count


@lru_cache(maxsize=4)
def load_counter(path: str | None = None) -> PieceCounter:
    """Build a counter from a vocabulary; see :func:`~fraudlens.llm.vocabulary.resolve_tokenizer_path` for the default.

    A ``.txt`` file lists uncased word pieces, one per line, with continuation pieces prefixed by ``##``; texts are then
    split on whitespace. Any other file is read as a byte-level BPE tokenizer, whose tokens can match at any position in
    a pre-tokenized word. Greedy counts approximate that tokenizer's counts.
    """
    path = resolve_tokenizer_path(path)
    if path.endswith(".txt"):
        pieces = Path(path).read_bytes().split()
        first = [piece for piece in pieces if not piece.startswith(b"##")]
        return PieceCounter(
            first,
            [piece[2:] for piece in pieces if piece.startswith(b"##")],
            lower_case_words,
        )
    vocabulary = read_vocabulary(path)
    special_tokens = list(vocabulary.special_tokens)
    return PieceCounter(
        [*vocabulary.tokens, *special_tokens],
        vocabulary.tokens,
        ByteLevelSplitter(special_tokens),
    )


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add or replace ``n_tokens``, the greedy token count of each ``text``, without truncation or a shuffle.

    A word that cannot be tokenized counts as one unknown token. Null and empty texts have zero tokens. Rows are
    processed independently: duplicates are kept, other columns pass through, and empty input produces empty output.
    """
    return with_text_kernel_column(docs, "n_tokens", "long", counter.count)
