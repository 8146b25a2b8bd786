"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). Construction starts with a
single state that has a self-loop for each byte. Each merge ``u + v`` then updates the arcs (transitions):

* for every arc ``u``, add an arc ``uv`` from the same source state to the target of ``v``, and
* redirect the ``u`` arcs to a new copy of their target state, without the arc ``v`` (or ``uv``, if ``u == v``).

Each word matches exactly one path, whose arc labels are its tokens. All arcs with the same label share a target state,
so the transition table only needs to store each state's missing arcs. With a suitable column order, these form a few
intervals.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from fraudlens.llm.arrays import unflatten_values, flat_bytes
from fraudlens.llm.trie import NO_NODE, Trie
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

START_STATE = 0
NO_TOKEN = -1
# Processing is vectorized across words, one byte per step. With this many words or fewer left, scalar loops are faster.
MIN_VECTORIZED_WORDS = 24


class TokenAutomaton:
    """Compiled DFA tables for a vocabulary. Their size depends only on the merges."""

    def __init__(
        self, tokens: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        alphabet, merge_rules = _resolve_token_ids(tokens, merges)
        self.width = max(tokens.values()) + 1

        # State n is the copy created by the n-th merge.
        target = [START_STATE] * self.width
        parent_states = [START_STATE]
        for left, right, merged in merge_rules:
            target[merged] = target[right]
            parent_states.append(target[left])
            target[left] = len(parent_states) - 1
        self.target = np.array(target)
        self.column, removed_intervals = _number_arcs(alphabet, merge_rules, self.width)
        self.gap_starts, self.gap_ends = _find_missing_arcs(
            np.array(parent_states), removed_intervals, self.width
        )

        # A merge is unreachable if earlier merges leave no path through its token pair. Its token then has no arc.
        is_applicable = self.has_arc(
            np.array(parent_states[1:], int),
            np.array([right for _, right, _ in merge_rules], int),
        )
        reachable_tokens = set(alphabet)
        for (left, right, merged), applies in zip(merge_rules, is_applicable.tolist()):
            if applies and left in reachable_tokens and right in reachable_tokens:
                reachable_tokens.add(merged)
        self._index_labels(
            {
                label: token
                for label, token in tokens.items()
                if token in reachable_tokens
            }
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        flat_indices = states * self.width + self.column[tokens]
        return (
            flat_indices
            >= self.gap_ends[np.searchsorted(self.gap_starts, flat_indices, "right")]
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token IDs, in time linear in the total length of the words."""
        data, offsets = flat_bytes(words)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        last_tokens = self._longest_labels(data, is_start)
        self._choose_arcs(last_tokens, is_start)
        token_ends = np.flatnonzero(self._trace_back(last_tokens, is_start))
        return unflatten_values(
            last_tokens[token_ends], np.searchsorted(token_ends, offsets)
        )

    def _index_labels(self, label_to_id: Mapping[bytes, int]) -> None:
        trie = Trie()
        nodes = [trie.add(label) for label in label_to_id]
        self.edges = trie.edges()
        self.token_at = np.full(len(trie.children) + 1, NO_TOKEN, np.int32)
        self.token_at[nodes] = list(label_to_id.values())
        self.length = np.zeros(self.width, np.int32)
        self.longest_suffix = np.full(self.width, NO_TOKEN, np.int32)
        for label, token in label_to_id.items():
            suffix_ids = (
                label_to_id[label[start:]]
                for start in range(1, len(label))
                if label[start:] in label_to_id
            )
            self.length[token], self.longest_suffix[token] = len(label), next(
                suffix_ids, NO_TOKEN
            )

    def _longest_labels(self, data: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each byte position."""
        longest_tokens = np.empty(len(data), np.int32)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(positions):
            nodes = self.edges.follow(nodes, data[positions])
            tokens = self.token_at[nodes]
            longest_tokens[positions[tokens != NO_TOKEN]] = tokens[tokens != NO_TOKEN]
            is_active = (nodes != NO_NODE) & ~is_start[positions + 1]
            positions = positions[is_active] + 1
            nodes = nodes[is_active]
        return longest_tokens

    def _choose_arcs(self, last_tokens: np.ndarray, is_start: np.ndarray) -> None:
        """Shorten each position's token in place to the unique suffix that has an arc from the preceding state."""
        positions = np.flatnonzero(is_start[:-1])
        while (
            len(positions := positions[~is_start[positions + 1]] + 1)
            > MIN_VECTORIZED_WORDS
        ):
            unresolved = positions
            while len(unresolved):
                starts = unresolved + 1 - self.length[last_tokens[unresolved]]
                states = np.where(
                    is_start[starts], START_STATE, self.target[last_tokens[starts - 1]]
                )
                unresolved = unresolved[~self.has_arc(states, last_tokens[unresolved])]
                last_tokens[unresolved] = self.longest_suffix[last_tokens[unresolved]]
        for position in positions.tolist():
            self._choose_arcs_of_one_word(position, last_tokens.data, is_start.data)

    def _choose_arcs_of_one_word(
        self, position: int, last_tokens: memoryview, is_start: memoryview
    ) -> None:
        length = self.length.data
        target = self.target.data
        column = self.column.data
        gap_starts = self.gap_starts.data
        gap_ends = self.gap_ends.data
        longest_suffix = self.longest_suffix.data
        while not is_start[position]:
            token = last_tokens[position]
            start = position + 1 - length[token]
            flat_index = (
                START_STATE if is_start[start] else target[last_tokens[start - 1]]
            ) * self.width + column[token]
            if flat_index >= gap_ends[bisect_right(gap_starts, flat_index)]:
                position += 1
            else:
                last_tokens[position] = longest_suffix[token]

    def _trace_back(self, last_tokens: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Backtrack from the end of each word and return a mask of the byte positions where its tokens end."""
        is_token_end = np.zeros(len(last_tokens), bool)
        lengths = self.length[last_tokens]
        positions = np.flatnonzero(is_start[1:])
        while len(positions) > MIN_VECTORIZED_WORDS:
            is_token_end[positions] = True
            positions = positions - lengths[positions]
            positions = positions[~is_start[positions + 1]]
        for position in positions.tolist():
            is_token_end[position] = True
            while not is_start[(position := position - int(lengths[position])) + 1]:
                is_token_end[position] = True
        return is_token_end


def _resolve_token_ids(
    tokens: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> tuple[list[int], list[tuple[int, int, int]]]:
    """Return the single-byte token IDs and the (left, right, merged) token IDs of each merge."""
    known_tokens = dict.fromkeys(bytes([byte]) for byte in range(256))
    if not known_tokens.keys() <= tokens.keys():
        raise ValueError("The vocabulary must have a token for each of the 256 bytes")
    alphabet = [tokens[byte] for byte in known_tokens]
    merge_rules = []
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
            or left + right not in tokens
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} must join two earlier tokens into a new one"
            )
        known_tokens[left + right] = None
        merge_rules.append((tokens[left], tokens[right], tokens[left + right]))
    return alphabet, merge_rules


def _number_arcs(
    alphabet: list[int], merge_rules: list[tuple[int, int, int]], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's column in the transition table and the column interval removed by each state's merge.

    Removing arc ``v`` also excludes the arcs that later merges derive from it. To keep these contiguous, each token is
    followed by the tokens that use it as their left part, in reverse merge order.
    """
    subtree_sizes = [1] * width
    relative_offsets = [0] * width
    removed_sizes = []
    for left, right, merged in reversed(merge_rules):
        relative_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        removed_sizes.append(subtree_sizes[right])

    column = [0] * width
    next_column = 0
    removed_intervals = [(0, 0)]
    for token in alphabet:
        column[token], next_column = next_column, next_column + subtree_sizes[token]
    for (left, right, merged), size in zip(merge_rules, reversed(removed_sizes)):
        column[merged] = column[left] + relative_offsets[merged]
        removed_intervals.append((column[right], column[right] + size))
    return np.array(column), np.array(removed_intervals)


def _find_missing_arcs(
    parent_states: np.ndarray, removed_intervals: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the gaps (intervals of missing arcs) in the row-major transition table.

    Return the sorted gap starts and an array whose n-th entry is the maximum end of the first n gaps (-1 for n = 0).
    Each state is missing the arcs removed by its own merge, plus those missing from the state it was copied from.
    """
    states = ancestors = np.arange(1, len(parent_states))
    gaps = [np.empty((0, 2), np.int64)]
    while len(states):
        gaps.append(states[:, None] * width + removed_intervals[ancestors])
        ancestors = parent_states[ancestors]
        states = states[ancestors != START_STATE]
        ancestors = ancestors[ancestors != START_STATE]
    starts, ends = np.sort(np.concatenate(gaps), axis=0).T
    max_ends = np.append(-1, ends)
    is_new_gap = starts > max_ends[:-1]
    return starts[is_new_gap], max_ends[np.append(is_new_gap, True)]
