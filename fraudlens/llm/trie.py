"""Byte-string trie with a flat-array transition table for vectorized traversal of many words."""

from dataclasses import dataclass

import numpy as np

from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

NO_NODE = -1


@dataclass(frozen=True)
class Edges:
    """Transition table. A byte's edge is in slot ``base[node] + byte``, provided that slot's ``owner`` is the node."""

    base: np.ndarray
    owner: np.ndarray
    child: np.ndarray

    def follow(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        slots = self.base[nodes] + symbols
        return np.where(self.owner[slots] == nodes, self.child[slots], NO_NODE)


class Trie:
    """Byte trie whose nodes are numbered in creation order, starting with the roots."""

    def __init__(self, roots: int = 1):
        self.children: list[dict[int, int]] = [{} for _ in range(roots)]

    def add(self, key: bytes, root: int = 0) -> int:
        """Insert a key and return its node."""
        node = root
        for byte in key:
            node = self.children[node].setdefault(byte, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def edges(self) -> Edges:
        """Build the transition table. A node spans only its lowest to highest byte; padding keeps lookups in bounds."""
        padding = [NO_NODE] * 256
        base, owner, child = [], padding.copy(), padding.copy()
        for node, children in enumerate(self.children):
            byte_range = range(min(children, default=0), max(children, default=-1) + 1)
            base.append(len(owner) - byte_range.start)
            owner += [node] * len(byte_range)
            child += [children.get(byte, NO_NODE) for byte in byte_range]
        return Edges(
            *(
                np.array(column, np.int32)
                for column in (base, owner + padding, child + padding)
            )
        )
