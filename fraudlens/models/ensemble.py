"""Boosted trees compiled to lookup tables for vectorized scoring of Arrow batches.

Hundreds of trees written as nested ``CASE`` expressions exceed the JVM's method size limit and run interpreted.
Instead, adjacent leaves of a tree are grouped so that each group depends on at most eight splits. A row's outcomes at
those splits are packed into one byte, which indexes a table of the group's contributions (margin or Shapley values).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from fraudlens.schemas import FEATURES
from fraudlens.session import register_module_by_value

if TYPE_CHECKING:
    from fraudlens.models.locations import Locations

register_module_by_value(__name__)

MAX_TABLE_BYTES = 2**27
SPLITS_PER_GROUP = 8
OUTCOMES = np.arange(2**SPLITS_PER_GROUP)


class ModelError(ValueError):
    """Raised when a model is missing, invalid or too large for scoring."""


@dataclass(frozen=True)
class Split:
    """Sends a row left if the feature is in ``categories`` or, when that is None, below ``threshold``."""

    feature: int
    threshold: float
    categories: tuple[int, ...] | None
    missing_left: bool

    @property
    def points(self) -> tuple[float, ...]:
        return (self.threshold,) if self.categories is None else self.categories


@dataclass(frozen=True)
class Leaf:
    """A leaf's value and its decision path as ``(split, goes_left)`` pairs."""

    value: float
    path: tuple[tuple[Split, bool], ...]


@dataclass
class LeafGroup:
    """A group of leaves from one tree, with each split's bit position in the outcome byte."""

    tree_no: int
    bits: dict[Split, int] = field(default_factory=dict)
    leaves: list[Leaf] = field(default_factory=list)

    def agreement(self, leaf: Leaf) -> dict[int, np.ndarray]:
        """Map each feature on the leaf's path to a mask of the outcome bytes where all its splits follow that path."""
        masks = {}
        for split, goes_left in leaf.path:
            masks[split.feature] = (
                masks.get(split.feature, True)
                & _BRANCH_MASKS[goes_left][self.bits[split]]
            )
        return masks


_BRANCH_MASKS = {
    left: [(OUTCOMES >> bit) % 2 == left for bit in range(SPLITS_PER_GROUP)]
    for left in (False, True)
}


class OutcomeEncoder:
    """Encodes rows as outcome bytes. Each feature is binned once, using all of its split points."""

    def __init__(self, groups: list[LeafGroup]):
        splits = [
            (group_no, bit, split)
            for group_no, group in enumerate(groups)
            for split, bit in group.bits.items()
        ]
        self.points = [
            np.unique(
                [
                    float(point)
                    for *_, split in splits
                    if split.feature == feature
                    for point in split.points
                ]
            )
            for feature in range(len(FEATURES))
        ]
        if 2 * sum(map(len, self.points)) * len(groups) > MAX_TABLE_BYTES:
            raise ModelError(
                "The model tests too many distinct thresholds for its tables to be sent to every task"
            )
        # Bin 2i holds values just below point i, bin 2i + 1 values equal to it, and the last bin missing values.
        self.left_bits = [
            np.zeros((2 * len(points) + 2, len(groups)), np.uint8)
            for points in self.points
        ]
        for group_no, bit, split in splits:
            column = self.left_bits[split.feature][:, group_no]
            point_bins = 2 * self.points[split.feature].searchsorted(split.points) + 1
            column[
                slice(point_bins[0]) if split.categories is None else point_bins
            ] |= (1 << bit)
            column[-1] |= split.missing_left << bit

    def outcomes(self, features: np.ndarray) -> np.ndarray:
        """Return the outcome bytes as an array of shape ``(groups, rows)``."""
        outcomes = 0
        for values, points, left_bits in zip(
            features.T.astype(np.float64), self.points, self.left_bits
        ):
            bins = points.searchsorted(values, "left") + points.searchsorted(
                values, "right"
            )
            outcomes |= left_bits.take(np.where(np.isnan(values), -1, bins), axis=0)
        return np.ascontiguousarray(outcomes.T)


class Model:
    """One version of a boosted-tree model, built from its node rows.

    ``locations`` holds the location dictionary if the model was trained on dictionary codes instead of area codes.
    """

    def __init__(
        self, version: str, nodes: Iterable[dict], locations: "Locations | None" = None
    ):
        trees: dict[int, dict[int, dict]] = {}
        for node in nodes:
            trees.setdefault(node["tree_no"], {})[node["node_no"]] = node
        self.version, self.locations = version, locations
        self.tree_nos = sorted(trees)
        self.groups = [
            group
            for tree_no in self.tree_nos
            for group in _group_leaves(
                tree_no, _iter_leaves(version, tree_no, trees[tree_no])
            )
        ]
        self.coder = OutcomeEncoder(self.groups)
        self.leaf_values = np.zeros((len(self.groups), len(OUTCOMES)))
        for group, values in zip(self.groups, self.leaf_values):
            for leaf in group.leaves:
                values[np.logical_and.reduce(list(group.agreement(leaf).values()))] = (
                    leaf.value
                )


def feature_matrix(features: pa.StructArray) -> np.ndarray:
    """Convert a batch of feature structs to a float32 matrix in model feature order, with NaN for missing values."""
    return np.column_stack(
        [features.field(name).to_numpy(zero_copy_only=False) for name in FEATURES]
    )


def sum_table_lookups(tables: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """Sum each row's entries across the group tables. Summing in tree order gives identical rows identical results."""
    total = np.zeros((outcomes.shape[1], *tables.shape[2:]))
    for table, outcome in zip(tables, outcomes):
        total += table.take(outcome, axis=0)
    return total


def _iter_leaves(
    version: str,
    tree_no: int,
    tree: dict[int, dict],
    node_no: int = 0,
    path: tuple = (),
) -> Iterator[Leaf]:
    error_prefix = f"Tree {tree_no} of model {version!r}"
    if node_no not in tree:
        raise ModelError(f"{error_prefix} lacks node {node_no}")
    if len(path) > SPLITS_PER_GROUP:
        raise ModelError(f"{error_prefix} is more than {SPLITS_PER_GROUP} splits deep")
    node = tree[node_no]
    if node["node_kind"] == "leaf":
        yield Leaf(node["leaf_value"], path)
        return
    if node["feature"] not in FEATURES or node["node_kind"] not in (
        "number",
        "category",
    ):
        raise ModelError(
            f"{error_prefix} has an unknown {node['node_kind']!r} split on {node['feature']!r}"
        )
    categories = tuple(node["categories"]) if node["node_kind"] == "category" else None
    split = Split(
        FEATURES.index(node["feature"]),
        node["threshold"],
        categories,
        node["missing_left"],
    )
    yield from _iter_leaves(
        version, tree_no, tree, node["left_no"], (*path, (split, True))
    )
    yield from _iter_leaves(
        version, tree_no, tree, node["right_no"], (*path, (split, False))
    )


def _group_leaves(tree_no: int, leaves: Iterable[Leaf]) -> Iterator[LeafGroup]:
    group = LeafGroup(tree_no)
    for leaf in leaves:
        if (
            len(group.bits.keys() | {split for split, _ in leaf.path})
            > SPLITS_PER_GROUP
        ):
            yield group
            group = LeafGroup(tree_no)
        for split, _ in leaf.path:
            group.bits.setdefault(split, len(group.bits))
        group.leaves.append(leaf)
    yield group
