"""Histogram-based gradient boosting on examples cached in Spark as packed columnar blocks.

MLlib builds and caches several JVM objects per example for every tree, which dominates its runtime on large tables.
Here each feature takes one or two bytes. Each tree level runs one Spark job that aggregates the examples into per-node
histograms, from which splits are chosen. The loss and split selection match ``GBTClassifier``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from fraudlens.session import (
    session_settings,
    ensure_shared_dir,
    register_module_by_value,
)

register_module_by_value(__name__)

BATCHES_PER_BLOCK = 8
ROWS_PER_TASK = 4_000_000
# Persisting margins rewrites the blocks, so between updates each job re-evaluates the most recent trees.
TREES_PER_UPDATE = 5
UPDATES_PER_CHECKPOINT = 10
# Above this total size across tasks, histograms are merged on the executors before being collected.
MAX_COLLECTED_BYTES = 2**26
_ROUNDING_TOLERANCE = 1e-12

# Bin indices per feature, labels, a row subsampling bitmask per remaining tree, and accumulated margins.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Node:
    """A node's mean residual and, for splits, the last bin that goes left. Categories are ordered by ``ranks``."""

    value: float
    feature: int | None = None
    last_left: int = 0
    ranks: np.ndarray | None = None


# The root is node 0, and the children of node n are 2n + 1 and 2n + 2.
Tree = dict[int, Node]


@dataclass(frozen=True)
class TrainingSpec:
    """Training parameters. ``widths`` is the bin count per feature; features without ``thresholds`` are categorical."""

    rows: int
    widths: list[int]
    thresholds: dict[int, np.ndarray]
    positive_weight: float
    tree_weights: list[float]
    depth: int
    min_leaf_rows: int


def fit_boosted_trees(
    examples: DataFrame,
    problem: TrainingSpec,
    sample_features: Callable[[int], Iterator[list[int]]],
) -> list[Tree]:
    """Fit trees to rows with a ``features`` array, a 0/1 ``label`` and ``drawn``, a per-tree subsampling mask.

    ``sample_features`` takes a tree number and yields the candidate split features for each successive node.
    """
    ensure_shared_dir(examples.sparkSession)
    packed = examples.mapInArrow(
        lambda batches: _pack_blocks(problem, batches),
        "bins binary, labels binary, drawn binary",
    )
    # Distribute blocks round-robin across cores. One extra partition would add a wave of tasks to every level.
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * (1 + problem.rows // (num_cores * ROWS_PER_TASK))
    round_robin_key = spark_partition_id() + monotonically_increasing_id() % 2**33
    packed = packed.withColumn(
        "task", (round_robin_key % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    # Hundreds of sampling expressions in one generated method would be too large for the JVM to compile.
    with session_settings(
        examples.sparkSession, {"spark.sql.codegen.hugeMethodLimit": "8000"}
    ):
        cached = [
            packed.rdd.map(partial(_unpack_block, problem)).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        ]
    trees, recent = [], []
    try:
        for tree_no, weight in enumerate(problem.tree_weights):
            if len(recent) == TREES_PER_UPDATE:
                cached.append(
                    cached[-1]
                    .map(partial(_advance, recent))
                    .persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                if tree_no % (TREES_PER_UPDATE * UPDATES_PER_CHECKPOINT) == 0:
                    cached[-1].checkpoint()
                recent = []
            histogram_fn = partial(
                _compute_histograms, cached[-1], problem, recent, tree_no == 0
            )
            trees.append(_grow_tree(problem, histogram_fn, sample_features(tree_no)))
            recent = [*recent, (weight, trees[-1])]
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for blocks in cached:
            blocks.unpersist()
    return trees


def _bin_dtype(problem: TrainingSpec) -> np.dtype:
    return np.min_scalar_type(max(problem.widths) - 1)


def _pack_blocks(
    problem: TrainingSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
        rows = pa.concat_batches(block_batches)
        features, sample_masks = (
            rows[name].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).T
            for name in ("features", "drawn")
        )
        bins = [
            (
                problem.thresholds[feature].searchsorted(values)
                if feature in problem.thresholds
                else values
            )
            for feature, values in enumerate(features)
        ]
        columns = {
            "bins": np.array(bins).astype(_bin_dtype(problem)),
            "labels": rows["label"].to_numpy().astype(np.uint8),
            "drawn": np.packbits(sample_masks, axis=1),
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in columns.items()}
        )


def _unpack_block(problem: TrainingSpec, row: Row) -> Block:
    return (
        np.frombuffer(row.bins, _bin_dtype(problem)).reshape(len(problem.widths), -1),
        np.frombuffer(row.labels, np.uint8),
        np.frombuffer(row.drawn, np.uint8).reshape(len(problem.tree_weights), -1),
        np.zeros(len(row.labels)),
    )


def _advance(recent: list[tuple[float, Tree]], block: Block) -> Block:
    bins, labels, sample_masks, margins = block
    return (
        bins,
        labels,
        sample_masks[len(recent) :],
        _update_margins(recent, bins, margins),
    )


def _update_margins(
    recent: list[tuple[float, Tree]], bins: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    for weight, tree in recent:
        values = np.zeros(max(tree) + 1)
        values[list(tree)] = [weight * node.value for node in tree.values()]
        margins = margins + values.take(_predict_leaf_indices(tree, bins))
    return margins


def _predict_leaf_indices(tree: Tree, bins: np.ndarray) -> np.ndarray:
    leaf_indices = np.zeros(bins.shape[1], np.min_scalar_type(max(tree)))
    for node_no, node in sorted(tree.items()):
        if node.feature is not None:
            bin_ranks = (
                bins[node.feature]
                if node.ranks is None
                else node.ranks.take(bins[node.feature])
            )
            leaf_indices += (leaf_indices == node_no) * (
                leaf_indices + 1 + (bin_ranks > node.last_left)
            )
    return leaf_indices


def _compute_histograms(
    blocks: RDD,
    problem: TrainingSpec,
    recent: list[tuple[float, Tree]],
    first: bool,
    tree: Tree,
    nodes: list[int],
) -> np.ndarray:
    """Compute each node's negative count, positive count and weighted residual sum for every bin of every feature.

    An extra trailing bin holds the node's weighted sum of squared residuals.
    """
    shape = (len(nodes), 3, sum(problem.widths) + 1)

    def aggregate_partition(partition: Iterator[Block]) -> list[np.ndarray]:
        return [
            sum(
                (
                    _compute_block_histograms(
                        problem, recent, first, tree, nodes, block
                    )
                    for block in partition
                ),
                np.zeros(shape),
            )
        ]

    fits_on_driver = (
        blocks.getNumPartitions() * np.prod(shape) * 8 <= MAX_COLLECTED_BYTES
    )
    return blocks.mapPartitions(aggregate_partition).treeReduce(
        np.add, depth=1 if fits_on_driver else 3
    )


def _compute_block_histograms(
    problem: TrainingSpec,
    recent: list[tuple[float, Tree]],
    first: bool,
    tree: Tree,
    nodes: list[int],
    block: Block,
) -> np.ndarray:
    bins, labels, sample_masks, margins = block
    leaf_indices = _predict_leaf_indices(tree, bins)
    in_target_nodes = np.logical_or.reduce(
        [leaf_indices == node_no for node_no in nodes]
    )
    rows = np.flatnonzero(
        in_target_nodes
        & np.unpackbits(sample_masks[len(recent)], count=len(labels)).view(bool)
    )
    bins = bins.take(rows, axis=1)
    labels = labels.take(rows)

    # The first tree is fitted to the labels, and all others to the gradient of the logistic loss.
    signs = 2.0 * labels - 1
    margins = _update_margins(recent, bins, margins.take(rows))
    residuals = signs if first else 4 * signs / (1 + np.exp(2 * signs * margins))
    weighted = residuals * np.array([1, problem.positive_weight]).take(labels)

    slots = np.zeros(max(tree) + 1, np.intp)
    slots[nodes] = range(len(nodes))
    slots = slots.take(leaf_indices.take(rows))
    class_slots = 2 * slots + labels
    feature_histograms = []
    for column, width in zip(bins, problem.widths):
        flat_idx = class_slots * width + column
        counts, sums = (
            np.bincount(flat_idx, weights, len(nodes) * 2 * width).reshape(-1, 2, width)
            for weights in (None, weighted)
        )
        feature_histograms.append(
            np.concatenate([counts, sums.sum(axis=1, keepdims=True)], axis=1)
        )
    sum_squares = np.zeros((len(nodes), 3, 1))
    sum_squares[:, 2, 0] = np.bincount(slots, weighted * residuals, len(nodes))
    return np.concatenate([*feature_histograms, sum_squares], axis=2)


def _grow_tree(
    problem: TrainingSpec,
    histogram_fn: Callable[[Tree, list[int]], np.ndarray],
    feature_subsets: Iterator[list[int]],
) -> Tree:
    level = {0: histogram_fn({0: Node(0.0)}, [0])[0]}
    tree = {
        0: Node(
            np.nan_to_num(_mean_residual(problem, _histogram_totals(problem, level[0])))
        )
    }
    for depth in range(1, problem.depth + 1):
        smaller_children = {}
        for node_no, histogram in level.items():
            if _has_variance(problem, histogram) and (
                split := _find_best_split(
                    problem, tree[node_no], histogram, next(feature_subsets)
                )
            ):
                tree[node_no], left, right = split
                tree[2 * node_no + 1], tree[2 * node_no + 2] = Node(
                    _mean_residual(problem, left)
                ), Node(_mean_residual(problem, right))
                smaller_children[node_no] = 2 * node_no + (
                    1 if left[:2].sum() <= right[:2].sum() else 2
                )
        if depth == problem.depth or not smaller_children:
            break
        # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
        children = {}
        for (node_no, smaller_child), histogram in zip(
            smaller_children.items(),
            histogram_fn(tree, list(smaller_children.values())),
        ):
            for child in (2 * node_no + 1, 2 * node_no + 2):
                children[child] = (
                    histogram if child == smaller_child else level[node_no] - histogram
                )
        # Match MLlib by sampling features for the most recently created node first.
        level = dict(reversed(children.items()))
    return tree


def _histogram_totals(problem: TrainingSpec, histogram: np.ndarray) -> np.ndarray:
    return histogram[:, : problem.widths[0]].sum(axis=1)


def _weighted_count(problem: TrainingSpec, sums: np.ndarray) -> np.ndarray:
    return sums[0] + problem.positive_weight * sums[1]


def _mean_residual(problem: TrainingSpec, sums: np.ndarray) -> np.ndarray:
    """Return the weighted mean residual, or NaN where there are no examples."""
    with np.errstate(invalid="ignore"):
        return sums[2] / _weighted_count(problem, sums)


def _has_variance(problem: TrainingSpec, histogram: np.ndarray) -> bool:
    totals = _histogram_totals(problem, histogram)
    sum_squares = histogram[2, -1]
    return (
        sum_squares - totals[2] * _mean_residual(problem, totals)
        > _ROUNDING_TOLERANCE * sum_squares
    )


def _find_best_split(
    problem: TrainingSpec, node: Node, histogram: np.ndarray, features: list[int]
) -> tuple[Node, np.ndarray, np.ndarray] | None:
    """Return the split with the largest variance reduction and its left and right sums. Ties go to the first split."""
    best_split, best_gain = None, 0.0
    feature_histograms = np.split(histogram, np.cumsum(problem.widths), axis=1)
    for feature in features:
        # Zero out empty bins, where histogram subtraction leaves rounding errors.
        sums = feature_histograms[feature] * feature_histograms[feature][:2].any(axis=0)
        ranks = None
        if feature not in problem.thresholds:
            order = _mean_residual(problem, sums).argsort(kind="stable")
            sums = sums[:, order]
            ranks = order.argsort().astype(_bin_dtype(problem))
        left = sums.cumsum(axis=1)
        right = left[:, -1:] - left
        gains = (
            _weighted_count(problem, left)
            * _weighted_count(problem, right)
            * (_mean_residual(problem, left) - _mean_residual(problem, right)) ** 2
        )
        gains[
            np.minimum(left[:2].sum(axis=0), right[:2].sum(axis=0))
            < problem.min_leaf_rows
        ] = 0
        split_bin = int(gains.argmax())
        if gains[split_bin] > best_gain * (1 + _ROUNDING_TOLERANCE):
            best_split = (
                replace(node, feature=feature, last_left=split_bin, ranks=ranks),
                left[:, split_bin],
                right[:, split_bin],
            )
            best_gain = gains[split_bin]
    return best_split
