"""Compute a model's exact AUC after each boosting round.

Every example has a margin after every tree, and exploding these into rows would make the table hundreds of times longer.
Instead, tasks sort the margins of a bounded chunk of examples and emit packed arrays, one per tree, label and margin
range. The arrays are then shuffled by tree and range to count the positive-negative pairs within each range.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fraudlens.frames import extend, materialize
from fraudlens.models.ensemble import Model, OutcomeEncoder, feature_matrix
from fraudlens.operators.evaluation import metric, count_auc_pairs
from fraudlens.operators.skew import SAMPLES_PER_BLOCK, SplitPoints
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

EXAMPLES_PER_CHUNK = 150_000
MARGINS_PER_RANGE = 1_000_000
# Caps the sample size and the number of range boundaries, regardless of the number of examples.
MAX_RANGES = 4096

_RANGE_KEY_FIELDS = {"position": pa.int32(), "range_no": pa.int32()}
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    _RANGE_KEY_FIELDS
    | {"label": pa.int32(), "margins": pa.binary(), "counts": pa.binary()}
)
# ``lead`` is the number of concordant pairs (positive ranked higher) minus the number of discordant pairs.
_RANGE_COUNTS_SCHEMA = pa.schema(
    _RANGE_KEY_FIELDS
    | {"positives": pa.int64(), "negatives": pa.int64(), "lead": pa.decimal128(38, 0)}
)

StagedPredictor = Callable[[np.ndarray], Iterator[np.ndarray]]


def auc_by_round(examples: DataFrame, model: Model) -> DataFrame:
    """Return ``round_no`` and ``auc`` for each tree, given examples with ``features`` and 0/1 labels.

    Each example traverses the trees once. Range boundaries come from a sample, which affects only how balanced the
    ranges are: every margin is ranked, and none is rounded.
    """
    labelled = materialize(
        examples.where("label IN (0, 1)").select("label", "features")
    )
    tree_ends = np.searchsorted(
        [group.tree_no for group in model.groups], model.tree_nos, side="right"
    )
    stages = partial(_staged_margins, model.leaf_values, tree_ends)
    count_partition = partial(
        _compute_partial_counts,
        model.coder,
        stages,
        _compute_range_bounds(labelled, model, stages),
    )

    partial_counts = labelled.mapInArrow(
        lambda batches: count_partition(batches),
        from_arrow_schema(_PARTIAL_COUNTS_SCHEMA),
    )
    range_counts = partial_counts.groupBy(*_RANGE_KEY_FIELDS).applyInArrow(
        lambda table: _count_pairs(table), from_arrow_schema(_RANGE_COUNTS_SCHEMA)
    )
    # Ranking by range alone counts pairs within a range as ties. Adding ``lead`` corrects for this.
    sums = {name: f"sum({name})" for name in ("positives", "negatives", "lead")}
    coarse_counts = count_auc_pairs(
        range_counts,
        ["position"],
        "range_no",
        SplitPoints(("position",), ("range_no",)),
        **sums,
    )
    counts = extend(coarse_counts, half_wins="half_wins + lead")
    rounds_sql = f"SELECT posexplode(array({', '.join(map(str, model.tree_nos))})) AS (position, round_no)"
    return (
        examples.sparkSession.sql(rounds_sql)
        .join(counts, "position", "left")
        .selectExpr("round_no", metric("auc"))
    )


def _staged_margins(
    leaf_values: np.ndarray, tree_ends: np.ndarray, outcomes: np.ndarray
) -> Iterator[np.ndarray]:
    margins = np.zeros(outcomes.shape[1])
    for start, end in pairwise([0, *tree_ends]):
        for group in range(start, end):
            margins = margins + leaf_values[group].take(outcomes[group])
        yield margins


def _compute_range_bounds(
    labelled: DataFrame, model: Model, stages: StagedPredictor
) -> list[np.ndarray]:
    """Return the margin range boundaries for each tree, estimated from a sample."""
    num_examples = labelled.count()
    num_ranges = min(math.ceil(num_examples / MARGINS_PER_RANGE), MAX_RANGES)
    if num_ranges < 2:
        return [np.empty(0)] * len(model.tree_nos)
    sample = labelled.sample(
        min(1.0, num_ranges * SAMPLES_PER_BLOCK / num_examples), seed=0
    ).toArrow()
    outcomes = model.coder.outcomes(feature_matrix(sample["features"].combine_chunks()))
    return [
        np.unique(np.sort(margins)[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK])
        for margins in stages(outcomes)
    ]


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += len(batch)
        if num_rows >= EXAMPLES_PER_CHUNK:
            yield chunk
            chunk, num_rows = [], 0
    if chunk:
        yield chunk


def _compute_partial_counts(
    coder: OutcomeEncoder,
    stages: StagedPredictor,
    limits: list[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate equal margins before the shuffle, so that a very common margin does not skew its range."""
    for chunk in _chunk_batches(batches):
        outcomes = np.hstack(
            [coder.outcomes(feature_matrix(batch["features"])) for batch in chunk]
        )
        labels = np.concatenate([batch["label"].to_numpy() for batch in chunk])
        indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        for position, margins in enumerate(stages(outcomes)):
            rows = []
            for label, indices in enumerate(indices_by_label):
                unique_margins, counts = np.unique(
                    margins.take(indices), return_counts=True
                )
                bounds = pairwise(
                    [
                        0,
                        *unique_margins.searchsorted(limits[position]),
                        len(unique_margins),
                    ]
                )
                rows += [
                    (
                        position,
                        range_no,
                        label,
                        _delta_encode(unique_margins[start:end]),
                        _delta_encode(counts[start:end].cumsum()),
                    )
                    for range_no, (start, end) in enumerate(bounds)
                    if start < end
                ]
            yield pa.record_batch(list(zip(*rows)), schema=_PARTIAL_COUNTS_SCHEMA)


def _count_pairs(partial_counts: pa.Table) -> pa.Table:
    """Count the positives and negatives in one range, and compute ``lead`` over all positive-negative pairs."""
    negatives, positives = arrays_by_label = [], [(np.empty(0), np.empty(0, np.int64))]
    for row in partial_counts.to_pylist():
        counts = np.diff(_delta_decode(row["counts"]), prepend=0)
        arrays_by_label[row["label"]].append(
            (_delta_decode(row["margins"]).view(np.float64), counts)
        )

    margins, counts = map(np.concatenate, zip(*positives))
    order = margins.argsort()
    sorted_margins = margins[order]
    cumulative_counts = np.concatenate([[0], counts[order].cumsum()])
    totals = {"positives": int(cumulative_counts[-1]), "negatives": 0, "lead": 0}
    for margins, counts in negatives:
        below, at_most = (
            cumulative_counts[sorted_margins.searchsorted(margins, side)]
            for side in ("left", "right")
        )
        totals["negatives"] += int(counts.sum())
        totals["lead"] += int(counts @ (cumulative_counts[-1] - at_most - below))
    return pa.Table.from_pylist(
        [{key: partial_counts[key][0].as_py() for key in _RANGE_KEY_FIELDS} | totals],
        _RANGE_COUNTS_SCHEMA,
    )


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    """Delta-encode and byte-transpose values. Neighbours differ in few bytes, so this improves shuffle compression."""
    return (
        np.diff(sorted_values.view(np.int64), prepend=0)
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes()
    )


def _delta_decode(encoded: bytes) -> np.ndarray:
    return (
        np.column_stack(np.frombuffer(encoded, np.uint8).reshape(8, -1))
        .view(np.int64)
        .cumsum()
    )
