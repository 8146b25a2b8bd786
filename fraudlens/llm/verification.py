"""Exact Jaccard similarity between blocks of shingle sets, using one matrix product per tile (pair of blocks)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudlens.llm.arrays import argsort_hashes, run_offsets, run_starts
from fraudlens.llm.segments import SegmentPartitioner
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

_SHINGLES_PER_PRODUCT = 4096
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Tile:
    """A tile's shingle sets and similar pairs. ``one`` and ``other`` hold each pair's indices into ``ids``."""

    ids: np.ndarray
    copies: np.ndarray
    one: np.ndarray
    other: np.ndarray
    similarity: np.ndarray


def find_similar_pairs(
    tiles: DataFrame, members: DataFrame, partition: SegmentPartitioner
) -> DataFrame:
    """Return every similar pair within the tiles as ``id``, ``other`` (the larger id) and ``similarity``.

    ``tiles`` pairs a ``low`` and a ``high`` block. ``members`` has each set's ``block``, id, copies and shingles.
    """
    return _verify_tiles(
        tiles,
        members,
        partition,
        _tile_to_edges,
        "id long, other long, similarity double",
    )


def forests(
    tiles: DataFrame, members: DataFrame, partition: SegmentPartitioner
) -> DataFrame:
    """Return the per-tile connected components of :func:`find_similar_pairs`, one row per tile and matched set.

    Each row has the set's ``id``, the smallest id in its component as ``other``, and the number of documents that it
    directly matches in the tile as ``partners``.
    """
    return _verify_tiles(
        tiles, members, partition, _tile_to_forest, "id long, other long, partners long"
    )


def _verify_tiles(
    tiles: DataFrame,
    members: DataFrame,
    partition: SegmentPartitioner,
    report: Callable,
    schema: str,
) -> DataFrame:
    tile_blocks = tiles.selectExpr(
        "string(array(low, high)) AS tile",
        "posexplode(array_distinct(array(low, high))) AS (side, block)",
    )
    tile_sets = tile_blocks.join(members, "block").select(
        "tile", "side", "id", "copies", "shingles"
    )
    sorted_sets = tile_sets.repartition("tile").sortWithinPartitions("tile", "side")
    return sorted_sets.mapInArrow(partial(_verify_batches, partition, report), schema)


def _verify_batches(
    partition: SegmentPartitioner, report: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for _, tile_rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("tile")
    ):
        tile = _compare_sets(partition, list(tile_rows))
        if len(tile.one):
            buffer.append(pa.record_batch(report(tile)))
            buffered_rows += len(buffer[-1])
        if buffered_rows >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _compare_sets(partition: SegmentPartitioner, rows: list[dict]) -> Tile:
    sets = [np.frombuffer(row["shingles"], np.uint64) for row in rows]
    sizes = np.array(list(map(len, sets)))
    num_left = sum(row["side"] == 0 for row in rows)
    # A block paired with itself appears only once and is used as both sides.
    left = np.arange(num_left)
    right = np.arange(num_left % len(rows), len(rows))
    intersection = _count_intersections(sets, sizes, left, right)
    union = sizes[left, None] + sizes[right] - intersection
    i, j = np.nonzero(partition.similar(intersection, union) & (left[:, None] < right))
    ids, copies = (np.array([row[name] for row in rows]) for name in ("id", "copies"))
    return Tile(ids, copies, left[i], right[j], intersection[i, j] / union[i, j])


def _count_intersections(
    sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count shared shingles by multiplying incidence matrices in column chunks. Skips shingles unique to one set."""
    shingles = np.concatenate(sets)
    order = argsort_hashes(shingles)
    frequencies = np.diff(run_offsets(run_starts(shingles[order])))
    rows = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)

    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(frequencies), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, len(frequencies) - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection


def _tile_to_edges(tile: Tile) -> dict[str, np.ndarray]:
    endpoints = tile.ids[tile.one], tile.ids[tile.other]
    return {
        "id": np.minimum(*endpoints),
        "other": np.maximum(*endpoints),
        "similarity": tile.similarity,
    }


def _tile_to_forest(tile: Tile) -> dict[str, np.ndarray]:
    src = np.append(tile.one, tile.other)
    dst = np.append(tile.other, tile.one)
    match_counts = np.zeros_like(tile.copies)
    component_ids = tile.ids.copy()
    np.add.at(match_counts, src, tile.copies[dst])
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    has_match = match_counts > 0
    return {
        "id": tile.ids[has_match],
        "other": component_ids[has_match],
        "partners": match_counts[has_match],
    }
