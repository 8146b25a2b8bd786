"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are cogrouped into tiles of bounded size, so neither side is broadcast and scores are never
shuffled. Each pass scores all pairs and builds a per-query histogram of the next ten bits of the scores still in range.
The next pass refines the bin containing the k-th score, until that score is known exactly. A final pass keeps all
higher scores and just enough ties to reach k.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when

from fraudlens.frames import extend, aggregate_by
from fraudlens.llm.arrays import flatten_values, offsets_to_segment_ids, concat_ranges
from fraudlens.llm.dataflow import checkpoint_to_scratch
from fraudlens.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

HISTOGRAM_BITS = 10
HISTOGRAM_BINS = 1 << HISTOGRAM_BITS
# Target number of vector components and maximum number of vectors on each side of a tile.
TILE_COMPONENTS = 1 << 21
TILE_VECTORS = 1 << 14

_SCORES_PER_BATCH = 1 << 21
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class _VectorStats:
    blocks: int
    longest: float


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    all_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own id,
    and ties are always broken by the smaller id. Rows with a null id, vector or component are dropped. Shorter vectors
    are zero-padded, and scores saturate at the int64 limits. Duplicate candidates are kept, while queries are
    deduplicated by id, keeping the minimum vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = checkpoint_to_scratch(_filter_valid_vectors(candidates))
    # The k-th score has rank ``wanted`` among scores whose leading bits fall in the bins starting at ``first_bin``.
    initial_state = {
        "vector": "min(vector)",
        "first_bin": f"{-HISTOGRAM_BINS // 2}L",
        "wanted": f"{k}L",
    }
    queries = checkpoint_to_scratch(
        aggregate_by(_filter_valid_vectors(queries), ["vec_id"], **initial_state)
    )
    query_stats = _compute_vector_stats(queries)
    candidate_stats = _compute_vector_stats(candidates)
    # Use narrower tiles for small inputs so that every core gets a tile.
    grid = query_stats.blocks, max(
        candidate_stats.blocks,
        get_shuffle_partitions(queries.sparkSession) // query_stats.blocks,
    )

    # Cauchy-Schwarz upper bound on the bit length of a score, with a margin for rounding.
    score_bits = min(
        math.ceil(1.001 * query_stats.longest * candidate_stats.longest).bit_length(),
        63,
    )
    for shift in range(
        score_bits // HISTOGRAM_BITS * HISTOGRAM_BITS, -1, -HISTOGRAM_BITS
    ):
        histograms = _apply_per_tile(
            queries,
            candidates,
            grid,
            _make_histogram_fn(shift),
            "vec_id long, bin long, scores long",
        )
        refined = queries.select("vec_id", "vector").join(
            _find_kth_score_bins(histograms, queries), "vec_id"
        )
        queries = checkpoint_to_scratch(
            extend(
                refined, first_bin=f"shiftleft(bin, {HISTOGRAM_BITS if shift else 0})"
            ).drop("bin")
        )

    top_candidates = _apply_per_tile(
        queries,
        candidates,
        grid,
        _select_top_candidates,
        "query_id long, vec_id long, score long",
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return top_candidates.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )


def _compute_vector_stats(rows: DataFrame) -> _VectorStats:
    norm = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))"
    count, max_dim, max_norm = rows.selectExpr(
        "count(*)", "max(size(vector))", f"max({norm})"
    ).first()
    vectors_per_block = min(TILE_VECTORS, math.ceil(TILE_COMPONENTS / (max_dim or 1)))
    return _VectorStats(max(1, math.ceil(count / vectors_per_block)), max_norm or 0.0)


def _apply_per_tile(
    queries: DataFrame,
    candidates: DataFrame,
    grid: tuple[int, int],
    tile_fn: Callable,
    schema: str,
) -> DataFrame:
    def group_by_tile(rows: DataFrame, axis: int):
        hashed_block = (
            f"int(pmod(xxhash64(vec_id, vector), {grid[axis]})) AS block{axis}"
        )
        replicated_blocks = (
            f"explode(sequence(0, {grid[1 - axis] - 1})) AS block{1 - axis}"
        )
        return (
            rows.selectExpr("*", hashed_block)
            .selectExpr("*", replicated_blocks)
            .groupBy("block0", "block1")
        )

    return (
        group_by_tile(queries, 0)
        .cogroup(group_by_tile(candidates, 1))
        .applyInArrow(tile_fn, schema)
    )


def _find_kth_score_bins(histograms: DataFrame, queries: DataFrame) -> DataFrame:
    """Find the ``bin`` containing each query's k-th score, and that score's rank within the bin (``wanted``)."""
    bin_counts = aggregate_by(histograms, ["vec_id", "bin"], scores="sum(scores)")
    bin_ranks = bin_counts.join(
        queries.select("vec_id", "wanted"), "vec_id"
    ).selectExpr(
        "vec_id",
        "bin",
        "scores",
        """least(wanted, sum(scores) OVER (PARTITION BY vec_id))
            - sum(scores) OVER (PARTITION BY vec_id ORDER BY bin DESC) + scores AS wanted""",
    )
    return bin_ranks.filter("wanted BETWEEN 1 AND scores").drop("scores")


def _make_histogram_fn(shift: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compute_histogram(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        parts = []
        for query_ids, first_bin, target_rank, scores, eligible in _iter_score_batches(
            queries, candidates
        ):
            bins = (scores >> shift) - first_bin
            in_range = eligible & (bins >= 0) & (bins < HISTOGRAM_BINS)
            flat_indices = (bins + HISTOGRAM_BINS * np.arange(len(query_ids))[:, None])[
                in_range
            ]
            counts = np.bincount(
                flat_indices, minlength=len(query_ids) * HISTOGRAM_BINS
            ).reshape(-1, HISTOGRAM_BINS)
            # Prune bins below the tile's local k-th score, since they cannot contain the global one.
            counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            rows, bins = np.nonzero((counts > 0) & (counts_above < target_rank))
            parts.append(
                (query_ids[rows], first_bin[rows, 0] + bins, counts[rows, bins])
            )
        return _table(parts, ["vec_id", "bin", "scores"])

    return compute_histogram


def _select_top_candidates(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    parts = []
    for query_ids, kth_score, target_rank, scores, eligible in _iter_score_batches(
        queries, candidates
    ):
        ties = eligible & (scores == kth_score)
        rows, columns = np.nonzero(
            eligible & (scores > kth_score)
            | ties & (ties.cumsum(axis=1) <= target_rank)
        )
        parts.append(
            (
                query_ids[rows],
                candidates["vec_id"].to_numpy()[columns],
                scores[rows, columns],
            )
        )
    return _table(parts, ["query_id", "vec_id", "score"])


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ids, first bins, target ranks, scores and candidate eligibility mask for each batch of queries."""
    candidate_matrix = _to_matrix(candidates)
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_floats = candidate_matrix.astype(float)
    max_abs_component = np.abs(candidate_floats).max(initial=0)
    batch_size = max(1, _SCORES_PER_BATCH // max(len(candidates), HISTOGRAM_BINS))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_matrix = _to_matrix(batch)[:, : candidate_matrix.shape[1]]
        dim = query_matrix.shape[1]
        if (
            np.abs(query_matrix.astype(float)).sum(axis=1).max() * max_abs_component
            < 2.0**52
        ):
            scores = query_matrix.astype(float) @ candidate_floats[:, :dim].T
        else:
            scores = (
                query_matrix.astype(object) @ candidate_matrix[:, :dim].astype(object).T
            ).clip(_INT64_INFO.min, _INT64_INFO.max)
        query_ids, first_bin, target_rank = (
            batch[name].to_numpy() for name in ("vec_id", "first_bin", "wanted")
        )
        yield query_ids, first_bin[:, None], target_rank[:, None], scores.astype(
            np.int64
        ), query_ids[:, None] != candidate_ids


def _to_matrix(rows: pa.Table) -> np.ndarray:
    components, offsets = flatten_values(rows["vector"].combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(rows), lengths.max(initial=0)), np.int64)
    matrix[offsets_to_segment_ids(offsets), concat_ranges(0, lengths)] = (
        components.to_numpy()
    )
    return matrix


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    empty_columns = (np.empty(0, np.int64),) * len(names)
    return pa.table(
        [np.concatenate(column) for column in zip(empty_columns, *parts)], names
    )
