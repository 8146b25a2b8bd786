"""Inverted index over segments and their one-deletion neighbourhoods, with cost-based probe selection for each set."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from fraudlens.frames import extend, aggregate_by
from fraudlens.llm.arrays import iter_chunk_slices
from fraudlens.llm.dataflow import (
    limit_arrow_batches,
    sanitize_text,
    checkpoint_to_scratch,
    with_group_totals,
)
from fraudlens.llm.segments import BAND_MASK, SegmentPartitioner, shingle_sets
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

POSTING_LIST_KEYS = ["signature", "deleted"]


@dataclass(frozen=True)
class SegmentIndex:
    """Inverted index of shingle sets. Two sets can be similar only if each probes a posting list with the other."""

    partition: SegmentPartitioner
    # Columns: doc_id, size and the shingle set's digest, which is null if the document cannot have a match.
    documents: DataFrame
    # Shingle sets deduplicated by digest. Columns: digest, id (the smallest doc_id), copies, size, shingles.
    sets: DataFrame
    # Both have a set id and a posting list key (signature, deleted). Probes also have head, the list's smallest id.
    postings: DataFrame
    probes: DataFrame


def build_index(docs: DataFrame, shingle_words: int, threshold: float) -> SegmentIndex:
    """Index every document's segments, then the neighbourhoods of those with too few unique segments to be pruned."""
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word")
    limit_arrow_batches(docs.sparkSession)
    partition = SegmentPartitioner(threshold)
    texts = docs.filter("doc_id IS NOT NULL").select(
        docs.doc_id.cast("long"), sanitize_text().alias("text")
    )

    unshared_counts = _count_unshared_segments(texts, partition, shingle_words)
    documents = checkpoint_to_scratch(
        aggregate_by(texts, ["doc_id"], text="max(text)")
        .join(unshared_counts, "doc_id", "left")
        .mapInArrow(
            partial(_compute_profiles, partition, shingle_words),
            "doc_id long, size long, digest binary, shingles binary, bands array<int>",
        )
    )
    first_aggs = {name: f"first({name})" for name in ("size", "shingles", "bands")}
    candidates = documents.filter("digest IS NOT NULL")
    sets = checkpoint_to_scratch(
        aggregate_by(
            candidates, ["digest"], id="min(doc_id)", copies="count(*)", **first_aggs
        )
    )

    postings = _find_shared_postings(sets.select("id", "shingles", "bands"), partition)
    probes = checkpoint_to_scratch(_allocate_probes(postings))
    documents = documents.select("doc_id", "size", "digest")
    return SegmentIndex(
        partition,
        documents,
        sets.drop("bands"),
        postings.select("id", *POSTING_LIST_KEYS),
        probes,
    )


def _count_unshared_segments(
    texts: DataFrame, partition: SegmentPartitioner, shingle_words: int
) -> DataFrame:
    """Count the segments unique to each document, per band. Its two bands are adjacent, so parity identifies them."""
    signatures = texts.mapInArrow(
        partial(_compute_signatures, partition, shingle_words),
        "doc_id long, signature long",
    )
    unshared = aggregate_by(
        signatures, ["signature"], doc_id="min(doc_id)", posted="count(*)"
    ).filter("posted = 1")
    counts_by_parity = "array(count_if(signature & 1 = 0), count_if(signature & 1 = 1))"
    # Rows with a duplicate id would have their counts summed, so exclude those ids and fall back to the full search.
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1")
    return checkpoint_to_scratch(
        aggregate_by(unshared, ["doc_id"], private=counts_by_parity).join(
            duplicate_ids, "doc_id", "anti"
        )
    )


def _find_shared_postings(sets: DataFrame, partition: SegmentPartitioner) -> DataFrame:
    """Return postings whose signature is shared with another set, with the length and head of both of its lists."""
    schema = "id long, spare long, segment int, deleted boolean, signature long"
    segments = sets.mapInArrow(partial(_build_postings, partition, False), schema)
    neighbours = sets.mapInArrow(partial(_build_postings, partition, True), schema)
    # Segments that only share a neighbour are two deletions apart, so keep only neighbours that match a segment.
    matched_neighbours = neighbours.join(
        checkpoint_to_scratch(segments.select("signature").distinct()),
        "signature",
        "semi",
    )
    posting_list_aggs = {
        "segments_posted": "count_if(NOT deleted)",
        "neighbours_posted": "count_if(deleted)",
        "segments_head": "min(IF(deleted, NULL, id))",
        "neighbours_head": "min(IF(deleted, id, NULL))",
    }
    postings = checkpoint_to_scratch(segments.unionByName(matched_neighbours))
    return checkpoint_to_scratch(
        with_group_totals(
            postings,
            ["signature"],
            "id",
            "segments_posted + neighbours_posted > 1",
            **posting_list_aggs,
        )
    )


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Allocate each set's probe steps to minimize its candidate count, and return the posting lists to probe.

    Step 1 looks up a segment in the segment postings. Step 2 looks it up in the neighbour postings, and looks up its
    own neighbours in the segment postings. Segments absent from ``postings`` provide two steps each at zero cost.
    """
    lookups = postings.selectExpr(
        "id",
        "spare",
        f"signature & {BAND_MASK} AS band",
        "segment",
        "signature",
        """stack(2,
            IF(deleted, 2, 1), false, segments_posted - IF(deleted, 0, 1), segments_head,
            2, true, IF(deleted, 0, neighbours_posted), neighbours_head) AS (step, deleted, cost, head)""",
    ).filter("cost > 0")
    segment_costs = aggregate_by(
        lookups.repartition("id"),
        ["id", "band", "spare", "segment"],
        first="sum(IF(step = 1, cost, 0))",
        second="sum(IF(step = 2, cost, 0))",
        lookups="collect_list(struct(step, signature, deleted, head))",
    )
    # Step 2 requires step 1. If step 2 is cheaper, assign both their mean cost so that they rank together.
    step_cost = "IF(second < first, (first + second) / 2, IF(step = 1, first, second))"
    cost_rank = f"row_number() OVER (PARTITION BY id, band ORDER BY {step_cost} DESC, segment DESC, step DESC)"
    ranked_steps = extend(
        segment_costs.selectExpr("*", "explode(array(1, 2)) AS step"), place=cost_rank
    )
    probes = ranked_steps.filter("place > spare").selectExpr(
        "id", "inline(filter(lookups, lookup -> lookup.step = step))"
    )
    return probes.drop("step")


def _iter_shingle_chunks(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield batch[chunk], list(shingle_sets(batch["text"][chunk], words))


def _compute_signatures(
    partition: SegmentPartitioner, words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs, sets in _iter_shingle_chunks(batches, words):
        row_bands = [
            (row, band)
            for row, shingles in enumerate(sets)
            for band in partition.bands(len(shingles))
        ]
        if signatures := [
            partition.signatures(sets[row], band) for row, band in row_bands
        ]:
            row_indices = np.repeat(
                [row for row, _ in row_bands], list(map(len, signatures))
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(row_indices),
                    "signature": np.concatenate(signatures),
                }
            )


def _compute_profiles(
    partition: SegmentPartitioner, words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's set size, digest, serialized shingles and candidate bands.

    A band is pruned if unshared segments cover all required probe steps, since the set cannot have a match there.
    """
    for docs, sets in _iter_shingle_chunks(batches, words):
        sizes, unshared_counts = list(map(len, sets)), (
            counts or (0, 0) for counts in docs["private"].to_pylist()
        )
        bands = [
            [
                band
                for band in partition.bands(size)
                if counts[band % 2] < partition.steps_needed(size, band)
            ]
            for size, counts in zip(sizes, unshared_counts)
        ]
        serialized = [
            shingles.tobytes() if candidate_bands else None
            for shingles, candidate_bands in zip(sets, bands)
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "size": pa.array(sizes, pa.int64()),
                "digest": pa.array(
                    [
                        shingles and xxhash.xxh3_128_digest(shingles)
                        for shingles in serialized
                    ],
                    pa.binary(),
                ),
                "shingles": pa.array(serialized, pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int32())),
            }
        )


def _build_postings(
    partition: SegmentPartitioner, deleted: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield postings for each set's segments, or for their one-deletion neighbours if ``deleted`` is true.

    ``spare`` is the number of available probe steps that a set may skip.
    """
    for sets in (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in iter_chunk_slices(batch["shingles"])
    ):
        ids, spare_steps, parts = [], [], []
        for row in sets:
            shingles = np.frombuffer(row["shingles"], np.uint64)
            for band in row["bands"]:
                ids.append(row["id"])
                spare_steps.append(
                    2 * partition.segments(band)
                    - partition.steps_needed(len(shingles), band)
                )
                if deleted:
                    parts.append(partition.deletions(shingles, band))
                else:
                    parts.append(
                        (
                            np.arange(partition.segments(band)),
                            partition.signatures(shingles, band),
                        )
                    )
        counts = [len(segments) for segments, _ in parts]
        segments, signatures = map(np.concatenate, zip(*parts))
        yield pa.record_batch(
            {
                "id": np.repeat(ids, counts),
                "spare": np.repeat(spare_steps, counts),
                "segment": segments.astype(np.int32),
                "deleted": np.full(len(segments), deleted),
                "signature": signatures,
            }
        )
