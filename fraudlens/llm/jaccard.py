"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of 64-bit shingle hashes; a text
shorter than the shingle size is a single shingle. Two documents match if their similarity is at least the threshold.

The pigeonhole index (:mod:`~fraudlens.llm.segment_index`) prunes most documents as having no match and deduplicates
identical sets. Candidate pairs are never materialized. Instead, sets are grouped by their first candidate, groups are
split into blocks of bounded size, and the index determines which block pairs (tiles) need verification.

In all functions here, text that is null or has no words yields an empty set, which matches nothing, not even other
empty sets. Long texts are not truncated. Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a
null id are excluded from matching, other columns are ignored, and empty input returns an empty result.
"""

from pyspark.sql import DataFrame

from fraudlens.frames import extend, aggregate_by
from fraudlens.llm import verification
from fraudlens.llm.components import connected_components
from fraudlens.llm.dataflow import checkpoint_to_scratch, with_group_totals
from fraudlens.llm.segment_index import POSTING_LIST_KEYS, SegmentIndex, build_index

SHINGLE_WORDS = 5
THRESHOLD = 0.8

BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 17
# Blocks in a multi-block group are first compared along the edges of a tree with this branching factor.
_BRANCHING_FACTOR = 16


def similarity_classes(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    Sets already known to be connected are not compared again, so the cost of a large near-duplicate cluster is roughly
    linear in its size. ``count_links`` adds ``n_links``, the number of matching documents. This requires verifying
    every candidate, which is quadratic in the number of distinct texts in the cluster.
    """
    index = build_index(docs_df, shingle_words, threshold)
    blocks = _assign_blocks(_find_candidate_groups(index))
    if count_links:
        forests_df = _build_tile_forests(
            index, blocks, _find_candidate_tiles(index, blocks)
        )
    else:
        forests_df = _build_spanning_forests(index, blocks)

    components_df = (
        index.sets.select("digest", "id", "copies")
        .join(connected_components(forests_df), "id", "left")
        .join(aggregate_by(forests_df, ["id"], partners="sum(partners)"), "id", "left")
        .selectExpr(
            "digest",
            "coalesce(component, id) AS component_id",
            "coalesce(partners, 0) + copies - 1 AS n_links",
        )
    )
    indexed_df = index.documents.join(components_df, "digest")
    singletons_df = extend(
        index.documents.filter("digest IS NULL"), component_id="doc_id", n_links="0L"
    )
    columns = [
        "doc_id",
        "size AS n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    ]
    return indexed_df.unionByName(singletons_df).selectExpr(*columns)


def similar_pairs(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from duplicates to their representatives.

    Pairs have ``doc_id``, a larger ``other_id`` and ``similarity``. Duplicates have ``doc_id`` and
    ``representative_id``, the smallest id with an identical set. Only representatives appear in pairs.
    """
    index = build_index(docs_df, shingle_words, threshold)
    blocks = _assign_blocks(_find_candidate_groups(index))
    pairs_df = verification.find_similar_pairs(
        _find_candidate_tiles(index, blocks),
        _get_block_members(index, blocks),
        index.partition,
    )
    duplicates_df = index.documents.join(
        index.sets.select("digest", "id"), "digest"
    ).filter("doc_id != id")
    return pairs_df.toDF("doc_id", "other_id", "similarity"), duplicates_df.selectExpr(
        "doc_id", "id AS representative_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns. Rows with a null id are kept."""
    duplicate_ids_df = (
        similarity_classes(docs_df, shingle_words, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs_df.join(checkpoint_to_scratch(duplicate_ids_df), "doc_id", "anti")


def _find_candidate_groups(index: SegmentIndex) -> DataFrame:
    """Assign each set with candidates a ``group``: a ``root`` id and whether it is known to be ``connected``."""
    roots_df = aggregate_by(index.probes, ["id"], root="min(least(id, head))")
    sizes_df = roots_df.join(index.sets.select("id", "size"), "id")
    return checkpoint_to_scratch(
        sizes_df.selectExpr("id", "size", "struct(root, false AS connected) AS group")
    )


def _assign_blocks(sets_df: DataFrame) -> DataFrame:
    clamped_size = (
        f"least(greatest(size, {BLOCK_SHINGLES // BLOCK_SETS}), {BLOCK_SHINGLES // 2})"
    )
    block_counts_df = with_group_totals(
        sets_df,
        ["group"],
        "id",
        "true",
        blocks=f"ceil(sum({clamped_size}) / {BLOCK_SHINGLES})",
    )
    return checkpoint_to_scratch(
        extend(
            block_counts_df,
            block="struct(group, pmod(xxhash64(id, blocks), blocks) AS number)",
        )
    )


def _get_block_members(index: SegmentIndex, blocks: DataFrame) -> DataFrame:
    return blocks.select("id", "block").join(index.sets, "id")


def _build_tile_forests(
    index: SegmentIndex, blocks: DataFrame, tiles_df: DataFrame
) -> DataFrame:
    return checkpoint_to_scratch(
        verification.forests(
            tiles_df, _get_block_members(index, blocks), index.partition
        )
    )


def _build_spanning_forests(index: SegmentIndex, blocks: DataFrame) -> DataFrame:
    """Return enough edges to span every connected component.

    The first pass verifies a linear number of tiles per multi-block group. Each large component it finds becomes its
    own group, whose internal comparisons are redundant and skipped. The second pass verifies the remaining candidates.
    """
    multi_block_df = blocks.filter("blocks > 1")
    if multi_block_df.isEmpty():
        return _build_tile_forests(index, blocks, _find_candidate_tiles(index, blocks))

    parent_expr = f"struct(group, (block.number - 1) div {_BRANCHING_FACTOR} AS number)"
    tree_tiles_df = (
        multi_block_df.filter("block.number > 0")
        .selectExpr(f"{parent_expr} AS low", "block AS high")
        .distinct()
    )
    initial_forests_df = _build_tile_forests(
        index,
        multi_block_df,
        tree_tiles_df.union(
            _find_candidate_tiles(index, multi_block_df.filter("block.number = 0"))
        ),
    )

    min_size_filter = f"members >= {BLOCK_SETS // 4}"
    large_components_df = with_group_totals(
        connected_components(initial_forests_df),
        ["component"],
        "id",
        min_size_filter,
        members="count(*)",
    )
    group_expr = "IF(component IS NULL, group, struct(component AS root, true AS connected)) AS group"
    blocks = _assign_blocks(
        checkpoint_to_scratch(
            blocks.join(large_components_df, "id", "left").selectExpr(
                "id", "size", group_expr
            )
        )
    )
    return initial_forests_df.union(
        _build_tile_forests(index, blocks, _find_candidate_tiles(index, blocks))
    )


def _find_candidate_tiles(index: SegmentIndex, blocks: DataFrame) -> DataFrame:
    """Return the block pairs (``low``, ``high``) in which each block probes a posting list containing the other."""
    assignments_df = blocks.select("id", "group", "block")
    probes_df = (
        index.probes.join(assignments_df, "id")
        .selectExpr(*POSTING_LIST_KEYS, "block AS prober")
        .distinct()
    )
    postings_df = checkpoint_to_scratch(
        index.postings.join(assignments_df, "id").drop("id").distinct()
    )
    # Join at group level first to avoid generating block pairs within a connected group only to discard them.
    groups_df = checkpoint_to_scratch(postings_df.drop("block").distinct())
    matches_df = probes_df.join(groups_df, POSTING_LIST_KEYS).filter(
        "NOT (group = prober.group AND group.connected)"
    )
    tile_keys = ["least(prober, block) AS low", "greatest(prober, block) AS high"]
    is_mutual = "bool_or(prober <= block) AND bool_or(prober >= block)"
    tiles_df = aggregate_by(
        matches_df.join(postings_df, [*POSTING_LIST_KEYS, "group"]),
        tile_keys,
        mutual=is_mutual,
    )
    return tiles_df.filter("mutual").drop("mutual")
