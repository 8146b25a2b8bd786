"""Mix sources to target weights by hash-based sampling, using histograms to find thresholds without sorting documents.

Each document gets a sampling hash (``draw``) derived from its id. A source is repeated for as many full epochs as fit
in its target, and the remainder is sampled with a threshold on the hash. Samples are nested: with the same seed, a
larger target includes everything a smaller one selected. Results are deterministic regardless of partitioning.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
)

from fraudlens.frames import extend, union_by_name, aggregate_by
from fraudlens.functions.literals import double_literal
from fraudlens.llm.dataflow import checkpoint_to_scratch, flatten_struct
from fraudlens.llm.words import WORD_PATTERN
from fraudlens.operators.ordered import with_running_aggregates
from fraudlens.operators.skew import find_split_points

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` and a ``source_size`` column.
Weights = Callable[[DataFrame], DataFrame]

DRAW_BITS = 60
BUCKET_BITS = 12
# Per-source tables use a broadcast join up to this size, and a shuffle join above it.
MAX_BROADCAST_BYTES = 32 << 20


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weights:
    """Assign weights by source name, defaulting to ``others``. The ``None`` key matches the null source."""
    weight = lit(float(others))
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(pattern: Sequence[float]) -> Weights:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sources = extend(sources, unnamed="source IS NULL")
        ranked = with_running_aggregates(
            sources,
            find_split_points(sources, [], ["unnamed", "source"]),
            sums={"place": "1"},
        )
        weight_literals = ", ".join(map(double_literal, pattern))
        return extend(
            ranked,
            weight=f"array({weight_literals})[int((place - 1) % {len(pattern)})]",
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add or replace each row's ``size`` and sampled ``copies``, and its source's ``source_size`` and ``target``.

    A total of ``budget`` times the corpus size is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed. A source's sampled size is within half a
    document of its target. ``size`` defaults to the word count of the full ``text``; pass a stored count if available.

    All rows and other columns are preserved. Null is treated as a regular source. A null or negative size or weight
    counts as 0. Rows with the same source, id and size get the same hash, so they all count but are included or
    excluded together. Empty input produces empty output.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    # Pack input columns into a struct to avoid name collisions. The join key is also a struct, so it is never null.
    rows = docs.select(
        struct("*").alias("row"), struct("source").alias("key"), size.alias("size")
    )
    rows = extend(
        rows,
        draw=f"shiftrightunsigned(xxhash64({seed:d}L, row.doc_id, size), {64 - DRAW_BITS})",
    )

    doc_hashes = checkpoint_to_scratch(rows.drop("row"))
    sources = checkpoint_to_scratch(
        aggregate_by(doc_hashes, ["key.source AS source"], source_size="sum(size)")
    )
    (estimated_bytes,) = sources.selectExpr(
        "sum(64 + coalesce(octet_length(source), 0))"
    ).first()
    join_hint = (
        broadcast if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else lambda df: df
    )

    targets = checkpoint_to_scratch(
        _allocate_budget(checkpoint_to_scratch(weights(sources)), budget, max_epochs)
    )
    sampling_plan = checkpoint_to_scratch(
        targets.join(
            _compute_sampling_thresholds(doc_hashes, targets, join_hint), "key", "left"
        )
    )
    size_columns = {name: col(name) for name in ("size", "source_size", "target")}
    copies = expr("int(epochs + IF(draw < threshold, 1, 0))")
    return flatten_struct(
        rows.join(join_hint(sampling_plan), "key"), "row", **size_columns, copies=copies
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, adding a zero-based ``epoch`` column."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` size and split it into full ``epochs`` and a ``remainder``."""
    sources = extend(
        sources,
        weight="greatest(double(weight), 0)",
        cap=f"{double_literal(max_epochs)} * source_size",
    )
    # Capping sources can only increase the size allocated per unit of weight, so this converges in a few iterations.
    size_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = f"weight > 0 AND weight * {double_literal(size_per_weight)} >= cap"
        total_size, capped_count, capped_size, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, source_size, 0))",
            f"double(sum(IF({is_capped}, 0, CAST(weight AS decimal(38, 20)))))",
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight,
            (budget * total_size - max_epochs * capped_size) / uncapped_weight,
        )
        prev_capped_count = capped_count
    targets = extend(
        sources,
        key="struct(source)",
        target=f"least(cap, weight * {double_literal(size_per_weight)})",
    )
    with_epochs = extend(
        targets, epochs="IF(source_size = 0, 0, floor(target / source_size))"
    )
    return with_epochs.selectExpr(
        "key",
        "source_size",
        "target",
        "epochs",
        "target - epochs * source_size AS remainder",
    )


def _compute_sampling_thresholds(
    doc_hashes: DataFrame,
    targets: DataFrame,
    join_hint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find each source's hash ``threshold`` such that the total size below it is closest to the remainder.

    Sizes are summed per hash bucket. Only the bucket where the cumulative size crosses the remainder is refined, until
    it contains a single hash. That hash is included if the remainder covers at least half of its size.
    """
    pending = targets.filter("remainder > 0").selectExpr(
        "key", "0L AS bucket", "remainder"
    )
    thresholds = []
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucketed = extend(
            doc_hashes.filter("size > 0"),
            bucket=f"shiftright(draw, {shift + BUCKET_BITS})",
        )
        histogram = aggregate_by(
            bucketed.join(join_hint(pending), ["key", "bucket"]),
            ["key", "remainder", f"shiftright(draw, {shift}) AS bucket"],
            size="sum(size)",
            draw="IF(min(draw) = max(draw), min(draw), NULL)",
        )
        remaining_size = (
            "remainder - (sum(size) OVER (PARTITION BY key ORDER BY bucket) - size)"
        )
        boundary = checkpoint_to_scratch(
            extend(histogram, remainder=remaining_size).filter(
                "remainder >= 0 AND remainder < size"
            )
        )
        threshold_expr = "draw + IF(2 * remainder >= size, 1, 0) AS threshold"
        thresholds.append(
            boundary.filter("draw IS NOT NULL").selectExpr("key", threshold_expr)
        )
        pending = boundary.filter("draw IS NULL").select("key", "bucket", "remainder")
        if pending.isEmpty():
            break
    return union_by_name(*thresholds)
