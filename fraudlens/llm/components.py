"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame

from fraudlens.frames import aggregate_by
from fraudlens.llm.dataflow import checkpoint_to_scratch


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``id`` in an (``id``, ``other``) edge list to ``component``, its minimum reachable id. Omits roots.

    A node's parent is its smallest neighbour. Each iteration shortcuts parent edges to grandparents and rewires all
    other edges to their endpoints' parents, until only stars remain (Liu and Tarjan, 2019). Path lengths halve each
    time and the edge count never grows. Parents are checkpointed before the join so Spark can split skewed partitions.
    """
    edges_df = _deduplicate_edges(
        pairs_df.selectExpr("id AS one", "other", "true AS moved")
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = checkpoint_to_scratch(
            aggregate_by(edges_df, ["high"], parent="min(low)")
        )
        joined_df = edges_df.join(parents_df, "high").join(
            parents_df.toDF("low", "parent_of_low"), "low", "left"
        )
        edges_df = _deduplicate_edges(
            joined_df.selectExpr(
                "IF(low = parent, high, parent) AS one",
                "coalesce(parent_of_low, low) AS other",
                "low != parent OR parent_of_low IS NOT NULL AS moved",
            )
        )
    return edges_df.selectExpr("high AS id", "low AS component")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    edge_keys = ["greatest(one, other) AS high", "least(one, other) AS low"]
    return checkpoint_to_scratch(
        aggregate_by(edges_df.filter("one != other"), edge_keys, moved="bool_or(moved)")
    )
