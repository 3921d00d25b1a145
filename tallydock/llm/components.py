"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.lookups import join_lookup
from tallydock.runtime.scratch import BoundedFrame, materialize


def connected_components(input_edges: DataFrame) -> BoundedFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``input_edges`` has two columns of the same orderable type. The number of iterations is logarithmic in the size of
    the largest component. Adjacency lists are never collected: each node's minimum neighbour is aggregated and joined
    back without skew.
    """
    pairs = input_edges.toDF("a", "b").where("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while edges.rows:
        symmetric_edges = edges.frame.selectExpr(
            "stack(2, node, root, root, node) AS (node, other)"
        )
        n_lower = F.count_if(F.col("other") < F.col("node")).alias("lower")
        stats = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), n_lower, F.count("*").alias("degree")
        )
        # The graph has converged to a set of stars once every node with a smaller neighbour has degree 1.
        node_stats = materialize(stats, unsettled="count_if(lower > 0 AND degree > 1)")
        if not node_stats.figures["unsettled"]:
            break
        larger_neighbours = join_lookup(
            symmetric_edges.where("other > node"),
            node_stats.select("node", "least"),
            ["node"],
        )
        edges = materialize(
            _small_star(
                larger_neighbours.selectExpr(
                    "other AS node", "least(node, least) AS root"
                )
            )
        )
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    edges_with_min = join_lookup(edges, min_neighbours, ["node"])
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
