"""Connected components and shortest paths using iterative joins.

Each iteration is checkpointed to the shared directory, so query plans stay short and a lost
executor costs at most one iteration. Neighbours are aggregated or joined, never collected per node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.frames import union_by_name
from shopgauge.functions.sql import named, value_if
from shopgauge.operators.joins import join_summary
from shopgauge.session import materialize

_HOPS_PER_CHECKPOINT = 6


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(*named(low="high")).agg(*named(lowest="min(low)"))
    return join_summary(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(*named(lowest="min(low)"))
    return (
        join_summary(edges, min_neighbours, ["high"])
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    return (
        edges.selectExpr("stack(2, high, TRUE, low, FALSE) AS (node, points)")
        .groupBy("node")
        .agg(*named(unsettled="any(points) AND count(*) > 1"))
        .where("unsettled")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each non-isolated `node` with the smallest reachable node as its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration halves long chains, and the edge count never grows.
    """
    endpoints = f"{src_column}, {dst_column}"
    current_edges = materialize(
        edges.where(f"{src_column} != {dst_column}")
        .selectExpr(f"greatest({endpoints}) AS high", f"least({endpoints}) AS low")
        .distinct()
    )
    while not _has_converged(current_edges):
        current_edges = materialize(_apply_small_star(_apply_large_star(current_edges)))
    leaves = current_edges.selectExpr("high AS node", "low AS component")
    return union_by_name(
        [leaves, current_edges.selectExpr("low AS node", "low AS component").distinct()]
    )


def _relax_edges(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of nodes whose distance just `improved`, keeping every node."""
    min_distance = "min(distance + length)"
    previous_distance = f"min({value_if('stays', 'distance')})"
    return (
        distances.join(edges, F.expr("node = tail AND (stays OR improved)"))
        .groupBy("origin", *named(node="head"))
        .agg(
            *named(
                distance=min_distance,
                improved=f"NOT {min_distance} <=> {previous_distance}",
            )
        )
    )


def shortest_distances(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the shortest `distance` from each `origin` to itself and every reachable `node`.

    Edges run from `tail` to `head` and have a non-negative integer `length`. Cycles are allowed.
    Zero-length self-loops make each hop a single join and let several hops share a checkpoint.
    """
    nodes = union_by_name([edges.select("head"), origins.selectExpr("origin AS head")])
    self_loops = nodes.selectExpr(
        "head AS tail", "head", "0 AS length", "TRUE AS stays"
    )
    all_edges = materialize(
        union_by_name([edges.selectExpr("*", "FALSE AS stays"), self_loops]).distinct()
    )

    distances = origins.selectExpr(
        "origin", "origin AS node", "0 AS distance", "TRUE AS improved"
    )
    while not distances.where("improved").isEmpty():
        for _ in range(_HOPS_PER_CHECKPOINT):
            distances = _relax_edges(distances, all_edges)
        distances = materialize(distances)
    return distances.drop("improved")
