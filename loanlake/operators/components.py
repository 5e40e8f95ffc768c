"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
logarithmically with the longest chain, and the edge count never exceeds that of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanlake.operators.skew import ROWS_PER_SLOT, salted_join
from loanlake.workspace import materialize, scratch_tables


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to the smallest node in its ``component``.

    The output omits each component's smallest node and any node that has only self-loops.
    """
    non_loop_edges = input_edges.toDF("a", "b").filter("a != b")
    with scratch_tables(input_edges.sparkSession, "edges") as scratch:
        edges = scratch.store(
            non_loop_edges.selectExpr(
                "greatest(a, b) AS high", "least(a, b) AS low"
            ).distinct()
        )
        while True:
            max_degree, unconverged_count = _compute_graph_stats(edges)
            if not unconverged_count:
                return materialize(
                    edges.selectExpr("high AS node", "low AS component"), "components"
                )
            has_hot_node = max_degree > ROWS_PER_SLOT
            previous_edges, edges = edges, scratch.store(
                _small_star(_large_star(edges, has_hot_node), has_hot_node)
            )
            scratch.release(previous_edges)


def _compute_graph_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the maximum degree and the number of nodes that are neither the root nor a leaf of a star."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) AS degree"), expr("min(other) AS lowest"))
    )
    max_degree, unconverged_count = degrees.selectExpr(
        "max(degree)", "count_if(lowest < node AND degree > 1)"
    ).first()
    return max_degree or 0, unconverged_count


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _with_min_neighbour(
    edges: DataFrame, neighbours: DataFrame, has_hot_node: bool
) -> DataFrame:
    """Annotate each directed edge with the minimum of its ``node`` and that node's ``neighbours``."""
    min_neighbours = neighbours.groupBy("node").agg(
        expr("least(min(other), node) AS lowest")
    )
    return (
        salted_join(edges, min_neighbours, ["node"], spread_by=["other"])
        if has_hot_node
        else edges.join(min_neighbours, "node")
    )


def _large_star(edges: DataFrame, has_hot_node: bool) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    edges_to_larger = edges.selectExpr("low AS node", "high AS other")
    return _with_min_neighbour(
        edges_to_larger, _symmetrize_edges(edges), has_hot_node
    ).selectExpr("other AS high", "lowest AS low")


def _small_star(edges: DataFrame, has_hot_node: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    edges_to_smaller = edges.selectExpr("high AS node", "low AS other")
    edges_with_min = _with_min_neighbour(
        edges_to_smaller, edges_to_smaller, has_hot_node
    )
    return edges_with_min.selectExpr(
        "IF(other = lowest, node, other) AS high", "lowest AS low"
    ).distinct()
