"""Connected components of records that share values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Each step is a per-node minimum and a join, so no task collects a
node's adjacency list, and long chains converge in few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup
from starforge.runtime.scratch import materialize


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each `node` with its `component`: the lowest node reachable through shared links.

    `links` has the columns `node` and `link`. Nodes that share a link are connected to the lowest
    of them, so a link shared by n nodes produces n - 1 edges.
    """
    min_nodes = links.groupBy("link").agg(F.expr("min(node) AS low"))
    edges = lookup(links, min_nodes, "link", "inner").select("node", "low")
    return nodes.join(find_lowest_reachable(edges), "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component"
    )


def find_lowest_reachable(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `component` (the lowest node)."""
    edges = _settled(
        pairs.toDF("a", "b").selectExpr("greatest(a, b) high", "least(a, b) low")
    )
    while not _is_star_forest(edges):
        edges = _settled(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS lowest"))
    return lookup(edges, min_neighbours, "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _settled(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("high != low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(points_down) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
