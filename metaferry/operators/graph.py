"""Connected components and shortest paths, using joins and aggregations over an edge table."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from metaferry.operators.skew import lookup_join
from metaferry.runtime import materialize, union_all

# Breadth-first search keeps one DataFrame per hop and merges them once there are this many.
_TABLES_BEFORE_MERGE = 16


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph ``(a, b)`` with their component's minimum node.

    Returns ``node`` and ``component`` for every node except the minimum nodes themselves.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Long chains converge in a logarithmic number of iterations,
    the edge count never grows, and a node's neighbours are only ever aggregated to their minimum.
    """
    oriented_df = edges_df.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    current_edges_df = materialize(oriented_df.distinct())
    while not _is_star_forest(current_edges_df):
        current_edges_df = materialize(_small_star(_large_star(current_edges_df)))
    return current_edges_df.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(edges_df, min_neighbours_df, "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return node_flags_df.where("tangled").isEmpty()


def shortest_paths(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and the next node ``via`` for every node that reaches a target.

    ``edges_df`` has directed edges from ``node`` to ``via``; ``targets_df`` has a ``node`` column.
    Ties are broken by the smallest ``via``. The breadth-first search has no depth limit: each hop
    follows only the edges into the previous frontier, and it stops when the frontier is empty.
    """
    edges_df = materialize(edges_df.where("node != via").distinct())
    start_nodes_df = targets_df.where("node IS NOT NULL").distinct()
    frontier_df = materialize(
        start_nodes_df.selectExpr("node", "0 AS hops", "nullif(node, node) AS via")
    )
    visited_dfs = [frontier_df]
    for hops in count(1):
        incoming_df = lookup_join(
            edges_df, frontier_df.selectExpr("node AS via"), "via", "left_semi"
        )
        candidates_df = incoming_df.groupBy("node").agg(
            lit(hops).alias("hops"), F.min("via").alias("via")
        )
        visited_nodes_df = union_all(visited_dfs).select("node")
        frontier_df = materialize(
            lookup_join(candidates_df, visited_nodes_df, "node", "left_anti")
        )
        if frontier_df.isEmpty():
            return union_all(visited_dfs)
        visited_dfs.append(frontier_df)
        if len(visited_dfs) >= _TABLES_BEFORE_MERGE:
            visited_dfs = [materialize(union_all(visited_dfs))]
