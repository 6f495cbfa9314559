"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so adjacency lists are never collected, the
edge count never grows, and long chains shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.skew import lookup_join
from holdfast.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    The input must have two non-null columns. Nodes with only self-loops are excluded.
    """
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = pairs.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    roots = edges.selectExpr("low AS node", "low AS root").distinct()
    return edges.selectExpr("high AS node", "low AS root").unionByName(roots)


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return lookup_join(edges, min_neighbours, [join_key], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    high_expr = "if(low = least, high, low) AS high"
    return _with_min_neighbour(edges, "high").selectExpr(high_expr, "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("count(*) > 1 AND any(is_high)").alias("unsettled")
    )
    return not nodes.filter("unsettled").count()
