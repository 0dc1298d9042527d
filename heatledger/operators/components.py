"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.operators.skew import join_totals
from heatledger.session import stash


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(high, low)``, where ``high >= low``, return one edge from each node to the
    minimum node of its component. The minimum node has no outgoing edge."""
    edges = stash(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stash(_small_star(_large_star(edges)))
    return edges


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    parents = _min_neighbors(edges).withColumnRenamed("high", "low")
    joined = join_totals(edges, parents, "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = join_totals(edges, _min_neighbors(edges), "high", "inner")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").isEmpty()
