"""Connected components by star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Paths shrink by
a constant factor per iteration, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.operators.joins import join_lookup
from bankstrata.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for a two-column edge list, using the minimum node as the label.

    Nodes that have only self-loops are excluded.
    """
    node_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    graph = materialize(directed_edges.filter("high != low").distinct())
    while not _is_forest_of_stars(graph):
        graph = materialize(_small_star(_large_star(graph)))
    roots = graph.select("low").distinct().selectExpr("low AS node", "low AS component")
    return roots.union(graph.select("high", "low"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = graph.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_lookup(graph, min_neighbours, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    min_neighbours = graph.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_lookup(graph, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_forest_of_stars(graph: DataFrame) -> bool:
    """Return whether every node is a root (only incoming edges) or a leaf (one edge, outgoing)."""
    endpoints = graph.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
