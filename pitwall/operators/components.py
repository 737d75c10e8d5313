"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of the graph's size, not with its diameter. Each step
joins a per-node minimum back to the edges, so adjacency lists are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pitwall.operators.joins import join_group_summary
from pitwall.sources.scratch import RollingStage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the lowest node in its connected component.

    Each edge points from a ``node`` to a ``lower`` one. Roots have no row of their own.
    """
    scratch = RollingStage()
    edges = scratch.advance(edges.where("node > lower").distinct())
    while not _is_forest_of_stars(edges):
        edges = scratch.advance(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("lower", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that endpoint and its neighbours."""
    minima = edges.groupBy(col("node").alias("via")).agg(F.min("lower").alias("lowest"))
    return join_group_summary(
        edges.withColumnRenamed("lower", "via"), minima, ["via"]
    ).selectExpr("node", "coalesce(lowest, via) AS lower")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    minima = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    return (
        join_group_summary(edges, minima, ["node"])
        .selectExpr("if(lower = lowest, node, lower) AS node", "lowest AS lower")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, lower, 0) AS (id, links_down)")
    nodes = endpoints.groupBy("id").agg(
        expr("max(links_down) = 1 AND count(*) > 1 AS moves")
    )
    return nodes.where("moves").isEmpty()
