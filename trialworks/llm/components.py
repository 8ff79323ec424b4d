"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
    return both.filter("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    return edges.join(least, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it can reach, for every node with an edge.

    ``edges`` has two columns of node ids.  Edges from a node to itself and edges with a
    null are ignored; repeated edges count once.  A root is listed as its own root.
    Each step groups by node with partial aggregation and joins one row per node, so a
    node with very many edges is never gathered in one task.
    """
    a, b = edges.columns
    edges = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, before = stored(edges, "component_edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "component_edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
