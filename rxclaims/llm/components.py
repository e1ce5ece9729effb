"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the least node around it."""
    around = edges.union(edges.select("low", "high").toDF("high", "low")).toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return around.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select("low", "least")
    return moved.union(least).toDF("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of the edges (a, b), the smallest node that it is connected with.

    Returns (node, component), without nodes that have no edge to another one.
    Large and small stars alternate until nothing changes, which takes about
    as many rounds as the logarithm of the longest path. Nodes are numbers;
    no task gathers the neighbours of a node.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges = stored(edges, "edges")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
        before, edges = mark, stored(_small_star(_large_star(edges).distinct()), "edges")
