"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns node, root (the smallest node it can reach).

    ``links`` has two columns a, b of one orderable type.  Each step points all
    neighbours of a node at the smallest of them, first the larger neighbours,
    then the smaller ones, until every node points at its root; the number of
    steps grows with the logarithm of the number of nodes.  Steps group by node with pre-aggregation,
    so a node with very many links is no single task's work.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        edges = written(_small_star(_large_star(edges)), "components")
        if _settled(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether each child has one parent and no parent is a child: then the parents are the roots."""
    ends = edges.select("u", F.lit(1).alias("parents"), F.lit(0).alias("children")).unionByName(
        edges.select(F.col("v").alias("u"), F.lit(0).alias("parents"), F.lit(1).alias("children")))
    nodes = ends.groupBy("u").agg(F.sum("parents").alias("parents"), F.max("children").alias("children"))
    return nodes.agg(F.count_if(F.expr("parents + children > 1"))).first()[0] == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each larger neighbour of a node at the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).where("u <> v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
