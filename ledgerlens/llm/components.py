"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored


def _linked_to_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Each edge's far end, linked to the least neighbour of its near end."""
    return edges.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is
    named by its smallest node.

    Large-star and small-star steps in turn link nodes to smaller neighbours
    until each hangs on the smallest one. Every step is a grouped minimum, so a
    node with many neighbours is reduced before it is shuffled.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _linked_to_least(both.where("b > a"), least).union(
            least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _linked_to_least(large, least).union(least.select("a", F.col("least").alias("b")))
        edges = stored(small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
