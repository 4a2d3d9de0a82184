"""Connected components of a graph given by its links, kept in tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node.

    ``links`` has the columns ``a`` and ``b``; repeated links and links of a node with
    itself do no harm. Every node is pointed at the smallest of its neighbours, first by
    its larger ones, then by its smaller ones, until all point at their root. This halves
    the depth of the graph each time, and minima are combined before any shuffle, so a
    node with very many links costs no more than another."""

    def pointed(edges: DataFrame, label: str) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.union(least.where("least < a").select("a", F.col("least").alias("b")))
        # each node now points down; its targets are joined through the smallest of them
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        down = larger.join(lowest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return stage(down.union(lowest.select("a", F.col("least").alias("b"))).where("a > b").distinct(), label)

    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if seen == state:
            break
        seen, edges = state, pointed(edges, "links")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
