"""Connected groups of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b), where root is its group's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest node
    it knows. Groups become stars after a number of rounds that grows with the logarithm of their
    width. Minima are aggregated before rows move, so one node may have very many links. Loops and
    repeated links change nothing; null ends are ignored.
    """
    edges = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        after = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                       .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        settled = after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty()
        edges = after
        if settled:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select("b", F.col("b").alias("root")).distinct().withColumnRenamed("b", "node"))
