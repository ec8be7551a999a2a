"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.shared import stored


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours under the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours under its smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is
    its smallest node. Null ends and links of a node to itself are ignored, and
    a node that has no other link is not returned.

    Alternates two star operations until nothing changes, which takes a number
    of passes that grows with the logarithm of the longest chain. Every pass is
    written to the shared checkpoint folder.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    mark = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        mark = now
