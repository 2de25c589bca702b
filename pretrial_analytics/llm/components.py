"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.llm.shared_storage import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each node with the lowest node that it links to."""
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``component``) of each node of ``links`` (a, b).

    Alternates two steps until nothing changes: each node hands its higher
    neighbours to its lowest neighbour, then does so with its lower ones. The
    rounds grow with the logarithm of the longest path, and the links never
    outgrow the first ones. Nodes without links are not returned.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("node", F.least("node", "low").alias("low"))
        large = both.join(low, both.a == low.node).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(large)
        small = large.join(low, large.a == low.node).select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("link"))
        links = stored(small.select("link.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
