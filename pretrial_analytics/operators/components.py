"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.sources.sinks import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every linked ``node`` with its ``component``, the smallest node it can reach.

    Links are re-hung in rounds until each component is a star around its smallest node:
    the larger neighbours of a node are linked to its smallest one, then its smaller ones
    are. Both steps keep components whole, and chains shrink to a fraction per round, so
    the rounds grow with the logarithm of the longest chain. A node with very many links
    only passes on a minimum. Each round is checkpointed.

    Links with a NULL end and links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)

    def ordered(pairs: DataFrame, x: str, y: str) -> DataFrame:
        """Each link once, from its larger to its smaller node."""
        return pairs.filter(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("node"), F.least(x, y).alias("lower")).distinct()

    def fingerprint(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "lower").cast("decimal(38,0)"))).first())

    found = ordered(links, a, b).checkpoint()
    before = None
    while (now := fingerprint(found)) != before:
        before = now
        both = found.unionByName(found.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("lower")).alias("smallest"))
        larger = both.filter(F.col("lower") > F.col("node")).join(smallest, on="node").select(F.col("lower").alias("node"), F.col("smallest").alias("lower"))
        larger = ordered(larger, "node", "lower")
        smallest = larger.groupBy("node").agg(F.min("lower").alias("smallest"))
        smaller = larger.join(smallest, on="node").select("lower", "smallest")
        hung = smaller.select(F.col("lower").alias("node"), "smallest").unionByName(smallest)
        found = ordered(hung, "node", "smallest").checkpoint()
    roots = found.select(F.col("lower").alias("node")).distinct()
    return found.select("node", F.col("lower").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
