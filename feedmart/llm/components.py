"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the least node it reaches, for every node but the roots.

    `links` has two columns of long node numbers. Links are rewired in turns:
    first each node's greater neighbours point at its least neighbour, then
    its lesser ones do. No step gathers a node's neighbours, and the number
    of turns grows with the logarithm of the longest path.
    """
    a, b = links.columns
    stars = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct())
    seen = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != seen:
        seen = now
        ends = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = ends.groupBy("node").agg(F.min("other").alias("least"))
        greater = (ends.join(least, "node").where("other > node")
                   .select(F.col("other").alias("node"), F.least("node", "least").alias("root")).distinct())
        lowest = greater.groupBy("node").agg(F.min("root").alias("lowest"))
        lesser = greater.join(lowest, "node").where("root > lowest").select("root", "lowest")
        stars = stored(lesser.union(lowest).toDF("node", "root").distinct())
    return stars
