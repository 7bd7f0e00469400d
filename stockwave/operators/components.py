"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.session import cut_lineage


def _hook(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at its smallest neighbour.

    With ``both_ways`` a node passes its smallest neighbour to its larger
    neighbours; without, to its smaller ones and itself.  Joins on a node with
    very many links are plain, so adaptive execution can split them.
    """
    near = links
    if both_ways:
        near = links.unionByName(links.select(F.col("low").alias("high"),
                                              F.col("high").alias("low")))
    near = near.toDF("node", "other")
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    joined = near.join(least, "node").withColumn("least", F.least("node", "least"))
    if both_ways:
        moved = joined.where("other > node").select("other", "least")
    else:
        moved = joined.select("other", "least").unionByName(
            least.select("node", F.least("node", "least")).toDF("other", "least"))
    return moved.where("other != least").distinct().toDF("high", "low")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` holds two columns of node ids in any order; the result holds
    ``node`` and ``component`` for every node but the components' smallest.
    Every round hooks large neighbours, then small ones, to the smallest node
    near them, until all links lead straight to it.
    """
    a, b = links.columns
    current = cut_lineage(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    mark = None
    while True:
        current = cut_lineage(_hook(_hook(current, True), False))
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == mark or seen[0] == 0:
            return current.toDF("node", "component")
        mark = seen
