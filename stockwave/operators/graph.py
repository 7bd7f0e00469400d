"""Graph algorithms over the user graph that all messages' reposts form.

Both are iterative: each round is a few joins and aggregations on frames kept
hash-partitioned by node, and each round's result is checkpointed into the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.operators.components import components
from stockwave.operators.skew import SALT, join_salted, prepare_hot_keys, salt_rows, salted_join
from stockwave.session import cut_lineage, stored

DAMPING = 0.85


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _nodes(reposts: DataFrame) -> DataFrame:
    return (reposts.select(F.col("user_id").alias("node"))
            .unionByName(reposts.select(F.col("subscriber_id").alias("node")))
            .where(F.col("node").isNotNull()).distinct())


def _dangling_mass(ranks: DataFrame) -> float:
    """Total rank held by nodes without out-edges (a driver-side scalar)."""
    row = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0))).first()
    return float(row[0] or 0.0)


def pagerank(reposts: DataFrame, iterations: int = 20,
             damping: float = DAMPING) -> DataFrame:
    """PageRank with edges from subscriber to the user reposted from.

    Edge weight is the number of edge rows for the pair over all messages
    (self-loops and rows with a null end left out); rank of nodes without
    out-edges is spread evenly.  Ranks start at 1/N and sum to 1.
    """
    n_parts = _partitions(reposts)
    nodes = _nodes(reposts)
    links = (reposts.where(F.col("user_id").isNotNull() & F.col("subscriber_id").isNotNull()
                           & (F.col("user_id") != F.col("subscriber_id")))
             .groupBy(F.col("subscriber_id").alias("src"), F.col("user_id").alias("dst"))
             .agg(F.count(F.lit(1)).alias("w")))
    out_weight = links.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = stored(links.join(out_weight, "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("share")), "shares")
    # A user who reposted from very many others is a hot source: salt once.
    hot = prepare_hot_keys(shares, ["src"])
    norm = cut_lineage(salt_rows(shares, hot, ["src"]).repartition(n_parts, "src", SALT)
                       .sortWithinPartitions("src", SALT), partitioned=True)
    graph = cut_lineage(
        nodes.join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("has_out")),
                   "node", "left")
        .select("node", F.col("has_out").isNull().alias("dangling"))
        .repartition(n_parts, "node").sortWithinPartitions("node"), partitioned=True)
    total = graph.count()
    if total == 0:
        return graph.select(F.col("node").alias("user_id"), F.lit(0.0).alias("rank"))
    ranks = graph.withColumn("rank", F.lit(1.0 / total))
    dangling_mass = _dangling_mass(ranks)
    base = (1.0 - damping) / total
    for _ in range(iterations):
        contrib = join_salted(norm, ranks.select(F.col("node").alias("src"), "rank"), hot, ["src"]) \
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("share"))
                                                     .alias("c"))
        ranks = cut_lineage(graph.join(contrib.hint("merge"), "node", "left").select(
            "node", "dangling",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0))
                                             + F.lit(dangling_mass / total))).alias("rank")), partitioned=True)
        dangling_mass = _dangling_mass(ranks)
    return ranks.select(F.col("node").alias("user_id"), "rank")


def connected_components(reposts: DataFrame) -> DataFrame:
    """Connected components of users linked by reposts in either direction.

    One row per user: ``component_id`` is the smallest user id of the component
    and ``component_size`` the number of its users.  Users without links to
    others are components of their own; null ids are no users.
    """
    found = components(reposts.select("user_id", "subscriber_id")).withColumnRenamed("component", "label")
    labels = cut_lineage(_nodes(reposts).join(found, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("component_id"), "component_size")
