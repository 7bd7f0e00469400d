"""Unbounded reachability inside each message's cascade.

For message m the roots are its non-null authors and the edges are its repost
rows, from user to non-null subscriber.  A breadth-first search gives every
reached user its first depth (shortest hop count).  Unlike the wave operators
this deduplicates: repeated edges and cycles change nothing.

The search is a loop of equi-joins on (message, user).  Each round expands
only the newest frontier, removes already reached users with a join, and
checkpoints the result into the shared checkpoint folder, so the plan
stays one round deep however long the cascades are.  The edges and the
reached set are kept hash-partitioned on (message, user) so a round shuffles
only the frontier-sized candidate set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.operators.skew import SALT, join_salted, prepare_hot_keys, salt_rows, without_matches
from stockwave.session import cut_lineage, stored

KEYS = ["message_id", "user_id"]


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def first_depths(messages: DataFrame, reposts: DataFrame, max_rounds: int | None = None,
                 compact_every: int = 4) -> DataFrame:
    """(message_id, user_id, first_depth) for every user each cascade reaches,
    roots included at depth 0.  ``max_rounds`` bounds the search depth; by
    default it runs until no new user is reached.

    Every level is a checkpoint hash-partitioned on (message, user).  The
    users reached so far are one compacted checkpoint plus the few levels
    found since it was written; removing them from the candidates is a chain
    of joins against those co-partitioned frames, so a round shuffles
    only its candidates.  The compacted set is rewritten every
    ``compact_every`` rounds, not every round.
    """
    n = _partitions(messages)
    roots = (messages.where(F.col("user_id").isNotNull() & F.col("message_id").isNotNull())
             .select(*KEYS).distinct())
    distinct_edges = stored(reposts.where(F.col("user_id").isNotNull()
                                          & F.col("subscriber_id").isNotNull()
                                          & F.col("message_id").isNotNull())
                            .select("message_id", "user_id", "subscriber_id").distinct(), "edges")
    # A source with a huge fan-out is split over salts once; each round then
    # replicates only the frontier rows of hot sources.
    hot = prepare_hot_keys(distinct_edges, KEYS)
    edges = cut_lineage(salt_rows(distinct_edges, hot, KEYS).repartition(n, *KEYS, SALT)
                        .sortWithinPartitions(*KEYS, SALT), partitioned=True)
    frontier = cut_lineage(roots.repartition(n, *KEYS).sortWithinPartitions(*KEYS), partitioned=True)
    levels = [frontier]
    compacted, recent = frontier, []
    depth = 0
    while max_rounds is None or depth < max_rounds:
        depth += 1
        candidates = join_salted(edges, frontier, hot, KEYS).select(
            "message_id", F.col("subscriber_id").alias("user_id")).distinct()
        # Spark would push an anti join down to the edges and shuffle all of them in every round.
        for seen in [compacted] + recent:
            candidates = candidates.join(seen.withColumn("seen", F.lit(True)).hint("merge"), KEYS, "left") \
                .where("seen is null").drop("seen")
        new = cut_lineage(candidates, partitioned=True)
        if new.isEmpty():
            break
        levels.append(new)
        recent.append(new)
        if len(recent) >= compact_every:
            merged = compacted
            for level in recent:
                merged = merged.unionByName(level)
            compacted = cut_lineage(merged.repartition(n, *KEYS).sortWithinPartitions(*KEYS), partitioned=True)
            recent = []
        frontier = new
    out = levels[0].withColumn("first_depth", F.lit(0))
    for d, level in enumerate(levels[1:], start=1):
        out = out.unionByName(level.withColumn("first_depth", F.lit(d)))
    return out.select("message_id", "user_id", F.col("first_depth").cast("int"))


def cascade_summary(messages: DataFrame, reposts: DataFrame, depths: DataFrame) -> DataFrame:
    """Per message: users reached, greatest first depth, edge rows leaving a
    reached user, and all edge rows of the message."""
    msgs = messages.where(F.col("message_id").isNotNull()).select("message_id").distinct()
    reach = depths.groupBy("message_id").agg(F.count(F.lit(1)).alias("reached_users"),
                                             F.max("first_depth").alias("max_depth"))
    per_source = reposts.where(F.col("message_id").isNotNull()) \
        .groupBy("message_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_source.join(depths.select(*KEYS, F.lit(1).alias("hit")), KEYS, "left")
    edges = flagged.groupBy("message_id").agg(
        F.sum(F.when(F.col("hit").isNotNull(), F.col("n")).otherwise(0)).alias("reachable_edges"),
        F.sum("n").alias("total_edges"))
    out = msgs.join(reach, "message_id", "left").join(edges, "message_id", "left")
    return out.select(
        "message_id", F.coalesce("reached_users", F.lit(0)).cast("long").alias("reached_users"),
        F.col("max_depth").cast("int"),
        F.coalesce("reachable_edges", F.lit(0)).cast("long").alias("reachable_edges"),
        F.coalesce("total_edges", F.lit(0)).cast("long").alias("total_edges"))


def unreachable_reposts(reposts: DataFrame, depths: DataFrame) -> DataFrame:
    """Edge rows whose source user is not reached for their message; null
    keys never match, so such rows are always reported."""
    edges = reposts.select("user_id", "subscriber_id", "message_id")
    return without_matches(edges, depths.select(*KEYS), KEYS) \
        .select("user_id", "subscriber_id", "message_id")


def cascade_back_edges(reposts: DataFrame, depths: DataFrame) -> DataFrame:
    """Edges between two reached users that lead back to a user reached as
    early or earlier: cycles, self-loops and same-level cross links."""
    src = depths.select("message_id", "user_id", F.col("first_depth").alias("user_depth"))
    dst = depths.select("message_id", F.col("user_id").alias("subscriber_id"),
                        F.col("first_depth").alias("subscriber_depth"))
    e = reposts.where(F.col("subscriber_id").isNotNull()).select(
        "user_id", "subscriber_id", "message_id")
    return e.join(src, KEYS).join(dst, ["message_id", "subscriber_id"], "inner") \
        .where(F.col("subscriber_depth") <= F.col("user_depth")) \
        .select("user_id", "subscriber_id", "message_id", "user_depth", "subscriber_depth")


def reach_by_depth(depths: DataFrame) -> DataFrame:
    """Per message and depth: the number of users first reached at that depth."""
    return depths.groupBy("message_id", "first_depth").agg(
        F.count(F.lit(1)).alias("new_users"))
