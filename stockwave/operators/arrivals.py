"""When each message reached each user along its timed reposts.

A repost passes a message on only if its source already had the message, so this is
an earliest-arrival search: a later repost by an early user can beat a chain with
fewer hops.  Each round follows the reposts that a new or earlier arrival has opened
and no arrival before it had, so every repost is followed once, however often
arrivals improve.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.operators.running import running_totals
from stockwave.operators.skew import SALT, join_salted, prepare_hot_keys, salt_rows
from stockwave.session import cut_lineage, stored

KEYS = ["message_id", "user_id"]
ALWAYS = -(1 << 63)  # the arrival of an author, who holds the message from the start
DAY = 86_400


def _earliest(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [f.select(*KEYS, "arrived_at") for f in frames]).groupBy(*KEYS).agg(
        F.min("arrived_at").alias("arrived_at"))


def earliest_arrivals(messages: DataFrame, repost_log: DataFrame, compact_every: int = 4) -> DataFrame:
    """(message_id, user_id, arrived_at) for every user a message was passed to.

    ``messages`` names the authors (``user_id``) of each ``message_id``; they have no
    arrival.  A row of ``repost_log`` passes the message from ``user_id`` to
    ``subscriber_id`` at ``event_time`` if the source is an author or had it by
    then.  Rows with a null take no part; repeated rows, self-loops and cycles
    change nothing.
    """
    n = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    authors = messages.select(*KEYS).dropna().distinct()
    passes = repost_log.select("message_id", "user_id", "subscriber_id", "event_time").dropna().where(
        "user_id != subscriber_id").distinct()
    passes = stored(passes, "passes")
    hot = prepare_hot_keys(passes, KEYS)
    edges = cut_lineage(salt_rows(passes, hot, KEYS).repartition(n, *KEYS, SALT)
                        .sortWithinPartitions(*KEYS, SALT), partitioned=True)
    frontier = cut_lineage(authors.select(*KEYS, F.lit(ALWAYS).alias("arrived_at"),
                                          F.lit(None).cast("long").alias("before")).repartition(n, *KEYS)
                           .sortWithinPartitions(*KEYS), partitioned=True)
    compacted, recent = frontier.drop("before"), []
    while True:
        opened = (F.col("event_time") >= F.col("arrived_at")) & (
            F.col("before").isNull() | (F.col("event_time") < F.col("before")))
        found = join_salted(edges, frontier, hot, KEYS).where(opened).groupBy(
            "message_id", F.col("subscriber_id").alias("user_id")).agg(F.min("event_time").alias("arrived_at"))
        seen = [compacted, *recent]
        for i, frame in enumerate(seen):
            found = found.join(frame.select(*KEYS, F.col("arrived_at").alias(f"seen_{i}")).hint("merge"), KEYS, "left")
        before = F.least(*[f"seen_{i}" for i in range(len(seen))]) if len(seen) > 1 else F.col("seen_0")
        frontier = cut_lineage(found.select(*KEYS, "arrived_at", before.alias("before")).where(
            "before is null or arrived_at < before"), partitioned=True)
        if frontier.isEmpty():
            break
        recent.append(frontier.drop("before"))
        if len(recent) >= compact_every:
            compacted = cut_lineage(_earliest([compacted, *recent]).repartition(n, *KEYS)
                                    .sortWithinPartitions(*KEYS), partitioned=True)
            recent = []
    return _earliest([compacted, *recent]).where(F.col("arrived_at") != ALWAYS)


def spread_speed(arrivals: DataFrame) -> DataFrame:
    """Per message: users reached, the first arrival, the seconds until half and all
    of them had it, and the users of the first 24 hours.

    Arrivals are counted per second first, and their running count is taken across
    tasks, so that a viral message fills no single one.
    """
    counted = arrivals.groupBy("message_id", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    whole = counted.groupBy("message_id").agg(F.sum("n").alias("users_reached"), F.min("arrived_at").alias("first_at"),
                                              F.max("arrived_at").alias("last_at"))
    rows = running_totals(counted, ["message_id"], [F.col("arrived_at")], ["n"]).join(whole, "message_id")
    half = F.when(F.col("running_n") * 2 >= F.col("users_reached"), F.col("arrived_at"))
    first_day = F.when(F.col("arrived_at") < F.col("first_at") + DAY, F.col("n")).otherwise(0)
    return rows.groupBy("message_id", "users_reached", "first_at", "last_at").agg(
        F.min(half).alias("half_at"), F.sum(first_day).alias("first_day_users")).select(
        "message_id", "users_reached", "first_at", (F.col("half_at") - F.col("first_at")).alias("half_seconds"),
        (F.col("last_at") - F.col("first_at")).alias("all_seconds"), "first_day_users")
