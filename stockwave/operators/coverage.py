"""Users who together reach the most people.

Choosing the best set is a maximum-coverage problem; taking the user who adds the
most people, step by step, comes within 63 % of the best possible.  What a user
adds can only fall as others are chosen, so an earlier count is an upper bound:
each step recounts the users with the highest bounds, until the best of them is
certain, and leaves all others alone.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.session import stored

RECOUNTED, PAGE = 100, 1000
SEEDS = "step int, user_id long, audience_size long, newly_covered long, total_covered long"


def campaign_seeds(reposts: DataFrame, steps: int = 40) -> DataFrame:
    """Up to ``steps`` users, each adding the most people to those reached before.

    A user's audience is everyone else who reposted from them.  Ties go to the
    smallest ``user_id``, and the list ends when nobody would add anyone.  Only
    audience sizes of leading users come to the driver, a page at a time; the
    audiences stay in a table sorted by user, of which a step reads a few users.
    """
    spark = reposts.sparkSession
    pairs = reposts.select("user_id", "subscriber_id").dropna().where("user_id != subscriber_id").distinct()
    audiences = stored(pairs.repartitionByRange("user_id", "subscriber_id")
                       .sortWithinPartitions("user_id", "subscriber_id"), "audiences")
    sizes = stored(audiences.groupBy("user_id").agg(F.count(F.lit(1)).alias("size")), "audience-sizes")

    def added(users: list[int], chosen: list[int]) -> dict[int, int]:
        covered = audiences.where(F.col("user_id").isin(chosen)).select("subscriber_id")
        rest = audiences.where(F.col("user_id").isin(users)).join(covered, "subscriber_id", "left_anti")
        return dict(rest.groupBy("user_id").count().collect())

    known, chosen, rows, total = {}, [], [], 0
    bounds, last, more = [], None, True  # entries: (-bound, user, steps taken when counted)
    while len(chosen) < steps:
        while more and (not bounds or bounds[0][:2] > last):
            ahead = F.lit(True) if last is None else (F.col("size") < -last[0]) | (
                (F.col("size") == -last[0]) & (F.col("user_id") > last[1]))
            page = sizes.where(ahead).orderBy(F.desc("size"), "user_id").limit(PAGE).collect()
            more = len(page) == PAGE
            for user, size in page:
                known[user], last = size, (-size, user)
                heapq.heappush(bounds, (-size, user, 0))
        if not bounds or bounds[0][0] == 0:
            break
        if bounds[0][2] == len(chosen):
            gain, user, _ = heapq.heappop(bounds)
            total -= gain
            chosen.append(user)
            rows.append((len(chosen), user, known[user], -gain, total))
            continue
        stale = []
        while bounds and bounds[0][2] != len(chosen) and len(stale) < RECOUNTED:
            stale.append(heapq.heappop(bounds)[1])
        gains = added(stale, chosen)
        for user in stale:
            heapq.heappush(bounds, (-gains.get(user, 0), user, len(chosen)))
    return spark.createDataFrame(rows, SEEDS)
