"""Prefix sums along linked lists that are spread over a cluster.

Each round tosses a coin for every element; an element with tails whose
predecessor has heads is spliced out, which removes about a quarter of them.
What is left after a few rounds is walked directly, and the spliced elements get
their sums from their predecessors in reverse order.  All rounds together read
a small multiple of the list, however long it is.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.llm.tables import saved

WALKED = 20_000  # elements left for the last walk
STEPS_AT_ONCE = 8  # of the way back, between writes


def _walk(left: pa.Table, sums: Sequence[str]) -> pa.Table:
    columns = [left.column(c).to_pylist() for c in ("id", "next", *sums)]
    rows = {i: (after, values) for i, after, *values in zip(*columns)}
    heads = set(rows) - {after for after, _ in rows.values()}
    order, before = [], []
    for at in heads:
        total = [0] * len(sums)
        while at is not None:
            order.append(at)
            before.append(total)
            at, values = rows[at]
            total = [a + b for a, b in zip(total, values)]
    return pa.table([pa.array(order, pa.int64()), *(pa.array([b[i] for b in before], pa.int64())
                                                    for i in range(len(sums)))], names=["id", *sums])


def sums_before(links: DataFrame, sums: Sequence[str]) -> DataFrame:
    """For each element the totals of ``sums`` over all elements before it in its list.

    ``links`` has a unique ``id``, ``next`` (null at the end of a list, else the
    ``id`` of one other element, and of no two the same) and whole-number
    columns ``sums``.  The result has ``id`` and ``sums``.
    """
    spark = links.sparkSession
    current = saved(links.select("id", "next", *sums), "list")
    rounds = []
    while current.count() > WALKED:
        def heads(column: str) -> F.Column:
            return F.xxhash64(column, F.lit(len(rounds))).bitwiseAND(1) == 0

        absorbs = heads("id") & F.col("next").isNotNull() & ~heads("next")
        before = current.where(absorbs).select(F.col("id").alias("keeper"), F.col("next").alias("id"),
                                               *[F.col(c).alias(f"own_{c}") for c in sums])
        # Every absorbing element finds its successor; the other tails stay as they are.
        joined = current.where(~heads("id")).join(before, "id", "left")
        merged = joined.select(
            F.coalesce("keeper", "id").alias("id"), "next",
            *[(F.coalesce(f"own_{c}", F.lit(0)) + F.col(c)).alias(c) for c in sums],
            F.when(F.col("keeper").isNotNull(), F.struct("id", *[F.col(f"own_{c}").alias(c) for c in sums]))
            .alias("spliced"))
        none = F.lit(None).cast(merged.schema["spliced"].dataType).alias("spliced")
        rounds.append(saved(merged.unionByName(current.where(heads("id") & ~absorbs).select("*", none)), "list"))
        current = rounds[-1].drop("spliced")
    known = spark.createDataFrame(_walk(current.toArrow(), sums))
    for step, spliced in enumerate(reversed(rounds), 1):
        at = known.select("id", F.struct(*sums).alias("before"))
        own = F.struct("id", *[F.col(f"before.{c}").alias(c) for c in sums])
        other = F.struct(F.col("spliced.id").alias("id"),
                         *[(F.col(f"before.{c}") + F.col(f"spliced.{c}")).alias(c) for c in sums])
        known = spliced.select("id", "spliced").join(at, "id").select(F.explode(
            F.when(F.col("spliced").isNull(), F.array(own)).otherwise(F.array(own, other))).alias("e")).select("e.*")
        if step % STEPS_AT_ONCE == 0:
            known = saved(known, "list-sums")
    return known
