"""Splitting rows into shards of bounded size by extendible hashing.

A shard is named by leading bits of its rows' hashes.  A shard that is too large
splits on its next bit, the others stay as they are, so the directory is deep
only where data is dense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.session import cut_lineage

BITS = 62


def shard_by_size(rows: DataFrame, key: str, size: str, limit: int) -> DataFrame:
    """Give every row a shard whose rows have ``limit`` bytes at most.

    ``key`` is the column that places a row and ``size`` its number of bytes
    (null counts as 0).  Rows of one key, null included, stay together while
    they fit; then they are told apart by a number of their own.  A row above
    the limit has a shard for itself.  Adds ``shard`` (the leading bits, as
    text; empty if everything fits one shard), ``shard_bytes`` and ``shard_rows``.
    """
    own = F.monotonically_increasing_id()
    placed = cut_lineage(rows.select(
        "*", F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("__size"),
        F.concat(*[F.lpad(F.conv(F.shiftrightunsigned(F.xxhash64(x), 64 - BITS // 2).cast("string"), 10, 2),
                          BITS // 2, "0") for x in (F.col(key), own)]).alias("__bits")))
    total = placed.agg(F.sum("__size")).first()[0] or 0
    # Shards start at the depth at which average ones would be half full.
    depth = min(max((2 * total // max(limit, 1)).bit_length() - 1, 0), BITS)
    waiting = placed.withColumn("shard", F.substring("__bits", 1, depth))
    done = []
    while True:
        sizes = waiting.groupBy("shard").agg(
            F.sum("__size").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_rows"),
            F.min("__bits").alias("__low"), F.max("__bits").alias("__high"))
        # Bits that all rows of a shard share can't split it and are passed over.
        shared = F.filter(F.sequence(F.lit(1), F.lit(BITS)), lambda i: F.substring("__low", F.lit(1), i)
                          == F.substring("__high", F.lit(1), i))
        sizes = sizes.withColumn("__split", F.size(shared) + 1)
        fits = (F.col("shard_bytes") <= limit) | (F.col("__low") == F.col("__high"))
        measured = cut_lineage(waiting.join(sizes, "shard").withColumn("__fits", fits))
        done.append(measured.where("__fits").select(
            *rows.columns, "shard", "shard_bytes", "shard_rows"))
        left = measured.where("not __fits")
        if left.isEmpty():
            break
        waiting = left.select(*placed.columns, F.expr("substring(__bits, 1, __split)").alias("shard"))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
