"""Joins in loops that split hot keys across tasks.

A key that holds a large share of one side's rows (one viral message's author)
would put all of those rows into one join task.  Where both sides of a join are
shuffled for it, adaptive execution splits such a partition by itself, and the
library joins plainly.  It can't do so for frames that are already partitioned,
as checkpoints and aggregates in loops are.  There, hot keys are found from a
histogram of the big side's keys, their rows are spread over several salts by a
deterministic hash of the row, and the small side's rows for those keys are
replicated once per salt.  Joining on (keys, salt) then gives exactly the rows
of the plain join.

At most ``P`` keys can each hold more than ``1/P`` of the rows, so the table
of hot keys has at most ``P`` rows (``P`` = shuffle partitions): a broadcast
with a proven bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.session import cut_lineage

SALT = "__salt"
SALTS = "__salts"
COUNT = "__n"


def key_histogram(big: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key (partially aggregated in each map task)."""
    return big.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))


def hot_keys(histogram: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """Keys holding more than 1/partitions of all rows, each with its number of
    salts (its rows over one partition's fair share, at most ``partitions``).
    ``histogram`` has the key columns and a row count ``__n``."""
    fair = histogram.select(F.sum(COUNT)).scalar() / F.lit(partitions)
    return histogram.where(F.col(COUNT) > fair).select(
        *keys, F.least(F.ceil(F.col(COUNT) / fair), F.lit(partitions)).cast("int").alias(SALTS))


def frequent_values(df: DataFrame, column: str) -> list:
    """Values that may hold more than 1/P of the rows (P = shuffle partitions).

    No value above that share is missing, and there are at most P of them, or 10,000.
    They come from a summary of that size, so that nothing is shuffled for each value.
    """
    share = max(1 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1e-4)
    return df.stat.freqItems([column], share).first()[0]


def prepare_hot_keys(big: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The hot keys of ``big``, materialised once for use across several joins."""
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(hot_keys(key_histogram(big, keys), keys, partitions))


def salt_rows(big: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Give every big-side row a salt: 0 for ordinary keys, a hash of the row
    modulo the key's number of salts for hot keys."""
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    return big.join(F.broadcast(hot), list(keys), "left").withColumn(
        SALT, F.when(F.col(SALTS).isNull(), F.lit(0))
        .otherwise(F.pmod(row_hash, F.col(SALTS)).cast("int"))).drop(SALTS)


def replicate_rows(small: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy each small-side row once per salt of its key (once if not hot)."""
    salts: Column = F.coalesce(F.col(SALTS), F.lit(1))
    return small.join(F.broadcast(hot), list(keys), "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), salts - 1))).drop(SALTS)


def join_salted(salted_big: DataFrame, small: DataFrame, hot: DataFrame, keys: Sequence[str],
                how: str = "inner") -> DataFrame:
    """Join a frame already salted by ``salt_rows`` to ``small``.

    ``small`` is dealt by keys and salt.  Left as it is, a frame dealt by the keys
    alone would make Spark deal the big side that way too.
    """
    keys = list(keys)
    dealt = replicate_rows(small, hot, keys).repartition(*keys, SALT)
    return salted_big.join(dealt, keys + [SALT], how).drop(SALT)


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys of ``big`` split across
    tasks.  ``how`` is one that keeps big-side rows apart: inner, left,
    left_semi or left_anti."""
    hot = prepare_hot_keys(big, keys)
    return join_salted(salt_rows(big, hot, keys), small, hot, keys, how)


def without_matches(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``big`` without a partner in ``small``.  Rows with a null key
    never have one and skip the join, where they would all meet in one task."""
    keyed = F.lit(True)
    for key in keys:
        keyed = keyed & F.col(key).isNotNull()
    return big.where(keyed).join(small, list(keys), "left_anti").unionByName(big.where(~keyed))
