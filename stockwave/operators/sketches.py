"""Approximate statistics with bounded memory per group.

Quantiles use mergeable KLL sketches, distinct counts use HyperLogLog++
(``approx_count_distinct``) and heavy hitters use the Karp-Shenker-
Papadimitriou frequent-items summary followed by an exact recount of the few
candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.operators.inventory import readings, registrations

# KLL sketch size parameter: normalised rank error about 0.15% at k = 2000,
# well inside a 1% budget, with sketches of O(k) items whatever the rows.
KLL_K = 2000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def amount_quantiles_approx(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of the non-null, non-NaN
    readings per warehouse and product over the position history (each an
    actual reading value, at rank ceil(q * n) up to the sketch's error).

    Each position's readings are summarised by one KLL sketch, built with
    partial aggregation in the map tasks, so a hot position never travels as
    rows.  The one-row-per-position sketches meet the registry, and each
    group merges the sketches of its registrations: a position registered
    twice in a group counts twice, as it does in the position history.
    """
    valid = readings(amounts).where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    per_position = valid.groupBy("position_id").agg(
        F.kll_sketch_agg_double("amount", KLL_K).alias("sketch"),
        F.count(F.lit(1)).alias("n"))
    placed = per_position.join(registrations(positions), "position_id", "inner")
    g = placed.groupBy("warehouse", "product").agg(
        F.sum("n").alias("reading_count"), F.kll_merge_agg_double("sketch", KLL_K).alias("m"))
    return g.select("warehouse", "product", "reading_count",
                    F.kll_sketch_get_quantile_double("m", F.lit(0.5)).alias("p50_amount"),
                    F.kll_sketch_get_quantile_double("m", F.lit(0.95)).alias("p95_amount"))


def distinct_positions_approx(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Approximate number of distinct positions read per warehouse.

    Readings are reduced to the distinct positions that have any reading
    before they meet the registry, so the join sees one row per position.
    """
    read = readings(amounts).select("position_id").distinct()
    placed = read.join(registrations(positions), "position_id", "inner")
    return placed.groupBy("warehouse").agg(
        F.approx_count_distinct("position_id", DISTINCT_RSD).alias("approx_positions"))


def distinct_subscribers_approx(reposts: DataFrame) -> DataFrame:
    """Approximate number of distinct non-null subscribers per message."""
    return reposts.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(
        F.approx_count_distinct("subscriber_id", DISTINCT_RSD).alias("approx_subscribers"))


def heavy_spreaders(reposts: DataFrame, share: float = 0.001, slack: float = 0.9) -> DataFrame:
    """Users from whom at least ``share`` of all edge rows were taken.

    A one-pass frequent-items summary with support ``share * slack`` yields a
    candidate set of at most ``1 / (share * slack)`` users that contains every
    heavy user; only those candidates are then counted exactly, through a
    broadcast whose size that bound fixes.  Reported counts are exact.
    """
    support = share * slack
    total = reposts.select(F.count(F.lit(1))).scalar()
    candidates = reposts.select("user_id").stat.freqItems(["user_id"], support) \
        .select(F.explode("user_id_freqItems").alias("user_id")) \
        .where(F.col("user_id").isNotNull())
    counted = reposts.join(F.broadcast(candidates), "user_id", "left_semi") \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("approx_count"))
    return counted.where(F.col("approx_count") >= F.lit(share) * total)
