"""Inventory analytics over stock readings and the position registry.

Readings (``amounts``) are levels: the latest reading of a position is its
current amount.  The registry (``positions``) maps a position to a warehouse
and product; a position may be registered more than once, and every reading
pairs with every registration of its position ("position history").

Scale notes.  Readings are the large, skewed side (one position can hold a
large share of all readings).  Wherever the answer allows it, readings are
first reduced per position (or per position and day) with partial map-side
aggregation, and only that reduced frame is joined to the registry.  The join
then has at most one row per key on both sides, so no task receives a hot
position's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwave.functions.columns import utc_day
from stockwave.operators.common import (SUM_PARTIAL_NAMES, amount_partials, combine_partials, dealt_by,
                                        exact_decimal, exact_rounded_mean, exact_sum, finite,
                                        sum_parts, top_per_key)
from stockwave.session import cut_lineage

HISTORY_COLUMNS = ["position_id", "amount", "recorded_at", "warehouse", "product", "created_at"]
CURRENT_COLUMNS = ["position_id", "current_amount", "last_recorded_at", "warehouse", "product",
                   "created_at"]


def readings(amounts: DataFrame) -> DataFrame:
    """Readings of a known position, with the reading time named recorded_at."""
    return (amounts.where(F.col("position_id").isNotNull())
            .select("position_id", "amount", F.col("event_time").alias("recorded_at")))


def registrations(positions: DataFrame) -> DataFrame:
    """Registry rows with a key, with the registration time named created_at."""
    return (positions.where(F.col("position_id").isNotNull())
            .select("position_id", "warehouse", "product", F.col("event_time").alias("created_at")))


def position_history(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Every reading paired with every registration of its position.

    Inner equi-join on position_id: unregistered readings, null keys and
    positions without readings drop out; time is ignored; repeated rows on
    either side multiply.  Adaptive execution splits a position that holds a
    large share of the readings across tasks.
    """
    return readings(amounts).join(registrations(positions), "position_id") \
        .select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------------------
# Latest reading per position
# ---------------------------------------------------------------------------

def reading_rank_key(time: str = "recorded_at", amount: str = "amount") -> Column:
    """Ordering key of a reading; the greatest key is the current reading.

    Latest time first with null times last, then the larger amount with NaN
    above any number and null last.  Struct comparison is field by field, and
    the boolean guards put nulls below every value.
    """
    t, a = F.col(time), F.col(amount)
    return F.struct(t.isNotNull().alias("has_time"), t.alias("time"),
                    a.isNotNull().alias("has_amount"), a.alias("amount"))


def latest_readings(readings_df: DataFrame, time: str = "recorded_at",
                    amount: str = "amount") -> DataFrame:
    """One row per position: its latest reading (position_id, amount, recorded_at).

    A grouped ``max`` over the ordering key: Spark aggregates partially in each
    map task, so only one row per position and task crosses the shuffle.
    """
    best = readings_df.groupBy("position_id").agg(F.max(reading_rank_key(time, amount)).alias("k"))
    return best.select("position_id", F.col("k.amount").alias("amount"),
                       F.col("k.time").alias("recorded_at"))


def registration_rank_key() -> Column:
    """Ordering key of a registration; the smallest key wins a tie between
    registrations: warehouse, product, created_at ascending, nulls last."""
    w, p, c = F.col("warehouse"), F.col("product"), F.col("created_at")
    return F.struct(w.isNull().alias("w_null"), w.alias("warehouse"),
                    p.isNull().alias("p_null"), p.alias("product"),
                    c.isNull().alias("c_null"), c.alias("created_at"))


def first_registrations(positions: DataFrame) -> DataFrame:
    """One registration per position: the one that wins ties in current_amounts."""
    best = registrations(positions).groupBy("position_id") \
        .agg(F.min(registration_rank_key()).alias("k"))
    return best.select("position_id", "k.warehouse", "k.product", "k.created_at")


def current_amounts(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """The current amount of every position that has readings and a registration.

    Over position history the chosen row maximises (recorded_at, amount) and
    then minimises (warehouse, product, created_at).  Because history pairs
    every reading with every registration of the position, that row is the
    latest reading combined with the first registration, so both sides are
    reduced to one row per position before the join.
    """
    return place_latest(latest_readings(readings(amounts)), positions)


def place_latest(latest: DataFrame, positions: DataFrame) -> DataFrame:
    """The rows of ``latest_readings`` with each position's first registration."""
    return latest.join(first_registrations(positions), "position_id", "inner").select(
        "position_id", F.col("amount").alias("current_amount"),
        F.col("recorded_at").alias("last_recorded_at"), "warehouse", "product", "created_at")


def negative_current_stock(current: DataFrame) -> DataFrame:
    """Positions whose current amount is below zero (null and NaN are not)."""
    return current.where(F.col("current_amount") < 0)


# ---------------------------------------------------------------------------
# Statistics per warehouse and product
# ---------------------------------------------------------------------------

def reading_summary(amounts: DataFrame) -> DataFrame:
    """One row per position with its latest reading (``latest``: amount and
    recorded_at) and the partials that ``stats_per_group`` combines."""
    rows = readings(amounts).groupBy("position_id").agg(
        F.max(reading_rank_key()).alias("k"), *amount_partials(F.col("amount")))
    latest = F.struct(F.col("k.amount").alias("amount"), F.col("k.time").alias("recorded_at"))
    return rows.withColumn("latest", latest).drop("k")


def warehouse_product_stats(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Average (rounded, halves away from zero), maximum and minimum reading per
    warehouse and product over the full position history."""
    return stats_per_group(readings(amounts).groupBy("position_id").agg(*amount_partials(F.col("amount"))),
                           positions)


def stats_per_group(per_position: DataFrame, positions: DataFrame) -> DataFrame:
    """``warehouse_product_stats`` from the partials of every position."""
    grouped = per_position.join(registrations(positions), "position_id", "inner") \
        .groupBy("warehouse", "product").agg(*combine_partials())
    return grouped.select("warehouse", "product", exact_rounded_mean().alias("avg_amount"),
                          "max_amount", "min_amount")


def _plain_mean() -> Column:
    return F.when(F.col("n_amount") > 0, F.col("dbl_sum") / F.col("n_amount"))


def warehouse_stats_rollup(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Reading statistics per (warehouse, product), per warehouse and overall.

    One ``rollup`` over per-position partials; ``grouping_id`` tells a level's
    null apart from a null warehouse or product in the data.
    """
    per_position = readings(amounts).groupBy("position_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("amount").alias("n_amount"),
        F.sum("amount").alias("dbl_sum"), F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"))
    joined = per_position.join(registrations(positions), "position_id", "inner")
    rolled = joined.rollup("warehouse", "product").agg(
        F.grouping_id().alias("gid"), F.sum("n_rows").alias("reading_count"),
        F.sum("n_amount").alias("n_amount"), F.sum("dbl_sum").alias("dbl_sum"),
        F.max("max_amount").alias("max_amount"), F.min("min_amount").alias("min_amount"))
    # The overall row comes from a global aggregate, which has one also without readings.
    overall = rolled.where("gid = 0").agg(
        F.lit(None).cast("string").alias("warehouse"), F.lit(None).cast("string").alias("product"),
        F.lit(3).alias("gid"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reading_count", "n_amount")],
        F.sum("dbl_sum").alias("dbl_sum"), F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"))
    rolled = rolled.where("gid < 3").unionByName(overall)
    level = (F.when(F.col("gid") == 0, "warehouse_product")
             .when(F.col("gid") == 1, "warehouse").otherwise("all"))
    return rolled.select(level.alias("level"), "warehouse", "product", "reading_count",
                         F.col("n_amount").alias("amount_count"), _plain_mean().alias("avg_amount"),
                         "max_amount", "min_amount")


def daily_reading_stats(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Count, unrounded mean, maximum and minimum of readings per UTC day,
    warehouse and product, pre-aggregated per position and day."""
    rd = readings(amounts).where(F.col("recorded_at").isNotNull()) \
        .withColumn("day", utc_day("recorded_at"))
    per_position = rd.groupBy("position_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("amount").alias("n_amount"),
        F.sum("amount").alias("dbl_sum"), F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"))
    joined = per_position.join(registrations(positions), "position_id", "inner")
    g = joined.groupBy("day", "warehouse", "product").agg(
        F.sum("n_rows").alias("reading_count"), F.sum("n_amount").alias("n_amount"),
        F.sum("dbl_sum").alias("dbl_sum"), F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"))
    return g.select("day", "warehouse", "product", "reading_count",
                    _plain_mean().alias("avg_amount"), "max_amount", "min_amount")


# ---------------------------------------------------------------------------
# Stock per warehouse and product
# ---------------------------------------------------------------------------

def _stock_by_group(per_position: DataFrame, amount_col: str, stock_name: str) -> DataFrame:
    g = per_position.groupBy("warehouse", "product").agg(
        *amount_partials(F.col(amount_col)))
    return g.select("warehouse", "product", exact_sum().alias(stock_name),
                    F.col("n_rows").alias("position_count"))


def current_stock(current: DataFrame) -> DataFrame:
    """Sum of current amounts and number of positions per warehouse and product
    (null when no amount is known, NaN when any is NaN)."""
    return _stock_by_group(current, "current_amount", "current_stock")


def stock_as_of(amounts: DataFrame, positions: DataFrame, as_of_seconds: int) -> DataFrame:
    """Stock per warehouse and product as it stood at ``as_of_seconds``: each
    position's latest reading at or before that moment, summed per group."""
    rd = readings(amounts).where(F.col("recorded_at").isNotNull()
                                 & (F.col("recorded_at") <= F.lit(as_of_seconds)))
    per_position = latest_readings(rd).join(first_registrations(positions), "position_id", "inner")
    return _stock_by_group(per_position, "amount", "stock")


def top_products_per_warehouse(stock: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most current stock in each warehouse."""
    ranked = top_per_key(
        stock.where(F.col("current_stock").isNotNull() & ~F.isnan("current_stock")),
        ["warehouse"], [F.col("current_stock").desc(), F.col("product").asc_nulls_last()],
        k=k, rank_col="rank")
    return ranked.select("warehouse", F.col("rank").cast("int").alias("rank"), "product",
                         "current_stock")


def _changes_of_totals(replaced: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, what its totals change by where ``amount`` takes the place of
    ``old_amount``, if ``had_old``.  The differences are exact."""
    # One row for the new amount and one for the old.
    both = F.array(F.struct(F.col("amount").alias("value"), F.lit(False).alias("old")),
                   F.struct(F.col("old_amount").alias("value"), F.lit(True).alias("old")))
    rows = replaced.select(*keys, "had_old", F.inline(both)).where("had_old or not old")
    parts = rows.select(*keys, "old", *[part.alias(name) for name, part in sum_parts(F.col("value")).items()])
    return parts.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("old"), -F.col(c)).otherwise(F.col(c))), F.lit(0)).alias(c) for c in SUM_PARTIAL_NAMES])


def daily_closing_stock(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """End-of-day stock per warehouse and product for every day of the history.

    Each position's closing reading of a day is its latest reading before the
    next midnight; it carries forward until the position is read again.  The
    job never builds a positions-by-days grid: per position it keeps one row
    per day with readings, turns consecutive closings into changes of the
    group's totals, and a running sum per group over days gives the closing
    totals, expanded only over the days until the group's next change.
    """
    rd = readings(amounts).where(F.col("recorded_at").isNotNull()) \
        .withColumn("day", utc_day("recorded_at"))
    # Latest reading per position and day (partial aggregation map-side).
    daily = rd.groupBy("position_id", "day").agg(F.max(reading_rank_key()).alias("k")) \
        .select("position_id", "day", F.col("k.amount").alias("amount"))
    # Only amounts are sorted by position and day; what they add up to is worked out afterwards.
    by_pos = Window.partitionBy("position_id").orderBy("day")
    replaced = dealt_by(daily, "position_id").select("position_id", "day", "amount", F.lag("amount").over(by_pos).alias("old_amount"),
                            F.lag(F.lit(True)).over(by_pos).alias("had_old"))
    placed = replaced.join(first_registrations(positions).select("position_id", "warehouse", "product"), "position_id")
    per_day = _changes_of_totals(placed, ["warehouse", "product", "day"])
    # One row per group and day, read twice: for the last day and for the totals.
    per_day = cut_lineage(per_day)
    last_day = per_day.select(F.max("day")).scalar()
    by_group = Window.partitionBy("warehouse", "product").orderBy("day")
    running = per_day.select(
        "warehouse", "product", "day",
        F.coalesce(F.lead("day").over(by_group), F.date_add(F.lit(last_day), 1)).alias("next_day"),
        *[F.sum(c).over(by_group.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
          for c in SUM_PARTIAL_NAMES])
    closing = running.select("warehouse", "product", "day", "next_day", exact_sum().alias("closing_stock"),
                             F.col("n_rows").cast("long").alias("position_count"))
    return closing.select(
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("day"),
        "warehouse", "product", "closing_stock", "position_count")


def daily_stock_movement(changes: DataFrame, positions: DataFrame) -> DataFrame:
    """Stock movement per UTC day, warehouse and product, recovered from levels.

    ``changes`` holds each reading's change from the previous reading of its
    position (see ``readings.amount_changes``).  Per group and day: inflow is
    the sum of rises, outflow the sum of falls (as a positive number) and
    ``moves`` the number of readings with a finite change.  Changes are first
    reduced per position and day, then placed by the position's first
    registration.
    """
    c = F.col("change")
    sides = {"inflow": F.when(c > 0, c), "outflow": F.when(c < 0, -c)}
    totals = [f"{side}_{part}" for side in sides for part in ("exact", "inexact", "double")]
    per_position = changes.where(finite(c)).withColumn("day", utc_day("event_time")) \
        .groupBy("position_id", "day").agg(
            *[x for side, v in sides.items() for x in (
                F.sum(exact_decimal(v)).alias(f"{side}_exact"),
                F.count(F.when(v.isNotNull() & exact_decimal(v).isNull(), True)).alias(f"{side}_inexact"),
                F.sum(v).alias(f"{side}_double"))],
            F.count(F.lit(1)).alias("moves"))
    placed = per_position.join(
        first_registrations(positions).select("position_id", "warehouse", "product"),
        "position_id", "inner")
    g = placed.groupBy("day", "warehouse", "product").agg(
        *[F.sum(name).alias(name) for name in totals], F.sum("moves").alias("moves"))

    def total(side: str) -> Column:
        exact = F.coalesce(F.col(f"{side}_exact").cast("double"), F.lit(0.0))
        return F.when(F.col(f"{side}_inexact") > 0, F.col(f"{side}_double")).otherwise(exact).alias(side)

    return g.select("day", "warehouse", "product", total("inflow"), total("outflow"), "moves")
