"""How much stock moves relative to what lies in store, per calendar month.

A position's stock is a step function of time.  Its mean over a month is the sum of
each level times the days it lasted, so no row is made for a day without readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.functions.columns import utc_day
from stockwave.operators.common import exact_decimal, finite
from stockwave.operators.inventory import first_registrations
from stockwave.operators.readings import amount_changes
from stockwave.operators.running import running_totals
from stockwave.session import stored

GROUP = ["warehouse", "product"]
SUMS = ("exact", "rough", "inexact")


def _month(day: str | Column) -> Column:
    return F.trunc(day, "month")


def _total(name: str) -> Column:
    """The exact decimal total, or that of doubles where an amount doesn't fit decimals."""
    return F.when(F.col(f"{name}_inexact") > 0, F.col(f"{name}_rough")).otherwise(F.col(f"{name}_exact").cast("double"))


def _parts(name: str, exact: Column, rough: Column) -> list[Column]:
    return [F.coalesce(exact, F.lit(0)).cast("decimal(38,6)").alias(f"{name}_exact"), rough.alias(f"{name}_rough"),
            exact.isNull().cast("long").alias(f"{name}_inexact")]


def stock_turnover(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Per warehouse, product and month: volume moved, average stock, and their ratio.

    ``movement_volume`` adds up the changes between consecutive readings of each
    position, up or down, in the month of the later one.  ``average_stock`` is the
    mean, over all days of the month, of the stock at the end of the day.  A group
    has every month from its first reading to the last reading of all.
    ``turnover`` is null unless the average is above 0.  Readings without a time
    or a finite amount, and unregistered positions, take no part.
    """
    sound = amounts.where(F.col("position_id").isNotNull() & F.col("event_time").isNotNull() & finite(F.col("amount")))
    places = first_registrations(positions).select("position_id", *GROUP)
    newest = sound.groupBy("position_id").agg(F.max("event_time").alias("event_time")).join(places, "position_id")
    end = F.add_months(_month(newest.select(F.max(utc_day("event_time"))).scalar()), 1)
    # A reading's amount is in stock until the day of the next one: for no day if that is the same.
    levels = amount_changes(sound, places=places).select(
        *GROUP, "amount", "previous_amount", "change", utc_day("event_time").alias("day"),
        F.coalesce(utc_day("next_event_time"), end).alias("until")).withColumn("month", F.explode(F.sequence(
            _month("day"), _month(F.greatest("day", F.date_sub("until", 1))), F.expr("interval 1 month"))))
    days = F.datediff(F.least("until", F.add_months("month", 1)), F.greatest("day", "month"))
    change = F.abs(exact_decimal(F.col("amount")) - exact_decimal(F.col("previous_amount")))
    moves = F.col("previous_amount").isNotNull() & (F.col("month") <= F.col("day"))
    summed = levels.select(
        *GROUP, "month", *_parts("moved", F.when(moves, change).otherwise(0), F.when(moves, F.abs("change")).otherwise(0.0)),
        *_parts("stock", F.when(days > 0, exact_decimal(F.col("amount")) * days).otherwise(0), F.col("amount") * days),
    ).groupBy(*GROUP, "month").agg(*[F.sum(f"{name}_{c}").alias(f"{name}_{c}") for name in ("moved", "stock") for c in SUMS])
    average = _total("stock") / F.datediff(F.add_months("month", 1), "month")
    return summed.select(*GROUP, "month", _total("moved").alias("movement_volume"), average.alias("average_stock")).withColumn(
        "turnover", F.when(F.col("average_stock") > 0, F.col("movement_volume") / F.col("average_stock")))


def abc_classes(turnover: DataFrame, first: float = 0.8, second: float = 0.95) -> DataFrame:
    """Classes of each warehouse's products by their share of the volume moved.

    Products are taken by volume, largest first.  One is in class A while those
    before it hold less than ``first`` of the warehouse's volume, in B while they hold less
    than ``second``, else in C.  Where nothing moved, all are in C without a share.
    """
    # Read for the order and for the totals: stored, so that the turnover is worked out once.
    volumes = stored(turnover.groupBy(*GROUP).agg(F.round(F.sum("movement_volume"), 2).alias("movement_volume")), "volumes")
    totals = volumes.groupBy("warehouse").agg(F.sum("movement_volume").alias("total"))
    ranked = running_totals(volumes, ["warehouse"], [F.desc("movement_volume"), F.asc_nulls_last("product")],
                            ["movement_volume"]).alias("v").join(
        totals.alias("t"), F.col("v.warehouse").eqNullSafe(F.col("t.warehouse"))).select("v.*", "total")
    # Volumes have two decimals: rounding removes what adding up doubles left.
    before = F.try_divide(F.round(F.col("running_movement_volume") - F.col("movement_volume"), 2), F.round("total", 2))
    moves = F.col("total") > 0
    return ranked.select(
        *GROUP, "movement_volume", F.try_divide("movement_volume", F.round("total", 2)).alias("share"),
        F.when(moves & (before < first), "A").when(moves & (before < second), "B").otherwise("C").alias("abc_class"))
