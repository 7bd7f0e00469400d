"""What each stock position will hold, from its own earlier readings.

A position's level is the mean of its recent readings, but how far back "recent"
should reach differs: a steady position is forecast best from its whole history, one
that drifts from its last weeks.  So each position is fitted by itself.  Its month
before the forecast is predicted with several windows from the readings before it, and
windows count the more, the closer they came.  Everything is sums per position, which
tasks add up in part before the shuffle, so a much-read position is no task of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.operators.common import finite

DAY = 86_400
MONTH = 30 * DAY
WINDOWS = (60 * DAY, 180 * DAY, 1 << 40)  # seconds back; the last holds the whole history


def _mean(inside: Column) -> Column:
    return F.avg(F.when(inside, F.col("amount")))


def forecast_amounts(amounts: DataFrame, start: int) -> DataFrame:
    """The expected mean of each position's readings in the month from ``start`` on.

    One row for each position with a reading before ``start`` (seconds since 1970):
    its ``last_amount`` before, the ``predicted_amount``, and the ``actual_amount``, the
    mean of what was read from ``start`` on, null if nothing was.  Later readings
    never change a forecast.  Readings without a position, a time or a finite amount
    take no part.  A position without a reading in the last month, or before it,
    is forecast from its whole history.
    """
    sound = amounts.where(F.col("position_id").isNotNull() & F.col("event_time").isNotNull() & finite(F.col("amount")))
    time = F.col("event_time")
    tried = start - MONTH
    fitted = sound.groupBy("position_id").agg(
        F.max(F.when(time < start, F.struct("event_time", "amount"))).alias("last"), _mean(time >= start).alias("actual_amount"),
        _mean((time >= tried) & (time < start)).alias("seen"),
        *[_mean((time >= tried - w) & (time < tried)).alias(f"trial_{i}") for i, w in enumerate(WINDOWS)],
        *[_mean((time >= start - w) & (time < start)).alias(f"level_{i}") for i, w in enumerate(WINDOWS)],
        F.stddev_pop(F.when(time < start, F.col("amount"))).alias("spread")).where("last is not null")
    # A window without readings has no weight; the spread keeps a lucky hit from deciding alone.
    every = range(len(WINDOWS))
    weights = [F.coalesce(F.when(F.col(f"level_{i}").isNotNull(), F.try_divide(
        F.lit(1.0), F.abs(F.col(f"trial_{i}") - F.col("seen")) + F.col("spread"))), F.lit(0.0)) for i in every]
    total = reduce(Column.__add__, weights)
    mixed = reduce(Column.__add__, [w * F.coalesce(f"level_{i}", F.lit(0.0)) for i, w in enumerate(weights)])
    predicted, whole = F.try_divide(mixed, total), F.col(f"level_{every[-1]}")
    last = F.col("last.amount")
    return fitted.select("position_id", last.alias("last_amount"), F.when(finite(predicted), predicted).when(
        finite(whole), whole).otherwise(last).alias("predicted_amount"), "actual_amount")
