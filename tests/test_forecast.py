"""Forecasts of stock positions."""

import os
import statistics

import pytest
from pyspark.sql import functions as F

from stockwave.operators.forecast import DAY, forecast_amounts
from stockwave.plans.inventory_reports import FORECAST_SECONDS, amount_forecast_job
from tests.helpers import AMOUNTS, bag, rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_beat_repeating_the_last_reading(spark, data_root, folder):
    rows = [r for r in amount_forecast_job(spark, os.path.join(data_root, folder)).collect() if r.actual_amount is not None]
    error = statistics.median(abs(r.predicted_amount - r.actual_amount) for r in rows)
    assert error <= 0.85 * statistics.median(abs(r.last_amount - r.actual_amount) for r in rows)


def test_later_readings_change_no_forecast(spark, small_dir):
    amounts = spark.read.parquet(f"{small_dir}/amounts.parquet")
    changed = amounts.withColumn("amount", F.when(F.col("event_time") < FORECAST_SECONDS, F.col("amount"))
                                 .otherwise(F.col("amount") * 7 + 1000))
    before, after = (bag(rows_of(forecast_amounts(a, FORECAST_SECONDS).drop("actual_amount"))) for a in (amounts, changed))
    assert before == after


def test_levels_that_drift_and_odd_readings(spark):
    start = 1000 * DAY
    rows = [(1, 100.0 if i > 150 else 20.0, start - i * DAY) for i in range(1, 700, 3)]  # a new level since five months
    rows += [(2, 5.0, start - 1), (2, 7.0, start - 1), (2, 9.0, start), (3, 1.0, start), (4, 1e308, start - 2),
             (4, 1.1e308, start - 1), (4, 1e308, start - 3), (5, None, start - 1), (None, 1.0, 5), (6, float("inf"), 5)]
    found = {r.position_id: tuple(r)[1:] for r in forecast_amounts(spark.createDataFrame(rows, AMOUNTS), start).collect()}
    assert sorted(found) == [1, 2, 4]
    assert 20 <= found[1][1] < 45
    assert found[2] == (7.0, 6.0, 9.0) and found[4][1] == 1.1e308
