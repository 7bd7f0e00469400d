"""Totals and means of amounts that are very large, very fine, or both."""

import math
import os
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwave.operators import inventory as inv
from stockwave.operators.common import amount_partials, exact_rounded_mean, exact_sum
from stockwave.streaming import current_amounts as ca_stream
from tests.helpers import AMOUNTS, POSITIONS, rows_of

DAY = 86400
TWO = [(1, "W", "x", 0), (2, "W", "x", 0)]


def totals(spark, groups):
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    grouped = spark.createDataFrame(rows, "g long, v double").groupBy("g").agg(*amount_partials(F.col("v")))
    return {g: (total, mean) for g, total, mean in rows_of(
        grouped.select("g", exact_sum().alias("total"), exact_rounded_mean().alias("mean")))}


def test_closing_stock_forgets_a_replaced_large_amount(spark):
    for large in (1e19, 1e32, 1e37, 1e60):
        amounts = spark.createDataFrame([(1, large, 0), (2, 5.0, 0), (1, 0.0000004, DAY)], AMOUNTS)
        got = sorted(rows_of(inv.daily_closing_stock(amounts, spark.createDataFrame(TWO, POSITIONS))))
        assert [r[3] for r in got] == [large + 5, 5.0000004]


def test_streamed_stock_forgets_a_replaced_large_amount(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    for i, rows in enumerate([[(1, 1e32, 0), (2, 5.0, 0)], [(1, 0.0000004, DAY)]]):
        spark.createDataFrame(rows, AMOUNTS).coalesce(1).write.parquet(f"{src}/b{i}")
    stream = spark.readStream.schema(spark.createDataFrame([], AMOUNTS).schema) \
        .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src)
    ca_stream.start_stock_per_warehouse(stream, spark.createDataFrame(TWO, POSITIONS), f"{scratch}/out",
                                        f"{scratch}/ckpt").awaitTermination()
    assert rows_of(ca_stream.read_stock_per_warehouse(spark, f"{scratch}/out")) == [("W", "x", 5.0000004, 2)]


def test_mean_of_exactly_a_half_with_seven_decimals(spark):
    values = [1.4999999, 1.5000001, 1.4999998, 1.5000002, 1.4999997, 1.5000003]
    just_below = values[:5] + [1.5000002]
    got = totals(spark, [values, [-v for v in values], just_below, [-v for v in just_below]])
    assert [got[g][1] for g in range(4)] == [2.0, -2.0, 1.0, -1.0]


def test_odd_amounts(spark):
    nan, inf = float("nan"), float("inf")
    got = totals(spark, [[None], [1.0, nan], [inf, 1e300], [inf, -inf], [0.1, 0.2, -0.3], [1e300, None], [0.0]])
    assert got[0] == (None, None)
    assert all(math.isnan(x) for g in (1, 3) for x in got[g])
    assert got[2] == (inf, inf) and got[4] == (0.0, 0.0) and got[5] == (1e300, 1e300) and got[6] == (0.0, 0.0)


amount = st.one_of(st.floats(1e-7, 1e37), st.floats(-1e37, -1e-7), st.floats(-10, 10).map(lambda v: round(v, 3)),
                   st.integers(-9, 9).map(lambda v: v / 2))


@settings(max_examples=5, deadline=None, phases=[Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(amount, min_size=1, max_size=6), min_size=40, max_size=80))
def test_against_decimals_of_any_length(spark, groups):
    got = totals(spark, groups)
    for g, values in enumerate(groups):
        with localcontext(prec=100):
            exact = sum(Decimal(repr(v)) for v in values)
            mean = exact / len(values)
        assert math.isclose(got[g][0], float(exact), rel_tol=1e-15, abs_tol=1e-24)
        if abs(mean) < 10 ** 15:
            assert got[g][1] == float(mean.quantize(Decimal(1), ROUND_HALF_UP))
