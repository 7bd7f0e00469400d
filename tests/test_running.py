"""Running totals, exact medians and the reports on them, for groups that lie in several slices."""

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stockwave.operators.readings import suspect_readings
from stockwave.operators.running import SLICE, exact_medians, running_totals, with_medians
from stockwave.operators.turnover import abc_classes, stock_turnover
from tests.helpers import AMOUNTS, POSITIONS, bag, plan_of, rows_of

DAY = 86_400
START = 19_500 * DAY  # 2023-05-23


@pytest.fixture()
def many_slices(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_running_totals_continue_from_slice_to_slice(spark, many_slices):
    pick = random.Random(1)
    rows = [("hot" if i % 3 else None, i, pick.randint(0, 9)) for i in pick.sample(range(900), 900)]
    rows += [(f"k{i}", 1, 5) for i in range(20)]
    found = running_totals(spark.createDataFrame(rows, "key string, place int, n long"), ["key"], [F.desc("place")], ["n"])
    assert SLICE not in found.columns
    expected = [(k, p, n, sum(m for j, q, m in rows if j == k and q >= p)) for k, p, n in rows]
    assert bag(rows_of(found)) == bag(expected)


def test_medians_of_large_and_small_groups(spark, many_slices):
    pick = random.Random(2)
    values = {1: [pick.choice([0.5, 1.25, 7.0, -3.0, pick.random()]) for _ in range(501)], 2: [4.0], 3: [1.0, 2.0],
              4: [1.0] * 5 + [9.0] * 5}
    rows = [(k, v) for k, vs in values.items() for v in vs]
    counted = spark.createDataFrame(rows, "k int, v double").groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    assert dict(rows_of(exact_medians(counted, "k", "v", "m"))) == {k: statistics.median(v) for k, v in values.items()}


def test_suspect_readings(spark):
    rows = [(1, a, i) for i, a in enumerate([10.0, 10.5, 11.0, 9.5, 10.0, 99.0])]
    rows += [(2, 5.0, 1), (2, 5.0, 2), (2, 5.0, 3), (2, 5.01, None), (2, None, 4), (2, float("nan"), 5), (None, 7.0, 1)]
    found = suspect_readings(spark.createDataFrame(rows, AMOUNTS))
    assert bag(rows_of(found)) == bag([(1, 5, 99.0, 10.25, 0.5), (2, None, 5.01, 5.0, 0.0)])


def test_two_medians_of_small_groups_need_one_shuffle(spark):
    rows = [(1, 4.0), (1, 1.0), (1, 2.0), (2, 7.0), (2, 8.0), (2, 8.0), (2, 8.0), (3, -0.0), (4, 1.0), (4, 2.0), (None, 5.0)]
    found = with_medians(spark.createDataFrame(rows, "k int, v double"), "k", "v", "m")
    found = with_medians(found.withColumn("d", F.abs(F.col("v") - F.col("m"))), "k", "d", "s")
    medians = {1: (2.0, 1.0), 2: (8.0, 0.0), 3: (0.0, 0.0), 4: (1.5, 0.5), None: (5.0, 0.0)}
    assert bag(rows_of(found.select("k", "v", "m", "s"))) == bag((k, v, *medians[k]) for k, v in rows)
    assert plan_of(found).count("Exchange") == 1 and "-0.0" not in str(found.where("k = 3").first().m)


def test_suspect_readings_of_busy_and_other_positions(spark):
    pick = random.Random(5)
    rows = [(p, pick.choice([1.0, 1.5, 2.0, pick.gauss(2, 1), 50.0]), pick.choice([None, 7])) for p in [1] * 90 + [*range(2, 40)] * 6]
    rows += rows[:30]
    values, expected = {}, []
    for p, a, _ in rows:
        values.setdefault(p, []).append(a)
    for p, a, t in rows:
        usual = statistics.median(values[p])
        spread = statistics.median(abs(v - usual) for v in values[p])
        if 0.6745 * abs(a - usual) > 3.5 * spread:
            expected.append((p, t, a, usual, spread))
    assert {r[0] == 1 for r in expected} == {True, False}
    found = suspect_readings(spark.createDataFrame(rows, AMOUNTS))
    assert bag(rows_of(found)) == bag(expected)
    # Only readings of busy positions are joined to their medians.
    assert plan_of(found).count("Window") > 1 and "BroadcastHashJoin" in plan_of(found)


def by_day(amounts, positions):
    """Turnover from the stock of every position on every day."""
    places, groups, last = {}, {}, {}
    for position, warehouse, product, _ in positions:
        places[position] = min(places.get(position, (warehouse, product)), (warehouse, product))
    readings = sorted((p, t, a) for p, a, t in amounts if p in places and t is not None and a is not None)
    ends = date(1970, 1, 1) + timedelta(max(t for _, t, _ in readings) // DAY)
    ends = (ends.replace(day=1) + timedelta(32)).replace(day=1)
    for position, time, amount in readings:
        day = date(1970, 1, 1) + timedelta(time // DAY)
        group = groups.setdefault(places[position], {"moved": {}, "stock": {}, "first": day})
        group["first"] = min(group["first"], day)
        month = day.replace(day=1)
        if position in last:
            group["moved"][month] = group["moved"].get(month, 0) + abs(amount - last[position][1])
        last[position] = time, amount
        while day < ends:
            group["stock"][day, position] = amount
            day += timedelta(1)
    rows = []
    for place, group in groups.items():
        month = group["first"].replace(day=1)
        while month < ends:
            after = (month + timedelta(32)).replace(day=1)
            average = sum(a for (d, _), a in group["stock"].items() if month <= d < after) / (after - month).days
            moved = group["moved"].get(month, 0)
            rows.append((*place, month, moved, average, moved / average if average > 0 else None))
            month = after
    return rows


def test_turnover_matches_a_day_by_day_calculation(spark):
    pick = random.Random(3)
    positions = [(p, f"W-{p % 2}", f"P-{p % 3}", 0) for p in range(8)] + [(1, "W-0", "P-9", 5)]
    amounts = [(pick.randrange(9), float(pick.randint(-4, 20)), START + pick.randrange(200 * DAY)) for _ in range(90)]
    amounts += [(1, 4.0, START), (1, 6.0, START), (1, None, START + 1), (2, 5.0, None)]
    found = stock_turnover(spark.createDataFrame(amounts, AMOUNTS), spark.createDataFrame(positions, POSITIONS))
    assert bag(rows_of(found)) == bag(by_day(amounts, positions))


def test_turnover_deals_readings_once(spark):
    amounts = spark.createDataFrame([(1, 4.0, START), (2, 6.0, START)], AMOUNTS)
    found = stock_turnover(amounts, spark.createDataFrame([(1, "W", "P", 0)], POSITIONS))
    assert plan_of(found).count("Exchange hashpartitioning") <= 8


def test_abc_classes(spark):
    month = date(2023, 1, 1)
    volumes = {("W", "a"): 80.0, ("W", "b"): 10.0, ("W", None): 5.0, ("W", "c"): 5.0, (None, "x"): 0.0}
    rows = [(*place, month, v, 1.0, v) for place, v in volumes.items()]
    table = spark.createDataFrame(
        rows, "warehouse string, product string, month date, movement_volume double, average_stock double, turnover double")
    assert bag(rows_of(abc_classes(table))) == bag([
        ("W", "a", 80.0, 0.8, "A"), ("W", "b", 10.0, 0.1, "B"), ("W", "c", 5.0, 0.05, "B"), ("W", None, 5.0, 0.05, "C"),
        (None, "x", 0.0, None, "C")])


def test_suspect_readings_are_joined_without_sorting_them(spark):
    amounts = spark.createDataFrame([(1, float(a), 0) for a in (5, 5, 6, 90)], "position_id long, amount double, event_time long")
    found = suspect_readings(amounts)
    assert "ShuffledHashJoin" in plan_of(found) and [r.amount for r in found.collect()] == [90.0]


def test_volumes_are_worked_out_once_for_classes(spark):
    turnover = spark.range(3).selectExpr("'w' warehouse", "string(id) product", "double(id) movement_volume")
    assert "Range" not in plan_of(abc_classes(turnover))
