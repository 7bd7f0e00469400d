import math
import random

from pyspark.sql import functions as F

from stockwave.operators import inventory as inv
from stockwave.operators import readings as rdg
from stockwave.operators.skew import frequent_values
from tests.helpers import AMOUNTS, POSITIONS, bag, plan_of, rows_of

POS = [(1, "W-1", "bolt", 100), (2, "W-1", "bolt", 100), (3, "W-10", "nut", 500),
       (4, "W-2", "nut", 100), (5, "W-2", "gear", 100), (6, "W-3", "gear", 100)]
AMT = [(1, 1.0, 110), (1, 2.0, 120), (1, 1.0, 130), (2, 6.0, 110), (3, -2.0, 200),
       (3, -3.0, 200), (4, 8.0, 110), (4, None, 120), (5, 7.0, None), (9, 5.0, 110),
       (None, 1.0, 110)]


def frames(spark, amounts=AMT, positions=POS):
    return spark.createDataFrame(amounts, AMOUNTS), spark.createDataFrame(positions, POSITIONS)


def test_current_amounts_ties_nulls_and_missing(spark):
    got = rows_of(inv.current_amounts(*frames(spark)))
    assert bag(got) == bag([(1, 1.0, 130, "W-1", "bolt", 100), (2, 6.0, 110, "W-1", "bolt", 100),
                            (3, -2.0, 200, "W-10", "nut", 500), (4, None, 120, "W-2", "nut", 100),
                            (5, 7.0, None, "W-2", "gear", 100)])


def test_stats_round_half_away_from_zero_over_full_history(spark):
    got = rows_of(inv.warehouse_product_stats(*frames(spark)))
    assert bag(got) == bag([("W-1", "bolt", 3.0, 6.0, 1.0), ("W-10", "nut", -3.0, -2.0, -3.0),
                            ("W-2", "gear", 7.0, 7.0, 7.0), ("W-2", "nut", 8.0, 8.0, 8.0)])


def test_current_stock_sums_and_counts(spark):
    got = rows_of(inv.current_stock(inv.current_amounts(*frames(spark))))
    assert bag(got) == bag([("W-1", "bolt", 7.0, 2), ("W-10", "nut", -2.0, 1),
                            ("W-2", "gear", 7.0, 1), ("W-2", "nut", None, 1)])


def test_nan_is_above_every_number(spark):
    amounts = [(1, 5.0, 10), (1, float("nan"), 10), (2, float("nan"), 10), (2, float("nan"), 11),
               (3, 1.0, 1)]
    positions = [(1, "W", "p", 0), (2, "W", "q", 0), (3, "W", "p", 0)]
    a, p = frames(spark, amounts, positions)
    cur = {r[0]: r[1] for r in rows_of(inv.current_amounts(a, p))}
    assert math.isnan(cur[1]) and math.isnan(cur[2]) and cur[3] == 1.0
    stats = {r[1]: r for r in rows_of(inv.warehouse_product_stats(a, p))}
    assert math.isnan(stats["p"][2]) and math.isnan(stats["p"][3]) and stats["p"][4] == 1.0
    assert math.isnan(stats["q"][4])  # all NaN: the minimum is NaN too
    stock = {r[1]: r[2] for r in rows_of(inv.current_stock(inv.current_amounts(a, p)))}
    assert math.isnan(stock["p"])


def test_repeated_registration_multiplies_history(spark):
    a, p = frames(spark, [(1, 2.0, 10)], [(1, "W", "x", 0), (1, "W", "x", 0), (1, "V", "y", 5)])
    assert inv.position_history(a, p).count() == 3
    (row,) = rows_of(inv.current_amounts(a, p))
    assert row[3:] == ("V", "y", 5)  # ties between registrations: warehouse ascending


def test_stock_as_of_ignores_later_readings(spark):
    a, p = frames(spark)
    got = rows_of(inv.stock_as_of(a, p, 115))
    assert bag(got) == bag([("W-1", "bolt", 7.0, 2), ("W-2", "nut", 8.0, 1)])


def test_daily_closing_carries_amounts_forward(spark):
    day = 86400
    amounts = [(1, 1.0, 0), (1, 3.0, 2 * day + 5), (2, 10.0, day + 1)]
    a, p = frames(spark, amounts, [(1, "W", "x", 0), (2, "W", "x", 0)])
    got = sorted(rows_of(inv.daily_closing_stock(a, p)))
    assert [(str(r[0]), r[3], r[4]) for r in got] == [
        ("1970-01-01", 1.0, 1), ("1970-01-02", 11.0, 2), ("1970-01-03", 13.0, 2)]


def test_top_products_rank_and_limit(spark):
    stock = spark.createDataFrame(
        [("W", f"P-{i}", float(i), 1) for i in range(8)] + [("W", "Z", float("nan"), 1),
                                                           ("V", "a", None, 1)],
        "warehouse string, product string, current_stock double, position_count long")
    got = rows_of(inv.top_products_per_warehouse(stock))
    assert [(r[1], r[2]) for r in sorted(got, key=lambda r: r[1])] == [
        (1, "P-7"), (2, "P-6"), (3, "P-5"), (4, "P-4"), (5, "P-3")]


def test_amount_changes_follow_time_then_amount(spark):
    a = spark.createDataFrame([(1, 5.0, 2), (1, 3.0, 1), (1, 5.0, 2), (1, None, 2)], AMOUNTS)
    got = rows_of(rdg.amount_changes(a))
    assert bag(got) == bag([(1, 1, 3.0, None, None), (1, 2, None, 3.0, None), (1, 2, 5.0, None, None),
                   (1, 2, 5.0, 5.0, 0.0)])


def test_changes_of_busy_and_other_positions(spark):
    pick = random.Random(4)
    values = [None, float("nan"), 1.0, 2.5, -3.0]
    rows = [(p, pick.choice(values), pick.randrange(-9000, 9000)) for p in [1] * 60 + [*range(2, 40)] * 3]
    rows += rows[:20] + [(None, 1.0, 1), (2, 1.0, None)]
    a = spark.createDataFrame(rows, AMOUNTS)
    places = spark.createDataFrame([(1, "a"), (2, None), (99, "b")], "position_id long, place string")
    assert 1 in frequent_values(a, "position_id") and len(frequent_values(a, "position_id")) < 39
    ordered = sorted((r for r in rows if None not in (r[0], r[2])), key=lambda r: (
        r[0], r[2], r[1] is not None, r[1] != r[1], r[1] or 0))
    expected = []
    for before, (p, amount, time), after in zip([None, *ordered], ordered, [*ordered[1:], None]):
        previous = before[1] if before and before[0] == p else None
        change = None if None in (amount, previous) else amount - previous
        expected.append((p, time, amount, previous, change, after[2] if after and after[0] == p else None))
    assert bag(rows_of(rdg.amount_changes(a))) == bag(r[:5] for r in expected)
    assert bag(rows_of(rdg.amount_changes(a, places=places))) == bag(
        (*r, {1: "a", 2: None}[r[0]]) for r in expected if r[0] in (1, 2))
    assert rows_of(rdg.amount_changes(a.limit(0), places=places)) == []


def test_readings_to_put_in_order_are_dealt_to_all_tasks(spark):
    # Adaptive execution would join partitions of narrow rows until sorting them needs the disk.
    assert "REPARTITION_BY_NUM" in plan_of(rdg.amount_changes(spark.createDataFrame(AMT, AMOUNTS)))


def test_bucketed_windows_cross_bucket_boundaries(spark):
    a = spark.createDataFrame([(1, 1.0, 10), (1, 4.0, 7210), (1, 2.0, 3700), (1, None, 3700),
                               (2, 1.0, -5)], AMOUNTS)
    changes = rows_of(rdg.amount_changes(a, bucket_seconds=3600))
    assert bag(changes) == bag([(1, 10, 1.0, None, None), (1, 3700, None, 1.0, None),
                                (1, 3700, 2.0, None, None), (1, 7210, 4.0, 2.0, 2.0),
                                (2, -5, 1.0, None, None)])
    gaps = rows_of(rdg.reading_gaps(a, bucket_seconds=3600))
    assert bag(gaps) == bag([(1, 4, 3690), (2, 1, None)])
    arrivals = spark.createDataFrame(
        [(i, 1, t) for i, t in enumerate([50, 10, 60, 20, 5, 70, 1])],
        "arrival_index long, position_id long, event_time long")
    late = rows_of(rdg.late_arrivals(arrivals, bucket_rows=2))
    assert bag(late) == bag([(1, 1, 10, 40), (3, 1, 20, 40), (4, 1, 5, 55), (6, 1, 1, 69)])


def test_late_arrivals_against_brute_force(spark, small_dir):
    from stockwave.sources.tables import read_table, with_arrival_index
    import pyarrow.parquet as pq
    t = pq.read_table(f"{small_dir}/amounts.parquet").to_pylist()
    newest, expected = {}, []
    for i, r in enumerate(t):
        p, e = r["position_id"], r["event_time"]
        if p is None or e is None:
            continue
        if p in newest and newest[p] > e:
            expected.append((i, p, e, newest[p] - e))
        newest[p] = max(newest.get(p, e), e)
    got = rows_of(rdg.late_arrivals(with_arrival_index(read_table(spark, small_dir, "amounts"))))
    assert bag(got) == bag(expected)


def test_location_at_reading_uses_registration_in_effect(spark):
    a = spark.createDataFrame([(1, 1.0, 5), (1, 2.0, 15), (1, 3.0, 25), (2, 1.0, 1)], AMOUNTS)
    p = spark.createDataFrame([(1, "A", "x", 10), (1, "B", "x", 20), (1, "C", "x", 20),
                               (1, "Z", "x", None), (2, "Q", "y", 9)], POSITIONS)
    got = rows_of(rdg.location_at_reading(a, p))
    assert bag(got) == bag([(1, 5, 1.0, None, None, None), (1, 15, 2.0, "A", "x", 10),
                            (1, 25, 3.0, "B", "x", 20), (2, 1, 1.0, None, None, None)])


def test_registration_history_and_merge(spark):
    p = spark.createDataFrame([(1, "A", "x", 10), (1, "A", "x", 10), (1, "B", "x", 20)], POSITIONS)
    hist = rdg.registration_history(p)
    assert bag(rows_of(hist)) == bag([(1, "A", "x", 10, 20, False), (1, "B", "x", 20, None, True)])
    later = spark.createDataFrame([(1, "C", "y", 30)], POSITIONS)
    merged = rdg.merge_registration_history(hist, later)
    assert bag(rows_of(merged)) == bag([(1, "A", "x", 10, 20, False), (1, "B", "x", 20, 30, False),
                                        (1, "C", "y", 30, None, True)])


def test_positions_latest_is_idempotent(spark, small_dir):
    from stockwave.sources.tables import read_table
    p = read_table(spark, small_dir, "positions")
    once = rdg.positions_latest(p)
    again = rdg.merge_registry(once, p)
    assert bag(rows_of(once)) == bag(rows_of(again))


def test_current_amounts_plan_reduces_before_join(spark, small_dir):
    from stockwave.plans.inventory_reports import current_amounts
    plan = current_amounts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "Partial" in plan or "partial" in plan


def test_warehouse_filter_reaches_parquet_scan(spark, small_dir):
    from stockwave.sources.tables import read_table
    df = read_table(spark, small_dir, "amounts").where(F.col("position_id") == 1) \
        .select("amount")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(position_id), EqualTo(position_id,1)]" in plan


def test_daily_stock_movement_from_levels(spark):
    day = 86400
    a = spark.createDataFrame([(1, 5.0, 10), (1, 8.0, 20), (1, 3.0, day + 1), (1, None, day + 2),
                               (1, 4.0, day + 3), (2, 1.0, 5), (2, float("nan"), 6)], AMOUNTS)
    p = spark.createDataFrame([(1, "W", "x", 0), (2, "W", "x", 0)], POSITIONS)
    got = rows_of(inv.daily_stock_movement(rdg.amount_changes(a), p))
    assert sorted((str(r[0]), r[3], r[4], r[5]) for r in got) == [
        ("1970-01-01", 3.0, 0.0, 1), ("1970-01-02", 0.0, 5.0, 1)]


def test_sums_keep_very_large_and_very_fine_amounts(spark):
    """Amounts that a decimal can't hold still count, in sums and in means."""
    positions = spark.createDataFrame(
        [(1, "W", "P", 0), (2, "W", "P", 0), (3, "W", "Q", 0), (4, "W", "R", 0), (5, "W", "R", 0)], POSITIONS)
    amounts = spark.createDataFrame(
        [(1, 2e32, 5), (2, 5.0, 5), (3, 4e-7, 5), (4, 2.0, 5), (5, 3.0, 5)], AMOUNTS)
    stock = inv.current_stock(inv.current_amounts(amounts, positions)).collect()
    assert {r["product"]: r.current_stock for r in stock} == {"P": 2e32, "Q": 4e-7, "R": 5.0}
    stats = inv.warehouse_product_stats(amounts, positions).collect()
    assert {r["product"]: r.avg_amount for r in stats} == {"P": 1e32, "Q": 0.0, "R": 3.0}


def test_rollup_has_an_overall_row_without_readings(spark):
    rows = inv.warehouse_stats_rollup(spark.createDataFrame([], AMOUNTS),
                                      spark.createDataFrame([], POSITIONS)).collect()
    assert [tuple(r) for r in rows] == [("all", None, None, 0, 0, None, None, None)]


def test_location_at_reading_across_time_buckets(spark):
    pick = random.Random(4)
    places = [(w, p) for w in ("A", "B", None) for p in ("x", None)]
    regs = [(pick.randint(1, 4), *pick.choice(places), pick.choice([None, *range(-30, 60)])) for _ in range(60)]
    regs += [(5, "A", "x", None)]
    amounts = [(pick.randint(1, 6), float(i), pick.choice([None, *range(-40, 90)])) for i in range(300)]
    expected = []
    for position, amount, at in amounts:
        known = [r for r in regs if r[0] == position]
        if known and at is not None:
            found = sorted((-c, w is None, w or "", p is None, p or "") for _, w, p, c in known if c is not None and c <= at)
            c, no_w, w, no_p, p = found[0] if found else (None, True, "", True, "")
            expected.append((position, at, amount, None if no_w else w, None if no_p else p, None if c is None else -c))
    a, p = frames(spark, amounts, regs)
    assert bag(rows_of(rdg.location_at_reading(a, p, bucket_seconds=7))) == bag(expected)


def test_closing_amounts_are_sorted_in_as_many_tasks_as_shuffles_have(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(inv, "cut_lineage", lambda df: plans.append(plan_of(df)) or df)
    amounts = spark.createDataFrame([(1, 2.0, 0), (1, 3.0, 90_000), (2, 5.0, 90_000)],
                                    "position_id long, amount double, event_time long")
    positions = spark.createDataFrame([(1, "w", "p", 0), (2, "w", "p", 0)],
                                      "position_id long, warehouse string, product string, event_time long")
    rows = inv.daily_closing_stock(amounts, positions).orderBy("day").collect()
    assert [(r.closing_stock, r.position_count) for r in rows] == [(2.0, 1), (8.0, 2)]
    assert "REPARTITION_BY_NUM" in plans[0]
