"""Timed cascades, campaign seeds, follow suggestions and trending messages against plain Python."""

import random
from collections import Counter
from pathlib import Path

import pytest

from stockwave.operators import arrivals, coverage
from stockwave.operators.arrivals import earliest_arrivals, spread_speed
from stockwave.operators.coverage import campaign_seeds
from stockwave.streaming.trending import read_trending, start_trending
from tests.helpers import MESSAGES, REPOSTS, checkpoint_plans, rows_of

LOG = "user_id long, subscriber_id long, message_id long, event_time long"


def arrivals_of(messages, log):
    """Pass reposts on in the order of time, repeating each second until nothing changes."""
    authors = {(m, u) for u, m in messages if u is not None and m is not None}
    had, log = {}, [r for r in log if None not in r]
    for time in sorted({r[3] for r in log}):
        before = None
        while before != len(had):
            before = len(had)
            for user, subscriber, message, at in log:
                if at == time and ((message, user) in authors or (message, user) in had):
                    if (message, subscriber) not in authors:
                        had.setdefault((message, subscriber), time)
    return {(m, u, t) for (m, u), t in had.items()}


def test_arrivals_with_cycles_equal_times_and_late_shortcuts(spark):
    pick = random.Random(2)
    log = [(pick.randrange(40), pick.randrange(40), pick.randrange(6), pick.randrange(60)) for _ in range(900)]
    log += [(1, 2, 9, 5), (2, 3, 9, 5), (3, 1, 9, 5), (3, 4, 9, 4), (1, 4, 9, 9), (5, 6, 9, 9), (2, 2, 9, 1)]
    log += [(None, 1, 9, 9), (1, None, 9, 9), (1, 7, None, 9), (1, 7, 9, None)] + log[:50]
    messages = [(pick.randrange(40), m) for m in range(5)] + [(1, 9), (None, 5), (8, None), (1, 9)]
    found = earliest_arrivals(spark.createDataFrame(messages, MESSAGES), spark.createDataFrame(log, LOG), compact_every=2)
    expected = arrivals_of(messages, log)
    assert set(rows_of(found)) == expected and found.count() == len(expected)
    speeds = {}
    for message in {m for m, _, _ in expected}:
        times = sorted(t for m, _, t in expected if m == message)
        speeds[message] = (len(times), times[0], times[(len(times) + 1) // 2 - 1] - times[0], times[-1] - times[0],
                           len(times))
    assert {r[0]: tuple(r[1:]) for r in spread_speed(found).collect()} == speeds


def test_first_day_ends_after_24_hours(spark):
    rows = [(1, u, t) for u, t in enumerate([100, 86_499, 86_500, 400_000])]
    found = spread_speed(spark.createDataFrame(rows, "message_id long, user_id long, arrived_at long"))
    assert rows_of(found) == [(1, 4, 100, 86_399, 399_900, 2)]


def greedy(reposts, steps):
    audience = {}
    for user, subscriber, _ in reposts:
        if user is not None and subscriber is not None and user != subscriber:
            audience.setdefault(user, set()).add(subscriber)
    covered, rows = set(), []
    for step in range(1, steps + 1):
        left = [(-len(a - covered), u) for u, a in audience.items() if u not in {r[1] for r in rows}]
        if not left or min(left)[0] == 0:
            break
        gain, user = min(left)
        covered |= audience[user]
        rows.append((step, user, len(audience[user]), -gain, len(covered)))
    return rows


@pytest.mark.parametrize("page", [3, 1000])
def test_seeds_are_those_of_the_greedy_search(spark, monkeypatch, page):
    monkeypatch.setattr(coverage, "PAGE", page)
    monkeypatch.setattr(coverage, "RECOUNTED", 5)
    pick = random.Random(page)
    reposts = [(pick.randrange(60), int(pick.triangular(0, 150, 0)), 1) for _ in range(600)]
    reposts += [(None, 1, 1), (1, None, 1), (3, 3, 1)] + reposts[:20]
    table = spark.createDataFrame(reposts, REPOSTS)
    assert rows_of(campaign_seeds(table, 12)) == greedy(reposts, 12)
    assert campaign_seeds(table.limit(0)).count() == 0


def test_seeds_end_when_nobody_adds_anyone(spark):
    reposts = [(1, 5, 1), (1, 6, 1), (2, 5, 1), (3, 7, 1), (4, 7, 1)]
    assert rows_of(campaign_seeds(spark.createDataFrame(reposts, REPOSTS))) == greedy(reposts, 40) == [
        (1, 1, 2, 2, 2), (2, 3, 1, 1, 3)]


def test_hourly_ranking_survives_restarts_and_late_redeliveries(spark, scratch):
    pick = random.Random(5)
    log = [(pick.randrange(30), pick.randrange(30), pick.randrange(25), pick.randrange(4 * 3600)) for _ in range(600)]
    log += log[:200] + [(1, 2, None, 5), (1, 2, 3, None), (None, None, 3, 7), (None, None, 3, 7)]
    counts = Counter((r[3] // 3600 * 3600, r[2]) for r in set(log) if r[2] is not None and r[3] is not None)
    expected = set()
    for hour in {h for h, _ in counts}:
        ranked = sorted((-n, m) for (h, m), n in counts.items() if h == hour)[:10]
        expected |= {(hour, i, m, -n) for i, (n, m) in enumerate(ranked, 1)}
    for name, cuts in (("one", [0, 900]), ("many", [0, 100, 130, 500, 501, 900])):
        assert read_trending(spark, f"{scratch}/{name}").count() == 0
        for lo, hi in zip(cuts, cuts[1:]):  # every run of the job starts anew from its checkpoint
            spark.createDataFrame(log[lo:hi], LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}-in")
            stream = spark.readStream.schema(LOG).parquet(f"{scratch}/{name}-in")
            start_trending(stream, f"{scratch}/{name}", f"{scratch}/{name}-ckpt").awaitTermination()
        assert set(rows_of(read_trending(spark, f"{scratch}/{name}"))) == expected


def test_reposts_are_kept_on_disk_for_redeliveries(spark, scratch):
    spark.createDataFrame([(1, 2, 3, 4)], LOG).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(LOG).parquet(f"{scratch}/in")
    before = spark.conf.getAll
    start_trending(stream, f"{scratch}/top", f"{scratch}/ckpt").awaitTermination()
    assert spark.conf.getAll == before
    assert list(Path(scratch, "ckpt/state").rglob("*.changelog"))  # a state in memory saves .delta files


def test_arrival_rounds_shuffle_only_new_arrivals_and_what_they_pass_on(spark, monkeypatch):
    plans = checkpoint_plans(spark, monkeypatch, arrivals)
    messages = spark.createDataFrame([(0, 1)], "user_id long, message_id long")
    log = spark.createDataFrame([(i, i + 1, 1, i) for i in range(3)],
                                "user_id long, subscriber_id long, message_id long, event_time long")
    assert arrivals.earliest_arrivals(messages, log).count() == 3
    assert [p.count("Exchange hashpartitioning") for p in plans if "seen_0" in p] == [2] * 4
