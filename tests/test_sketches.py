import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from stockwave.operators import sketches
from stockwave.sources.tables import read_table
from tests.helpers import rows_of


def test_quantiles_within_rank_error(spark, small_dir):
    a, p = read_table(spark, small_dir, "amounts"), read_table(spark, small_dir, "positions")
    regs = defaultdict(list)
    for r in pq.read_table(f"{small_dir}/positions.parquet").to_pylist():
        if r["position_id"] is not None:
            regs[r["position_id"]].append((r["warehouse"], r["product"]))
    groups = defaultdict(list)
    for r in pq.read_table(f"{small_dir}/amounts.parquet").to_pylist():
        x = r["amount"]
        if r["position_id"] in regs and x is not None and not math.isnan(x):
            for g in regs[r["position_id"]]:
                groups[g].append(x)
    got = {(r[0], r[1]): r[2:] for r in rows_of(sketches.amount_quantiles_approx(a, p))}
    assert set(got) == set(groups)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        count, p50, p95 = got[g]
        assert count == n
        for q, v in ((0.5, p50), (0.95, p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_and_heavy_users(spark, small_dir):
    r = read_table(spark, small_dir, "reposts")
    rows = pq.read_table(f"{small_dir}/reposts.parquet").to_pylist()
    exact = defaultdict(set)
    for e in rows:
        if e["message_id"] is not None:
            exact[e["message_id"]].add(e["subscriber_id"])
    got = dict(rows_of(sketches.distinct_subscribers_approx(r)))
    for m, subs in exact.items():
        n = len(subs - {None})
        assert abs(got[m] - n) <= (1 if n < 20 else 0.05 * n)
    counts = Counter(e["user_id"] for e in rows if e["user_id"] is not None)
    heavy = dict(rows_of(sketches.heavy_spreaders(r)))
    total = len(rows)
    assert {u for u, c in counts.items() if c >= 0.001 * total} <= set(heavy)
    assert all(counts[u] >= 0.0009 * total and c == counts[u] for u, c in heavy.items())
