from collections import defaultdict, deque

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwave.operators import graph, reach
from stockwave.sources.tables import read_table
from tests.helpers import bag, checkpoint_plans, rows_of


@pytest.fixture(scope="module")
def social(small_dir):
    m = pq.read_table(f"{small_dir}/messages.parquet").to_pylist()
    r = pq.read_table(f"{small_dir}/reposts.parquet").to_pylist()
    return m, r


def bfs_depths(messages, reposts):
    adj = defaultdict(set)
    for e in reposts:
        if None not in (e["user_id"], e["subscriber_id"], e["message_id"]):
            adj[(e["message_id"], e["user_id"])].add(e["subscriber_id"])
    roots = defaultdict(set)
    for m in messages:
        if m["user_id"] is not None and m["message_id"] is not None:
            roots[m["message_id"]].add(m["user_id"])
    out = {}
    for msg, rs in roots.items():
        dist = {u: 0 for u in rs}
        q = deque(rs)
        while q:
            u = q.popleft()
            for v in adj[(msg, u)]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for u, d in dist.items():
            out[(msg, u)] = d
    return out


def test_first_depths_match_bfs(spark, small_dir, social):
    expected = bfs_depths(*social)
    got = rows_of(reach.first_depths(read_table(spark, small_dir, "messages"),
                                     read_table(spark, small_dir, "reposts")))
    assert {(m, u): d for m, u, d in got} == expected
    assert len(got) == len(expected)


def test_unreachable_and_back_edges_match_bfs(spark, small_dir, social):
    messages, reposts = social
    depth = bfs_depths(messages, reposts)
    m_df, r_df = read_table(spark, small_dir, "messages"), read_table(spark, small_dir, "reposts")
    d_df = reach.first_depths(m_df, r_df)
    unreachable = [(e["user_id"], e["subscriber_id"], e["message_id"]) for e in reposts
                   if (e["message_id"], e["user_id"]) not in depth]
    assert bag(rows_of(reach.unreachable_reposts(r_df, d_df))) == bag(unreachable)
    back = []
    for e in reposts:
        u, s, m = e["user_id"], e["subscriber_id"], e["message_id"]
        if s is not None and (m, u) in depth and (m, s) in depth and depth[(m, s)] <= depth[(m, u)]:
            back.append((u, s, m, depth[(m, u)], depth[(m, s)]))
    assert bag(rows_of(reach.cascade_back_edges(r_df, d_df))) == bag(back)
    summary = {r[0]: r[1:] for r in rows_of(reach.cascade_summary(m_df, r_df, d_df))}
    for msg in {m["message_id"] for m in messages if m["message_id"] is not None}:
        reached = [d for (mm, _), d in depth.items() if mm == msg]
        users = {u for (mm, u) in depth if mm == msg}
        edges = [e for e in reposts if e["message_id"] == msg]
        assert summary[msg] == (len(reached), max(reached) if reached else None,
                                sum(1 for e in edges if e["user_id"] in users), len(edges))


def test_pagerank_matches_power_iteration(spark, small_dir, social):
    _, reposts = social
    nodes = sorted({x for e in reposts for x in (e["user_id"], e["subscriber_id"]) if x is not None})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in reposts:
        u, s = e["user_id"], e["subscriber_id"]
        if u is not None and s is not None and u != s:
            w[idx[s], idx[u]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(20):
        share = np.divide(rank, out, out=np.zeros(n), where=out > 0)
        dangling = rank[out == 0].sum()
        rank = 0.15 / n + 0.85 * (w.T @ share + dangling / n)
    got = dict(rows_of(graph.pagerank(read_table(spark, small_dir, "reposts"), iterations=20)))
    assert len(got) == n
    assert max(abs(got[u] - rank[idx[u]]) for u in nodes) < 1e-12
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark, small_dir, social):
    _, reposts = social
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in reposts:
        for x in (e["user_id"], e["subscriber_id"]):
            if x is not None:
                parent.setdefault(x, x)
    for e in reposts:
        u, s = e["user_id"], e["subscriber_id"]
        if u is not None and s is not None:
            a, b = find(u), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {u: (c, n) for u, c, n in rows_of(
        graph.connected_components(read_table(spark, small_dir, "reposts")))}
    assert got == expected


def test_components_on_a_long_chain(spark):
    edges = [(i, i + 1, 1) for i in range(40)] + [(100, 100, 1), (200, None, 1)]
    df = spark.createDataFrame(edges, "user_id long, subscriber_id long, message_id long")
    got = {u: (c, n) for u, c, n in rows_of(graph.connected_components(df))}
    assert got[40] == (0, 41) and got[100] == (100, 1) and got[200] == (200, 1)


def test_reach_by_depth_counts_first_reached_users(spark, small_dir, social):
    from collections import Counter
    expected = Counter((m, d) for (m, _), d in bfs_depths(*social).items())
    depths = reach.first_depths(read_table(spark, small_dir, "messages"),
                                read_table(spark, small_dir, "reposts"))
    got = {(m, d): n for m, d, n in rows_of(reach.reach_by_depth(depths))}
    assert got == dict(expected)


_ids = st.integers(min_value=0, max_value=5)


@settings(max_examples=6, deadline=None)
@given(messages=st.lists(st.tuples(st.one_of(st.none(), _ids), st.sampled_from([1, 2])),
                         max_size=4),
       edges=st.lists(st.tuples(st.one_of(st.none(), _ids), st.one_of(st.none(), _ids),
                                st.sampled_from([1, 2, None])), max_size=14))
def test_first_depths_match_bfs_on_random_graphs(spark, messages, edges):
    m = [{"user_id": u, "message_id": x} for u, x in messages]
    r = [{"user_id": u, "subscriber_id": s, "message_id": x} for u, s, x in edges]
    m_df = spark.createDataFrame(messages, "user_id long, message_id long")
    r_df = spark.createDataFrame(edges, "user_id long, subscriber_id long, message_id long")
    got = {(x, u): d for x, u, d in rows_of(reach.first_depths(m_df, r_df))}
    assert got == bfs_depths(m, r)


def test_search_rounds_shuffle_only_the_newest_users_and_their_candidates(spark, monkeypatch):
    plans = checkpoint_plans(spark, monkeypatch, reach)
    messages = spark.createDataFrame([(0, 1)], "user_id long, message_id long")
    reposts = spark.createDataFrame([(i, i + 1, 1) for i in range(3)], "user_id long, subscriber_id long, message_id long")
    assert reach.first_depths(messages, reposts).count() == 4
    assert [p.count("Exchange hashpartitioning") for p in plans if "seen" in p] == [2] * 4


def test_pagerank_rounds_shuffle_only_ranks_and_contributions(spark, monkeypatch):
    plans = checkpoint_plans(spark, monkeypatch, graph)
    reposts = spark.createDataFrame([(i, i + 1, 1) for i in range(3)], "user_id long, subscriber_id long, message_id long")
    assert graph.pagerank(reposts, iterations=3).count() == 4
    assert [p.count("Exchange hashpartitioning") for p in plans if "AS rank" in p] == [2] * 3
