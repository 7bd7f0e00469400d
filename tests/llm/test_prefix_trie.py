"""The prefix trie and the list ranking under it, against plain Python on rows made up for the tests."""

import hashlib
import random

from stockwave.llm import list_ranking
from stockwave.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                  sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def trie_rows(df):
    return {tuple(r)[:8] for r in df.collect()}


def test_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "WALKED", 20)
    monkeypatch.setattr("stockwave.llm.prefix_trie.TURNS_TOGETHER", 3)
    pick = random.Random(4)
    conversations = {c: [(pick.choice(["user", "assistant"]), pick.choice(["", "a", "bb", "é"]))
                         for _ in range(pick.choice([0, 1, 2, 4, 9]))] for c in range(60)}
    for c in range(20, 40):
        conversations[c] = conversations[1]  # copies
    conversations[70] = [("user", "again")] * 30
    rows = [(c, i if i else None, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(None, 1, "user", "left out")]
    pick.shuffle(rows)
    found = prefix_trie(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as code_a", "2 as place"),
                        spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert found.count() == len(trie_rows(found))
    assert trie_rows(found) == brute_force(conversations)


def test_trie_of_odd_tables(spark):
    rows = spark.createDataFrame([(3, 1, None, None), (3, 1, None, None), (4, None, "", "")], TURNS)
    assert trie_rows(prefix_trie(rows)) == brute_force({3: [("", "")] * 2, 4: [("", "")]})
    assert prefix_trie(rows.limit(0)).count() == 0


def test_sums_before_every_element_of_several_lists(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "WALKED", 10)
    pick = random.Random(1)
    ids = pick.sample(range(10_000), 500)
    lists = [ids[:300], ids[300:499], ids[499:]]
    links, expected = [], {}
    for one in lists:
        total = 0
        for at, after in zip(one, [*one[1:], None]):
            weight = pick.randint(0, 9)
            links.append((at, after, 1, weight))
            expected[at] = (one.index(at), total)
            total += weight
    table = spark.createDataFrame(links, "id long, next long, steps long, weight long")
    found = {r.id: (r.steps, r.weight) for r in list_ranking.sums_before(table, ["steps", "weight"]).collect()}
    assert found == expected
