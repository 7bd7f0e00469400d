"""Benchmark passages in documents against an alignment of every item with every text."""

import random
import tracemalloc

import numpy as np
import pytest

from stockwave.llm import decontamination
from stockwave.llm.decontamination import Passages, benchmark_matches, find_passages


def fewest_edits(item, text):
    """The fewest edits that turn ``item`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (char != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(pick, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = pick.randrange(len(chars))
        kind = pick.randrange(3)
        chars[at:at + (kind > 0)] = [pick.choice("abcd ")] if kind < 2 else []
    return "".join(chars)


@pytest.mark.parametrize("hits, common", [(2_000_000, 64), (50, 1)])
def test_items_match_an_alignment_with_every_text(spark, monkeypatch, hits, common):
    monkeypatch.setattr(decontamination, "HITS", hits)
    monkeypatch.setattr(decontamination, "COMMON", common)
    pick = random.Random(5)

    def text(n):
        return "".join(pick.choices("abcd ", k=n)).strip() or "a"

    start = "which of the "  # many items begin alike
    items = [(i, start * (i % 2) + text(pick.randint(8, 90))) for i in range(30)]
    docs = [(i, f"{text(pick.randint(0, 60))}{edited(pick, item, pick.randint(0, 12))}{text(pick.randint(0, 60))}")
            for i, item in items for _ in range(3)]
    docs += [(100, items[3][1]), (101, start * 20), (102, items[4][1] + items[5][1])]
    docs = [(n, t) for n, (_, t) in enumerate(docs)] + [(1000, None), (1001, "")]
    passages = Passages(items, 0.1)
    expected = {(n, i) for n, t in docs for (i, item), most in zip(items, passages.edits)
                if len(item) >= 8 and fewest_edits(item, t or "") <= most}
    found = set()
    data = np.frombuffer("".join(t or "" for _, t in docs).encode(), np.uint8)
    offsets = np.cumsum([0] + [len(t or "") for _, t in docs])
    for row, item, begin, end, edits in find_passages(data, offsets, passages):
        found.add((docs[row][0], item))
        assert 0 <= begin < end <= len(docs[row][1])
        assert edits == 0 or fewest_edits(items[item][1], docs[row][1][max(begin - 12, 0):end]) == edits
    assert found == expected and len(found) > 50
    rows = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, m.item_id) for r in rows for m in r.leaks} == expected


def test_words_that_all_items_share_need_little_memory():
    pick = random.Random(6)

    def words(n):
        return " ".join("of the" if i % 4 == 3 else "".join(pick.choices("abcdefghij", k=6)) for i in range(n))

    items = [(i, words(15)) for i in range(2000)]
    data = np.frombuffer(f"{words(14000)} {items[7][1]}".encode(), np.uint8)
    passages = Passages(items, 0.1)
    tracemalloc.start()
    found = list(find_passages(data, np.array([0, len(data)]), passages))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [f[1] for f in found] == [7]
    assert peak < 300_000_000
