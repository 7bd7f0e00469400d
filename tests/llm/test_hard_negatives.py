"""Hard negatives against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from stockwave.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string"


def brute_force(rows, anchors):
    ids = np.array([r[0] for r in rows])
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(np.int64)
    labels = np.array([r[2] for r in rows])
    found = []
    for a in np.flatnonzero(anchors(ids)):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hits = [i for i in order if labels[i] != labels[a]
                    and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            found += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(hits, 1)]
    return sorted(tuple(map(int, f)) for f in found)


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_all_negatives_of_the_window_are_found(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "SAMPLE_ROWS", 200)
    monkeypatch.setattr(mining, "ROW_BLOCK", 50)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 7)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 6))
    x = centres[random.integers(0, 12, 900)] + spread * random.normal(size=(900, 6)) / 3
    x[200:330] = x[200]  # a hot group of copies
    rows = [(i, v.tolist(), int(random.integers(0, 3)), "x") for i, v in enumerate(x)]
    odd = [(1000, None, 1, "x"), (1010, [1.0] * 6, None, "x"), (1020, [float("nan")] * 6, 1, "x"), (None, [1.0] * 6, 1, "x"),
           (1030, [1.0], 1, "x"), (1040, [None] * 6, 1, "x"), (1050, [1e30] * 6, 1, "x")]
    found = mining.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), "vec_id % 10 = 0")
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, lambda ids: ids % 10 == 0)


def test_small_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 0, "x"), (2, [1.0, 0.0], 0, "x"), (3, [0.9, 0.0], 1, "x"), (4, [0.0, 0.0], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mining.hard_negatives(table, "true")
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, lambda ids: ids > 0)
    assert mining.hard_negatives(table.limit(0), "true").count() == 0


def test_distant_subtrees_are_left_out():
    random = np.random.default_rng(5)
    x = np.repeat(random.normal(size=(8, 5)) * 1000, 40, axis=0) + random.normal(size=(320, 5))
    tree = mining.SplitTree(x[random.permutation(320)])
    subtrees, gaps = tree.paths(x)
    gaps = np.concatenate([gaps, np.repeat((x ** 2).sum(axis=1)[:, None, None], 2, axis=1)], axis=2)
    tree.set_ranges([(level, s, i if i < mining.BRANCHES else -1, own[:, i].min(), own[:, i].max())
                     for level in range(2) for s in np.unique(subtrees[:, level])
                     for own in [gaps[subtrees[:, level] == s, level]] for i in range(own.shape[1])])
    scores = x @ x.T
    low, high = scores.max(axis=1) * 0.999, scores.max(axis=1)
    kept = tree.leaves(x, low, high)
    row, col = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    assert kept[row, subtrees[col, -1]].all()
    assert kept.sum() < 0.5 * len(x) * len(np.unique(subtrees[:, -1]))
