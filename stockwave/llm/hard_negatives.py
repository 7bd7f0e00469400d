"""Hard negatives: rows of another label nearly as close to an anchor as its positives.

Rows are indexed by a tree of split points.  A row belongs to the nearest of its
node's split points, and every subtree stores the range of distances from its rows
to its own split point and to those of its siblings.  A wanted window of scores is
an annulus around the anchor.  Where the annulus, seen from a split point, misses a
subtree's range, the subtree holds no row in the window and is left out; the leaves
that remain are scored in full, so the results are exact.

The split points and first bounds on the scores come from a bounded sample; ranges
and leaves cover all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwave.llm.tables import saved
from stockwave.operators.common import top_per_key

BRANCHES, LEVELS = 8, 2
SAMPLE_ROWS = 4000
ROW_BLOCK, ANCHOR_BLOCK = 8000, 2000  # that meet in one task
PAIRS = 500_000  # scored at a time
EXACT = 2.0 ** 53  # whole numbers up to here are exact in double precision
SLACK = 1e-9  # of distances, for rounding
WINDOWS = "array<struct<positive_id:long,low:double,high:double>>"
ANY = -1  # the positive_id of the window that looks for positives


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances from each row of ``a`` to each of ``b``."""
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """Split points of every node, ``points[level][node]``, and the ranges of all rows."""

    def __init__(self, sample: np.ndarray):
        self.points, groups = [], [sample]
        for _ in range(LEVELS):
            self.points.append([self._spread(g) for g in groups])
            groups = [g[_distances(g, p).argmin(axis=1) == i] if i < len(p) else g[:0]
                      for g, p in zip(groups, self.points[-1]) for i in range(BRANCHES)]

    @staticmethod
    def _spread(rows: np.ndarray) -> np.ndarray:
        """Up to BRANCHES rows that lie far apart; the origin where there are none."""
        chosen = rows[:1] if len(rows) else np.zeros((1, rows.shape[1]))
        while len(chosen) < BRANCHES and len(rows):
            gaps = _distances(rows[:BRANCHES * 8], chosen).min(axis=1)
            if gaps.max() <= 0:
                break
            chosen = np.vstack([chosen, rows[gaps.argmax()]])
        return chosen

    def paths(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subtree of every row on each level, and its distances to the split points there."""
        node, subtrees = np.zeros(len(x), int), []
        gaps = np.full((len(x), LEVELS, BRANCHES), np.nan)
        for level in range(LEVELS):
            child = np.zeros(len(x), int)
            for own in np.unique(node):
                at = np.flatnonzero(node == own)
                near = _distances(x[at], self.points[level][own])
                gaps[at, level, :near.shape[1]] = near
                child[at] = near.argmin(axis=1)
            node = node * BRANCHES + child
            subtrees.append(node)
        return np.stack(subtrees, axis=1), gaps

    def set_ranges(self, rows: list) -> None:
        """Keep the ranges (level, subtree, point, low, high); point -1 is the squared length."""
        self.ranges = [np.full((BRANCHES ** (level + 1), BRANCHES + 1, 2), np.nan) for level in range(LEVELS)]
        for level, subtree, point, low, high in rows:
            self.ranges[level][subtree, point] = low, high

    def leaves(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves may hold rows whose scores with ``x`` lie between ``low`` and ``high``."""
        length = (x ** 2).sum(axis=1)[:, None]
        open_nodes = np.ones((len(x), 1), bool)
        for level, ranges in enumerate(self.ranges):
            found = np.zeros((len(x), len(ranges)), bool)
            for node, points in enumerate(self.points[level]):
                at = np.flatnonzero(open_nodes[:, node])
                below = slice(node * BRANCHES, (node + 1) * BRANCHES)
                near, far = ranges[below, :len(points), 0], ranges[below, :len(points), 1]
                if not len(at) or np.isnan(near).all():
                    continue
                # The annulus around each anchor that the window is for rows of these lengths.
                inner = np.sqrt(np.maximum(length[at] + ranges[below, -1, 0] - 2 * high[at, None], 0))
                outer = length[at] + ranges[below, -1, 1] - 2 * low[at, None]
                gap = _distances(x[at], points)[:, None, :]
                slack = SLACK * (1 + gap + far)
                nearest = np.maximum(gap - far, near - gap) - slack
                hit = (nearest <= np.sqrt(np.maximum(outer, 0))[:, :, None]) & (
                    gap + far + slack >= inner[:, :, None])
                found[at, below] = hit.all(axis=2) & (outer >= -SLACK * (1 + length[at])) & ~np.isnan(near[:, 0])
            open_nodes = found
        return open_nodes


def _best(scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest wanted scores of each row, ties to smaller ids."""
    scores = np.where(wanted, scores, -np.inf)
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        wanted = wanted & (scores >= least[:, None])
    row, col = np.nonzero(wanted)
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], col[kept]


def _bounded(scores: np.ndarray, wanted: np.ndarray, low: np.ndarray, k: int) -> np.ndarray:
    """``low``, or the ``k``-th highest wanted score where there are that many."""
    if scores.shape[1] < k:
        return low
    return np.maximum(low, np.partition(np.where(wanted, scores, -np.inf), -k, axis=1)[:, -k])


def _search(index: DataFrame, asked: DataFrame, tree: SplitTree, sample: tuple, size: int, k: int) -> DataFrame:
    """The ``k`` best rows in each window of each anchor.

    ``asked`` has ``vec_id``, ``label``, ``vector`` and ``windows``.  The window ANY
    takes rows of the anchor's own label, the others those of different labels.
    """
    sample_ids, sample_labels, sample_x = sample

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 200):
                batch = whole.slice(start, 200)
                windows = batch.column("windows")
                at = np.repeat(np.arange(len(batch)), windows.value_lengths().to_numpy())
                flat = windows.flatten()
                positive, low, high = (flat.field(i).to_numpy() for i in range(3))
                x = _matrix(batch.column("vector"), size)[at]
                ids, labels = batch.column("vec_id").to_numpy()[at, None], batch.column("label").to_numpy()[at, None]
                scores = x @ sample_x.T
                # Rows of the sample are rows of the table: the k-th best of them is a bound.
                wanted = ((sample_labels == labels) == (positive == ANY)[:, None]) & (sample_ids != ids) & (
                    scores >= low[:, None]) & (scores <= high[:, None])
                hits = tree.leaves(x, _bounded(scores, wanted, low, k), high)
                some = np.zeros((len(batch), hits.shape[1]), bool)
                np.logical_or.at(some, at, hits)
                ends = np.append(0, np.cumsum(some.sum(axis=1))).astype(np.int32)
                leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(some)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "leaves"])

    anchors = saved(asked.mapInArrow(
        choose, f"vec_id long, label int, vector array<double>, windows {WINDOWS}, leaves array<int>"),
        "anchor-leaves").select("vec_id", "label", "vector", "windows", F.explode("leaves").alias("leaf"))
    # Large leaves meet many anchors in blocks: each row is in one block of its own kind, for all of the other.
    blocks = index.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / ROW_BLOCK).alias("row_blocks")).join(
        anchors.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / ANCHOR_BLOCK).alias("anchor_blocks")), "leaf")
    spread = F.xxhash64("vec_id")

    def every(blocks_of: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks_of) - 1))

    none = F.lit(None).cast(WINDOWS).alias("windows")
    cells = index.join(blocks, "leaf").select(
        "leaf", F.pmod(spread, "row_blocks").alias("row_block"), every("anchor_blocks").alias("anchor_block"),
        "vec_id", "label", "vector", none).unionByName(anchors.join(blocks, "leaf").select(
            "leaf", every("row_blocks").alias("row_block"), F.pmod(spread, "anchor_blocks").alias("anchor_block"),
            "vec_id", "label", "vector", "windows"))

    def score(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        asks = cell.column("windows").is_valid().to_numpy()
        ids, labels = cell.column("vec_id").to_numpy(), cell.column("label").to_numpy()
        x = _matrix(cell.column("vector").combine_chunks(), size)
        rows, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
        windows = cell.column("windows").combine_chunks().take(pa.array(asking))
        at = np.repeat(asking, windows.value_lengths().to_numpy())
        flat = windows.flatten()
        positive, low, high = (flat.field(i).to_numpy() for i in range(3))
        found, step = [], max(PAIRS // max(len(rows), 1), 1)
        for lo in range(0, len(at), step):
            part = slice(lo, lo + step)
            own = at[part]
            scores = x[own] @ x[rows].T
            wanted = ((labels[rows] == labels[own, None]) == (positive[part] == ANY)[:, None]) & (
                ids[rows] != ids[own, None]) & (scores >= low[part, None]) & (scores <= high[part, None])
            row, col = _best(scores, wanted, ids[rows], k)
            found.append((ids[own[row]], positive[part][row], ids[rows[col]], scores[row, col].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(columns, names=["anchor_id", "positive_id", "vec_id", "score"])

    found = cells.groupBy("leaf", "row_block", "anchor_block").applyInArrow(
        score, "anchor_id long, positive_id long, vec_id long, score long")
    return top_per_key(found, ["anchor_id", "positive_id"], [F.desc("score"), F.asc("vec_id")], k, "rank")


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For every anchor and each of its nearest positives, the hardest negatives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Components are multiplied by ``scale`` and rounded down, and a score is the
    inner product of two such vectors: a whole number, the same on every machine.
    An anchor (a row that meets ``is_anchor``) has as positives the ``positives``
    other rows of its label with the highest scores.  The negatives of a positive are
    the ``negatives`` highest-scoring rows of other labels whose score is from
    ``least_percent`` to 100 percent of the positive's.  Ties go to smaller ids.

    Rows take no part if they have a null id, label or vector, a null or non-finite
    component, a length other than the most common, or so large components that
    a score might not be exact in double precision.  Of rows with the same id the
    one with the smallest label and vector counts.
    """
    sound = "vec_id is not null and label is not null and embedding is not null and " \
            "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    steps = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = vectors.where(sound).select(F.col("vec_id").cast("long"), F.col("label").cast("int"), steps.alias("vector"),
                                       F.expr(is_anchor).alias("asks"))
    rows = rows.where(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v) < EXACT)
    rows = top_per_key(rows, ["vec_id"], [F.asc("label"), F.asc("vector")])
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    empty = vectors.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if common is None or common.size == 0:
        return empty
    size, count = common
    rows = rows.where(F.size("vector") == size)
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = rows.where(place < SAMPLE_ROWS / count).select("vec_id", "label", "vector").toArrow().combine_chunks()
    sample_x = _matrix(chosen.column("vector").combine_chunks(), size)
    sample = chosen.column("vec_id").to_numpy(), chosen.column("label").to_numpy(), sample_x
    tree = SplitTree(sample_x)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subtrees, _ = tree.paths(_matrix(batch.column("vector"), size))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(subtrees[:, -1].astype(np.int32))], [*batch.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = {}
        for batch in batches:
            x = _matrix(batch.column("vector"), size)
            subtrees, gaps = tree.paths(x)
            gaps = np.concatenate([gaps, np.repeat((x ** 2).sum(axis=1)[:, None, None], LEVELS, axis=1)], axis=2)
            for level in range(LEVELS):
                for subtree in np.unique(subtrees[:, level]):
                    own = gaps[subtrees[:, level] == subtree, level]
                    low, high = ranges.get((level, subtree), (own[0], own[0]))
                    ranges[level, subtree] = np.minimum(low, own.min(axis=0)), np.maximum(high, own.max(axis=0))
        found = [(level, subtree, i if i < BRANCHES else -1, low[i], high[i]) for (level, subtree), (low, high)
                 in ranges.items() for i in range(BRANCHES + 1) if not np.isnan(low[i])]
        columns = list(zip(*found)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32()] * 3 + [pa.float64()] * 2)],
                                         ["level", "subtree", "point", "low", "high"])

    index = saved(rows.mapInArrow(deal, "vec_id long, label int, vector array<double>, asks boolean, leaf int"),
                  "vector-leaves")
    # At most LEVELS * (BRANCHES + 1) ranges for each leaf, however many rows there are.
    ranges = index.select("vector").mapInArrow(
        measure, "level int, subtree int, point int, low double, high double").groupBy(
        "level", "subtree", "point").agg(F.min("low"), F.max("high"))
    tree.set_ranges([tuple(r) for r in ranges.collect()])
    leaves, anchors = index.drop("asks"), index.where("asks").drop("asks", "leaf")
    everything = F.array(F.struct(F.lit(ANY).cast("long").alias("positive_id"), F.lit(-EXACT).alias("low"),
                                  F.lit(EXACT).alias("high")))
    near = saved(_search(leaves, anchors.withColumn("windows", everything.cast(WINDOWS)), tree, sample, size, positives)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                 "positives")
    # Scores are whole numbers, so the window's lower end is rounded up.
    least = F.ceil(F.col("positive_score") * least_percent / 100).cast("double")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        "positive_id", least.alias("low"), F.col("positive_score").cast("double").alias("high"))).cast(WINDOWS)
        .alias("windows"))
    found = _search(leaves, anchors.join(windows, "vec_id").select("vec_id", "label", "vector", "windows"),
                    tree, sample, size, negatives)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
