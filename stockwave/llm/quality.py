"""Text quality by a factorisation machine.

A text's features are its hashed words, statistics of its structure, and its
recorded length.  The machine adds a weight for each feature and, for each pair,
the product of their low-rank vectors.  All pairs together cost one pass, as
their sum is half of (sum of vectors) squared less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.llm.hashing import IS_SPACE, U64, text_blocks, word_hashes
from stockwave.llm.samples import balanced_sample

WORD_BITS = 11
STATISTICS = 14


def features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Feature rows of a batch with ``text`` and ``n_chars``: the first row, and a matrix."""
    recorded = np.array([x or 0 for x in batch.column("n_chars").to_pylist()], float)
    for first, data, offsets in text_blocks(batch, "text", 1_000_000):
        n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
        rows, words = word_hashes(data, offsets)
        slot = (rows << WORD_BITS) + (words >> U64(64 - WORD_BITS)).astype(np.int64)
        counts = np.bincount(slot, minlength=n << WORD_BITS).reshape(n, -1).astype(np.float32)
        counts = np.log1p(counts)
        counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)

        def share(mask: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(mask))
            return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

        n_words = np.bincount(rows, minlength=n)
        pairs = np.unique((rows.astype(U64) << U64(40)) | (words >> U64(24)))
        distinct = np.bincount((pairs >> U64(40)).astype(np.int64), minlength=n)
        lower, upper = (data >= 97) & (data <= 122), (data >= 65) & (data <= 90)
        digit, lines, wide = (data >= 48) & (data <= 57), data == 10, data >= 128
        plain_marks = np.isin(data, [44, 46, 39, 45])
        marks = ~(lower | upper | digit | wide | IS_SPACE[data] | plain_marks)
        statistics = np.stack([
            share(lower), share(upper), share(digit), share(wide), share(marks) * 4,
            share(plain_marks) * 4, share(lines) * 20, share(data == 124) * 10, share(data == 33) * 10,
            distinct / np.maximum(n_words, 1), np.log1p(n_words) / 8, size / np.maximum(n_words, 1) / 10,
            np.log1p(recorded[first:first + n]) / 10, (n_words == 0).astype(float)], axis=1)
        yield first, np.hstack([counts, statistics.astype(np.float32)])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, passes: int = 30, rate: float = 0.01,
        decay: float = 1e-4) -> FactorisationMachine:
    """Minimise the logistic loss by Adam over shuffled batches."""
    random = np.random.default_rng(7)
    params = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32),
              random.normal(0, 0.02, (x.shape[1], rank)).astype(np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(passes):
        order = random.permutation(len(x))
        for lo in range(0, len(x), 256):
            rows, step = order[lo:lo + 256], step + 1
            part = x[rows]
            model = FactorisationMachine(params[0][0], params[1], params[2])
            error = ((model.probability(part) - y[rows]) / len(rows)).astype(np.float32)
            pull = part.T @ (error[:, None] * (part @ params[2]))
            grads = [error.sum(keepdims=True), part.T @ error + decay * params[1],
                     pull - ((part ** 2).T @ error)[:, None] * params[2] + decay * params[2]]
            for p, g, a, b in zip(params, grads, first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1], params[2])


def train(labelled: DataFrame, rows_per_label: int = 2500) -> FactorisationMachine | None:
    """Fit a machine to about ``rows_per_label`` rows of each ``quality``.

    ``labelled`` has ``text``, ``n_chars`` and ``quality`` (0 or 1), and ``doc_id``
    if rows have one.  A null text counts as an empty one.  The bias is shifted so
    that scores follow the labels' shares in all rows, not in the sample.  Null if
    either label is missing.
    """
    labelled = labelled.select(*[c for c in labelled.columns if c == "doc_id"],
                               F.coalesce("text", F.lit("")).alias("text"),
                               F.col("n_chars").cast("double"), "quality")
    shares = dict(labelled.where("quality is not null").groupBy("quality").count().collect())
    rows = balanced_sample(labelled, "quality", rows_per_label).toArrow().combine_chunks()
    y = np.array(rows.column("quality").to_pylist(), np.float32)
    if len(set(y)) < 2:
        return None
    x = np.vstack([part for b in rows.to_batches() for _, part in features(b)])
    model = fit(x, y)
    model.bias += float(np.log(shares[1] / shares[0]) - np.log(y.mean() / (1 - y.mean())))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine | None) -> DataFrame:
    """Per document, ``doc_id`` and ``score``: how likely its quality is 1.

    Only ``text`` and ``n_chars`` are read, and null counts as an empty text or
    no recorded length.  Without a model every score is 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in features(batch):
                score = model.probability(x) if model else np.full(len(x), 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(x)), pa.array(score.astype(float))],
                    ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string"), F.col("n_chars").cast("double")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
