"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter n-grams, weighted by TF-IDF and of length
one.  Every language has a few centroids, found by k-means on the sphere, and a
text gets the language of the centroid with the largest cosine.  Texts that lie
farther from all centroids than nearly all known texts of their length are
rejected.  The limits come from pieces of training texts, cut to every length and
compared with centroids that were fitted without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwave.llm.hashing import U64
from stockwave.llm.samples import balanced_sample

DIMENSIONS = 8192
PIECE_CHARS = 500_000
UNKNOWN = "und"
# A limit is this part of the cosine that all but LOW_SHARE of known pieces reach.
LOW_SHARE, SLACK = 0.005, 0.8
PIECES_PER_LIMIT = 200


def _letters() -> np.ndarray:
    """For every character up to U+FFFF, its lower case if it is a letter, else a space."""
    table = np.full(1 << 16, 32, np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


LETTERS = _letters()


def gram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed grams of one to three letters, with the gaps between words."""
    out = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(text or ""), PIECE_CHARS):
        codes = np.frombuffer(text[at:at + PIECE_CHARS].encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(codes < 1 << 16, LETTERS[np.minimum(codes, 0xFFFF)], codes)
        gap = codes == 32
        codes = np.append(32, np.append(codes[~(gap & np.append(True, gap[:-1]))], 32)).astype(U64)
        if len(codes) < 3:
            continue
        single = codes[1:-1] * U64(0x9E3779B97F4A7C15)
        double = (codes[1:-1] * U64(0xBF58476D1CE4E5B9) + codes[:-2]) * U64(0x94D049BB133111EB)
        triple = (double + codes[2:]) * U64(0xD6E8FEB86659FD93)
        shift = U64(64 - 13)
        for grams in (single, double, triple):
            out += np.bincount((grams >> shift).astype(np.int64), minlength=DIMENSIONS)
    return out


@dataclass
class CentroidModel:
    """Centroids as rows, with their languages.  ``limits`` holds, for texts of up to
    2, 4, 8, ... grams, the cosine below which they are rejected."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    limits: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Language, score from 0 to 1, cosine, and whether the text is rejected."""
        size = counts.sum(axis=1)
        cosine = unit(np.log1p(counts) * self.weights) @ self.centroids.T
        names = np.unique(self.languages)
        best = np.stack([cosine[:, self.languages == x].max(axis=1) for x in names], axis=1)
        odds = np.exp(20 * (best - best.max(axis=1, keepdims=True)))
        top, at = best.max(axis=1), best.argmax(axis=1)
        rejected = (size == 0) | (top < self.limits[length_class(size)])
        return names[at], odds.max(axis=1) / odds.sum(axis=1), top, rejected


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def length_class(size: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(size, 1)).astype(int), 15)


def _centroids(vectors: np.ndarray, languages: np.ndarray, clusters: int) -> tuple[np.ndarray, list[str]]:
    centroids, names = [], []
    for name in sorted(set(languages)):
        own = vectors[languages == name]
        # The first centre is the mean; each next one the text farthest from all before.
        centres = unit(own.mean(axis=0, keepdims=True))
        while len(centres) < min(clusters, len(own)):
            centres = np.vstack([centres, own[(own @ centres.T).max(axis=1).argmin()]])
        for _ in range(10):
            nearest = (own @ centres.T).argmax(axis=1)
            centres = unit(np.stack([own[nearest == i].sum(axis=0) if (nearest == i).any() else c
                                     for i, c in enumerate(centres)]))
        centroids.append(centres)
        names += [name] * len(centres)
    return np.vstack(centroids).astype(np.float32), names


def _pieces(text: str, turn: int) -> Iterator[str]:
    """The text, and a piece of 1, 2, 4, ... characters from its start or its middle."""
    yield text
    start = len(text) // 2 * (turn % 2)
    length = 1
    while start + length < len(text):
        yield text[start:start + length]
        length *= 2


def _limits(texts: list[str], vectors: np.ndarray, languages: np.ndarray, weights: np.ndarray,
            clusters: int) -> np.ndarray:
    """Per length class, the cosine below which a text is like no known language.

    Each half of a language's texts is compared with centroids of the other half.
    Classes with few pieces take in those of their neighbours.
    """
    half = np.zeros(len(texts), int)
    for name in set(languages):
        half[languages == name] = np.arange((languages == name).sum()) % 2
    cosines, classes = [np.zeros(0)], [np.zeros(0, int)]
    for held_out in (0, 1):
        fitted = half != held_out
        if not fitted.any():
            continue
        centres, names = _centroids(vectors[fitted], languages[fitted], clusters)
        pieces = [p for i in np.flatnonzero(~fitted & np.isin(languages.astype(str), names))
                  for p in _pieces(texts[i], i // 2)]
        for lo in range(0, len(pieces), 128):
            counts = np.stack([gram_counts(p) for p in pieces[lo:lo + 128]])
            counts = counts[counts.any(axis=1)]
            cosines.append((unit(np.log1p(counts) * weights) @ centres.T).max(axis=1))
            classes.append(length_class(counts.sum(axis=1)))
    cosine, group = np.concatenate(cosines), np.concatenate(classes)
    limits = np.zeros(16)
    for i in range(16 if len(cosine) else 0):
        distance = np.abs(group - i)
        reach = np.sort(distance)[min(PIECES_PER_LIMIT, len(distance)) - 1]
        limits[i] = SLACK * np.quantile(cosine[distance <= reach], LOW_SHARE)
    return limits


def train(labelled: DataFrame, clusters: int = 4, rows_per_language: int = 400) -> CentroidModel | None:
    """Fit centroids to about ``rows_per_language`` rows of each language.

    ``labelled`` has ``text`` and ``lang``, and ``doc_id`` if rows have one.  Null
    without labelled letters.
    """
    rows = balanced_sample(labelled, "lang", rows_per_language).select("text", "lang").collect()
    vectors = np.zeros((len(rows), DIMENSIONS), np.float32)
    for i, row in enumerate(rows):
        vectors[i] = gram_counts(row.text)
    found = vectors.any(axis=1)
    texts = [r.text for r, f in zip(rows, found) if f]
    vectors, languages = vectors[found], np.array([r.lang for r in rows], object)[found]
    if not len(vectors):
        return None
    weights = np.log((1 + len(vectors)) / (1 + np.count_nonzero(vectors, axis=0))).astype(np.float32) + 1
    np.log1p(vectors, out=vectors)
    vectors *= weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    centres, names = _centroids(vectors, languages, clusters)
    return CentroidModel(weights, centres, np.array(names, object),
                         _limits(texts, vectors, languages, weights, clusters))


def identify(docs: DataFrame, model: CentroidModel | None) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to rows with a ``text``.

    A null text or one without a letter is ``und`` with score 0 and rejected,
    and so is every text if there is no model.  Other texts are rejected when
    their cosine lies below the model's limit for their length; they keep their
    nearest language.
    """
    added = {"lang_pred": "string", "lang_score": "double", "lang_rejected": "boolean"}
    kept = [c for c in docs.columns if c not in added]
    source = docs.select(*[F.col(f"`{c}`") for c in kept]).withColumn("text", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), 128):
                batch = whole.slice(lo, 128)
                texts = batch.column("text").to_pylist()
                found = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts])
                names = np.full(len(texts), UNKNOWN, object)
                score, rejected = np.zeros(len(texts)), ~found
                if model is not None and found.any():
                    counts = np.stack([gram_counts(t) for t, f in zip(texts, found) if f])
                    names[found], score[found], _, rejected[found] = model.predict(counts)
                else:
                    rejected[:] = True
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names, pa.string()), pa.array(score),
                     pa.array(rejected)], [*kept, *added])

    schema = StructType(list(source.schema))
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return source.mapInArrow(run, schema)
