"""Benchmark passages inside documents, also with small edits.

A passage of m characters that a document holds with at most e edits shares at
least m - q + 1 - e q of its q-grams with it, on diagonals that lie at most e
apart.  Shared q-grams are therefore counted in overlapping bands of diagonals,
and only bands that reach the bound are aligned.  Grams that very many places of
the passages share are left out of the count where the bound allows it: each one
left out lowers the bound by one, so that no passage is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.llm.hashing import BYTE_VALUES, IS_SPACE, LOWER, U64, SpanHasher, text_blocks

Q = 8
FILTER_BITS = 22
BLOCK_BYTES = 8_000_000
COMMON = 64  # places that share a gram before it counts as common
HITS = 2_000_000  # shared grams held at a time
NO_TEXT = 255  # no byte of UTF-8
FOLD = np.where(IS_SPACE, 32, LOWER).astype(np.uint8)  # A-Z lower-cased, white space as spaces


class Passages:
    """The q-grams of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.ids = [i for i, _ in items]
        self.texts = [FOLD[np.frombuffer(t.encode(), np.uint8)] for _, t in items]
        size = np.array([len(t) for t in self.texts], np.int64)
        # Never so many edits that no common gram would be left.
        self.edits = np.minimum((size * error_rate).astype(np.int64), np.maximum(size - Q, 0) // Q)
        self.needed = np.where(size >= Q, size - Q + 1 - self.edits * Q, 1 << 40)
        grams = [SpanHasher(BYTE_VALUES[t]).windows(Q) for t in self.texts]
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        hashes = np.concatenate(grams)
        kept = self._without_common(hashes, item)
        hashes, item, place = hashes[kept], item[kept], place[kept]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[(hashes >> U64(64 - FILTER_BITS)).astype(np.int64)] = True
        self.size, self.longest = size, int(size.max())

    def _without_common(self, hashes: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Leave out each item's commonest grams, up to half its bound, and lower the bound."""
        _, gram, places = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = places[gram]
        order = np.lexsort((-shared, item))
        first = np.searchsorted(item, np.arange(len(self.ids)))
        rank = np.arange(len(item)) - first[item]  # `item` ascends, so it is its own sorted order
        dropped = order[(rank < self.needed[item] // 2) & (shared[order] > COMMON)]
        self.needed = self.needed - np.bincount(item[dropped], minlength=len(self.ids))
        kept = np.ones(len(item), bool)
        kept[dropped] = False
        return kept

    def bands(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Row, item and first diagonal of the bands of a block with enough shared grams.

        Shared grams are taken in the order of the text, ``HITS`` at a time.  Of
        earlier ones only the counts of bands that may still grow are kept.
        """
        grams = SpanHasher(BYTE_VALUES[data]).windows(Q)
        at = np.flatnonzero(self.seen[(grams >> U64(64 - FILTER_BITS)).astype(np.int64)])
        at = at[at + Q <= offsets[np.searchsorted(offsets, at, "right")]]
        low = np.searchsorted(self.hashes, grams[at], "left")
        n = np.searchsorted(self.hashes, grams[at], "right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        turn = np.cumsum(n) // HITS
        edges = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), len(at)]
        span = len(data) + self.longest + 2
        code, count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for lo, hi in zip(edges, edges[1:]):
            new = self._band_codes(at[lo:hi], low[lo:hi], n[lo:hi], offsets, span)
            code, inverse = np.unique(np.concatenate([code, new]), return_inverse=True)
            count = np.bincount(inverse, np.concatenate([count, np.ones(len(new), np.int64)]),
                                len(code)).astype(np.int64)
            key, band = code // span, code % span - 1
            row, item = key // len(self.ids), key % len(self.ids)
            start = band * (self.edits[item] + 1) - self.longest
            done = np.full(len(code), hi == len(at))
            if hi < len(at):
                done = start + 2 * (self.edits[item] + 1) <= at[hi] - self.size[item]
            full = done & (count >= self.needed[item])
            yield from zip(row[full].tolist(), item[full].tolist(), start[full].tolist())
            code, count = code[~done], count[~done]

    def _band_codes(self, at: np.ndarray, low: np.ndarray, n: np.ndarray, offsets: np.ndarray,
                    span: int) -> np.ndarray:
        """Row, item and band, as one number, of both bands that each shared gram lies in."""
        hit = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at, item = np.repeat(at, n), self.item[hit]
        row = np.searchsorted(offsets, at, "right") - 1
        # Bands are two steps wide and start at every step, so each spread of e lies in one.
        band = (at - self.place[hit] + self.longest) // (self.edits[item] + 1)
        code = (row * len(self.ids) + item) * span + band
        return np.concatenate([code, code + 1])


def align(passage: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int] | None:
    """The fewest edits, up to ``most``, that turn ``passage`` into a part of ``text``,
    and where that part ends.

    ``text`` is longer than ``passage`` by the width of the band.  Only the
    diagonals of the band are filled: entry k of a row stands for the passage's
    first i characters against a part of the text that ends at i + k.
    """
    width = len(text) - len(passage) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, char in enumerate(passage):
        new = row + (text[i:i + width] != char)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            return None
    return int(row.min()), len(passage) + int(row.argmin())


def find_passages(data: np.ndarray, offsets: np.ndarray,
                  passages: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item, start and end in bytes, and edits of each passage found in a block."""
    data = FOLD[data]
    done: dict[tuple[int, int], int] = {}
    for row, item, start in passages.bands(data, offsets):
        passage, edits = passages.texts[item], int(passages.edits[item])
        lo, hi = start - edits, start + 3 * edits + 2 + len(passage)
        first, last = int(offsets[row]), int(offsets[row + 1])
        if done.get((row, item), -1) > max(lo, first) + edits:
            continue  # the neighbouring band has found this place
        region = np.pad(data[max(lo, first):min(hi, last)], (max(first - lo, 0), max(hi - last, 0)),
                        constant_values=NO_TEXT)
        exact = region.tobytes().find(passage.tobytes())
        found = (0, exact + len(passage)) if exact >= 0 else align(passage, region, edits)
        if found:
            end = lo + found[1]
            done[row, item] = end
            yield row, item, max(end - len(passage), first) - first, end - first, found[0]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """Add ``leaks`` to ``docs``: the benchmark items that each text holds.

    ``docs`` needs ``text``, ``benchmark`` has ``item_id`` and ``text``.  An item
    is held if a part of the text is equal to it but for edits to ``error_rate``
    of its bytes, where case and kinds of white space don't matter.  ``leaks`` is
    an array of (item_id, start, end, edits) with places in UTF-8 bytes.  Null
    and empty texts hold nothing, and items under eight bytes are held by nothing.

    The items go to every task; more than ``BLOCK_BYTES`` of them are taken in
    several passes over ``docs``.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.trim("text").alias("text")).where(
        F.octet_length("text") >= Q)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    out = docs.withColumn("leaks", F.expr(
        "cast(array() as array<struct<item_id:long,start:long,end:long,edits:long>>)"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if part:
            out = _add_matches(out, Passages([tuple(r) for r in part], error_rate))
    return out


def _add_matches(docs: DataFrame, passages: Passages) -> DataFrame:
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("item_id", "start", "end", "edits")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("leaks").to_pylist()
            for lo, data, offsets in text_blocks(batch, "text", 1_000_000):
                for row, item, start, end, edits in find_passages(data, offsets, passages):
                    found[lo + row].append({"item_id": passages.ids[item], "start": start, "end": end,
                                            "edits": edits})
            at = batch.schema.get_field_index("leaks")
            yield batch.set_column(at, "leaks", pa.array(found, kind))

    return docs.mapInArrow(run, docs.schema)
