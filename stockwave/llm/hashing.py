"""Vectorised hashing of the text in Arrow batches.

The texts of a batch are viewed as one UTF-8 byte array, and strings inside it
are hashed from prefix sums of a polynomial, so hashing every word or every
400-byte string costs a few array operations per byte.  Hashes have 64 bits
and are equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLOCK_BYTES = 2_000_000


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    h = h ^ (h >> U64(30))
    h = h * U64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> U64(27))
    h = h * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
LOWER = np.arange(256)
LOWER[65:91] += 32
LOWER_VALUES = BYTE_VALUES[LOWER]
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0xD1342543DE82EF95
_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), U64(base))
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


class SpanHasher:
    """Hashes of any spans of one array of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * _power_table(_BASE, len(values))[:len(values)], out=self.sums[1:])
        self.inverse = _power_table(pow(_BASE, -1, 1 << 64), len(values) + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every string of ``width`` values, by start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, U64)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def text_blocks(batch: pa.RecordBatch, column: str,
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of rows with about ``max_bytes`` of text.

    Yields the first row's index, the block's bytes, and the offsets of its
    rows in them (one more than rows).  Nulls count as empty texts.  Rows are
    never cut: a longer text makes a longer block.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), lo + 60_000, len(texts))
        yield lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block: the row of each word, and its hash.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased.
    """
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    rows = np.searchsorted(offsets, start, "right") - 1
    return rows, SpanHasher(LOWER_VALUES[data]).spans(start, end)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray,
                   width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words: the row of each run, and its hash.

    A row with fewer words has one run, all its words; a row without words
    has none.
    """
    rows, words = word_hashes(data, offsets)
    sums = SpanHasher(words)
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    ends = np.cumsum(counts)
    at = np.arange(len(words))
    short = (counts > 0) & (counts < width)
    keep = np.where(short[rows], at == (ends - counts)[rows], at + width <= ends[rows])
    start = at[keep]
    return rows[keep], sums.spans(start, np.minimum(start + width, ends[rows[keep]]))
