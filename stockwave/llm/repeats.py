"""Byte strings that repeat anywhere in a corpus.

Every string of ``width`` bytes that starts at more than one place is found by
comparing 64-bit hashes; no suffixes are sorted.  The anchor of a string, the
least of its shorter grams by hash, is the same wherever the string stands, so
only places with the same gram at their anchor need to be compared:

1. Anchors whose whole surroundings recur are repeated as a whole, as inside
   copies; a grouping finds them.
2. The others lie near the ends of repeated passages.  One anchor of each kind
   of surroundings is grouped by its gram, and the strings around those with
   the same gram are compared by their hashes.

A text of any length is read in pieces that overlap, and a gram with very many
surroundings is dealt to several groups, each with some of the strings' starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.llm.hashing import BYTE_VALUES, SpanHasher, text_blocks
from stockwave.llm.tables import saved

PIECE_BYTES = 1_000_000
GROUP_ROWS = 20_000
DOC_KEY, TEXT_KEY = "__doc_key", "__text_key"
ANCHOR = "doc_id long, text_key long, anchor int, low int, high int, gram long, around long"


def _last_least(values: np.ndarray, width: int) -> np.ndarray:
    """The index of the least of each ``width`` successive values, the last of equals."""
    n = len(values) - width + 1
    full = -len(values) % width
    table = np.append(values, np.full(full, ~np.uint64(0))).reshape(-1, width)
    index = np.arange(table.size).reshape(table.shape)
    head = np.minimum.accumulate(table, axis=1)
    head_at = np.maximum.accumulate(np.where(table == head, index, 0), axis=1).ravel()
    tail = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1]
    new = np.ones(table.shape, bool)
    new[:, :-1] = table[:, :-1] < tail[:, 1:]
    tail_at = np.minimum.accumulate(np.where(new, index, table.size)[:, ::-1], axis=1)[:, ::-1].ravel()
    head, tail = head.ravel()[width - 1:][:n], tail.ravel()[:n]
    return np.where(head <= tail, head_at[width - 1:][:n], tail_at[:n])


def string_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Where strings of ``width`` bytes start that lie inside one row of a block."""
    edges = np.zeros(offsets[-1] + 1, np.int32)
    long = np.diff(offsets) >= width
    edges[offsets[:-1][long]] += 1
    edges[offsets[1:][long] - width + 1] -= 1
    return np.flatnonzero(np.cumsum(edges))


def find_anchors(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``width`` bytes inside the rows of a block.

    Returns each anchor's row, its position, the first and last start of the
    strings it belongs to (all in the block), the hash of its gram, and the
    hash of all bytes that these strings cover.
    """
    starts = string_starts(offsets, width)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 6
    hasher = SpanHasher(BYTE_VALUES[data])
    grams = hasher.windows(width // 4)
    anchor = _last_least(grams, width - width // 4 + 1)[starts]
    cut = np.flatnonzero((anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1))
    first, last = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]
    anchor = anchor[np.append(cut, len(starts) - 1)]
    rows = np.searchsorted(offsets, first, "right") - 1
    return rows, anchor, first, last, grams[anchor], hasher.spans(first, last + width)


def _anchor_rows(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_blocks(batch, "text", PIECE_BYTES):
                pieces = [(0, data, offsets)] if len(offsets) > 2 else [
                    (at, part := data[at:at + PIECE_BYTES + width - 1], np.array([0, len(part)]))
                    for at in range(0, len(data), PIECE_BYTES)]
                for at, part, ends in pieces:
                    rows, anchor, low, high, gram, around = find_anchors(part, ends, width)
                    base = ends[rows] - at
                    places = [pa.array((x - base).astype(np.int32)) for x in (anchor, low, high)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(c).take(pa.array(lo + rows)) for c in ("doc_id", "text_key")]
                        + [*places,
                         pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))],
                        ["doc_id", "text_key", "anchor", "low", "high", "gram", "around"])

    return docs.mapInArrow(run, ANCHOR)


def repeated_starts(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Those of the strings of ``width`` bytes at ``starts`` that equal another of them."""
    hashes = SpanHasher(BYTE_VALUES[data]).windows(width)[starts]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    found = np.zeros(len(starts), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return starts[found]


def _compare(kinds: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The repeated stretches around single anchors that share their gram with others."""
    places = kinds.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
        "gram", "parts", "anchor", "low", "high", "single")).alias("places"))
    # Saved first, so that the texts are shuffled only if the places are too many to broadcast.
    cut = (docs.join(saved(places, "anchor-places"), ["doc_id", "text_key"])
           .select("doc_id", "text_key", F.col("text").cast("binary").alias("data"), F.explode("places").alias("p"))
           .select("doc_id", "text_key", "p.gram", "p.anchor", "p.low", "p.single",
                   F.explode(F.sequence(F.lit(0).cast("long"), F.col("p.parts") - 1)).alias("part"),
                   "p.parts", F.expr(f"substring(data, p.low + 1, p.high - p.low + {width})").alias("data")))

    names = ["single", "low", "anchor", "parts", "part"]

    def stretches(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        single, low, anchor, parts, part = (rows.column(c).to_numpy() for c in names)
        texts = rows.column("data").to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.append(0, np.cumsum([len(x) for x in texts]))
        starts = string_starts(offsets, width)
        at = np.searchsorted(offsets, starts, "right") - 1
        ahead = anchor[at] - low[at] - (starts - offsets[at])
        starts = repeated_starts(data, starts[ahead % parts[at] == part[at]], width)
        at = np.searchsorted(offsets, starts, "right") - 1
        starts, at = starts[single[at]], at[single[at]]
        cut = np.flatnonzero((starts[1:] != starts[:-1] + 1) | (at[1:] != at[:-1]))
        first, last = (np.append(0, cut + 1), np.append(cut, len(starts) - 1)) if len(starts) else (
            cut, cut)
        at = at[first]
        base = low[at] - offsets[at]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").combine_chunks().take(pa.array(at)),
             rows.column("text_key").combine_chunks().take(pa.array(at)), pa.array((starts[first] + base).astype(np.int32)),
             pa.array((starts[last] + base + width).astype(np.int32))],
            ["doc_id", "text_key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, group = [], 0, None
        for batch in batches:
            groups = np.stack([batch.column(c).to_numpy() for c in ("gram", "part")], axis=1)
            ends = np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1
            sizes = np.append(0, np.cumsum(pc.binary_length(batch.column("data")).to_numpy()))
            lo = 0
            for hi in [*(ends if group is None or (groups[0] == group).all() else [0, *ends]),
                       len(groups)]:
                # Whole groups are compared together, as soon as they are large enough.
                if hi < len(groups) and size + sizes[hi] - sizes[lo] < PIECE_BYTES:
                    continue
                held.append(batch.slice(lo, hi - lo))
                size += sizes[hi] - sizes[lo]
                if hi < len(groups):
                    yield stretches(held)
                    held, size = [], 0
                lo = hi
            group = groups[-1]
        if held:
            yield stretches(held)

    return (cut.repartition("gram", "part").sortWithinPartitions("gram", "part")
            .mapInArrow(run, "doc_id long, text_key long, start int, end int"))


def repeated_spans(docs: DataFrame, width: int = 400) -> DataFrame:
    """The bytes of every text that belong to a string of ``width`` bytes found elsewhere.

    ``docs`` needs ``doc_id`` (of any type) and ``text``.  Strings are compared as
    UTF-8 and lie inside one text; the other place may be in the same text and may
    overlap.  The result is ``docs`` with ``removed``, the maximal runs of such
    bytes as an array of (start, end), empty where there are none; a null or
    short text has none.  A column of that name in ``docs`` is replaced; all others
    stay as they are.  Rows with the same ``doc_id`` are texts of their own.
    """
    docs = docs.drop("removed")
    texts = docs.withColumns({DOC_KEY: F.xxhash64(F.col("doc_id").cast("string")), TEXT_KEY: F.xxhash64("text")})
    rows = texts.select(F.col(DOC_KEY).alias("doc_id"), F.col(TEXT_KEY).alias("text_key"), "text")
    anchors = saved(_anchor_rows(rows, width), "anchors")
    common = anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    anchors = saved(anchors.join(common, "gram"), "shared-anchors")
    kinds = anchors.groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_key", "anchor", "low", "high"))
        .alias("first"))
    kinds = saved(kinds, "anchor-kinds")
    whole = anchors.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "doc_id", "text_key", F.col("low").alias("start"), (F.col("high") + width).alias("end"))
    mixed = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select(
        "gram", F.least(F.ceil(F.col("kinds") / GROUP_ROWS), F.lit(width // 2)).alias("parts"))
    mixed = kinds.join(mixed, "gram").select(
        "gram", "parts", (F.col("n") == 1).alias("single"), "first.*")
    spans = whole.unionByName(_compare(mixed, rows, width))
    merged = spans.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    # Starts of different anchors lie apart, so the spans are in order of both ends.
    first = F.filter("spans", lambda x, i: (i == 0) | (x["start"] > F.get("spans", i - 1)["end"]))
    last = F.filter("spans", lambda x, i: (i == F.size("spans") - 1)
                    | (x["end"] < F.get("spans", i + 1)["start"]))
    runs = F.zip_with(first, last, lambda a, b: F.struct(a["start"].alias("start"),
                                                         b["end"].alias("end")))
    merged = saved(merged.select(F.col("doc_id").alias(DOC_KEY), F.col("text_key").alias(TEXT_KEY),
                                 runs.alias("removed")), "repeated-runs")
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    return texts.join(merged, [DOC_KEY, TEXT_KEY], "left").select(
        *[F.col(f"`{c}`") for c in docs.columns], F.coalesce("removed", none).alias("removed"))


def without_spans(text: str, spans: str) -> Column:
    """The UTF-8 bytes of a text column outside the ``spans`` of repeated_spans."""
    data = F.col(text).cast("binary")

    def kept(x: Column) -> Column:
        def between(i: Column) -> Column:
            start = F.coalesce(F.get(x["spans"], i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(x["spans"], i)["start"], F.octet_length(x["data"]))
            return F.decode(F.substring(x["data"], start + 1, end - start), "ISO-8859-1")

        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(x["spans"])), between), "")

    # Inside a lambda, Spark takes a column's name for that of a new column of the same select
    # if there is one, so both columns are handed in as its argument.
    given = F.array(F.struct(data.alias("data"), F.col(spans).alias("spans")))
    return F.when(F.size(spans) == 0, data).otherwise(F.encode(F.transform(given, kept)[0], "ISO-8859-1"))


def remaining_text(text: str, spans: str) -> Column:
    """The text outside the ``spans``, without characters that a cut leaves incomplete."""
    left = F.replace(F.make_valid_utf8(without_spans(text, spans).cast("string")), F.lit("\ufffd"), F.lit(""))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(left)
