"""Near-duplicate documents by MinHash.

A document is its set of word shingles.  Its signature comes from one
permutation: the shingle hashes are dealt into bins, each bin keeps its
smallest value, and empty bins borrow from others by optimal densification.
Signatures are cut into bands; documents that share a band's values fall into
one bucket, and every bucket proposes a star, its members paired with one
centre, so that the pairs stay in proportion to the documents.  Members that
their star leaves outside the centre's component are then compared with the rest
of their bucket, so that no link is lost because neither document was a centre;
only links that join components leave the bucket.  Every link is confirmed on
the full sets.

Documents with equal sets are one class throughout, so copies cost nothing
beyond the first pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.llm.hashing import U64, mix, shingle_hashes, text_blocks
from stockwave.llm.tables import saved
from stockwave.operators.components import components

BINS = 512
BANDS, BAND_BINS = 32, 4  # at a similarity of 0.8, one pair in 20 million shares no band
# The share of equal bins has a standard deviation of up to 0.023 at a similarity of
# 0.8; pairs that lie six of them below the wanted similarity are not confirmed.
MARGIN = 0.14
STRAY_BLOCK, MEMBER_BLOCK = 500, 5000
STRAY_SHINGLES = 2_000_000  # of the strays that a task holds at a time
SET_BITS = 48  # of a shingle's hash; the rest of a sort key holds the row
VALUE_BITS = U64(SET_BITS - 9)  # 512 bins take nine bits


def _probes() -> np.ndarray:
    """For every bin, all bins in the random order in which it borrows."""
    keys = mix(np.arange(1, BINS * BINS + 1, dtype=U64)).reshape(BINS, BINS)
    return np.argsort(keys, axis=1)


PROBES = _probes()


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every row: rows and 48-bit hashes, both sorted."""
    rows, hashes = shingle_hashes(data, offsets, width)
    keys = np.sort((rows.astype(U64) << U64(SET_BITS)) | (hashes >> U64(64 - SET_BITS)))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return (keys >> U64(SET_BITS)).astype(np.int64), keys & U64((1 << SET_BITS) - 1)


def signatures(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """One-permutation signatures; ``rows`` and ``hashes`` as of shingle_sets."""
    bins = (hashes >> VALUE_BITS).astype(np.int64)
    slots = rows * BINS + bins
    lead = np.append(True, slots[1:] != slots[:-1]) if len(slots) else np.zeros(0, bool)
    out = np.zeros(n_rows * BINS, U64)
    out[slots[lead]] = hashes[lead] + U64(1)  # the first of a sorted bin is its least
    out = out.reshape(n_rows, BINS)
    filled = out > 0
    row, col = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for turn in range(BINS):
        if not len(row):
            break
        source = PROBES[col, turn]
        found = filled[row, source]
        out[row[found], col[found]] = out[row[found], source[found]]
        row, col = row[~found], col[~found]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    bands = signature[:, :BANDS * BAND_BINS].reshape(len(signature), BANDS, BAND_BINS)
    key = np.zeros(bands.shape[:2], U64)
    for i in range(BAND_BINS):
        key = mix(key * U64(31) + bands[:, :, i])
    return key


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's size, two 64-bit digests of the set, its band keys,
    and its signature with one byte for each bin."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_blocks(batch, "text"):
                n = len(offsets) - 1
                rows, hashes = shingle_sets(data, offsets, width)
                sizes = np.bincount(rows, minlength=n)
                digests = []
                for salt in (1, 2):
                    sums = np.append(U64(0), np.cumsum(mix(hashes + U64(salt << 56))))
                    ends = np.cumsum(sizes)
                    digests.append((sums[ends] - sums[ends - sizes]).view(np.int64))
                signature = signatures(rows, hashes, n)
                keys = band_keys(signature).view(np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(n + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, n), pa.array(sizes), *map(pa.array, digests),
                     lists, pa.array([x.tobytes() for x in signature.astype(np.uint8)], pa.binary())],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, "
             "signature binary")


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (centre, member) whose full sets are similar enough.

    A centre's text is followed by those of its members, in groups of about a
    thousand, and a task holds one centre's set at a time.
    """
    sizes = pairs.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / 1000).alias("groups"))
    members = (pairs.join(sizes, "centre").join(texts, "member")
               .select("centre", F.pmod(F.xxhash64("member"), "groups").alias("part"),
                       "member", F.lit(1).alias("role"), "text"))
    centres = (sizes.withColumnRenamed("centre", "member").join(texts, "member")
               .select(F.col("member").alias("centre"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"),
                       "member", F.lit(0).alias("role"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, held = None, None
        for batch in batches:
            ids, roles = batch.column("centre").to_numpy(), batch.column("role").to_numpy()
            kept = np.zeros(len(ids), bool)
            for lo, data, offsets in text_blocks(batch, "text"):
                rows, hashes = shingle_sets(data, offsets, width)
                at = np.searchsorted(rows, np.arange(len(offsets)))
                for i in range(len(offsets) - 1):
                    own = hashes[at[i]:at[i + 1]]
                    if roles[lo + i] == 0:
                        centre, held = ids[lo + i], own
                    elif ids[lo + i] == centre and len(own) and len(held):
                        where = np.minimum(np.searchsorted(held, own), len(held) - 1)
                        shared = int((held[where] == own).sum())
                        kept[lo + i] = 100 * shared >= percent * (len(own) + len(held) - shared)
            yield batch.select(["centre", "member"]).filter(pa.array(kept))

    return (members.unionByName(centres).repartition("centre", "part")
            .sortWithinPartitions("centre", "part", "role")
            .mapInArrow(run, "centre long, member long"))


def _shingles(texts: DataFrame, width: int) -> DataFrame:
    """The sorted shingle hashes of every text, as 64-bit numbers in one binary value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_blocks(batch, "text"):
                rows, hashes = shingle_sets(data, offsets, width)
                ends = np.searchsorted(rows, np.arange(len(offsets)))
                sets = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("member").slice(lo, len(sets)), pa.array(sets, pa.binary())], ["member", "shingles"])

    return texts.mapInArrow(run, "member long, shingles binary")


class _Joined:
    """Which components the links found in one cell have joined."""

    def __init__(self):
        self.into = {}

    def root(self, component: int) -> int:
        while component in self.into:
            component = self.into[component]
        return component

    def roots(self, components: np.ndarray) -> np.ndarray:
        own, at = np.unique(components, return_inverse=True)
        return np.array([self.root(c) for c in own.tolist()], np.int64)[at]

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.into[max(a, b)] = min(a, b)


def _stray_links(entries: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links inside buckets that their stars left in several components.

    ``entries`` has a row for each member of a bucket: band, key, member,
    component; ``sketches`` has each member's size, band keys and signature.  Strays are the members outside
    the component of the bucket's smallest member.  They meet all members of their bucket in
    cells, with their full sets.  A pair with enough equal bins is confirmed there, in the first
    bucket that both share, and leaves the cell only if it joins two components
    that no earlier link of the cell joined: a cell sends out fewer links than it has members.
    """
    bucket = ["band", "key"]
    main = (entries.groupBy(*bucket)
            .agg(F.min(F.struct("member", "component")).alias("first"),
                 F.min("component").alias("least"), F.max("component").alias("most"),
                 F.ceil(F.count(F.lit(1)) / MEMBER_BLOCK).alias("blocks"))
            .where("least != most").select(*bucket, F.col("first.component").alias("main"), "blocks"))
    opened = entries.join(main, bucket)
    members = opened.select("member").distinct().hint("merge")
    sets = saved(_shingles(texts.join(members, "member"), width).join(sketches, "member"), "stray-sets")
    stray = F.col("component") != F.col("main")
    counts = opened.where(stray).join(sketches.select("member", "n_shingles"), "member").groupBy(*bucket).agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / STRAY_BLOCK), F.ceil(F.sum("n_shingles") / STRAY_SHINGLES))
        .alias("stray_blocks"))
    opened = opened.join(counts, bucket).withColumn("stray", stray)
    spread = F.xxhash64("member")
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    all_strays = F.explode(F.sequence(F.lit(0).cast("long"), F.col("stray_blocks") - 1))
    met = opened.select(*bucket, F.pmod(spread, "blocks").alias("block"), all_strays.alias("stray_block"),
                        F.lit(1).alias("role"), "member", "component", "stray")
    sought = opened.where("stray").select(
        *bucket, all_blocks.alias("block"), F.pmod(spread, "stray_blocks").alias("stray_block"),
        F.lit(0).alias("role"), "member", "component", "stray")
    least = (percent / 100 - MARGIN) * BINS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cell, held, joined = None, [], _Joined()
        for batch in batches:
            cells = np.stack([batch.column(c).to_numpy() for c in cell], axis=1)
            ids, components = batch.column("member").to_numpy(), batch.column("component").to_numpy()
            roles = batch.column("role").to_numpy()
            strays = batch.column("stray").to_numpy(zero_copy_only=False)
            signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, BINS)
            keys = batch.column("bands").flatten().to_numpy().reshape(-1, BANDS)
            full = [np.frombuffer(x, U64) for x in batch.column("shingles").to_pylist()]
            cuts = np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1
            links = []
            for lo, hi in zip(np.append(0, cuts), np.append(cuts, len(ids))):
                if held_cell is None or (cells[lo] != held_cell).any():
                    held_cell, held, joined = cells[lo], [], _Joined()
                middle = lo + int(np.searchsorted(roles[lo:hi], 1))
                held += [(int(ids[i]), int(components[i]), signs[i], keys[i], full[i]) for i in range(lo, middle)]
                for own, component, sign, key, shingles in held:
                    near = np.flatnonzero(((signs[middle:hi] == sign).sum(axis=1) >= least)
                                          & (~strays[middle:hi] | (ids[middle:hi] > own))) + middle
                    near = near[(keys[near] == key).argmax(axis=1) == cells[lo, 0]]
                    near = near[joined.roots(components[near]) != joined.root(component)] if len(near) else near
                    for start in range(0, len(near), 64):
                        part = near[start:start + 64]
                        part = part[joined.roots(components[part]) != joined.root(component)]
                        for i in part[_similar(shingles, [full[i] for i in part], percent)].tolist():
                            if joined.root(int(components[i])) != joined.root(component):
                                joined.join(int(components[i]), component)
                                links.append((min(own, int(ids[i])), max(own, int(ids[i]))))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["centre", "member"])

    cell = [*bucket, "block", "stray_block"]
    return (met.unionByName(sought).join(sets, "member").repartition(*cell).sortWithinPartitions(*cell, "role")
            .mapInArrow(run, "centre long, member long"))


def _similar(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sorted sets ``others`` are similar enough to ``own``."""
    if not others:
        return np.zeros(0, bool)
    sizes = np.array([len(x) for x in others])
    every = np.concatenate(others)
    hits = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    shared = np.add.reduceat(hits, np.append(0, np.cumsum(sizes)[:-1]), dtype=np.int64)
    return 100 * shared >= percent * (sizes + len(own) - shared)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of anything but ASCII white space, A-Z lower-cased, and a text of
    fewer than ``width`` words is one shingle.  Null, empty and blank texts
    have an empty set and stay alone, as do rows without a ``doc_id``.  The result has one row per row of
    ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (whether that is itself).
    """
    sketches = saved(sketch(docs, width), "sketches")
    same = ["digest_a", "digest_b", "n_shingles"]
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
               .agg(F.min(F.struct("doc_id", "bands", "signature")).alias("first"))
               .select(*same, F.col("first.doc_id").alias("member"), "first.bands",
                       "first.signature"))
    classes = saved(classes, "classes")
    entries = classes.select("member", F.posexplode("bands").alias("band", "key"))
    stars = (entries.groupBy("band", "key").agg(F.min("member").alias("centre"),
                                                F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    shared = saved(entries.join(stars, ["band", "key"]), "buckets")
    pairs = saved(shared.where("member != centre").select("centre", "member").distinct(), "stars")
    # Only texts in buckets are needed from here on, however few or many they are.
    members = shared.select("member").distinct().hint("merge")
    texts = saved(docs.select(F.col("doc_id").cast("long").alias("member"), F.col("text").cast("string"))
                  .join(members, "member"), "bucket-texts")
    links = saved(_confirm(pairs, texts, width, percent), "links")

    def label(found: DataFrame) -> DataFrame:
        groups = components(found)
        return classes.join(groups, classes.member == groups.node, "left").select(
            *same, "member", F.coalesce("component", "member").alias("component"))

    more = saved(_stray_links(
        shared.drop("centre").join(label(links).select("member", "component"), "member"),
        classes.select("member", "n_shingles", "bands", "signature"), texts, width, percent), "more-links")
    labelled = label(links.unionByName(more)).select(*same, "component")
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.drop("bands", "signature").join(labelled, same, "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), found.eqNullSafe(F.col("doc_id")).alias("kept"))
