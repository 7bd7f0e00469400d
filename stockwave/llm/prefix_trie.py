"""The trie of conversation prefixes, with what sharing them saves.

Conversations that start with the same turns share the nodes of these turns.  An
Euler tour of the trie enters and leaves every node once; sums along the tour,
taken where a node is entered and left, give the totals of its subtree without
following the tree level by level, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwave.llm.list_ranking import sums_before
from stockwave.llm.tables import saved

TURNS_TOGETHER = 1000  # a longer conversation is numbered in several tasks
NODE = ["depth", "code_a", "code_b"]
TOUR_SUMS = ["arcs", "leaves", "saved_characters"]


def _carried(parts: DataFrame, total: Column, name: str) -> DataFrame:
    """The ``total`` of all earlier parts of the conversation, one row a part."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("conv_id", "part", total.over(earlier).alias(name))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of every turn.

    Turns are in the order of ``turn``, null first, then of role and text; null
    roles and texts become empty.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-(1 << 62))).alias("part"))
    sizes = rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = _carried(sizes, F.sum("n"), "earlier")
    inside = Window.partitionBy("conv_id", "part").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = F.expr("a.conv_id <=> b.conv_id and a.part = b.part")
    return rows.withColumn("place", F.row_number().over(inside)).alias("a").join(offsets.alias("b"), same).select(
        "a.conv_id", (F.col("place") + F.coalesce("earlier", F.lit(0))).alias("place"), "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each prefix of each conversation, also the empty one.

    A prefix has a 128-bit code, to which every turn adds the hash of its place
    and content; without the last turn's hash it is the code of the parent.
    """
    part = F.floor(F.col("place") / TURNS_TOGETHER).alias("part")
    codes = saved(numbered_turns(turns).select(
        "conv_id", "place", part, F.length("text").cast("long").alias("length"),
        F.xxhash64("place", "role", "text").alias("own_a"),
        F.xxhash64(F.lit("b"), "text", "role", "place").alias("own_b")), "turns")
    inside = Window.partitionBy("conv_id", "part").orderBy("place")
    parts = codes.groupBy("conv_id", "part").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    carried = _carried(parts, F.bit_xor("a"), "earlier_a").join(
        _carried(parts, F.bit_xor("b"), "earlier_b"), ["conv_id", "part"])

    def code(c: str) -> Column:
        return F.bit_xor(f"own_{c}").over(inside)

    found = codes.select("*", code("a").alias("a"), code("b").alias("b")).join(carried, ["conv_id", "part"]).select(
        "conv_id", F.col("place").cast("long").alias("depth"), "length", "own_a", "own_b",
        *[F.col(c).bitwiseXOR(F.coalesce(f"earlier_{c}", F.lit(0))).alias(f"code_{c}") for c in "ab"])
    zero = F.lit(0).cast("long")
    empty = conversations.select("conv_id", *[zero.alias(c) for c in (
        "depth", "length", "own_a", "own_b", "code_a", "code_b")])
    return found.unionByName(empty)


def _ends(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and comma-joined.

    A node's ids pass through one task, in order, and are never held together.
    """
    last = (prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("node.*", "conv_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *own, conv in zip(*(batch.column(c).to_pylist() for c in [*NODE, "conv_id"])):
                if own == node:
                    digest.update(b",%d" % conv)
                    continue
                if node:
                    done.append([*node, digest.hexdigest()])
                node, digest = own, hashlib.sha256(b"%d" % conv)
            yield _rows(done)
        if node:
            yield _rows([[*node, digest.hexdigest()]])

    def _rows(found: list[list]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*NODE, "ends_sha256"])

    return last.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        run, "depth long, code_a long, code_b long, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour: element ``2 * id`` enters a node, ``2 * id + 1`` leaves it.

    Siblings are visited in the order of their ids.  They are linked within the
    file that holds them, and then from file to file, so that a node with very
    many children takes no task of its own.
    """
    block = F.shiftright("id", 33).alias("block")
    nodes = nodes.select("*", block)
    near = Window.partitionBy("parent", "block").orderBy("id")
    blocks = nodes.where("parent is not null").groupBy("parent", "block").agg(F.min("id").alias("first"))
    far = Window.partitionBy("parent").orderBy("block")
    onward = blocks.select("parent", "block", F.lead("first").over(far).alias("onward"))
    root = nodes.where("parent is null").select("id", "parent", "leaves", "saved_characters", "first_child",
                                                F.lit(None).cast("long").alias("sibling"))
    linked = nodes.where("parent is not null").withColumn("near", F.lead("id").over(near)).join(
        onward, ["parent", "block"]).select("id", "parent", "leaves", "saved_characters", "first_child",
                                            F.coalesce("near", "onward").alias("sibling")).unionByName(root)
    enter = F.struct((F.col("id") * 2).alias("id"),
                     F.coalesce(F.col("first_child") * 2, F.col("id") * 2 + 1).alias("next"),
                     "leaves", "saved_characters")
    none = F.lit(0).cast("long")
    leave = F.struct((F.col("id") * 2 + 1).alias("id"),
                     F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"),
                     none.alias("leaves"), none.alias("saved_characters"))
    return linked.select(F.explode(F.array(enter, leave)).alias("arc")).select(
        "arc.*", F.lit(1).cast("long").alias("arcs"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of turns that a conversation starts with.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    other columns are ignored, and so are rows without a ``conv_id``.  Turns with
    equal numbers are ordered by role and text, and repeated rows are turns of
    their own.  ``conversations`` may name all conversations by ``conv_id``, so
    that those without turns count for the root.  Without conversations there
    are no nodes.

    A node is named by ``conv_id``, the smallest conversation that starts with
    it, and ``depth``, its number of turns.  ``parent_conv_id`` names its parent,
    ``n_convs`` counts the conversations that start with it, ``n_children`` its
    children and ``n_leaves`` the nodes without children in its subtree.
    ``saved_tokens`` is what storing shared turns once saves in its subtree, in
    characters of text.  ``ends_sha256`` is the digest of the ids of the
    conversations that end there, ascending and comma-joined.  ``enter`` and
    ``leave`` are its places in the tour: a node lies in another's subtree if
    its places lie between the other's.
    """
    turns = turns.where("conv_id is not null")
    known = turns.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    prefixes = saved(_prefixes(turns, known.distinct()), "prefixes")
    codes = saved(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.first("length").alias("length"), F.first("own_a").alias("own_a"), F.first("own_b").alias("own_b"))
        .withColumn("id", F.monotonically_increasing_id()), "trie-nodes")
    parents = codes.select((F.col("depth") + 1).alias("depth"), F.col("code_a").alias("above_a"),
                           F.col("code_b").alias("above_b"), F.col("id").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    linked = saved(codes.withColumns({"above_a": F.col("code_a").bitwiseXOR(F.col("own_a")),
                                      "above_b": F.col("code_b").bitwiseXOR(F.col("own_b"))})
                   .join(parents, ["depth", "above_a", "above_b"], "left"), "trie-links")
    children = linked.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("id").alias("first_child"))
    nodes = saved(linked.join(children, "id", "left").select(
        "id", "parent", *NODE, "conv_id", "parent_conv_id", "n_convs", "first_child",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("first_child").isNull().cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("length")).alias("saved_characters")), "trie")
    totals = sums_before(_tour(nodes), TOUR_SUMS).groupBy(F.shiftright("id", 1).alias("id")).agg(
        F.min("arcs").alias("enter"), F.max("arcs").alias("leave"),
        *[(F.max(c) - F.min(c)).alias(name) for c, name in (("leaves", "n_leaves"), ("saved_characters", "saved_tokens"))])
    return nodes.join(totals, "id").join(_ends(prefixes), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "enter", "leave")
