"""Packing token sequences with a steady mixture of sources.

Every source is a queue of tokens.  Queues are served in rounds: in each, a
queue gets its target share of a window of tokens, and what a round's whole
tokens leave over is its deficit, carried into the next.  A queue whose share is
small saves it up for several rounds, so that rare sources aren't cut into crumbs.
A queue that runs out is skipped.  The served tokens, laid end to end, are cut into
sequences.

As a queue's service up to any round follows from its share alone, the place of
every document follows from the tokens ahead of it in its queue.  Tasks keep
those counts for their own rows, and a small table of the tasks' totals carries
them, and with them the deficits, across partitions.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwave.llm.tables import saved

END_OF_DOCUMENT = 1
WEIGHT_SCALE = 1 << 16
LEAST_SERVED = 256  # a queue gets at least one in so many of a window's tokens at a time
CACHED_WORDS = 400_000


class PartIds(dict):
    """Token ids of the parts of words as bytes, remembered for the parts met last."""

    def __init__(self, tokenize: Callable, code: str):
        self.tokenize, self.code = tokenize, code
        # Byte-level models write unprintable bytes as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.shown = {b: 256 + i for i, b in enumerate(hidden)}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = part if part.isascii() else part.encode().decode("latin-1").translate(self.shown)
        tokens = self.tokenize(text)
        ids = self[part] = struct.pack(f"<{len(tokens)}{self.code}", *[t.id for t in tokens])
        return ids


class WordIds(dict):
    """Token ids of single words as bytes, remembered for the words met last.

    It serves tokenizers that lower-case, drop white space, split by a pattern
    and merge inside the parts.  The parts go straight to the merging model,
    several times faster than encoding whole texts; words with characters from
    U+0300 on, which normalisation may change, go through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        settings = json.loads(self.tokenizer.to_str())
        # Special tokens written out in a text keep their ids; they hold no white space.
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in settings["added_tokens"]) or "$^").search
        split = settings["pre_tokenizer"]["pretokenizers"][0]
        self.parts = regex.compile(split["pattern"]["Regex"]).findall
        self.part_ids = PartIds(self.tokenizer.model.tokenize, "H" if self.type == "<u2" else "I")
        self.part = self.part_ids.__getitem__

    def __missing__(self, word: str) -> bytes:
        if not word:
            return b""
        if not word.isascii() and max(word) >= "̀" or not word.isprintable() or self.special(word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return np.array(ids, self.type).tobytes()
        low = word.lower()
        ids = self.part(low) if low.isalpha() else b"".join(map(self.part, self.parts(low)))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One encoder for each worker process, kept from task to task."""
    return WordIds(path)


def tokenized(docs: DataFrame, tokenizer: str, queues: dict[str | None, int]) -> DataFrame:
    """Token ids of every document, with its queue and the tokens ahead of it there.

    ``ahead`` counts within the block, the rows that one task read.  Sources
    that ``queues`` doesn't name share the last queue.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block = word_ids(tokenizer), TaskContext.get().partitionId()
        ahead = dict.fromkeys([*queues.values(), len(queues)], 0)
        end = np.array([END_OF_DOCUMENT], words.type).tobytes()
        for batch in batches:
            rows = []
            for text, source in zip(batch.column("text"), batch.column("source").to_pylist()):
                ids = words.encode(text.as_py() or "") + end
                queue = queues.get(source, len(queues))
                n = len(ids) // len(end)
                rows.append((queue, ahead[queue], n, ids))
                ahead[queue] += n
            for lo in range(0, len(rows), 500):
                queue, before, n, ids = zip(*rows[lo:lo + 500])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, len(n)),
                     pa.array([block] * len(n), pa.int32()), pa.array(queue, pa.int32()),
                     pa.array(before, pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "block", "queue", "ahead", "n", "ids"])

    return docs.select("doc_id", F.col("text").cast("string"), F.col("source").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, block int, queue int, "
             "ahead long, n long, ids binary")


class Rounds:
    """Where the rounds of service put the tokens of each queue.

    A queue is served every ``periods`` rounds; its first n helpings hold
    min(total, n * periods * weight // WEIGHT_SCALE) tokens.
    """

    def __init__(self, totals: np.ndarray, weights: np.ndarray, least: int):
        self.totals, self.periods = totals, -(-max(least, 1) * WEIGHT_SCALE // weights)
        self.helpings = self.periods * weights

    def served(self, helpings: np.ndarray, queues: np.ndarray) -> np.ndarray:
        return np.minimum(self.totals[queues], helpings * self.helpings[queues] // WEIGHT_SCALE)

    def helping_of(self, position: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """The helping that holds the token at ``position`` of a queue."""
        return -(-(position + 1) * WEIGHT_SCALE // self.helpings[queues]) - 1

    def start(self, helpings: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """The place, among all served tokens, where a helping of a queue starts."""
        out = np.zeros(len(helpings), np.int64)
        rounds = (helpings + 1) * self.periods[queues] - 1
        for q, period in enumerate(self.periods):
            out += self.served((rounds + (q < queues)) // period, np.full(len(helpings), q))
        return out


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers from first to last of each row: the row and the integer."""
    n = last - first + 1
    row = np.repeat(np.arange(len(n)), n)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row]


def place(queue: np.ndarray, start: np.ndarray, n: np.ndarray, rounds: Rounds,
          length: int) -> tuple[np.ndarray, ...]:
    """Cut documents into pieces: document index, start in it, length, sequence, offset there."""
    doc, r = _spread(rounds.helping_of(start, queue), rounds.helping_of(start + n - 1, queue))
    own = queue[doc]
    low = np.maximum(start[doc], rounds.served(r, own))
    high = np.minimum((start + n)[doc], rounds.served(r + 1, own))
    at = rounds.start(r, own) + low - rounds.served(r, own)
    part, sequence = _spread(at // length, (at + high - low - 1) // length)
    first = np.maximum(at[part], sequence * length)
    last = np.minimum((at + high - low)[part], (sequence + 1) * length)
    doc = doc[part]
    return doc, first - at[part] + low[part] - start[doc], last - first, sequence, first % length


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 2048,
         shares: dict[str | None, float] | None = None, window: int = 64,
         max_queues: int = 256) -> DataFrame:
    """Pack all tokens of ``docs`` into sequences of ``length`` tokens.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  A document's tokens are
    its text's ids and ``END_OF_DOCUMENT``; a null or empty text has that alone.
    ``tokenizer`` is a tokenizer file as :class:`WordIds` reads it, the lower-case
    word model in ``$TOKENIZER_DIR`` by default.  ``shares`` sets the target part
    of each source in a window of ``window`` sequences; sources that it leaves
    out have the part that they have of all tokens, which is also the default.
    Beyond ``max_queues`` sources, the smallest share one queue.

    The result has a row for each piece: ``doc_id``, ``start`` and ``length`` in
    its document's tokens, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Pieces fill every sequence without gaps but
    the last, which alone needs padding.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sources = docs.groupBy(F.col("source").cast("string").alias("source")).count().orderBy(
        F.desc("count"), "source").limit(max_queues - 1).collect()
    queues = {row.source: i for i, row in enumerate(sources)}
    rows = saved(tokenized(docs, tokenizer, queues), "token-ids")
    blocks = rows.groupBy("block", "queue").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(queues) + 1, np.int64)
    for queue, n in blocks.groupBy("queue").agg(F.sum("n")).collect():
        totals[queue] = n
    parts = totals / max(totals.sum(), 1)
    for source, share in (shares or {}).items():
        if source in queues:
            parts[queues[source]] = share
    weights = np.maximum(parts / max(parts.sum(), 1e-9) * length * window * WEIGHT_SCALE, 1)
    rounds = Rounds(totals, weights.astype(np.int64), length * window // LEAST_SERVED)
    before = Window.partitionBy("queue").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("block", "queue", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), 1000):
                batch = whole.slice(lo, 1000)
                queue, start, n = (batch.column(c).to_numpy() for c in ("queue", "start", "n"))
                doc, first, size, sequence, offset = place(queue.astype(np.int64), start, n, rounds, length)
                ids = b"".join(batch.column("ids").to_pylist())
                ids = np.frombuffer(ids, f"<u{len(ids) // int(n.sum())}").astype("<u4")
                # Pieces are in the order of the documents and leave no token out.
                ends = np.append(0, np.cumsum(size * 4)).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(size), [
                    None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc)), pa.array(first), pa.array(size), data,
                     pa.array(n[doc]), pa.array(sequence), pa.array(offset)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return (rows.join(starts, ["block", "queue"])
            .select("doc_id", "queue", (F.col("base") + F.col("ahead")).alias("start"), "n", "ids")
            .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, "
                             "length long, ids binary, doc_tokens long, sequence_id long, offset long"))
