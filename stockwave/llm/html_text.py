"""The main text of web pages by a conditional random field over their blocks.

A page becomes the chain of its text blocks.  Each block has features of its
enclosing elements and of its text, the chain has weights for neighbours of the
same or another kind, and the likeliest labelling of the whole page (Viterbi)
tells which blocks are main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwave.llm.layouts import labelled_pages

# A tag runs to its ">", past quoted ones; a quote that is never closed is an ordinary character.
# Nothing here gives back what it has matched, so a page is read in one go however broken it is.
TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
                       |<(/?)([a-zA-Z][^\s/>]*+)((?:[^'">]++|"(?:[^"]*+")?+|'(?:[^']*+')?+)*+)(?:>|\Z)
                       |<[!?][^>]*+(?:>|\Z)""", re.S | re.X)
LONG_REFERENCE = re.compile(r"&#([0-9]{9,});?")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORD = re.compile(r"[a-z]+")
HIDDEN = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "object"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "del"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CLOSES_ITSELF = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}
MAIN_MARK = "data-main"


class OpenElements:
    """The elements around a place of a page, with the names that describe them."""

    def __init__(self, known: Container[str] | None):
        self.known = known
        self.stack: list[tuple[str, list[str], bool]] = []
        self.tags: Counter[str] = Counter()
        self.names: Counter[str] = Counter()
        self.marked = 0

    def open(self, tag: str, attributes: str) -> None:
        words = [w for m in NAMES.finditer(attributes) for w in WORD.findall((m[1] or m[2] or m[3] or "").lower())]
        names = [n for n in (f"<{tag}>", *words) if self.known is None or n in self.known]
        self.stack.append((tag, names, MAIN_MARK in attributes))
        self.tags[tag] += 1
        self.names.update(names)
        self.marked += self.stack[-1][2]

    def close(self, tag: str) -> None:
        """Leave the innermost element of this tag and all within it."""
        while self.tags[tag]:
            last, names, marked = self.stack.pop()
            self.tags[last] -= 1
            self.marked -= marked
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]
            if last == tag:
                break


def decode_references(text: str) -> str:
    """Replace character references; numbers too long to be a character give U+FFFD."""
    def shorten(found: re.Match[str]) -> str:
        digits = found[1].lstrip("0")
        return f"&#{digits or 0};" if len(digits) < 8 else "\ufffd"

    return html.unescape(LONG_REFERENCE.sub(shorten, text))


def blocks(page: str, known: Container[str] | None = None) -> list[tuple[str, list[str], bool]]:
    """Text, features and annotation of each block of a page, in order.

    A block is a run of text without a block-level tag.  Features name the
    elements around it with the words of their class, id and role; with
    ``known``, only the names in it.
    """
    out, text, linked = [], [], 0
    around = OpenElements(known)
    at = 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join(decode_references("".join(text)).split())
        if joined:
            out.append((joined, [*around.names, *text_features(joined, linked)], around.marked > 0))
        text.clear()
        linked = 0

    while True:
        found = TOKEN.search(page, at)
        part = page[at:found.start() if found else len(page)]
        text.append(part)
        if any(e[0] == "a" for e in around.stack[-3:]):
            linked += len(part)
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            text.append(" ")
        if found[1]:
            around.close(name)
        elif name in HIDDEN:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name in CLOSES_ITSELF and around.stack and around.stack[-1][0] == name:
                around.close(name)
            around.open(name, found[3])
    flush()
    return out


def text_features(text: str, linked: int) -> list[str]:
    size = len(text)
    return ["always", f"size {min(size.bit_length(), 10)}", f"links {min(4 * linked // size, 4)}",
            f"end {text[-1] in '.!?:;'}", f"stops {min(text.count('. '), 3)}",
            f"rights {'©' in text[:200]}", f"words {min(len(text[:400].split()), 40).bit_length()}"]


class ChainModel:
    """Weights of features for main text, and of a pair of neighbours' labels."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.pairs = np.zeros((2, 2))

    def scores(self, features: list[list[str]]) -> list[float]:
        known = self.weights.get
        return [sum(known(f, 0.0) for f in row) for row in features]

    def decode(self, features: list[list[str]]) -> list[bool]:
        """The likeliest labels of a page."""
        if not features:
            return []
        (aa, ab), (ba, bb) = self.pairs.tolist()
        scores = self.scores(features)
        off, on, back = 0.0, scores[0], []
        for score in scores[1:]:
            back.append((ba + on > aa + off, bb + on > ab + off))
            off, on = max(aa + off, ba + on), max(ab + off, bb + on) + score
        labels = [on > off]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def fit(self, pages: list[tuple[list[list[str]], list[bool]]], passes: int = 12, rate: float = 0.2) -> ChainModel:
        """Raise the likelihood of labelled pages by stochastic gradients."""
        for turn in range(passes):
            step = rate / (1 + turn / 4)
            for features, labels in pages:
                if not features:
                    continue
                scores, n = np.array(self.scores(features)), len(features)
                unary = np.stack([np.zeros(n), scores], axis=1)
                left, right = np.zeros((n, 2)), np.zeros((n, 2))
                left[0] = unary[0]
                for i in range(1, n):
                    left[i] = np.logaddexp(*(left[i - 1][:, None] + self.pairs)) + unary[i]
                for i in range(n - 2, -1, -1):
                    right[i] = np.logaddexp(*(self.pairs + unary[i + 1] + right[i + 1]).T)
                total = np.logaddexp(*left[-1])
                on = np.exp(left[:, 1] + right[:, 1] - total)
                for row, label, chance in zip(features, labels, on.tolist()):
                    for f in row:
                        self.weights[f] = self.weights.get(f, 0.0) * (1 - 1e-4) + step * (label - chance)
                if n > 1:
                    joint = np.exp(left[:-1, :, None] + self.pairs + (unary + right)[1:, None, :] - total)
                    seen = np.zeros((2, 2))
                    np.add.at(seen, (np.array(labels[:-1], int), np.array(labels[1:], int)), 1)
                    self.pairs += step / n * (seen - joint.sum(axis=0))
        return self


def train(pages: list[str]) -> ChainModel:
    """Fit a model to pages whose main elements carry the attribute ``data-main``."""
    found = [blocks(page) for page in pages]
    return ChainModel().fit([([b[1] for b in page], [b[2] for b in page]) for page in found])


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    return train(labelled_pages())


def main_text(page: str | None, model: ChainModel) -> str:
    found = blocks(page or "", model.weights)
    return "\n\n".join(b[0] for b, main in zip(found, model.decode([b[1] for b in found])) if main)


def extract_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Add ``text``, the main text of ``html``, to ``pages``.

    Blocks are joined by an empty line, with character references decoded and
    each run of white space as one space.  A null or empty page, or one without
    main text, has an empty text.  A column ``text`` of ``pages`` is replaced.
    """
    model = model or default_model()
    kept = [c for c in pages.columns if c != "text"]
    source = pages.select(*[F.col(f"`{c}`") for c in kept]).withColumn("html", F.col("html").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), model) for page in batch.column("html")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return source.mapInArrow(run, StructType(list(source.schema)).add("text", "string"))
