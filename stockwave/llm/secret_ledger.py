"""Secrets in every version of every file, with a ledger of what was scanned.

Texts are addressed by their content, so the copies and unchanged versions of a
file are one blob.  The ledger, a Parquet folder, holds for each blob the rules
that scanned it, with their versions, and what they found.  A run scans only the
pairs of blob and rule version that the ledger lacks, adds them, and joins the
findings back to all rows with that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.sources.fs import path_exists

FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob binary, rules array<string>, findings {FINDINGS}"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has ``least`` characters or more.

    A changed rule needs a new ``version``: that is what makes old blobs unseen for it.
    """
    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]+", 0, 24),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)


def find(text: str, rule: Rule, pattern: re.Pattern) -> list[dict]:
    """The rule's matches in a text, from the left without overlaps, in code points."""
    return [{"kind": rule.kind, "start": m.start(), "end": m.end()} for m in pattern.finditer(text)
            if m.end(rule.group) - m.start(rule.group) >= rule.least]


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {r.key: (r, re.compile(r.pattern, re.ASCII)) for r in rules}
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[hit for key in keys.as_py() for hit in find(text.as_py() or "", *compiled[key])]
                     for keys, text in zip(batch.column("rules"), batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("rules"), pa.array(found, kind)], ["blob", "rules", "findings"])

    return blobs.select("blob", "rules", "text").mapInArrow(run, LEDGER)


def scan_versions(versions: DataFrame, keys: Sequence[str], ledger: str,
                  rules: Sequence[Rule] = RULES) -> DataFrame:
    """Find secrets in the column ``text`` of every row, scanning each content once.

    ``keys`` name the columns that tell rows apart, such as path and commit;
    rows that agree in them are all kept.  ``ledger`` is a folder that this
    function creates or adds to.  The result has the columns of ``versions``
    other than ``text``, and ``findings``: kind, start and end (code points, end
    exclusive) by start, then by the order of ``rules``.  A null text counts as
    empty and has no findings.  A column named ``findings`` is replaced.
    """
    spark, kept = versions.sparkSession, [c for c in versions.columns if c not in ("text", "findings")]
    current = [r.key for r in rules]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = versions.select(F.struct(*keys).alias("key"), F.struct(*kept).alias("row"),
                           F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    seen = spark.read.schema(LEDGER).parquet(ledger) if path_exists(spark, ledger) else (
        spark.createDataFrame([], LEDGER))
    scanned = seen.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("scanned"))
    wanted = F.array(*map(F.lit, current))
    # One row of each blob is scanned: only hashes and keys are grouped, so a text with very
    # many copies is no hot group, and a few new blobs can be broadcast to the texts.
    unseen = (rows.groupBy("blob").agg(F.min("key").alias("key")).join(scanned, "blob", "left")
              .select("blob", "key", F.when(F.col("scanned").isNull(), wanted)
                      .otherwise(F.array_except(wanted, "scanned")).alias("rules"))
              .where(F.size("rules") > 0))
    texts = rows.select("key", "blob", "text").join(unseen, ["key", "blob"])
    _scan(texts, rules).dropDuplicates(["blob"]).write.mode("append").parquet(ledger)

    place = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("hit.kind"))
    found = (spark.read.schema(LEDGER).parquet(ledger).where(F.size("findings") > 0)
             .select("blob", F.explode("rules").alias("rule"), "findings").where(F.col("rule").isin(current))
             .select("blob", F.explode(F.filter("findings", lambda x: x["kind"] == F.substring_index("rule", "@", 1)))
                     .alias("hit"))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
                 F.col("hit.start").alias("start"), place.alias("place"), F.col("hit").alias("hit")))).alias("hits"))
             .select("blob", F.col("hits.hit").alias("findings")))
    return rows.select("row", "blob").join(found, "blob", "left").select(
        "row.*", F.coalesce("findings", F.expr(f"cast(array() as {FINDINGS})")).alias("findings"))
