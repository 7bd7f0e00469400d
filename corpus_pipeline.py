"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
the stage before it kept, and the folder with the other tables; all but the last
return documents with their columns, also those of names that an operator gives to
its own results.  Null and empty texts are kept, but for the first stage: no
language can be told from them, so they go there.  ``run`` writes every stage's result to the
shared checkpoint folder and starts the next from the files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.llm import language
from stockwave.llm.decontamination import benchmark_matches
from stockwave.llm.near_dedup import near_duplicates
from stockwave.llm.packing import pack
from stockwave.llm.repeats import remaining_text, repeated_spans
from stockwave.llm.tables import saved
from stockwave.sources.tables import read_table

# About 40 words: passages of 50 or more are longer in every language here.
REPEATED_BYTES = 250
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_other_columns(stage: Stage) -> Stage:
    """Carry further columns through a stage as one, so that none meets a column of the operator."""
    @wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        together = F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns")
        found = stage(spark, docs.select(*[c for c in docs.columns if c in COLUMNS], together), sf_dir)
        return found.select(*[F.col("other_columns")[c].alias(c) if c in others else c for c in docs.columns])

    return apply


@keeping_other_columns
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are like no language of the labelled ones."""
    found = language.identify(docs, language.train(docs))
    return found.where("not lang_rejected").select(*docs.columns)


@keeping_other_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates(docs, width=5, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@keeping_other_columns
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere in the corpus out of the texts.

    Null texts stay null, and a text that is all repeated becomes empty.
    """
    return repeated_spans(docs, REPEATED_BYTES).withColumn("text", remaining_text("text", "removed")).withColumn(
        "n_chars", F.when(F.size("removed") == 0, F.col("n_chars")).otherwise(F.length("text").cast("long"))
    ).select(*docs.columns)


@keeping_other_columns
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences with a steady mixture of sources."""
    return pack(docs)


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each_group),
    ("repeated-passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result holds the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
