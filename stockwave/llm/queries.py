"""The corpus operators applied to whole tables with production settings.

Every function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.llm import language, quality
from stockwave.llm.decontamination import benchmark_matches
from stockwave.llm.html_text import extract_text
from stockwave.llm.near_dedup import near_duplicates
from stockwave.llm.packing import pack
from stockwave.llm.repeats import remaining_text, repeated_spans, without_spans
from stockwave.llm.secret_ledger import RULES, scan_versions
from stockwave.llm.sharding import shard_by_size
from stockwave.session import scratch_path
from stockwave.sources.tables import read_table

SHARD_BYTES = 128 << 20


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with 80 % or more of their word pairs in common."""
    return near_duplicates(read_table(spark, folder, "documents"), width=2, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without the 400-byte strings that recur in the corpus."""
    found = repeated_spans(read_table(spark, folder, "documents").select("doc_id", "text"), 400)
    text = F.coalesce("text", F.lit(""))
    return found.withColumn("text", text).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
        .alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(without_spans("text", "removed"), 256).alias("kept_sha256"),
        remaining_text("text", "removed").alias("text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences with the corpus's mixture of sources."""
    pieces = pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.train(docs.where(_fold(5) != 0).join(labels, "doc_id"))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of those with a known one."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(_fold(3) != 1))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in documents, one row for each place."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_shards(spark: SparkSession, folder: str, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of each document, by the size of its text."""
    docs = read_table(spark, folder, "documents")
    return shard_by_size(docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes")),
                         "doc_id", "n_bytes", limit)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the text of each document, from a ledger that starts empty."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = scan_versions(docs, ["doc_id"], scratch_path(spark, "secret-ledger"))
    base = [r.kind for r in RULES[:3]]

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
