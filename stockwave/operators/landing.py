"""Landed CSV files as lines: per-file health report and reading ingestion.

Lines arrive as (file_name, line_no, line).  A line delivered twice (same
file and number) counts once.  The folder above the file name names its kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwave.functions.columns import (csv_field_count, strict_decimal_double, strict_long,
                                         without_bom, without_trailing_cr)
from stockwave.sources.fs import qualified

# The header line each kind of landed file must start with.
EXPECTED_HEADERS = {
    "amounts": "positionId,amount,eventTime",
    "positions": "positionId,warehouse,product,eventTime",
    "RETWEET": "USER_ID,SUBSCRIBER_ID,MESSAGE_ID",
    "MESSAGE": "USER_ID,MESSAGE_ID",
    "MESSAGE_DIR": "MESSAGE_ID,TEXT",
    "USER_DIR": "USER_ID,FIRST_NAME,LAST_NAME",
}
READING_HEADER = EXPECTED_HEADERS["amounts"]


def kind_of(file_name: Column) -> Column:
    """The folder name just above the file."""
    return F.regexp_extract(file_name, r"([^/]+)/[^/]+$", 1)


def _expected_header(kind: Column) -> Column:
    mapping = F.create_map(*[x for k, v in EXPECTED_HEADERS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[kind]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no), with a trailing carriage return removed."""
    return lines.dropDuplicates(["file_name", "line_no"]).select(
        "file_name", "line_no", without_trailing_cr("line").alias("line"))


def landing_file_report(lines: DataFrame) -> DataFrame:
    """Per landed file: kind, line counts, header check and lines whose field
    count (commas outside double quotes) differs from the header's."""
    d = distinct_lines(lines).withColumn("kind", kind_of(F.col("file_name")))
    expected = _expected_header(F.col("kind"))
    is_header = F.col("line_no") == 1
    is_blank = F.col("line") == F.lit("")
    is_data = ~is_header & ~is_blank
    header_ok = F.max(F.when(is_header, without_bom("line") == expected))
    bad_fields = is_data & (csv_field_count("line") != csv_field_count(expected))
    g = d.groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank, True)).alias("blank_lines"),
        F.count(F.when(is_data, True)).alias("data_lines"),
        F.coalesce(header_ok, F.lit(False)).alias("header_ok"),
        F.count(F.when(bad_fields, True)).alias("bad_field_lines"))
    return g.select("file_name", "kind", "lines", "blank_lines", "data_lines", "header_ok",
                    "bad_field_lines")


def read_numbered_lines(spark: SparkSession, root: str, sub_folder: str) -> DataFrame:
    """Lines of the text files under ``root/sub_folder`` as (file_name, line_no,
    line), file_name relative to ``root`` and line_no counted from 1.

    Line numbers come from the scan itself: each file split's rows are
    numbered in order within the split, and the line counts of the earlier
    splits of the same file (one small row per split) give the offset.
    """
    base = root.rstrip("/")
    raw = spark.read.option("recursiveFileLookup", True).text(f"{base}/{sub_folder}").select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"))
    blocks = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"),
                                               F.min("mid").alias("first_mid"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "block", "first_mid",
                            F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before"))
    numbered = raw.join(offsets, ["path", "block"])
    prefix = qualified(spark, base).rstrip("/") + "/"
    rel = F.col("path").substr(F.lit(len(prefix) + 1), F.lit(1 << 30))
    return numbered.select(rel.alias("file_name"),
                           (F.col("before") + F.col("mid") - F.col("first_mid") + 1)
                           .alias("line_no"), "line")


def parse_reading_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed reading lines into typed readings and quarantined lines.

    Line 1, blank lines and repeated headers are skipped.  A line is valid
    when it splits on commas into exactly three fields and, after trimming
    spaces, the first and third are integers within 64 bits and the second a
    finite decimal number.  Quarantined lines keep their text and a reason.
    """
    d = distinct_lines(lines)
    body = d.where((F.col("line_no") != 1) & (F.col("line") != "")
                   & (F.col("line") != F.lit(READING_HEADER)))
    fields = F.split(F.col("line"), ",", -1)
    parsed = body.select(
        "file_name", "line_no", "line", F.size(fields).alias("n_fields"),
        strict_long(fields[0], trim_spaces=True).alias("position_id"),
        strict_decimal_double(fields[1], trim_spaces=True).alias("amount"),
        strict_long(fields[2], trim_spaces=True).alias("event_time"))
    reason = (F.when(F.col("n_fields") != 3, F.lit("expected 3 fields"))
              .when(F.col("position_id").isNull(), F.lit("bad positionId"))
              .when(F.col("amount").isNull(), F.lit("bad amount"))
              .when(F.col("event_time").isNull(), F.lit("bad eventTime")))
    checked = parsed.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "position_id", "amount", "event_time")
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    return valid, rejected
