"""Named Parquet tables in a folder, and the order rows arrived in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLES = ("positions", "amounts", "messages", "message_texts", "users", "reposts",
          "landing_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_arrival_index(df: DataFrame) -> DataFrame:
    """Number the rows of a file-backed table in arrival (file) order from 0.

    Uses the scan's hidden ``_metadata`` columns: the row's index inside its
    file plus the number of rows in all earlier files (by path).  Only the
    per-file row counts go through the small window.  They are broadcast: one row
    per file is no more than the list of files that the driver holds to plan the
    scan, while a shuffled join would deal a table of one file to one task.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("__file"),
                        F.col("_metadata.row_index").alias("__row"))
    per_file = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_file.select(
        "__file",
        (F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    return located.join(F.broadcast(offsets), "__file").select(
        *df.columns, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__row"))
        .alias("arrival_index")).drop("__file", "__row", "__offset")
