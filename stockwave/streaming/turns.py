"""A small table that every batch of a stream replaces.

The table has two folders that take turns.  A batch reads the one and replaces the
other, so a reader always finds a complete table and a batch can be repeated.
Every row carries its batch's number in the column ``batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.sources.fs import path_exists


def _turn(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/turn-{batch_id % 2}"


def read_turn(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The table as batch ``batch_id`` left it; empty before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_turn(path, batch_id))


def write_turn(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(_turn(path, batch_id))


def read_newest_turn(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table after the last complete batch."""
    complete = [_turn(path, i) for i in (0, 1) if path_exists(spark, f"{_turn(path, i)}/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*complete)
    return rows.where(F.col("batch") == rows.select(F.max("batch")).scalar())
