"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwave.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it again.

    Later steps start from the files, so a lost executor repeats none of the
    work behind them, and that work runs once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
