"""Change-log tables written from ``foreachBatch``: one partition per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.operators.common import top_per_key

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's changed rows; a replay of the batch replaces them."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key: the key's current value."""
    return top_per_key(changes, keys, [F.col(BATCH).desc()]).drop(BATCH)
