"""Direct repost counts per user and message, maintained as edges stream in.

A streaming ``count`` per (user_id, message_id) in update mode: counts only
grow, no watermark drops rows, and each batch appends the changed counts to
a change log.  The state store and the batch-partitioned log make a restart
resume after the last committed batch without counting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwave.streaming import changelog


def start_repost_counts(edge_stream: DataFrame, output_path: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    counts = edge_stream.groupBy("user_id", "message_id").agg(
        F.count(F.lit(1)).alias("repost_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, output_path, batch_id)

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_repost_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Current counts: newest change-log row per (user_id, message_id); a
    window partition groups null keys together, so null is a value here."""
    latest = changelog.latest_rows(spark.read.parquet(output_path), ["user_id", "message_id"])
    return latest.select("user_id", "message_id", "repost_count")
