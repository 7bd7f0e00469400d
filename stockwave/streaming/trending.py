"""The most reposted messages of every hour, kept current while reposts stream in.

Redeliveries are dropped and reposts counted in the state store, without a watermark,
so a row counts in its own hour however late it arrives.  Counts only grow.  A
message outside an hour's ranking can therefore enter it only with a new count,
and the ranking after a batch follows from the one before it and the counts that changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwave.operators.common import top_per_key
from stockwave.streaming.turns import read_newest_turn, read_turn, write_turn

HOUR = 3600
RANKING = "hour_start long, rank int, message_id long, repost_count long, batch long"

STATE = "spark.sql.streaming.stateStore."
ON_DISK = {
    f"{STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}rocksdb.changelogCheckpointing.enabled": "true",  # a batch saves its changes, not the whole state
    f"{STATE}rocksdb.trackTotalNumberOfRows": "false",  # counting looks up every row before it is written
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, unless the session names a state store."""
    added = {} if spark.conf.get(f"{STATE}providerClass", None) else {
        key: value for key, value in ON_DISK.items() if spark.conf.get(key, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def start_trending(reposts: DataFrame, output_path: str, checkpoint_path: str, k: int = 10,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the ``k`` most reposted messages of every hour at ``output_path``.

    Rows equal in all columns are one repost, delivered again; rows without a
    message or a time don't count.  The state holds every repost, as a
    redelivery may come at any time, so it is kept on disk and not in memory.
    """
    hour = F.col("event_time") - F.pmod("event_time", F.lit(HOUR))
    counts = (reposts.where("message_id is not null and event_time is not null").dropDuplicates()
              .groupBy(hour.alias("hour_start"), "message_id").agg(F.count(F.lit(1)).alias("repost_count")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = read_turn(batch.sparkSession, output_path, batch_id - 1, RANKING)
        rows = batch.unionByName(earlier.drop("rank", "batch"))
        newest = rows.groupBy("hour_start", "message_id").agg(F.max("repost_count").alias("repost_count"))
        ranked = top_per_key(newest, ["hour_start"], [F.desc("repost_count"), F.asc("message_id")], k, "rank")
        write_turn(ranked, output_path, batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(reposts.sparkSession):
        return writer.start()


def read_trending(spark: SparkSession, output_path: str) -> DataFrame:
    """The ranking after the last complete batch: hour_start, rank, message_id, repost_count."""
    return read_newest_turn(spark, output_path, RANKING).drop("batch")
