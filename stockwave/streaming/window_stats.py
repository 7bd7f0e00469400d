"""Hourly reading statistics per warehouse from a stream of readings.

Readings are bucketed into tumbling one-hour event-time windows, and each is placed
by its position's latest registration.  The watermark trails the newest event time
by the allowed lateness.  It bounds the state: readings of windows that it has
passed are dropped.

Windows are published as soon as they have a reading.  Those that may still change
are a small table that every batch replaces; once the watermark has passed a
window, it moves to a folder of final windows, which are never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwave.operators.readings import positions_latest
from stockwave.session import cut_lineage
from stockwave.sources.fs import path_exists
from stockwave.streaming.turns import read_newest_turn, read_turn, write_turn

WINDOWS = ("window_start timestamp, window_end timestamp, warehouse string, reading_count long, avg_amount double, "
           "min_amount double, max_amount double, batch long")


def hourly_stats(reading_stream: DataFrame, positions: DataFrame, lateness: str = "1 day"
                 ) -> DataFrame:
    # The registry is static: materialise its one row per position once
    # rather than in every micro-batch of the stream-static join.
    registry = cut_lineage(positions_latest(positions).select("position_id", "warehouse"))
    timed = reading_stream.where(F.col("event_time").isNotNull()) \
        .withColumn("ts", F.timestamp_seconds("event_time")).withWatermark("ts", lateness)
    # The registry is hashed, so that a batch's readings needn't be sorted for the join.
    placed = timed.join(registry.hint("shuffle_hash"), "position_id", "inner")
    g = placed.groupBy(F.window("ts", "1 hour").alias("w"), "warehouse").agg(
        F.count(F.lit(1)).alias("reading_count"), F.avg("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "warehouse", "reading_count", "avg_amount", "min_amount", "max_amount")


def start_hourly_stats(reading_stream: DataFrame, positions: DataFrame, output_path: str,
                       checkpoint_path: str, available_now: bool = True, lateness: str = "1 day") -> StreamingQuery:
    """Keep the statistics of every hour at ``output_path``, for :func:`read_hourly_stats`."""
    output_path = output_path.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        earlier = read_turn(batch.sparkSession, f"{output_path}/open", batch_id - 1, WINDOWS)
        replaced = earlier.join(batch, (earlier["window_start"] == batch["window_start"])
                                & earlier["warehouse"].eqNullSafe(batch["warehouse"]), "left_anti")
        newest = batch.unionByName(replaced.drop("batch"))
        # The watermark of this batch comes from the readings before it, so it has passed this time.
        passed = earlier.select(F.max("window_start") - F.expr(f"interval {lateness}")).first()[0]
        final = F.coalesce(F.col("window_end") <= F.lit(passed).cast("timestamp"), F.lit(False))
        closed = newest.where(final)
        if not closed.isEmpty():
            closed.write.mode("overwrite").parquet(f"{output_path}/final/batch={batch_id}")
        write_turn(newest.where(~final), f"{output_path}/open", batch_id)
        batch.unpersist()

    writer = (hourly_stats(reading_stream, positions, lateness).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_stats(spark: SparkSession, output_path: str) -> DataFrame:
    """All windows as they were after the last complete batch, final or not."""
    output_path = output_path.rstrip("/")
    rows = read_newest_turn(spark, f"{output_path}/open", WINDOWS)
    if path_exists(spark, f"{output_path}/final"):
        last = rows.select(F.max("batch")).first()[0]
        final = spark.read.schema(WINDOWS).parquet(f"{output_path}/final")
        rows = rows.unionByName(final.where(F.col("batch") <= F.lit(last)))
    return rows.drop("batch")
