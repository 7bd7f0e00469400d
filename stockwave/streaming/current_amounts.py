"""Current amount per position, maintained while readings stream in.

The stream aggregates readings per position with ``max`` over the reading
order key (latest time, then larger amount), in update mode: the state store
holds one row per position and each micro-batch emits only the positions it
changed.  A late reading older than the stored one cannot raise the maximum,
so it changes nothing, and no watermark ever drops a reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwave.operators import inventory as inv
from stockwave.operators.common import SUM_PARTIAL_NAMES, exact_sum, sum_partials
from stockwave.session import cut_lineage
from stockwave.streaming import changelog
from stockwave.streaming.turns import read_turn, write_turn


def latest_per_position(reading_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest reading of every position."""
    rd = reading_stream.where(F.col("position_id").isNotNull())
    best = rd.groupBy("position_id").agg(
        F.max(inv.reading_rank_key("event_time", "amount")).alias("k"))
    return best.select("position_id", F.col("k.amount").alias("current_amount"),
                       F.col("k.time").alias("last_recorded_at"))


def _placed(batch: DataFrame, registry: DataFrame) -> DataFrame:
    return batch.join(registry, "position_id", "inner").select(*inv.CURRENT_COLUMNS)


def start_current_amounts(reading_stream: DataFrame, positions: DataFrame, output_path: str,
                          checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the job; after each batch the changed positions, joined to their
    registration, are appended to the change log at ``output_path``.  The
    registry is static, so its one row per position is materialised once
    instead of being recomputed in every batch."""
    registry = cut_lineage(inv.first_registrations(positions))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(_placed(batch, registry), output_path, batch_id)

    writer = (latest_per_position(reading_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_amounts(spark: SparkSession, output_path: str) -> DataFrame:
    """The maintained current amounts: newest change-log row per position."""
    return changelog.latest_rows(spark.read.parquet(output_path), ["position_id"]) \
        .select(*inv.CURRENT_COLUMNS)


# ---------------------------------------------------------------------------
# Stock per warehouse and product
# ---------------------------------------------------------------------------

_PARTS = SUM_PARTIAL_NAMES
# The current reading of each position, and the one that the last batch replaced by it.
_CURRENT = ("position_id long, amount double, recorded_at long, changed boolean, had_old boolean, "
            "old_amount double, batch long")


def merge_readings(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Merge one batch of readings into the table of current readings at ``path``.

    Returns the positions whose current reading the batch changed, each with its new
    and old amount.  A late, older reading changes nothing.
    """
    spark = batch.sparkSession
    new = batch.where(F.col("position_id").isNotNull()).groupBy("position_id").agg(
        F.max(inv.reading_rank_key("event_time", "amount")).alias("new"))
    old = read_turn(spark, path, batch_id - 1, _CURRENT).select("position_id", inv.reading_rank_key().alias("old"))
    best = F.greatest("new", "old")
    merged = new.join(old, "position_id", "full").select(
        "position_id", best["amount"].alias("amount"), best["time"].alias("recorded_at"),
        (F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") > F.col("old")))).alias("changed"),
        F.col("old").isNotNull().alias("had_old"), F.col("old.amount").alias("old_amount"))
    write_turn(merged, path, batch_id)
    return read_turn(spark, path, batch_id, _CURRENT).where("changed")


def start_stock_per_warehouse(reading_stream: DataFrame, positions: DataFrame, output_path: str,
                              checkpoint_path: str, available_now: bool = True
                              ) -> StreamingQuery:
    """Start the job that keeps stock per warehouse and product current.

    Each batch is reduced to the latest reading of every position and merged into a
    table of current readings, which has one row per position.  Where that replaces
    an amount, the batch changes the group's totals by the new contribution minus the
    old one, and appends these changes to a group change log.  Totals are exact
    decimals, so replacing an amount moves the sum by exactly the difference.  A
    batch that is repeated after a stop starts from the table of the batch before it.
    """
    output_path = output_path.rstrip("/")
    registry = cut_lineage(inv.first_registrations(positions)
                           .select("position_id", "warehouse", "product"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        placed = merge_readings(batch, f"{output_path}/readings", batch_id).join(registry, "position_id")
        # One row for the new amount and one for the old, so that the changes are read once.
        both = F.array(F.struct(F.col("amount").alias("current_amount"), F.lit(1).alias("sign")),
                       F.struct(F.col("old_amount").alias("current_amount"), F.lit(-1).alias("sign")))
        signed = placed.select("warehouse", "product", "had_old", F.inline(both)).where("sign > 0 or had_old")
        parts = signed.groupBy("warehouse", "product", "sign").agg(*sum_partials(F.col("current_amount")))
        deltas = parts.groupBy("warehouse", "product").agg(
            *[F.sum(F.when(F.col("sign") < 0, -F.col(p)).otherwise(F.col(p))).alias(p) for p in _PARTS])
        changelog.write_batch(deltas, f"{output_path}/groups", batch_id)

    writer = reading_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stock_per_warehouse(spark: SparkSession, output_path: str) -> DataFrame:
    """Current stock per warehouse and product from the group change log."""
    deltas = spark.read.parquet(f"{output_path.rstrip('/')}/groups")
    totals = deltas.groupBy("warehouse", "product").agg(*[F.sum(p).alias(p) for p in _PARTS])
    return totals.where(F.col("n_rows") > 0).select(
        "warehouse", "product", exact_sum().alias("current_stock"),
        F.col("n_rows").cast("long").alias("position_count"))
