import os
from stockwave.streaming import current_amounts as ca_stream
from stockwave.streaming import repost_counts as rc_stream
from stockwave.streaming.window_stats import hourly_stats
from tests.helpers import AMOUNTS, POSITIONS, REPOSTS, bag, plan_of, rows_of


def _batches(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b{i:03d}")


def test_stream_current_amounts_late_readings_and_restart(spark, scratch):
    positions = spark.createDataFrame([(1, "W", "x", 0), (2, "W", "y", 0)], POSITIONS)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    schema = spark.createDataFrame([], AMOUNTS).schema
    _batches(spark, src, [[(1, 5.0, 10), (2, 1.0, 5)], [(1, 9.0, 3)]], AMOUNTS)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", True).parquet(src)
        ca_stream.start_current_amounts(stream, positions, out, ckpt).awaitTermination()

    run()
    spark.createDataFrame([(2, 7.0, 6), (3, 1.0, 1)], AMOUNTS).coalesce(1) \
        .write.parquet(f"{src}/b002")
    run()
    got = rows_of(ca_stream.read_current_amounts(spark, out))
    assert bag(got) == bag([(1, 5.0, 10, "W", "x", 0), (2, 7.0, 6, "W", "y", 0)])


def test_stream_repost_counts_with_null_keys(spark, scratch):
    src = f"{scratch}/src"
    schema = spark.createDataFrame([], REPOSTS).schema
    _batches(spark, src, [[(1, 2, 9), (None, 2, 9)], [(1, None, 9), (None, 3, 9)]], REPOSTS)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", True).parquet(src)
    rc_stream.start_repost_counts(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = rows_of(rc_stream.read_repost_counts(spark, f"{scratch}/out"))
    assert bag(got) == bag([(1, 9, 2), (None, 9, 2)])


def test_stream_stock_moves_by_differences(spark, scratch):
    positions = spark.createDataFrame([(1, "W", "x", 0), (2, "W", "x", 0), (3, "V", "y", 0)],
                                      POSITIONS)
    src = f"{scratch}/src"
    schema = spark.createDataFrame([], AMOUNTS).schema
    _batches(spark, src, [[(1, 5.0, 10), (2, 1.0, 5), (3, None, 1)],
                          [(1, 9.0, 3), (2, 2.5, 6), (3, float("nan"), 2)],
                          [(3, 4.0, None), (9, 1.0, 1)]], AMOUNTS)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", True).parquet(src)
    ca_stream.start_stock_per_warehouse(stream, positions, f"{scratch}/out",
                                        f"{scratch}/ckpt").awaitTermination()
    got = {(r[0], r[1]): r[2:] for r in rows_of(
        ca_stream.read_stock_per_warehouse(spark, f"{scratch}/out"))}
    assert got[("W", "x")] == (7.5, 2)
    assert got[("V", "y")][1] == 1 and got[("V", "y")][0] != got[("V", "y")][0]  # NaN


def test_merged_readings_survive_a_repeated_batch(spark, scratch):
    first = spark.createDataFrame([(1, 5.0, 10), (1, 4.0, 9), (2, 1.0, 5), (None, 1.0, 5)], AMOUNTS)
    second = spark.createDataFrame([(1, 9.0, 3), (2, 2.5, 6), (3, None, None)], AMOUNTS)
    columns = ["position_id", "amount", "had_old", "old_amount"]

    def merged(batch, batch_id):
        return bag(rows_of(ca_stream.merge_readings(batch, f"{scratch}/readings", batch_id).select(*columns)))

    assert merged(first, 0) == bag([(1, 5.0, False, None), (2, 1.0, False, None)])
    for _ in range(2):  # a batch that a stop cut short is run again
        assert merged(second, 1) == bag([(2, 2.5, True, 1.0), (3, None, False, None)])


def test_hourly_stats_drop_readings_more_than_a_day_late(spark, scratch):
    from stockwave.streaming import window_stats
    hour, day = 3600, 86400
    positions = spark.createDataFrame([(1, "W", "x", 0), (2, "V", "y", 0)], POSITIONS)
    src = f"{scratch}/src"
    schema = spark.createDataFrame([], AMOUNTS).schema
    _batches(spark, src, [
        [(1, 1.0, 10), (1, 3.0, 20), (2, 5.0, hour + 1)],
        [(1, 9.0, 3 * day)],                      # moves the watermark to 2 days
        [(2, 6.0, 2 * day + 5)],                  # the watermark now applies to late rows
        [(1, 7.0, 30)],                           # over a day late: dropped
        [(1, 1.0, 6 * day)]], AMOUNTS)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", True).parquet(src)
        window_stats.start_hourly_stats(stream, positions, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        rows = window_stats.read_hourly_stats(spark, f"{scratch}/out").collect()
        found = {(r["warehouse"], int(r["window_start"].timestamp())): (r["reading_count"], r["avg_amount"])
                 for r in rows}
        assert len(found) == len(rows)
        return found

    expected = {("W", 0): (2, 2.0), ("V", hour): (1, 5.0), ("V", 2 * day): (1, 6.0), ("W", 3 * day): (1, 9.0),
                ("W", 6 * day): (1, 1.0)}  # the last hour is there before the watermark has passed it
    assert run() == expected
    assert run() == expected
    spark.createDataFrame([(1, 2.0, 6 * day + 9), (2, 8.0, 6 * day - hour)], AMOUNTS).coalesce(1).write.parquet(f"{src}/b009")
    assert run() == expected | {("W", 6 * day): (2, 1.5), ("V", 6 * day - hour): (1, 8.0)}


def test_repost_counts_resume_after_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], REPOSTS).schema
    _batches(spark, src, [[(1, 2, 9), (1, 2, 9)], [(1, 3, 9)]], REPOSTS)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", True).parquet(src)
        rc_stream.start_repost_counts(stream, out, ckpt).awaitTermination()

    run()
    run()  # nothing new: counts must not change
    spark.createDataFrame([(1, 4, 9), (5, 1, 9)], REPOSTS).coalesce(1).write.parquet(f"{src}/b009")
    run()
    assert bag(rows_of(rc_stream.read_repost_counts(spark, out))) == bag([(1, 9, 4), (5, 9, 1)])


def test_hourly_readings_are_placed_without_sorting_them(spark):
    readings = spark.createDataFrame([(1, 2.0, 0)], "position_id long, amount double, event_time long")
    positions = spark.createDataFrame([(1, "w", "p", 0)], "position_id long, warehouse string, product string, event_time long")
    assert "ShuffledHashJoin" in plan_of(hourly_stats(readings, positions))
