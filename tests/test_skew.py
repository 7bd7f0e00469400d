from pyspark.sql import functions as F

from stockwave.operators import skew
from tests.helpers import bag, rows_of


def _data(spark):
    # One key holds a third of the rows; null keys and repeats included.
    big_rows = [(1, i % 50) for i in range(300)] + [(k, k) for k in range(2, 600)] + \
        [(None, 1), (7, 7)]
    small_rows = [(1, "a"), (1, "b"), (2, "c"), (7, "d"), (None, "e"), (999, "f")]
    big = spark.createDataFrame(big_rows, "k long, v long")
    small = spark.createDataFrame(small_rows, "k long, s string")
    return big, small


def test_salted_join_equals_plain_join(spark):
    big, small = _data(spark)
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = skew.salted_join(big, small, ["k"], how)
        assert bag(rows_of(got.select(*big.join(small, ["k"], how).columns))) == bag(
            rows_of(big.join(small, ["k"], how))), how


def test_hot_key_is_spread_over_salts(spark):
    big, _ = _data(spark)
    hot = skew.hot_keys(skew.key_histogram(big, ["k"]), ["k"], 4)
    assert [tuple(r) for r in hot.collect()] == [(1, 2)]
    salted = skew.salt_rows(big, hot, ["k"])
    assert salted.where("k = 1").select(F.countDistinct(skew.SALT)).first()[0] == 2
    assert salted.where("k <> 1").select(F.max(skew.SALT)).first()[0] == 0


def test_rows_without_matches_keep_null_keys(spark):
    big, small = _data(spark)
    got = rows_of(skew.without_matches(big, small, ["k"]))
    assert bag(got) == bag(rows_of(big.join(small, ["k"], "left_anti"))) and (None, 1) in got
