"""Running totals and exact medians, also of groups too large for one task.

For these, rows are sorted across the cluster by key and order, so a large group lies in
several slices.  Each slice adds up its own rows, and the totals of earlier slices
are carried over from a summary with one row for each group and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwave.operators.common import dealt_by
from stockwave.session import stored

SLICE = "__slice"


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   totals: Sequence[str]) -> DataFrame:
    """Add ``running_<c>`` for every column of ``totals``: its sum over the row
    and the rows before it in its group.

    ``totals`` holds no nulls; null keys form a group.  Rows that ``order`` leaves
    equal must be few, as they stay in one slice.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(df.repartitionByRange(slices, *map(F.col, keys), *order)
                    .withColumn(SLICE, F.spark_partition_id()), "slices")
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    # Only groups that continue from one slice to the next have a row here: fewer than slices.
    carried = (sliced.groupBy(*keys, SLICE).agg(*[F.sum(c).alias(c) for c in totals])
               .select(*keys, SLICE, *[F.sum(c).over(earlier).alias(c) for c in totals])
               .where(F.col(totals[0]).isNotNull()))
    inside = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = dealt_by(sliced, *keys, SLICE).select("*", *[F.sum(c).over(inside).alias(f"__{c}") for c in totals])
    a, b = local.alias("a"), F.broadcast(carried).alias("b")
    same = F.col(f"a.{SLICE}") == F.col(f"b.{SLICE}")
    for key in keys:
        same = same & F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    return a.join(b, same, "left").select(
        *[F.col(f"a.{c}") for c in df.columns],
        *[F.when(F.col(f"b.{c}").isNull(), F.col(f"a.__{c}")).otherwise(F.col(f"a.__{c}") + F.col(f"b.{c}"))
          .alias(f"running_{c}") for c in totals])


def exact_medians(counted: DataFrame, key: str, value: str, median: str) -> DataFrame:
    """The median of every group as a column ``median``; that of an even number of
    values is the mean of the middle two.

    ``counted`` has one row for each key and distinct value, with its number ``n``.
    """
    # Sizes are hashed, so that the many rows of their groups needn't be sorted for the join.
    sizes = counted.groupBy(key).agg(F.sum("n").alias("size")).hint("shuffle_hash")
    ranked = running_totals(counted.select(key, value, "n"), [key], [F.col(value)], ["n"]).join(sizes, key)
    last, before = F.col("running_n"), F.col("running_n") - F.col("n")
    lower, upper = F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1
    middle = ranked.where(((before < lower) & (lower <= last)) | ((before < upper) & (upper <= last)))
    return middle.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias(median))


def with_medians(df: DataFrame, key: str, value: str, median: str) -> DataFrame:
    """Add the median of ``value`` in the row's group as a column ``median``.

    One task takes a whole group, so none may be much larger than others; ``exact_medians``
    has no such limit.  Frames dealt by ``key`` aren't dealt again.  ``value`` has no nulls.
    """
    group = Window.partitionBy(key)
    halves = df.withColumn("__half", F.ntile(2).over(group.orderBy(value)))  # of an odd number, the first has one more
    lower, upper = (F.when(F.col("__half") == half, F.col(value)) for half in (1, 2))
    lower = F.max(lower).over(group)
    upper = F.when(F.count("__half").over(group) % 2 == 0, F.min(upper).over(group)).otherwise(lower)
    # Adding 0.0 turns -0.0 into 0.0, as grouping does.
    return halves.withColumn(median, (lower + upper + F.lit(0.0)) / 2).drop("__half")
