"""Shared operator patterns: top row per key, exact sums and rounded means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Exact decimal type for sums of amounts: amounts carry at most a few decimals,
# so summing them as decimals keeps totals and means free of rounding drift.
EXACT_SUM_TYPE = "decimal(38,6)"
EXACT_LIMIT = 1e20  # a trillion such amounts still fit the type
_SCALE = 10 ** 6
_HIGH_UNIT = "100000000000000000000BD"  # EXACT_LIMIT as a decimal


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to as many tasks as the session's shuffles have.

    Adaptive execution joins shuffled partitions until they hold 64 MB, as compressed.
    Narrow rows need many times that in memory to be sorted or grouped.  A number of
    partitions that is given stays as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 1,
                rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each key group under ``order``.

    Expressed as ``row_number() <= k`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: every map task keeps only its own
    top ``k`` rows per key, so a hot key does not ship all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "__rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


# Names of the columns ``amount_partials`` returns, in order.
PARTIAL_NAMES = ("n_rows", "n_amount", "n_nan", "n_pinf", "n_ninf", "dec_sum", "fine_sum", "high_sum",
                 "n_inexact", "dbl_sum", "max_amount", "min_amount")
SUM_PARTIAL_NAMES = PARTIAL_NAMES[:10]


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact_decimal(c: Column) -> Column:
    """A finite amount as a decimal if that is exactly the same number, else null."""
    decimal = F.when(F.abs(c) < EXACT_LIMIT, c.try_cast(EXACT_SUM_TYPE))
    return F.when(decimal.cast("double") == c, decimal)


def sum_parts(amount: Column) -> dict[str, Column]:
    """What one amount adds to each column of ``SUM_PARTIAL_NAMES``; null adds nothing.

    An amount from 1e-7 up to 1e38 is the exact sum of three decimals: multiples of
    1e20 (``high_sum``, in that unit), six decimals (``dec_sum``), and what is finer
    (``fine_sum``).  Adding and taking away amounts therefore leaves no rounding
    behind.  Only amounts outside that range are added as doubles (``dbl_sum``).
    """
    size = F.abs(amount)
    # Nearly all amounts have few digits.  Doubles tell so exactly, and spare the slow conversion.
    millionths = F.rint(amount * F.lit(float(_SCALE)))
    usual = (size < 1e9) & (millionths / F.lit(float(_SCALE)) == amount)
    quick = (millionths.cast("long").cast("decimal(16,0)") * F.expr("0.000001BD")).cast(EXACT_SUM_TYPE)
    near, high = amount.try_cast(EXACT_SUM_TYPE), F.expr(_HIGH_UNIT)
    wide = F.when((size >= EXACT_LIMIT) & (size < 1e38), amount.try_cast("decimal(38,0)"))
    finer = amount.try_cast("decimal(37,24)") - near.cast("decimal(37,24)")
    loose = ((size > 0) & (size < 1e-7)) | ((size >= 1e38) & (size < float("inf")))
    return {
        "n_rows": F.lit(1),
        "n_amount": F.when(amount.isNotNull(), 1),
        "n_nan": F.when(F.isnan(amount), 1),
        "n_pinf": F.when(amount == F.lit(float("inf")), 1),
        "n_ninf": F.when(amount == F.lit(float("-inf")), 1),
        "dec_sum": F.when(usual, quick).when((size >= 1e-7) & (size < EXACT_LIMIT), near)
                    .otherwise((wide % high).cast(EXACT_SUM_TYPE)),
        # Doubles from 1e13 on have no digits after the sixth decimal.
        "fine_sum": F.when(~usual & (size >= 1e-7) & (size < 1e13), finer.cast("decimal(28,24)")),
        "high_sum": ((wide - wide % high) / high).cast("decimal(28,0)"),
        "n_inexact": F.when(loose, 1),
        "dbl_sum": F.when(loose, amount),
    }


def sum_partials(amount: Column) -> list[Column]:
    """Partial aggregates of an amount column that ``exact_sum`` needs; all of them
    add up, so they can also be maintained as running differences."""
    return [F.coalesce(F.sum(part), F.lit(0)).alias(name) for name, part in sum_parts(amount).items()]


def amount_partials(amount: Column) -> list[Column]:
    """``sum_partials`` with the maximum and minimum, so statistics can be
    pre-aggregated per position before a join and finished per group after it."""
    return [*sum_partials(amount), F.max(amount).alias("max_amount"), F.min(amount).alias("min_amount")]


def combine_partials() -> list[Column]:
    """Aggregates that combine ``amount_partials`` rows into a group's totals."""
    return [F.sum(c).alias(c) for c in SUM_PARTIAL_NAMES] + [
        F.max("max_amount").alias("max_amount"), F.min("min_amount").alias("min_amount")]


def _non_finite_override(value: Column) -> Column:
    """IEEE rules for a total that includes NaN or infinities."""
    return (F.when((F.col("n_nan") > 0) | ((F.col("n_pinf") > 0) & (F.col("n_ninf") > 0)),
                   F.lit(float("nan")))
            .when(F.col("n_pinf") > 0, F.lit(float("inf")))
            .when(F.col("n_ninf") > 0, F.lit(float("-inf")))
            .when(F.col("n_amount") == 0, F.lit(None).cast("double"))
            .otherwise(value))


def _exact_total() -> Column:
    """The decimal total without its finest digits; null if it is 1e31 or more."""
    high = F.when(F.abs("high_sum") < 10 ** 11, (F.col("high_sum") * F.expr(_HIGH_UNIT)).cast(EXACT_SUM_TYPE))
    return F.when(F.col("high_sum") == 0, F.col("dec_sum")).otherwise(high + F.col("dec_sum"))


def _double_total() -> Column:
    """The total as a double."""
    rough = F.col("high_sum").cast("double") * EXACT_LIMIT + F.col("dec_sum").cast("double")
    total = F.coalesce(_exact_total().cast("double"), rough) + F.col("fine_sum").cast("double")
    return F.when(F.col("n_inexact") > 0, total + F.col("dbl_sum")).otherwise(total)


def exact_sum() -> Column:
    """Sum of the non-null amounts from combined partials: null if none, NaN
    if any NaN, and otherwise the exact total as a double.  Amounts outside the
    range of ``sum_parts`` are added to it as doubles."""
    return _non_finite_override(_double_total())


def exact_rounded_mean() -> Column:
    """Mean of the non-null amounts rounded to a whole number, halves away
    from zero, from combined partials.

    The mean is the exact decimal total over the count, and the rounding is
    integer arithmetic: floor((2|S| + n) / 2n) with the sign of S, so a mean
    of exactly .5 always rounds outwards whatever the summation order.  S counts
    whole millionths: what is finer can't lift |S| over a half.  Totals of 1e25
    or more, or with amounts that decimals don't hold, round the mean of doubles.
    """
    # Carry the finest digits over, so that a rest from 0 up to a millionth remains.
    carried = F.floor("fine_sum", F.lit(6))
    total = _exact_total() + carried
    small = (F.col("n_inexact") == 0) & (F.abs(total).cast("double") < 1e25)
    scaled = (F.when(small, total) * F.lit(_SCALE)).cast("decimal(38,0)")
    below = scaled < 0
    size = F.when(below & (F.col("fine_sum") > carried), -scaled - F.lit(1)).otherwise(F.abs(scaled))
    m = (F.col("n_amount") * F.lit(_SCALE)).cast("decimal(38,0)")
    a = size * F.lit(2) + m
    b = m * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("double")
    signed = F.when(below, -q).otherwise(q)
    mean = _double_total() / F.col("n_amount")
    rough = F.when(F.abs(mean) >= 2.0 ** 52, mean) \
        .otherwise(F.signum(mean) * F.floor(F.abs(mean) + 0.5).cast("double"))  # larger ones have no fraction
    return _non_finite_override(F.when(small, signed).otherwise(rough))
