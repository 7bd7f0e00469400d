"""Quality checks and derived views over the reading log and the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwave.operators.common import dealt_by, finite, top_per_key
from stockwave.operators.inventory import position_history, readings, registrations
from stockwave.operators.running import exact_medians, with_medians
from stockwave.operators.skew import frequent_values, without_matches
from stockwave.session import stored

THIRTY_DAYS = 30 * 86400
# Buckets that split one position's readings across tasks: by hour of the
# reading time, or by a million rows of arrival order.
BUCKET_SECONDS = 3600
BUCKET_ROWS = 1 << 20


def orphan_readings(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Readings whose position is null or not registered, values unchanged.

    A left anti join keeps repeats.  Both sides are shuffled as they are, so that
    adaptive execution can split a busy position.
    """
    known = positions.select("position_id").where(F.col("position_id").isNotNull())
    return without_matches(amounts.select("position_id", "amount", "event_time"), known, ["position_id"]) \
        .select("position_id", "amount", "event_time")


def repeated_readings(amounts: DataFrame) -> DataFrame:
    """Readings delivered more than once and their number of copies.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    return (amounts.groupBy("position_id", "amount", "event_time")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def readings_before_registration(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Position-history rows whose reading predates the registration."""
    return position_history(amounts, positions).where(
        F.col("recorded_at").isNotNull() & F.col("created_at").isNotNull()
        & (F.col("recorded_at") < F.col("created_at")))


def stale_positions(amounts: DataFrame, positions: DataFrame,
                    window_seconds: int = THIRTY_DAYS) -> DataFrame:
    """Registered positions not read within ``window_seconds`` of the newest
    reading in the data, or never read at a known time."""
    timed = amounts.where(F.col("event_time").isNotNull())
    cutoff = timed.select(F.max("event_time")).scalar() - F.lit(window_seconds)
    last = timed.where(F.col("position_id").isNotNull()).groupBy("position_id") \
        .agg(F.max("event_time").alias("last_recorded_at"))
    registered = positions.where(F.col("position_id").isNotNull()).select("position_id").distinct()
    joined = registered.join(last, "position_id", "left")
    return joined.where(F.col("last_recorded_at").isNull()
                        | (F.col("last_recorded_at") < cutoff))


def _bucket(seconds: Column, width: int) -> Column:
    """Floor division of a time by a bucket width (correct for negative times)."""
    return ((seconds - F.pmod(seconds, F.lit(width))) / F.lit(width)).cast("long")


def amount_changes(amounts: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
                   places: DataFrame | None = None) -> DataFrame:
    """Each reading with the previous reading's amount of the same position and
    the change between them (levels turned into movements).

    Readings of a position are ordered by time, then amount (nulls first,
    NaN above any number), so an exact repeat follows its twin with change 0.

    ``places`` has one row for each position.  With it, only readings of its positions
    are kept, and get its columns and ``next_event_time``, that of the position's next reading.

    A position is put in order by one task, but a busy one by a task for each time
    bucket.  The first and last reading of such a bucket take their neighbours from
    a summary with one row for each busy position and bucket.
    """
    rd = amounts.where(F.col("position_id").isNotNull() & F.col("event_time").isNotNull()) \
        .select("position_id", "event_time", "amount")
    busy = F.col("position_id").isin(frequent_values(rd, "position_id"))
    rd = rd.withColumn("__b", F.when(busy, _bucket(F.col("event_time"), bucket_seconds)).otherwise(0))
    within = Window.partitionBy("position_id", "__b").orderBy(
        F.col("event_time").asc(), F.col("amount").asc_nulls_first())
    local = dealt_by(rd, "position_id", "__b").select(
        "*", F.lag("amount").over(within).alias("__prev"), F.lag(F.lit(1)).over(within).isNull().alias("__first"),
        F.lead("event_time").over(within).alias("__next"))
    ends = rd.where(busy).groupBy("position_id", "__b").agg(F.min("event_time").alias("__start"), F.max(F.struct(
        "event_time", F.col("amount").isNotNull().alias("has"), "amount")).alias("__last"))
    buckets = Window.partitionBy("position_id").orderBy("__b")
    carried = ends.select("position_id", "__b", F.lag("__last.amount").over(buckets).alias("__carry"),
                          F.lead("__start").over(buckets).alias("__after"))
    if places is None:
        joined, added = local.join(carried, ["position_id", "__b"], "left"), []
    else:
        placed = places.join(carried, "position_id", "left").withColumn("__b", F.coalesce("__b", F.lit(0)))
        joined = local.join(placed, ["position_id", "__b"])
        added = [F.coalesce("__next", "__after").alias("next_event_time"), *[c for c in places.columns if c != "position_id"]]
    prev = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    return joined.select("position_id", "event_time", "amount", prev.alias("previous_amount"),
                         (F.col("amount") - prev).alias("change"), *added)


def reading_gaps(amounts: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Readings per position and the longest silence between two consecutive
    distinct reading times.

    Readings are first reduced to distinct times per position (partial
    aggregation).  Gaps inside a time bucket come from a window per position
    and bucket; the gap into a bucket is its first time minus the last time
    of the position's previous non-empty bucket.
    """
    per_time = (amounts.where(F.col("position_id").isNotNull() & F.col("event_time").isNotNull())
                .groupBy("position_id", "event_time").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("__b", _bucket(F.col("event_time"), bucket_seconds)))
    within = Window.partitionBy("position_id", "__b").orderBy("event_time")
    inner = per_time.withColumn("gap", F.col("event_time") - F.lag("event_time").over(within)) \
        .groupBy("position_id").agg(F.sum("n").alias("reading_count"),
                                    F.max("gap").alias("inner_gap"))
    spans = per_time.groupBy("position_id", "__b").agg(F.min("event_time").alias("lo"),
                                                       F.max("event_time").alias("hi"))
    across = spans.select("position_id", (F.col("lo") - F.lag("hi").over(
        Window.partitionBy("position_id").orderBy("__b"))).alias("gap")) \
        .groupBy("position_id").agg(F.max("gap").alias("outer_gap"))
    both = inner.join(across, "position_id")
    return both.select("position_id", "reading_count",
                       F.greatest("inner_gap", "outer_gap").alias("max_gap_seconds"))


def late_arrivals(amounts_with_arrival: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Readings that arrived after a newer reading of the same position.

    Input carries ``arrival_index`` (order of arrival).  Lateness is the
    newest time seen before the row's arrival minus the row's own time.

    The running maximum is split by arrival bucket: a window per position
    and bucket gives the maximum within the bucket, and a summary with one
    row per position and bucket gives the maximum of all earlier buckets.
    """
    rd = amounts_with_arrival.where(F.col("position_id").isNotNull()
                                    & F.col("event_time").isNotNull()) \
        .select("arrival_index", "position_id", "event_time",
                (F.col("arrival_index") / F.lit(bucket_rows)).cast("long").alias("__b"))
    within = Window.partitionBy("position_id", "__b").orderBy("arrival_index") \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = rd.withColumn("__in", F.max("event_time").over(within))
    per_bucket = rd.groupBy("position_id", "__b").agg(F.max("event_time").alias("__m"))
    earlier = per_bucket.select("position_id", "__b", F.max("__m").over(
        Window.partitionBy("position_id").orderBy("__b")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("__before"))
    seen = local.join(earlier, ["position_id", "__b"]) \
        .withColumn("newest_before", F.greatest("__in", "__before"))
    return seen.where(F.col("newest_before") > F.col("event_time")).select(
        "arrival_index", "position_id", "event_time",
        (F.col("newest_before") - F.col("event_time")).alias("lateness_seconds"))


def location_at_reading(amounts: DataFrame, positions: DataFrame,
                        bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Attribute each reading to the registration in effect when it was taken.

    An as-of join: the registration of the position with the greatest time at
    or before the reading (ties by warehouse, product, nulls last).

    Readings and registrations are put in order of time together, so that no
    reading is paired with more than one registration.  The order runs per position
    and time bucket, and a summary with one row per position and bucket carries
    the last registration of earlier buckets over.
    """
    regs = registrations(positions)
    wanted = F.struct(F.col("warehouse").isNull(), "warehouse", F.col("product").isNull(), "product")
    placed = regs.groupBy("position_id", "created_at").agg(F.min(wanted).alias("k")).select(
        "position_id", F.col("created_at").alias("recorded_at"), F.lit(None).cast("double").alias("amount"),
        F.struct("created_at", "k.warehouse", "k.product").alias("registration"))
    rd = readings(amounts).where(F.col("recorded_at").isNotNull())
    # Registrations without a time never apply; they only show that the position is registered.
    events = rd.unionByName(placed, allowMissingColumns=True).withColumn("__b", _bucket(F.col("recorded_at"), bucket_seconds))
    is_reading = F.col("registration").isNull()
    within = Window.partitionBy("position_id", "__b").orderBy("recorded_at", is_reading) \
        .rowsBetween(Window.unboundedPreceding, 0)
    local = events.withColumn("__in", F.last("registration", ignorenulls=True).over(within)).where(is_reading)
    per_bucket = events.groupBy("position_id", "__b").agg(F.max("registration").alias("__last"))
    position = Window.partitionBy("position_id")
    carried = per_bucket.select(
        "position_id", "__b", F.count("__last").over(position).alias("__registered"),
        F.last(F.when(F.col("__b").isNotNull(), F.col("__last")), ignorenulls=True).over(
            position.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)).alias("__before")) \
        .where("__registered > 0")
    found = F.coalesce("__in", "__before")
    return local.join(carried, ["position_id", "__b"]).select(
        "position_id", "recorded_at", "amount", found["warehouse"].alias("warehouse"),
        found["product"].alias("product"), found["created_at"].alias("created_at"))


def position_conflicts(positions: DataFrame) -> DataFrame:
    """Positions registered with two or more distinct (warehouse, product) pairs."""
    return (positions.where(F.col("position_id").isNotNull()).groupBy("position_id")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_distinct(F.struct("warehouse", "product")).alias("variants"))
            .where(F.col("variants") >= 2))


# ---------------------------------------------------------------------------
# Registry as a table
# ---------------------------------------------------------------------------

def positions_latest(positions: DataFrame) -> DataFrame:
    """One row per position: its latest registration (null times lose; ties by
    warehouse then product ascending, nulls last).  Idempotent: applying the
    same rows again, or to its own output, changes nothing."""
    regs = positions.where(F.col("position_id").isNotNull()) \
        .select("position_id", "warehouse", "product", "event_time")
    return top_per_key(regs, ["position_id"],
                       [F.col("event_time").desc_nulls_last(), F.col("warehouse").asc_nulls_last(),
                        F.col("product").asc_nulls_last()])


def merge_registry(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge registry rows into a latest-registration table."""
    return positions_latest(current.unionByName(updates.select(*current.columns)))


def registration_history(positions: DataFrame) -> DataFrame:
    """Validity intervals of each position's (warehouse, product).

    Distinct registrations ordered by time, warehouse, product; each is valid
    from its time until the next registration's time; the last is current.
    """
    regs = positions.where(F.col("position_id").isNotNull() & F.col("event_time").isNotNull()) \
        .select("position_id", "warehouse", "product", "event_time").distinct()
    w = Window.partitionBy("position_id").orderBy(
        F.col("event_time").asc(), F.col("warehouse").asc_nulls_last(),
        F.col("product").asc_nulls_last())
    nxt = F.lead("event_time").over(w)
    last = F.lead(F.lit(1)).over(w).isNull()
    return regs.select("position_id", "warehouse", "product",
                       F.col("event_time").alias("valid_from"), nxt.alias("valid_to"),
                       last.alias("is_current"))


def merge_registration_history(history: DataFrame, new_registrations: DataFrame) -> DataFrame:
    """Apply later registrations to a history table: the positions touched by
    the new rows are rebuilt from their intervals plus the new rows (closing
    the open interval and opening a new one); others are kept as they are."""
    new = new_registrations.where(F.col("position_id").isNotNull()
                                  & F.col("event_time").isNotNull()) \
        .select("position_id", "warehouse", "product", "event_time")
    touched = new.select("position_id").distinct()
    kept = history.join(touched, "position_id", "left_anti")
    old_rows = history.join(touched, "position_id", "left_semi").select(
        "position_id", "warehouse", "product", F.col("valid_from").alias("event_time"))
    rebuilt = registration_history(old_rows.unionByName(new))
    return kept.unionByName(rebuilt)


def suspect_readings(amounts: DataFrame, limit: float = 3.5) -> DataFrame:
    """Readings far from what their position usually holds.

    ``usual_amount`` is the median of the position's amounts and ``spread`` the median
    distance from it.  A reading is suspect if 0.6745 times its distance is more than
    ``limit`` spreads: 0.6745 makes the spread comparable to a standard deviation.
    Both medians are exact.  Readings without a position or a finite amount take no part.

    Readings are dealt by position once, and both medians worked out in place.  Busy
    positions, which are few, are split across tasks instead, and get their medians by a join.
    """
    sound = amounts.where(F.col("position_id").isNotNull() & finite(F.col("amount"))).select(
        "position_id", "event_time", "amount")
    busy = F.col("position_id").isin(frequent_values(sound, "position_id"))
    distance = F.abs(F.col("amount") - F.col("usual_amount"))
    usual = with_medians(dealt_by(sound.where(~busy), "position_id"), "position_id", "amount", "usual_amount")
    whole = with_medians(usual.withColumn("distance", distance), "position_id", "distance", "spread")

    split = sound.where(busy)
    counted = stored(split.groupBy("position_id", "amount").agg(F.count(F.lit(1)).alias("n")), "amount-counts")
    usual = stored(exact_medians(counted, "position_id", "amount", "usual_amount"), "usual-amounts")
    distances = counted.join(F.broadcast(usual), "position_id").groupBy("position_id", distance.alias("distance")).agg(
        F.sum("n").alias("n"))
    spreads = exact_medians(distances, "position_id", "distance", "spread")
    split = split.join(F.broadcast(usual.join(spreads, "position_id")), "position_id").withColumn("distance", distance)
    return whole.unionByName(split).where(0.6745 * F.col("distance") > limit * F.col("spread")).select(
        "position_id", "event_time", "amount", "usual_amount", "spread")
