"""Inventory reports over the ``amounts`` and ``positions`` tables of a folder.

Each ``*_SQL`` constant states the same report in plain SQL over views named
after the tables; tests compare the report with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwave.operators import inventory as inv
from stockwave.operators import readings as rdg
from stockwave.operators import forecast, sketches, turnover
from stockwave.plans import incremental
from stockwave.session import scratch_path
from stockwave.sources.tables import read_table, with_arrival_index

# The moment stock_as_of reports: 2023-07-01 00:00:00 UTC.
AS_OF_SECONDS = 1688169600
# The start of the month that amount_forecast_job predicts: 2023-12-01 00:00:00 UTC.
FORECAST_SECONDS = 1701388800


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "amounts"), read_table(spark, folder, "positions")


def position_history(spark: SparkSession, folder: str) -> DataFrame:
    return inv.position_history(*_tables(spark, folder))


def current_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return inv.current_amounts(*_tables(spark, folder))


def warehouse_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    return inv.warehouse_product_stats(*_tables(spark, folder))


def current_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inv.current_stock(current_amounts(spark, folder))


def warehouse_stats_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return inv.warehouse_stats_rollup(*_tables(spark, folder))


def stock_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return inv.stock_as_of(*_tables(spark, folder), AS_OF_SECONDS)


def daily_closing_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inv.daily_closing_stock(*_tables(spark, folder))


def daily_reading_stats(spark: SparkSession, folder: str) -> DataFrame:
    return inv.daily_reading_stats(*_tables(spark, folder))


def top_products_per_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return inv.top_products_per_warehouse(current_stock(spark, folder))


def negative_current_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inv.negative_current_stock(current_amounts(spark, folder))


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rdg.orphan_readings(*_tables(spark, folder))


def readings_before_registration(spark: SparkSession, folder: str) -> DataFrame:
    return rdg.readings_before_registration(*_tables(spark, folder))


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rdg.repeated_readings(read_table(spark, folder, "amounts"))


def position_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return rdg.position_conflicts(read_table(spark, folder, "positions"))


def stale_positions(spark: SparkSession, folder: str) -> DataFrame:
    return rdg.stale_positions(*_tables(spark, folder))


def amount_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rdg.amount_changes(read_table(spark, folder, "amounts"))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return rdg.reading_gaps(read_table(spark, folder, "amounts"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return rdg.late_arrivals(with_arrival_index(read_table(spark, folder, "amounts")))


def location_at_reading(spark: SparkSession, folder: str) -> DataFrame:
    return rdg.location_at_reading(*_tables(spark, folder))


def positions_latest(spark: SparkSession, folder: str, table_root: str | None = None
                     ) -> DataFrame:
    """The registry merged into one row per position, kept as a table under
    ``table_root`` (a fresh folder in the checkpoint area by default); the
    registry rows are merged a second time, which must change nothing."""
    root = table_root or scratch_path(spark, "positions-latest")
    positions = read_table(spark, folder, "positions")
    incremental.create_registry_table(spark, root, positions)
    incremental.merge_registry_rows(spark, root, positions)
    return incremental.read_latest(spark, root)


def position_registrations_history(spark: SparkSession, folder: str,
                                   table_root: str | None = None) -> DataFrame:
    """Validity intervals of every position's registrations, kept as a table
    under ``table_root`` (a fresh folder in the checkpoint area by default)."""
    root = table_root or scratch_path(spark, "registration-history")
    incremental.create_registration_history(spark, root, read_table(spark, folder, "positions"))
    return incremental.read_latest(spark, root)


def daily_stock_movement(spark: SparkSession, folder: str) -> DataFrame:
    amounts, positions = _tables(spark, folder)
    return inv.daily_stock_movement(rdg.amount_changes(amounts), positions)


def amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.amount_quantiles_approx(*_tables(spark, folder))


def distinct_positions_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_positions_approx(*_tables(spark, folder))


def suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rdg.suspect_readings(read_table(spark, folder, "amounts"))


def amount_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each position will hold in the coming month, beside what was read then."""
    return forecast.forecast_amounts(read_table(spark, folder, "amounts"), FORECAST_SECONDS)


def stock_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return turnover.stock_turnover(*_tables(spark, folder))


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return turnover.abc_classes(stock_turnover(spark, folder))



# ---------------------------------------------------------------------------
# Equivalent SQL
# ---------------------------------------------------------------------------

POSITION_HISTORY_SQL = """
SELECT a.position_id, a.amount, a.event_time AS recorded_at,
       p.warehouse, p.product, p.event_time AS created_at
FROM amounts a JOIN positions p ON a.position_id = p.position_id
"""

CURRENT_AMOUNTS_SQL = f"""
SELECT position_id, amount AS current_amount, recorded_at AS last_recorded_at,
       warehouse, product, created_at
FROM (SELECT h.*, row_number() OVER (
        PARTITION BY position_id
        ORDER BY recorded_at DESC NULLS LAST, amount DESC NULLS LAST,
                 warehouse ASC NULLS LAST, product ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
      FROM ({POSITION_HISTORY_SQL}) h) t
WHERE rn = 1
"""

WAREHOUSE_PRODUCT_STATS_SQL = f"""
WITH h AS ({POSITION_HISTORY_SQL}),
g AS (
  SELECT warehouse, product,
         bool_or(isnan(amount)) AS has_nan,
         count(amount) AS n,
         sum(CASE WHEN NOT isnan(amount) THEN CAST(amount AS DECIMAL(38,6)) END) AS s,
         max(amount) AS max_amount, min(amount) AS min_amount
  FROM h GROUP BY warehouse, product)
SELECT warehouse, product,
       CASE WHEN has_nan THEN CAST('NaN' AS DOUBLE)
            WHEN n = 0 THEN NULL
            ELSE CAST(sign(s) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) + n * 1000000)
                                 // (2 * n * 1000000)) AS DOUBLE) END AS avg_amount,
       max_amount, min_amount
FROM g
"""

CURRENT_STOCK_SQL = f"""
SELECT warehouse, product, sum(current_amount) AS current_stock,
       count(*) AS position_count
FROM ({CURRENT_AMOUNTS_SQL}) c GROUP BY warehouse, product
"""

WAREHOUSE_STATS_ROLLUP_SQL = f"""
WITH h AS ({POSITION_HISTORY_SQL})
SELECT 'warehouse_product' AS level, warehouse, product, count(*) AS reading_count,
       count(amount) AS amount_count, avg(amount) AS avg_amount, max(amount) AS max_amount,
       min(amount) AS min_amount
FROM h GROUP BY warehouse, product
UNION ALL
SELECT 'warehouse', warehouse, NULL, count(*), count(amount), avg(amount), max(amount), min(amount)
FROM h GROUP BY warehouse
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(amount), avg(amount), max(amount), min(amount) FROM h
"""

STOCK_AS_OF_SQL = f"""
SELECT warehouse, product, sum(amount) AS stock, count(*) AS position_count
FROM (SELECT h.*, row_number() OVER (
        PARTITION BY position_id
        ORDER BY recorded_at DESC, amount DESC NULLS LAST,
                 warehouse ASC NULLS LAST, product ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
      FROM ({POSITION_HISTORY_SQL}) h
      WHERE recorded_at IS NOT NULL AND recorded_at <= {AS_OF_SECONDS}) t
WHERE rn = 1
GROUP BY warehouse, product
"""

DAILY_READING_STATS_SQL = f"""
SELECT CAST(DATE '1970-01-01' + CAST(floor(recorded_at / 86400) AS INTEGER) AS DATE) AS day, warehouse, product,
       count(*) AS reading_count, avg(amount) AS avg_amount, max(amount) AS max_amount,
       min(amount) AS min_amount
FROM ({POSITION_HISTORY_SQL}) h
WHERE recorded_at IS NOT NULL
GROUP BY 1, 2, 3
"""

DAILY_CLOSING_STOCK_SQL = f"""
WITH h AS (SELECT *, CAST(floor(recorded_at / 86400) AS BIGINT) AS dn
           FROM ({POSITION_HISTORY_SQL}) x WHERE recorded_at IS NOT NULL),
bounds AS (SELECT min(dn) AS lo, max(dn) AS hi FROM h),
days AS (SELECT range AS dn FROM bounds, range(lo, hi + 1)),
firsts AS (SELECT position_id, min(dn) AS first_dn FROM h GROUP BY position_id),
grid AS (SELECT d.dn, f.position_id FROM days d JOIN firsts f ON d.dn >= f.first_dn),
pick AS (
  SELECT g.dn, h.position_id, h.amount, h.warehouse, h.product,
         row_number() OVER (PARTITION BY g.dn, h.position_id
                            ORDER BY h.recorded_at DESC, h.amount DESC NULLS LAST,
                                     h.warehouse ASC NULLS LAST, h.product ASC NULLS LAST,
                                     h.created_at ASC NULLS LAST) AS rn
  FROM grid g JOIN h ON h.position_id = g.position_id AND h.dn <= g.dn)
SELECT CAST(DATE '1970-01-01' + CAST(dn AS INTEGER) AS DATE) AS day, warehouse, product,
       sum(amount) AS closing_stock, count(*) AS position_count
FROM pick WHERE rn = 1
GROUP BY dn, warehouse, product
"""

TOP_PRODUCTS_PER_WAREHOUSE_SQL = f"""
SELECT warehouse, CAST(rank AS INTEGER) AS rank, product, current_stock
FROM (SELECT *, row_number() OVER (PARTITION BY warehouse
                                   ORDER BY current_stock DESC, product ASC NULLS LAST) AS rank
      FROM ({CURRENT_STOCK_SQL}) s
      WHERE current_stock IS NOT NULL AND NOT isnan(current_stock)) t
WHERE rank <= 5
"""

NEGATIVE_CURRENT_STOCK_SQL = f"""
SELECT * FROM ({CURRENT_AMOUNTS_SQL}) c WHERE current_amount < 0 AND NOT isnan(current_amount)
"""

ORPHAN_READINGS_SQL = """
SELECT position_id, amount, event_time FROM amounts a
WHERE position_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM positions p WHERE p.position_id = a.position_id)
"""

READINGS_BEFORE_REGISTRATION_SQL = f"""
SELECT * FROM ({POSITION_HISTORY_SQL}) h
WHERE recorded_at IS NOT NULL AND created_at IS NOT NULL AND recorded_at < created_at
"""

REPEATED_READINGS_SQL = """
SELECT position_id, amount, event_time, count(*) AS copies
FROM amounts GROUP BY position_id, amount, event_time HAVING count(*) >= 2
"""

POSITION_CONFLICTS_SQL = """
SELECT r.position_id, r.registrations, v.variants
FROM (SELECT position_id, count(*) AS registrations FROM positions
      WHERE position_id IS NOT NULL GROUP BY position_id) r
JOIN (SELECT position_id, count(*) AS variants
      FROM (SELECT DISTINCT position_id, warehouse, product FROM positions
            WHERE position_id IS NOT NULL) d GROUP BY position_id) v
  ON r.position_id = v.position_id
WHERE v.variants >= 2
"""

STALE_POSITIONS_SQL = """
WITH m AS (SELECT max(event_time) - 2592000 AS cutoff FROM amounts),
last AS (SELECT position_id, max(event_time) AS last_recorded_at FROM amounts
         WHERE event_time IS NOT NULL AND position_id IS NOT NULL GROUP BY position_id),
reg AS (SELECT DISTINCT position_id FROM positions WHERE position_id IS NOT NULL)
SELECT reg.position_id, last.last_recorded_at
FROM reg LEFT JOIN last ON reg.position_id = last.position_id, m
WHERE last.last_recorded_at IS NULL OR last.last_recorded_at < m.cutoff
"""

AMOUNT_CHANGES_SQL = """
SELECT position_id, event_time, amount, previous_amount, amount - previous_amount AS change
FROM (SELECT position_id, event_time, amount,
             lag(amount) OVER (PARTITION BY position_id
                               ORDER BY event_time ASC, amount ASC NULLS FIRST) AS previous_amount
      FROM amounts WHERE position_id IS NOT NULL AND event_time IS NOT NULL) t
"""

READING_GAPS_SQL = """
WITH c AS (SELECT position_id, count(*) AS reading_count FROM amounts
           WHERE position_id IS NOT NULL AND event_time IS NOT NULL GROUP BY position_id),
d AS (SELECT DISTINCT position_id, event_time FROM amounts
      WHERE position_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT position_id,
             max(event_time - prev) AS max_gap_seconds
      FROM (SELECT position_id, event_time,
                   lag(event_time) OVER (PARTITION BY position_id ORDER BY event_time) AS prev
            FROM d) x GROUP BY position_id)
SELECT c.position_id, c.reading_count, g.max_gap_seconds FROM c JOIN g USING (position_id)
"""

LOCATION_AT_READING_SQL = """
WITH r AS (SELECT * FROM amounts a WHERE event_time IS NOT NULL
             AND EXISTS (SELECT 1 FROM positions p WHERE p.position_id = a.position_id)),
k AS (SELECT DISTINCT position_id, event_time FROM r),
best AS (
  SELECT k.position_id, k.event_time, p.warehouse, p.product, p.event_time AS created_at,
         row_number() OVER (PARTITION BY k.position_id, k.event_time
                            ORDER BY p.event_time DESC, p.warehouse ASC NULLS LAST,
                                     p.product ASC NULLS LAST) AS rn
  FROM k JOIN positions p ON p.position_id = k.position_id
   AND p.event_time IS NOT NULL AND p.event_time <= k.event_time)
SELECT r.position_id, r.event_time AS recorded_at, r.amount, b.warehouse, b.product, b.created_at
FROM r LEFT JOIN (SELECT * FROM best WHERE rn = 1) b
  ON b.position_id = r.position_id AND b.event_time = r.event_time
"""

POSITIONS_LATEST_SQL = """
SELECT position_id, warehouse, product, event_time
FROM (SELECT *, row_number() OVER (PARTITION BY position_id
                                   ORDER BY event_time DESC NULLS LAST,
                                            warehouse ASC NULLS LAST, product ASC NULLS LAST) AS rn
      FROM positions WHERE position_id IS NOT NULL) t
WHERE rn = 1
"""

POSITION_REGISTRATIONS_HISTORY_SQL = """
SELECT position_id, warehouse, product, event_time AS valid_from,
       lead(event_time) OVER w AS valid_to,
       (lead(1) OVER w) IS NULL AS is_current
FROM (SELECT DISTINCT position_id, warehouse, product, event_time FROM positions
      WHERE position_id IS NOT NULL AND event_time IS NOT NULL) d
WINDOW w AS (PARTITION BY position_id
             ORDER BY event_time ASC, warehouse ASC NULLS LAST, product ASC NULLS LAST)
"""

DAILY_STOCK_MOVEMENT_SQL = f"""
WITH c AS ({AMOUNT_CHANGES_SQL}),
r AS (SELECT position_id, warehouse, product
      FROM (SELECT *, row_number() OVER (PARTITION BY position_id
                                         ORDER BY warehouse ASC NULLS LAST, product ASC NULLS LAST,
                                                  event_time ASC NULLS LAST) AS rn
            FROM positions WHERE position_id IS NOT NULL) x WHERE rn = 1)
SELECT CAST(DATE '1970-01-01' + CAST(floor(c.event_time / 86400) AS INTEGER) AS DATE) AS day,
       r.warehouse, r.product,
       CAST(coalesce(sum(CASE WHEN change > 0 THEN CAST(change AS DECIMAL(38,6)) END), 0) AS DOUBLE)
         AS inflow,
       CAST(coalesce(sum(CASE WHEN change < 0 THEN CAST(-change AS DECIMAL(38,6)) END), 0) AS DOUBLE)
         AS outflow,
       count(*) AS moves
FROM c JOIN r ON c.position_id = r.position_id
WHERE change IS NOT NULL AND NOT isnan(change) AND NOT isinf(change)
GROUP BY 1, 2, 3
"""

SUSPECT_READINGS_SQL = """
WITH a AS (SELECT position_id, event_time, amount FROM amounts
           WHERE position_id IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)),
u AS (SELECT position_id, median(amount) AS usual_amount FROM a GROUP BY position_id),
s AS (SELECT position_id, usual_amount, median(abs(amount - usual_amount)) AS spread
      FROM a JOIN u USING (position_id) GROUP BY ALL)
SELECT position_id, event_time, amount, usual_amount, spread FROM a JOIN s USING (position_id)
WHERE 0.6745 * abs(amount - usual_amount) > 3.5 * spread
"""

STOCK_TURNOVER_SQL = """
WITH place AS (SELECT position_id, warehouse, product FROM positions WHERE position_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY warehouse NULLS LAST, product NULLS LAST) = 1),
r AS (SELECT position_id, warehouse, product, amount, event_time,
             CAST(to_timestamp(event_time) AT TIME ZONE 'UTC' AS DATE) AS day,
             lag(amount) OVER (PARTITION BY position_id ORDER BY event_time, amount) AS previous
      FROM amounts JOIN place USING (position_id) WHERE event_time IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)),
closing AS (SELECT warehouse, product, position_id, day, amount FROM r
            QUALIFY row_number() OVER (PARTITION BY position_id, day ORDER BY event_time DESC, amount DESC) = 1),
latest AS (SELECT CAST(date_trunc('month', max(day)) + INTERVAL 1 MONTH AS DATE) AS ends FROM r),
days AS (SELECT warehouse, product, CAST(amount AS DECIMAL(18, 2)) AS amount,
                unnest(generate_series(day, coalesce(next_day, ends) - 1, INTERVAL 1 DAY)) AS day
         FROM (SELECT *, lead(day) OVER (PARTITION BY position_id ORDER BY day) AS next_day FROM closing) c, latest),
stock AS (SELECT warehouse, product, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(amount) AS DOUBLE) AS total
          FROM days GROUP BY ALL),
moved AS (SELECT warehouse, product, CAST(date_trunc('month', day) AS DATE) AS month, sum(abs(amount - previous)) AS volume
          FROM r WHERE previous IS NOT NULL GROUP BY ALL),
joined AS (SELECT s.warehouse, s.product, s.month, coalesce(volume, 0) AS movement_volume,
                  total / day(last_day(s.month)) AS average_stock
           FROM stock s LEFT JOIN moved m ON s.warehouse IS NOT DISTINCT FROM m.warehouse
                AND s.product IS NOT DISTINCT FROM m.product AND s.month = m.month)
SELECT *, CASE WHEN average_stock > 0 THEN movement_volume / average_stock END AS turnover FROM joined
"""

ABC_CLASSES_SQL = f"""
WITH turnover AS ({STOCK_TURNOVER_SQL}),
v AS (SELECT warehouse, product, CAST(sum(movement_volume) AS DECIMAL(18, 2)) AS volume FROM turnover GROUP BY ALL),
t AS (SELECT *, sum(volume) OVER (PARTITION BY warehouse) AS total,
             sum(volume) OVER (PARTITION BY warehouse ORDER BY volume DESC, product NULLS LAST
                               ROWS UNBOUNDED PRECEDING) - volume AS before FROM v)
SELECT warehouse, product, CAST(volume AS DOUBLE) AS movement_volume,
       CASE WHEN total > 0 THEN CAST(volume AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
       CASE WHEN total > 0 AND before < 0.8 * total THEN 'A' WHEN total > 0 AND before < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class FROM t
"""
