"""Shopper loyalty: order history, monthly cohorts and activity across years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import month_start, utc_date, utc_year
from tidemark.plans.orders import ORDER_CTES_SQL as _ORDER_CTES
from tidemark.plans.orders import live_orders
from tidemark.plans.revenue import VALUED_ORDERS_CTES_SQL as _VALUED
from tidemark.plans.revenue import valued_orders
from tidemark.sources import read_table


def order_history(orders: DataFrame) -> DataFrame:
    """Each order of (shopper_id, order_id, order_ts, net_usd) within its shopper's history.

    A busy account would be one task in a window by shopper. Its orders are numbered and summed
    per day instead, and a summary with one row per shopper and day carries totals and the last
    order forward. Spend is ranked the same way, by the magnitude of the amount.
    """
    day, size = utc_date("order_ts"), F.signum("net_usd") * F.floor(F.log2(F.abs("net_usd") + 1) * 16)
    orders = orders.withColumns({"_day": day, "_size": size.cast("int")})
    last = F.struct("order_ts", "order_id", "net_usd")
    earlier = Window.partitionBy("shopper_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (orders.groupBy("shopper_id", "_day").agg(F.count("*").alias("_n"), F.sum("net_usd").alias("_usd"), F.max(last).alias("_last"))
            .select("shopper_id", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                    F.sum("_usd").over(earlier).alias("_usd_before"), F.last("_last").over(earlier).alias("_previous")))
    amounts = orders.select("shopper_id", "_size", "net_usd").distinct()
    larger = Window.partitionBy("shopper_id").orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (amounts.groupBy("shopper_id", "_size").agg(F.count("*").alias("_n"))
             .select("shopper_id", "_size", F.coalesce(F.sum("_n").over(larger), F.lit(0)).alias("_larger")))

    w = Window.partitionBy("shopper_id", "_day").orderBy("order_ts", "order_id")
    alike = Window.partitionBy("shopper_id", "_size").orderBy(F.desc("net_usd"))
    previous = F.coalesce(F.lag(last).over(w), F.col("_previous"))
    placed = orders.join(days, ["shopper_id", "_day"]).join(sizes, ["shopper_id", "_size"]).withColumn("_p", previous)
    return placed.select(
        "shopper_id", "order_id", "order_ts", "net_usd",
        (F.col("_before") + F.row_number().over(w)).cast("int").alias("order_seq"),
        (F.coalesce("_usd_before", F.lit(0)) + F.sum("net_usd").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .cast("decimal(28,2)").alias("running_usd"),
        F.col("_p.net_usd").alias("prev_usd"),
        ((F.unix_micros("order_ts") - F.unix_micros("_p.order_ts")) / F.lit(86_400_000_000.0)).alias("days_since_prev"),
        (F.col("_larger") + F.dense_rank().over(alike)).cast("int").alias("spend_rank"))


def shopper_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: each shopper's orders in time order with sequence, running spend, gaps and spend rank."""
    return order_history(valued_orders(spark, data_dir, ["shopper_id", "order_ts", "currency"]).filter(
        F.col("shopper_id").isNotNull() & F.col("net_usd").isNotNull()).select("shopper_id", "order_id", "order_ts", "net_usd"))


def _shopper_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return (live_orders(read_table(spark, data_dir, "web_orders"), ["shopper_id", "order_ts"])
            .filter(F.col("shopper_id").isNotNull()).select("order_id", "shopper_id", "order_ts"))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per first-order month cohort, shoppers ordering again in each following month."""
    months = _shopper_orders(spark, data_dir).select("shopper_id", month_start("order_ts").alias("m")).distinct()
    cohorts = months.groupBy("shopper_id").agg(F.min("m").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(cohorts, "shopper_id")
              .withColumn("month_offset", F.months_between("m", "cohort_month").cast("int"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_shoppers")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", F.col("active_shoppers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        (F.col("active_shoppers") / F.col("cohort_size")).cast("double").alias("retention"))


def activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper with live orders: in_2025, in_2026 and the latest order time.

    One aggregation answers the union, intersection and difference of the yearly
    shopper sets at once, with a single shuffle instead of one per set operation.
    """
    o = _shopper_orders(spark, data_dir).withColumn("_y", utc_year("order_ts"))
    return o.groupBy("shopper_id").agg(
        F.max(F.col("_y") == 2025).alias("in_2025"), F.max(F.col("_y") == 2026).alias("in_2026"),
        F.max("order_ts").alias("last_order_ts"))


def shoppers_active_both_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: shoppers with a live order in 2025 and also in 2026."""
    a = activity_by_year(spark, data_dir)
    return a.filter(F.col("in_2025") & F.col("in_2026")).select("shopper_id")


def shoppers_active_either_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: shoppers with a live order in 2025 or 2026, with the years they were active."""
    a = activity_by_year(spark, data_dir)
    return a.filter(F.col("in_2025") | F.col("in_2026")).select("shopper_id", "in_2025", "in_2026")


def shoppers_lapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: shoppers active in 2025 without a live order in 2026."""
    a = activity_by_year(spark, data_dir)
    return a.filter(F.col("in_2025") & ~F.col("in_2026")).select("shopper_id", "last_order_ts")


# --- reference SQL (DuckDB) -----------------------------------------------------------------

#: Live current orders of known shoppers.
SHOPPER_ORDERS_CTES_SQL = _ORDER_CTES + """,
so AS (SELECT order_id, shopper_id, order_ts FROM cur WHERE st <> 'cancelled' AND shopper_id IS NOT NULL),
act AS (
  SELECT shopper_id, bool_or(year(timezone('UTC', order_ts)) = 2025) AS in_2025,
         bool_or(year(timezone('UTC', order_ts)) = 2026) AS in_2026, max(order_ts) AS last_order_ts
  FROM so GROUP BY shopper_id)
"""

SHOPPERS_ACTIVE_BOTH_YEARS_SQL = "WITH " + SHOPPER_ORDERS_CTES_SQL + """
SELECT shopper_id FROM act WHERE in_2025 AND in_2026
"""

SHOPPERS_ACTIVE_EITHER_YEAR_SQL = "WITH " + SHOPPER_ORDERS_CTES_SQL + """
SELECT shopper_id, in_2025, in_2026 FROM act WHERE in_2025 OR in_2026
"""

SHOPPERS_LAPSED_SQL = "WITH " + SHOPPER_ORDERS_CTES_SQL + """
SELECT shopper_id, last_order_ts FROM act WHERE in_2025 AND NOT in_2026
"""

MONTHLY_COHORT_RETENTION_SQL = "WITH " + SHOPPER_ORDERS_CTES_SQL + """,
m AS (SELECT DISTINCT shopper_id, CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) AS month FROM so),
c AS (SELECT shopper_id, min(month) AS cohort_month FROM m GROUP BY shopper_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL),
a AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
         count(*) AS active_shoppers
  FROM m JOIN c USING (shopper_id) GROUP BY ALL)
SELECT a.cohort_month, a.month_offset, CAST(a.active_shoppers AS BIGINT) AS active_shoppers,
       CAST(sz.cohort_size AS BIGINT) AS cohort_size, a.active_shoppers / sz.cohort_size AS retention
FROM a JOIN sz USING (cohort_month)
"""

SHOPPER_ORDER_HISTORY_SQL = "WITH " + _VALUED + """
SELECT shopper_id, order_id, order_ts, net_usd,
       CAST(row_number() OVER (PARTITION BY shopper_id ORDER BY order_ts, order_id) AS INTEGER) AS order_seq,
       CAST(sum(net_usd) OVER (PARTITION BY shopper_id ORDER BY order_ts, order_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_usd,
       lag(net_usd) OVER (PARTITION BY shopper_id ORDER BY order_ts, order_id) AS prev_usd,
       (epoch_us(order_ts) - epoch_us(lag(order_ts) OVER (PARTITION BY shopper_id ORDER BY order_ts, order_id)))
         / 86400000000.0 AS days_since_prev,
       CAST(dense_rank() OVER (PARTITION BY shopper_id ORDER BY net_usd DESC) AS INTEGER) AS spend_rank
FROM vusd WHERE shopper_id IS NOT NULL AND net_usd IS NOT NULL
"""
