"""Money owed, refunded and expected: sales tax, refund rates and customer lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import month_start, status_norm, strip_ws, utc_date, utc_year
from tidemark.plans.fx import with_usd_rate
from tidemark.plans.orders import (
    ORDER_CTES_SQL, clean_lines, current_orders, distinct_lines, line_net, live_orders, order_rate_keys,
)
from tidemark.plans.revenue import VALUED_ORDERS_CTES_SQL, valued_orders
from tidemark.session import checkpoint_root
from tidemark.sources import read_table


def sales_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: sales tax owed per month, destination country, currency and tax rate.

    Returned and cancelled lines owe no tax; negative corrections reduce it. Lines are summed
    per order first, so an order is one row when the report counts them.
    """
    web_orders, order_lines, products = (read_table(spark, data_dir, t) for t in ("web_orders", "order_lines", "products"))
    rate = F.col("tax_rate").cast("decimal(6,4)")
    lines = (clean_lines(order_lines, products).filter(~status_norm("line_status").isin("returned", "cancelled"))
             .groupBy("order_id", rate.alias("tax_rate"))
             .agg(F.sum(line_net()).alias("_net"), F.sum(line_net() * rate).alias("_tax")))
    country = F.upper(strip_ws("ship_to.country"))
    orders = live_orders(web_orders, ["order_ts", "currency", "ship_to"]).select(
        "order_id", month_start("order_ts").alias("month"), F.nullif(country, F.lit("")).alias("country"), "currency")
    return lines.join(orders, "order_id").groupBy("month", "country", "currency", "tax_rate").agg(
        F.count("*").alias("orders"), F.round(F.sum("_net"), 2).cast("decimal(24,2)").alias("net_amount"),
        F.round(F.sum("_tax"), 2).cast("decimal(24,2)").alias("tax_amount"))


def refund_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: share of shipped lines later returned and the USD refunded, per month shipped and channel."""
    web_orders, order_lines, fx_rates = (read_table(spark, data_dir, t) for t in ("web_orders", "order_lines", "fx_rates"))
    orders = current_orders(web_orders, ["channel", "currency", "order_ts"]).withColumn("order_date", utc_date("order_ts"))
    orders = with_usd_rate(orders, fx_rates, keys=order_rate_keys(web_orders)).select("order_id", "channel", "usd_rate")
    lines = distinct_lines(order_lines).filter((F.col("quantity") > 0) & F.col("ship_ts").isNotNull()).select(
        "order_id", month_start("ship_ts").alias("month"), (status_norm("line_status") == "returned").alias("_returned"),
        line_net().alias("_net"))
    refunded = F.sum(F.when(F.col("_returned"), F.col("_net") * F.col("usd_rate")))
    return lines.join(orders, "order_id").groupBy("month", "channel").agg(
        F.count("*").alias("shipped_lines"), F.count_if("_returned").alias("returned_lines"),
        (F.count_if("_returned") / F.count("*")).alias("refund_rate"),
        F.coalesce(F.round(refunded, 2), F.lit(0)).cast("decimal(24,2)").alias("refunded_usd"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per shopper, USD net value to date and what the next year should bring.

    A shopper's orders of 2026 are scaled by a repeat rate learned one year earlier: what
    shoppers who last ordered in the same quarter of 2025 ordered in 2026, relative to 2025.
    Shoppers without an order in 2026 have lapsed and are expected to bring nothing.
    """
    orders = (valued_orders(spark, data_dir, ["shopper_id", "order_ts"])
              .filter(F.col("shopper_id").isNotNull() & F.col("net_usd").isNotNull())
              .withColumn("_year", utc_year("order_ts")))

    def in_year(year: int, value="order_ts"):
        return F.when(F.col("_year") == year, F.col(value))

    checkpoint_root(spark)
    shoppers = orders.groupBy("shopper_id").agg(
        F.count("*").alias("orders"), F.sum("net_usd").cast("decimal(28,2)").alias("value_usd"),
        F.count(in_year(2026)).alias("orders_2026"), F.max("order_ts").alias("last_order_ts"),
        F.count(in_year(2025)).alias("_orders_2025"), F.quarter(utc_date(F.max(in_year(2025)))).alias("_quarter_2025"),
        F.quarter(utc_date(F.max(in_year(2026)))).alias("_quarter")).checkpoint()
    # Four rows at most.
    rates = (shoppers.filter("_quarter_2025 IS NOT NULL").groupBy(F.col("_quarter_2025").alias("_quarter"))
             .agg((F.sum("orders_2026") / F.sum("_orders_2025")).alias("_rate")))
    predicted = F.when(F.col("orders_2026") == 0, F.lit(0.0)).otherwise(F.col("orders_2026") * F.col("_rate"))
    return (shoppers.join(F.broadcast(rates), "_quarter", "left").withColumn("predicted_orders", predicted)
            .select("shopper_id", "orders", "value_usd", "orders_2026", "last_order_ts", "predicted_orders",
                    (F.col("predicted_orders") * F.col("value_usd").cast("double") / F.col("orders")).alias("predicted_usd")))


# --- reference SQL ----------------------------------------------------------------------

_LINE_NET_SQL = "CAST(quantity AS DECIMAL(10,0)) * unit_price * CAST(100 - discount_pct AS DECIMAL(10,0)) * 0.01"

SALES_TAX_REPORT_SQL = "WITH " + ORDER_CTES_SQL + f"""
SELECT CAST(date_trunc('month', timezone('UTC', o.order_ts)) AS DATE) AS month,
       nullif(upper(trim(o.ship_to.country)), '') AS country, o.currency, CAST(l.tax_rate AS DECIMAL(6,4)) AS tax_rate,
       count(DISTINCT order_id) AS orders, CAST(round(sum({_LINE_NET_SQL}), 2) AS DECIMAL(24,2)) AS net_amount,
       CAST(round(sum(CAST({_LINE_NET_SQL} AS DECIMAL(18,4)) * CAST(l.tax_rate AS DECIMAL(6,4))), 2) AS DECIMAL(24,2)) AS tax_amount
FROM clean l JOIN cur o USING (order_id)
WHERE o.st <> 'cancelled' AND lower(trim(l.line_status)) NOT IN ('returned', 'cancelled')
GROUP BY 1, 2, 3, 4
"""

REFUND_RATE_BY_CHANNEL_SQL = "WITH " + ORDER_CTES_SQL + f""",
rates AS (
  SELECT currency, rate_date, arg_max(usd_per_unit, (published_ts, usd_per_unit)) AS rate
  FROM fx_rates WHERE usd_per_unit IS NOT NULL GROUP BY ALL),
rated AS (
  SELECT o.order_id, o.channel, CASE WHEN o.currency = 'USD' THEN 1 ELSE r.rate END AS usd_rate
  FROM (SELECT *, CAST(timezone('UTC', order_ts) AS DATE) AS day FROM cur) o
  ASOF LEFT JOIN rates r ON o.currency = r.currency AND o.day >= r.rate_date),
shipped AS (
  SELECT CAST(date_trunc('month', timezone('UTC', ship_ts)) AS DATE) AS month, channel,
         lower(trim(line_status)) = 'returned' AS returned,
         CAST({_LINE_NET_SQL} AS DECIMAL(18,4)) * CAST(usd_rate AS DECIMAL(18,8)) AS usd
  FROM dlines JOIN rated USING (order_id) WHERE quantity > 0 AND ship_ts IS NOT NULL)
SELECT month, channel, count(*) AS shipped_lines, count(*) FILTER (WHERE returned) AS returned_lines,
       count(*) FILTER (WHERE returned) / count(*) AS refund_rate,
       CAST(coalesce(round(sum(usd) FILTER (WHERE returned), 2), 0) AS DECIMAL(24,2)) AS refunded_usd
FROM shipped GROUP BY ALL
"""

CUSTOMER_LIFETIME_VALUE_SQL = "WITH " + VALUED_ORDERS_CTES_SQL + """,
placed AS (
  SELECT shopper_id, net_usd, order_ts, timezone('UTC', order_ts) AS placed_at FROM vusd
  WHERE shopper_id IS NOT NULL AND net_usd IS NOT NULL),
per AS (
  SELECT shopper_id, count(*) AS orders, CAST(sum(net_usd) AS DECIMAL(28,2)) AS value_usd,
         count(*) FILTER (WHERE year(placed_at) = 2026) AS orders_2026, max(order_ts) AS last_order_ts,
         count(*) FILTER (WHERE year(placed_at) = 2025) AS orders_2025,
         quarter(max(placed_at) FILTER (WHERE year(placed_at) = 2025)) AS q25, quarter(max(placed_at) FILTER (WHERE year(placed_at) = 2026)) AS q26
  FROM placed GROUP BY shopper_id),
repeats AS (SELECT q25 AS q, sum(orders_2026) / sum(orders_2025) AS rate FROM per WHERE q25 IS NOT NULL GROUP BY q25),
p AS (
  SELECT per.*, CASE WHEN orders_2026 = 0 THEN 0.0::DOUBLE ELSE orders_2026 * rate END AS predicted_orders
  FROM per LEFT JOIN repeats ON q26 = q)
SELECT shopper_id, orders, value_usd, orders_2026, last_order_ts, predicted_orders,
       predicted_orders * CAST(value_usd AS DOUBLE) / orders AS predicted_usd
FROM p
"""
