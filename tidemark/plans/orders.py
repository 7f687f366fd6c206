"""Order headers and lines: current versions, clean lines and order-level checks.

Order headers arrive as versions (one row per status change, out of order, with
copies). Everything downstream works from the *current* version of each order,
chosen in one map-side-combined aggregation per order id.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import status_norm, status_rank, utc_date
from tidemark.operators import latest_by
from tidemark.plans.fx import with_usd_rate
from tidemark.session import table_dir
from tidemark.sources import read_table

ORDER_COLUMNS = ["shopper_id", "order_ts", "updated_ts", "status", "channel", "currency",
                 "order_total", "shipping_fee", "campaign_code"]
#: Decides between versions equal in updated_ts and status, identically in every job.
VERSION_TIEBREAK = ["shopper_id", "order_ts", "channel", "currency", "order_total", "shipping_fee", "campaign_code"]


def order_versions(web_orders: DataFrame) -> DataFrame:
    """Order versions with the status normalized and its lifecycle rank in ``_rank``."""
    return (web_orders.withColumn("status", status_norm("status"))
            .withColumn("_rank", status_rank("status")))


def current_orders(web_orders: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per order_id: the version with the greatest updated_ts, ties by later status."""
    cols = cols or ORDER_COLUMNS
    return latest_by(order_versions(web_orders), ["order_id"], ["updated_ts", "_rank"], cols=cols,
                     tiebreak=VERSION_TIEBREAK)


def live_orders(web_orders: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Current orders whose status is not cancelled."""
    cols = list(dict.fromkeys((cols or ORDER_COLUMNS) + ["status"]))
    return current_orders(web_orders, cols).filter(F.col("status") != "cancelled")


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with each (order_id, line_no) once; copies are equal in every column."""
    return order_lines.dropDuplicates(["order_id", "line_no"])


def clean_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with a catalog product, a price and a non-zero quantity.

    The catalog is bounded (it does not grow beyond one unit of data), so the
    semi-join against its ids is broadcast by Spark's size-checked join selection.
    """
    lines = distinct_lines(order_lines).filter(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull() & (F.col("quantity") != 0))
    return lines.join(products.select("product_id"), "product_id", "left_semi")


def line_net(quantity="quantity", unit_price="unit_price", discount_pct="discount_pct") -> Column:
    """quantity × unit_price × (100 − discount_pct) / 100 as an exact decimal(18,4)."""
    q = F.col(quantity).cast("decimal(10,0)")
    keep = (F.lit(100) - F.col(discount_pct)).cast("decimal(10,0)")
    return (q * F.col(unit_price) * keep * F.lit(Decimal("0.01"))).cast("decimal(18,4)")


def order_values(web_orders: DataFrame, order_lines: DataFrame, products: DataFrame,
                 fx_rates: DataFrame | None, cols: list[str] | None = None) -> DataFrame:
    """Non-cancelled current orders with at least one clean line and their net value.

    Columns: order_id, the requested order columns, order_date (UTC), net_amount
    (exact, tax excluded) and, when ``fx_rates`` is given, usd_rate and net_usd
    (rounded half-up to cents, null without a rate).
    """
    cols = list(dict.fromkeys((cols or ["shopper_id", "order_ts", "channel", "currency"])
                              + ["order_ts", "currency", "status"]))
    orders = live_orders(web_orders, cols).withColumn("order_date", utc_date("order_ts"))
    net = (clean_lines(order_lines, products).groupBy("order_id")
           .agg(F.sum(line_net()).cast("decimal(18,4)").alias("net_amount")))
    valued = orders.join(net, "order_id")
    if fx_rates is None:
        return valued
    valued = with_usd_rate(valued, fx_rates, keys=order_rate_keys(web_orders))
    return valued.withColumn(
        "net_usd", F.round(F.col("net_amount") * F.col("usd_rate"), 2).cast("decimal(18,2)"))


def order_rate_keys(web_orders: DataFrame) -> DataFrame:
    """Every (currency, UTC order day) of any order version: the days a rate may be needed."""
    return web_orders.select("currency", utc_date("order_ts").alias("day"))


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# --- current-order table -------------------------------------------------------------

def current_order_table(web_orders: DataFrame) -> DataFrame:
    """Current version per order plus the number of distinct (updated_ts, status) versions."""
    v = order_versions(web_orders)
    cols = ORDER_COLUMNS
    out = v.groupBy("order_id").agg(
        F.max_by(F.struct(*cols), F.struct("updated_ts", "_rank", F.struct(*VERSION_TIEBREAK))).alias("_row"),
        F.count_distinct("updated_ts", "status").alias("version_count"))
    return out.select("order_id", *[F.col("_row")[c].alias(c) for c in cols],
                      F.col("version_count").cast("bigint"))


def write_keyed(df: DataFrame, path: str, key: str) -> None:
    """Overwrite ``path`` with ``df`` clustered by ``key`` so reruns replace, never append."""
    df.repartition(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: merge order versions into the current-order table keyed by order_id and write it."""
    (web_orders,) = _read(spark, data_dir, "web_orders")
    out = current_order_table(web_orders).select(
        "order_id", "shopper_id", "order_ts", "updated_ts", "status", "channel", "currency",
        "order_total", "shipping_fee", "campaign_code", "version_count")
    path = table_dir(spark, "orders_current", data_dir, "orders_current")
    write_keyed(out, path, "order_id")
    return spark.read.parquet(path)


# --- orders and their lines ----------------------------------------------------------

def _order_header(web_orders: DataFrame) -> DataFrame:
    return current_orders(web_orders, ["shopper_id", "order_ts", "status"]).select(
        "order_id", "shopper_id", "order_ts", "status")


def orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: current orders having at least one order line."""
    web_orders, order_lines = _read(spark, data_dir, "web_orders", "order_lines")
    return _order_header(web_orders).join(order_lines.select("order_id"), "order_id", "left_semi")


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: current orders without any order line."""
    web_orders, order_lines = _read(spark, data_dir, "web_orders", "order_lines")
    return _order_header(web_orders).join(order_lines.select("order_id"), "order_id", "left_anti")


def order_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: every order with its distinct line count and units, zero when it has no lines."""
    web_orders, order_lines = _read(spark, data_dir, "web_orders", "order_lines")
    orders = web_orders.select("order_id").distinct()
    per_order = (distinct_lines(order_lines).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units")))
    return orders.join(per_order, "order_id", "left").select(
        "order_id", F.coalesce("_lines", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("units"))


def lines_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: distinct order lines whose product is missing or not in the catalog."""
    order_lines, products = _read(spark, data_dir, "order_lines", "products")
    known = products.select("product_id", F.lit(True).alias("_known"))
    lines = distinct_lines(order_lines).join(known, "product_id", "left")
    return lines.filter(F.col("_known").isNull()).select(
        "order_id", "line_no", "product_id", "quantity", "unit_price")


def _order_dates(web_orders: DataFrame) -> DataFrame:
    """order_ts and currency per order_id (equal in every version of an order)."""
    return web_orders.groupBy("order_id").agg(F.min("order_ts").alias("order_ts"),
                                              F.min("currency").alias("currency"))


def discounted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: clean lines of orders placed 2025-07-01..2025-12-31 with a 10-25 % discount."""
    order_lines, web_orders, products = _read(spark, data_dir, "order_lines", "web_orders", "products")
    lines = clean_lines(order_lines, products).filter(F.col("discount_pct").between(10, 25))
    orders = (_order_dates(web_orders).withColumn("order_date", utc_date("order_ts"))
              .filter(F.col("order_date").between(F.lit("2025-07-01").cast("date"), F.lit("2025-12-31").cast("date")))
              .select("order_id", "order_date"))
    return lines.join(orders, "order_id").select(
        "order_id", "line_no", "product_id", "order_date", "quantity", "unit_price", "discount_pct",
        line_net().alias("net_amount"))


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: quantities, amounts, mean discount and distinct products per line status and currency."""
    order_lines, web_orders, products = _read(spark, data_dir, "order_lines", "web_orders", "products")
    lines = clean_lines(order_lines, products).join(_order_dates(web_orders).select("order_id", "currency"),
                                                      "order_id")
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return (lines.withColumn("line_status", status_norm("line_status"))
            .groupBy("line_status", "currency")
            .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum(gross).cast("decimal(22,2)").alias("gross_amount"),
                 F.sum(line_net()).cast("decimal(24,4)").alias("net_amount"),
                 F.avg("discount_pct").cast("double").alias("avg_discount_pct"),
                 F.count_distinct("product_id").cast("bigint").alias("distinct_products"),
                 F.count_distinct("order_id").cast("bigint").alias("distinct_orders")))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: current orders whose charged total is more than 1.00 off lines + tax + shipping."""
    web_orders, order_lines = _read(spark, data_dir, "web_orders", "order_lines")
    orders = current_orders(web_orders, ["currency", "status", "order_total", "shipping_fee"]).filter(
        F.col("order_total").isNotNull())
    taxed = line_net() * (F.lit(1) + F.col("tax_rate").cast("decimal(10,4)"))
    lines = (distinct_lines(order_lines).filter(F.col("unit_price").isNotNull())
             .groupBy("order_id").agg(F.sum(taxed).alias("_lines")))
    expected = F.round(F.col("shipping_fee") + F.coalesce(F.col("_lines").cast("decimal(28,8)"), F.lit(0)), 2).cast("decimal(18,2)")
    out = (orders.join(lines, "order_id", "left")
           .withColumn("expected_total", expected)
           .withColumn("difference", (F.col("order_total") - F.col("expected_total")).cast("decimal(18,2)")))
    return out.filter(F.abs("difference") > F.lit(Decimal("1.00"))).select(
        "order_id", "currency", "status", "order_total", "expected_total", "difference")


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: time each order spent in each status before its next version."""
    (web_orders,) = _read(spark, data_dir, "web_orders")
    versions = order_versions(web_orders).select("order_id", "updated_ts", "status", "_rank").distinct()
    w = Window.partitionBy("order_id").orderBy("updated_ts", "_rank")
    nxt = versions.withColumn("next_status", F.lead("status").over(w)).withColumn(
        "left_ts", F.lead("updated_ts").over(w))
    return nxt.filter(F.col("left_ts").isNotNull()).select(
        "order_id", "status", F.col("updated_ts").alias("entered_ts"), "next_status", "left_ts",
        ((F.unix_micros("left_ts") - F.unix_micros("updated_ts")) / F.lit(1_000_000.0)).alias("seconds"))


# --- ingest of order lines -----------------------------------------------------------

def classify_lines(order_lines: DataFrame, web_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with ``reason``: the first rule they break, null for valid lines."""
    known_orders = web_orders.select("order_id").distinct().withColumn("_order_ok", F.lit(True))
    known_products = products.select("product_id", F.lit(True).alias("_product_ok"))
    lines = (distinct_lines(order_lines).join(known_orders, "order_id", "left")
             .join(known_products, "product_id", "left"))
    reason = (F.when(F.col("_order_ok").isNull(), "unknown_order")
              .when(F.col("_product_ok").isNull(), "unknown_product")
              .when(F.col("unit_price").isNull(), "missing_price")
              .when(F.col("quantity") == 0, "zero_quantity"))
    return lines.withColumn("reason", reason).drop("_order_ok", "_product_ok")


def ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: validate raw order lines, write the clean table and the quarantine, return the clean lines."""
    order_lines, products, web_orders = _read(spark, data_dir, "order_lines", "products", "web_orders")
    checked = classify_lines(order_lines, web_orders, products).persist()
    try:
        clean_path = table_dir(spark, "ingest_order_lines", data_dir, "order_lines_clean")
        bad_path = table_dir(spark, "ingest_order_lines", data_dir, "order_lines_quarantine")
        (checked.filter(F.col("reason").isNotNull())
         .select("order_id", "line_no", "product_id", "quantity", "unit_price", "reason")
         .write.mode("overwrite").parquet(bad_path))
        clean = checked.filter(F.col("reason").isNull()).select(
            "order_id", "line_no", "product_id", "quantity", "unit_price", "discount_pct", "tax_rate",
            status_norm("line_status").alias("line_status"), "ship_ts", line_net().alias("net_amount"))
        write_keyed(clean, clean_path, "order_id")
    finally:
        checked.unpersist()
    return spark.read.parquet(clean_path)


# --- reference SQL (DuckDB) stating what the order jobs return -------------------------------

#: Shared CTEs: order versions with lifecycle rank, current orders, distinct and clean lines.
ORDER_CTES_SQL = """
versions AS (
  SELECT *, lower(trim(status)) AS st,
         CASE lower(trim(status)) WHEN 'placed' THEN 1 WHEN 'paid' THEN 2 WHEN 'shipped' THEN 3
           WHEN 'delivered' THEN 4 WHEN 'returned' THEN 5 WHEN 'cancelled' THEN 6 ELSE 0 END AS rk
  FROM web_orders),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC, rk DESC,
      shopper_id DESC NULLS LAST, order_ts DESC NULLS LAST, channel DESC NULLS LAST, currency DESC NULLS LAST,
      order_total DESC NULLS LAST, shipping_fee DESC NULLS LAST, campaign_code DESC NULLS LAST) AS rn
    FROM versions)
  WHERE rn = 1),
dlines AS (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines),
clean AS (
  SELECT * FROM dlines
  WHERE product_id IN (SELECT product_id FROM products) AND unit_price IS NOT NULL AND quantity <> 0)
"""

ORDERS_WITH_LINES_SQL = "WITH " + ORDER_CTES_SQL + """
SELECT order_id, shopper_id, order_ts, st AS status FROM cur
WHERE order_id IN (SELECT order_id FROM order_lines)
"""

ORDERS_WITHOUT_LINES_SQL = "WITH " + ORDER_CTES_SQL + """
SELECT order_id, shopper_id, order_ts, st AS status FROM cur
WHERE order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
"""

ORDER_LINE_COUNTS_SQL = "WITH " + ORDER_CTES_SQL + """
SELECT o.order_id, CAST(count(l.line_no) AS BIGINT) AS line_count,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
FROM (SELECT DISTINCT order_id FROM web_orders) o LEFT JOIN dlines l USING (order_id)
GROUP BY o.order_id
"""

LINES_UNKNOWN_PRODUCTS_SQL = "WITH " + ORDER_CTES_SQL + """
SELECT order_id, line_no, product_id, quantity, unit_price FROM dlines
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
"""

DISCOUNTED_LINES_SQL = "WITH " + ORDER_CTES_SQL + """
SELECT l.order_id, l.line_no, l.product_id, o.order_date, l.quantity, l.unit_price, l.discount_pct,
       CAST(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * CAST(100 - l.discount_pct AS DECIMAL(10,0)) * 0.01
            AS DECIMAL(18,4)) AS net_amount
FROM clean l
JOIN (SELECT order_id, CAST(timezone('UTC', min(order_ts)) AS DATE) AS order_date FROM web_orders GROUP BY order_id) o
  USING (order_id)
WHERE l.discount_pct BETWEEN 10 AND 25 AND o.order_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
"""

PRICING_SUMMARY_SQL = "WITH " + ORDER_CTES_SQL + """
SELECT lower(trim(l.line_status)) AS line_status, o.currency,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price) AS DECIMAL(22,2)) AS gross_amount,
       CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * CAST(100 - l.discount_pct AS DECIMAL(10,0)) * 0.01)
            AS DECIMAL(24,4)) AS net_amount,
       avg(l.discount_pct) AS avg_discount_pct,
       CAST(count(DISTINCT l.product_id) AS BIGINT) AS distinct_products,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS distinct_orders
FROM clean l JOIN (SELECT order_id, min(currency) AS currency FROM web_orders GROUP BY order_id) o USING (order_id)
GROUP BY ALL
"""

ORDER_TOTAL_MISMATCHES_SQL = "WITH " + ORDER_CTES_SQL + """,
per AS (
  SELECT order_id, sum(CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * CAST(100 - discount_pct AS DECIMAL(10,0))
                       * 0.01 AS DECIMAL(18,4)) * (1 + CAST(tax_rate AS DECIMAL(10,4)))) AS s
  FROM dlines WHERE unit_price IS NOT NULL GROUP BY order_id),
x AS (
  SELECT c.order_id, c.currency, c.st AS status, c.order_total,
         CAST(round(c.shipping_fee + coalesce(p.s, 0), 2) AS DECIMAL(18,2)) AS expected_total
  FROM cur c LEFT JOIN per p USING (order_id) WHERE c.order_total IS NOT NULL)
SELECT *, CAST(order_total - expected_total AS DECIMAL(18,2)) AS difference FROM x
WHERE abs(order_total - expected_total) > 1.00
"""

ORDERS_CURRENT_SQL = "WITH " + ORDER_CTES_SQL + """,
vc AS (SELECT order_id, count(DISTINCT (updated_ts, st)) AS version_count FROM versions GROUP BY order_id)
SELECT c.order_id, c.shopper_id, c.order_ts, c.updated_ts, c.st AS status, c.channel, c.currency, c.order_total,
       c.shipping_fee, c.campaign_code, CAST(vc.version_count AS BIGINT) AS version_count
FROM cur c JOIN vc USING (order_id)
"""

ORDER_STATUS_DURATIONS_SQL = "WITH " + ORDER_CTES_SQL + """,
dv AS (SELECT DISTINCT order_id, updated_ts, st, rk FROM versions),
nx AS (
  SELECT *, lead(st) OVER w AS next_status, lead(updated_ts) OVER w AS left_ts
  FROM dv WINDOW w AS (PARTITION BY order_id ORDER BY updated_ts, rk))
SELECT order_id, st AS status, updated_ts AS entered_ts, next_status, left_ts,
       (epoch_us(left_ts) - epoch_us(updated_ts)) / 1e6 AS seconds
FROM nx WHERE left_ts IS NOT NULL
"""

INGEST_ORDER_LINES_SQL = "WITH " + ORDER_CTES_SQL + """
SELECT order_id, line_no, product_id, quantity, unit_price, discount_pct, tax_rate,
       lower(trim(line_status)) AS line_status, ship_ts,
       CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * CAST(100 - discount_pct AS DECIMAL(10,0)) * 0.01
            AS DECIMAL(18,4)) AS net_amount
FROM clean WHERE order_id IN (SELECT order_id FROM web_orders)
"""
