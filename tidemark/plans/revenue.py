"""Revenue reporting on current orders: daily, by dimension, per shopper and per product.

All money is exact decimal arithmetic. Per-order US-dollar values are rounded to
cents once, then summed, so every report adds up to the same figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import category_parts, month_start, strip_ws, utc_date, utc_year
from tidemark.operators import global_position, top_k_per_group
from tidemark.plans.orders import ORDER_CTES_SQL, clean_lines, line_net, live_orders, order_rate_keys, order_values
from tidemark.plans.fx import with_usd_rate
from tidemark.sources import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def valued_orders(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Non-cancelled current orders with clean lines, valued in their currency and in USD."""
    web_orders, order_lines, products, fx_rates = _tables(
        spark, data_dir, "web_orders", "order_lines", "products", "fx_rates")
    return order_values(web_orders, order_lines, products, fx_rates, cols)


def order_net_revenue_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: net merchandise value of each live order in its currency and in USD."""
    return valued_orders(spark, data_dir, ["channel", "currency"]).select(
        "order_id", "order_date", "channel", "currency", "net_amount", "usd_rate", "net_usd")


def daily_revenue_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: daily USD net order value per sales channel."""
    o = valued_orders(spark, data_dir, ["channel", "currency"])
    rated = F.col("usd_rate").isNotNull()
    return o.groupBy("order_date", "channel").agg(
        F.count(F.when(rated, F.lit(1))).cast("bigint").alias("orders"),
        F.coalesce(F.sum("net_usd"), F.lit(0)).cast("decimal(22,2)").alias("net_usd"),
        F.count(F.when(~rated, F.lit(1))).cast("bigint").alias("orders_without_rate"))


def _rated(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return valued_orders(spark, data_dir, cols).filter(F.col("usd_rate").isNotNull())


def revenue_rollup_channel_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: orders and USD value by channel and status, with channel subtotals and a total."""
    o = _rated(spark, data_dir, ["channel", "currency", "status"])
    return o.rollup("channel", "status").agg(
        (F.grouping("channel") + F.grouping("status")).cast("int").alias("grouping_level"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("net_usd").cast("decimal(22,2)").alias("net_usd")).select(
        "channel", "status", "grouping_level", "orders", "net_usd")


def revenue_cube_country_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: USD value for every ship-to country and channel combination with all subtotals."""
    o = _rated(spark, data_dir, ["channel", "currency", "ship_to"]).withColumn(
        "country", F.upper(strip_ws(F.col("ship_to.country"))))
    return o.cube("country", "channel").agg(
        F.grouping_id("country", "channel").cast("int").alias("grouping_id"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("net_usd").cast("decimal(22,2)").alias("net_usd")).select(
        "country", "channel", "grouping_id", "orders", "net_usd")


def revenue_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: local-currency net value by (order year, currency) and by currency alone."""
    web_orders, order_lines, products = _tables(spark, data_dir, "web_orders", "order_lines", "products")
    o = order_values(web_orders, order_lines, products, None, ["currency"]).withColumn(
        "order_year", F.year("order_date").cast("int"))
    return o.groupingSets([["order_year", "currency"], ["currency"]], "order_year", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("net_amount").cast("decimal(24,4)").alias("net_amount"),
        (F.grouping("order_year") == 1).alias("is_year_total")).select(
        "order_year", "currency", "orders", "net_amount", "is_year_total")


def usd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of live current orders valued in USD at their order's as-of rate.

    Lines of orders without a rate are left out. Columns: order_id, product_id,
    quantity, line_usd (exact).
    """
    web_orders, order_lines, products, fx_rates = _tables(
        spark, data_dir, "web_orders", "order_lines", "products", "fx_rates")
    orders = live_orders(web_orders, ["order_ts", "currency"]).withColumn("order_date", utc_date("order_ts"))
    orders = (with_usd_rate(orders, fx_rates, keys=order_rate_keys(web_orders))
              .filter(F.col("usd_rate").isNotNull()).select("order_id", "usd_rate"))
    lines = clean_lines(order_lines, products).select(
        "order_id", "product_id", "quantity", line_net().alias("_net"))
    return lines.join(orders, "order_id").select(
        "order_id", "product_id", "quantity", (F.col("_net") * F.col("usd_rate")).alias("line_usd"))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: USD line value per top and second category level and its share of the top level."""
    products = read_table(spark, data_dir, "products")
    cats = products.select("product_id", category_parts("category_path").alias("_parts")).select(
        "product_id", F.try_element_at("_parts", F.lit(1)).alias("top_category"),
        F.try_element_at("_parts", F.lit(2)).alias("sub_category"))
    lines = usd_lines(spark, data_dir).join(cats, "product_id")
    agg = lines.groupBy("top_category", "sub_category").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.round(F.sum("line_usd"), 2).cast("decimal(24,2)").alias("net_usd"))
    top_total = F.sum("net_usd").over(Window.partitionBy("top_category"))
    return agg.withColumn("share_of_top", F.when(top_total != 0, (F.col("net_usd") / top_total).cast("double")))


def moving_avg_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: daily USD order value and its trailing seven-calendar-day mean."""
    o = _rated(spark, data_dir, ["currency"])
    daily = o.groupBy("order_date").agg(F.sum("net_usd").alias("_usd"))
    # The calendar spans the order dates only, so it is bounded by the reporting span.
    span = daily.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("order_date"))
    filled = days.join(daily, "order_date", "left").withColumn(
        "day_usd", F.coalesce("_usd", F.lit(0)).cast("decimal(22,2)"))
    w = Window.orderBy("order_date").rowsBetween(-6, 0)
    return filled.select("order_date", "day_usd", F.avg(F.col("day_usd").cast("double")).over(w).alias("avg_7d"))


def shopper_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper: rated live orders and their total USD value."""
    o = _rated(spark, data_dir, ["shopper_id", "currency"]).filter(F.col("shopper_id").isNotNull())
    return o.groupBy("shopper_id").agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                                       F.sum("net_usd").cast("decimal(28,2)").alias("total_usd"))


def top_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the 100 shoppers with the highest total USD order value."""
    best = (shopper_spend(spark, data_dir)
            .orderBy(F.col("total_usd").desc(), F.col("shopper_id").asc()).limit(100))
    w = Window.orderBy(F.col("total_usd").desc(), F.col("shopper_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("position"), "shopper_id", "orders", "total_usd")


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the five products with the most USD net sales in each top-level category."""
    products = read_table(spark, data_dir, "products")
    tops = products.select("product_id", F.try_element_at(category_parts("category_path"), F.lit(1)).alias(
        "top_category"))
    per_product = (usd_lines(spark, data_dir).groupBy("product_id")
                   .agg(F.round(F.sum("line_usd"), 2).cast("decimal(24,2)").alias("net_usd"))
                   .join(tops, "product_id"))
    ranked = top_k_per_group(per_product, ["top_category"],
                             [F.col("net_usd").desc(), F.col("product_id").asc()], 5)
    return ranked.select("top_category", "position", "product_id", "net_usd")


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: dense rank of products by units sold within their full category path."""
    products, order_lines, web_orders = _tables(spark, data_dir, "products", "order_lines", "web_orders")
    from tidemark.plans.orders import distinct_lines
    live = live_orders(web_orders, ["status"]).select("order_id")
    units = (distinct_lines(order_lines).join(live, "order_id", "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").alias("_units")))
    parts = category_parts("category_path")
    cat = products.select("product_id", F.when(F.size(parts) > 0, F.array_join(parts, " > ")).alias("category"))
    out = cat.join(units, "product_id", "left").withColumn("units", F.coalesce("_units", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("category").orderBy(F.col("units").desc())
    return out.select("product_id", "category", "units", F.dense_rank().over(w).cast("int").alias("unit_rank"))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: median, 90th and 99th percentile of USD order value per channel (rank error 1e-4)."""
    o = _rated(spark, data_dir, ["channel", "currency"])
    q = F.percentile_approx("net_usd", [0.5, 0.9, 0.99], 10000)
    return o.groupBy("channel").agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q")).select(
        "channel", "orders", *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in
                               enumerate(["p50", "p90", "p99"])])


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: orders, shoppers and USD value of orders carrying each campaign's code in its flight."""
    campaigns = read_table(spark, data_dir, "campaigns")
    o = valued_orders(spark, data_dir, ["shopper_id", "order_ts", "currency", "campaign_code"]).withColumn(
        "_code", F.upper(strip_ws("campaign_code"))).select("order_id", "shopper_id", "order_ts", "_code", "net_usd")
    c = campaigns.select("campaign_id", "campaign_code", "start_ts", "end_ts")
    matched = o.join(c, (o["_code"] == c["campaign_code"]) & (c["start_ts"] <= o["order_ts"])
                     & (c["end_ts"].isNull() | (o["order_ts"] < c["end_ts"])))
    per = matched.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.count_distinct("shopper_id").alias("_shoppers"),
        F.sum("net_usd").alias("_usd"))
    return c.join(per, "campaign_id", "left").select(
        "campaign_id", "campaign_code", F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("_shoppers", F.lit(0)).cast("bigint").alias("shoppers"),
        F.coalesce("_usd", F.lit(0)).cast("decimal(22,2)").alias("net_usd"))


#: Recency is measured up to this instant.
RFM_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: recency, frequency and monetary quintile scores (1-5) of buying shoppers.

    Scores come from exact positions in each ordering, computed with range partitioning
    rather than a single-task window, so millions of shoppers stay parallel.
    """
    o = _rated(spark, data_dir, ["shopper_id", "order_ts", "currency"]).filter(F.col("shopper_id").isNotNull())
    as_of = F.lit(RFM_AS_OF).cast("timestamp")
    per = o.groupBy("shopper_id").agg(
        F.max("order_ts").alias("_last"), F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("net_usd").cast("decimal(28,2)").alias("monetary"))
    per = per.withColumn("recency_days", F.floor(
        (F.unix_micros(as_of) - F.unix_micros("_last")) / F.lit(86_400_000_000)).cast("int")).drop("_last")
    # The shopper count enters every score as a scalar subquery, evaluated once.
    per = per.withColumn("_n", per.select(F.count(F.lit(1))).scalar())
    shopper = F.col("shopper_id").asc()
    per = global_position(per, [F.col("recency_days").desc(), shopper], "_pr")
    per = global_position(per, [F.col("frequency").asc(), shopper], "_pf")
    per = global_position(per, [F.col("monetary").asc(), shopper], "_pm")

    def score(p: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(p) - 1) / F.col("_n"))).cast("int")

    return per.select("shopper_id", "recency_days", "frequency", "monetary",
                      score("_pr").alias("r_score"), score("_pf").alias("f_score"), score("_pm").alias("m_score")
                      ).withColumn("rfm", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

#: Valued orders: live current orders with clean lines, net amount and as-of USD rate.
VALUED_ORDERS_CTES_SQL = ORDER_CTES_SQL + """,
net AS (
  SELECT order_id, CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price * CAST(100 - discount_pct AS DECIMAL(10,0))
                            * 0.01) AS DECIMAL(18,4)) AS net_amount
  FROM clean GROUP BY order_id),
rates AS (
  SELECT currency, rate_date, arg_max(usd_per_unit, (published_ts, usd_per_unit)) AS r
  FROM fx_rates WHERE usd_per_unit IS NOT NULL GROUP BY ALL),
o AS (
  SELECT c.order_id, c.shopper_id, c.order_ts, CAST(timezone('UTC', c.order_ts) AS DATE) AS order_date,
         c.channel, c.currency, c.st AS status, n.net_amount
  FROM cur c JOIN net n USING (order_id) WHERE c.st <> 'cancelled'),
valued AS (
  SELECT o.*, CAST(CASE WHEN o.currency = 'USD' THEN 1 ELSE rates.r END AS DECIMAL(18,8)) AS usd_rate
  FROM o ASOF LEFT JOIN rates ON o.currency = rates.currency AND o.order_date >= rates.rate_date),
vusd AS (SELECT *, CAST(round(net_amount * usd_rate, 2) AS DECIMAL(18,2)) AS net_usd FROM valued)
"""

ORDER_NET_REVENUE_USD_SQL = "WITH " + VALUED_ORDERS_CTES_SQL + """
SELECT order_id, order_date, channel, currency, net_amount, usd_rate, net_usd FROM vusd
"""

DAILY_REVENUE_USD_SQL = "WITH " + VALUED_ORDERS_CTES_SQL + """
SELECT order_date, channel, CAST(count(usd_rate) AS BIGINT) AS orders,
       CAST(coalesce(sum(net_usd), 0) AS DECIMAL(22,2)) AS net_usd,
       CAST(count(*) - count(usd_rate) AS BIGINT) AS orders_without_rate
FROM vusd GROUP BY ALL
"""

TOP_SHOPPERS_SQL = "WITH " + VALUED_ORDERS_CTES_SQL + """,
per AS (
  SELECT shopper_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(net_usd) AS DECIMAL(28,2)) AS total_usd
  FROM vusd WHERE usd_rate IS NOT NULL AND shopper_id IS NOT NULL GROUP BY shopper_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_usd DESC, shopper_id) AS INTEGER) AS position,
         shopper_id, orders, total_usd FROM per)
WHERE position <= 100
"""

REVENUE_ROLLUP_CHANNEL_STATUS_SQL = "WITH " + VALUED_ORDERS_CTES_SQL + """
SELECT channel, status, CAST(grouping(channel) + grouping(status) AS INTEGER) AS grouping_level,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(net_usd) AS DECIMAL(22,2)) AS net_usd
FROM vusd WHERE usd_rate IS NOT NULL
GROUP BY ROLLUP (channel, status)
"""

REVENUE_CUBE_COUNTRY_CHANNEL_SQL = "WITH " + VALUED_ORDERS_CTES_SQL + """,
c AS (
  SELECT v.*, upper(trim(cur.ship_to.country)) AS country FROM vusd v JOIN cur USING (order_id)
  WHERE v.usd_rate IS NOT NULL)
SELECT country, channel, CAST(2 * grouping(country) + grouping(channel) AS INTEGER) AS grouping_id,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(net_usd) AS DECIMAL(22,2)) AS net_usd
FROM c GROUP BY CUBE (country, channel)
"""

REVENUE_GROUPING_SETS_SQL = "WITH " + VALUED_ORDERS_CTES_SQL + """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, currency, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(net_amount) AS DECIMAL(24,4)) AS net_amount, grouping(year(order_date)) = 1 AS is_year_total
FROM vusd GROUP BY GROUPING SETS ((year(order_date), currency), (currency))
"""

#: Clean lines of live current orders with the order's rate and the product's category parts.
USD_LINES_CTES_SQL = VALUED_ORDERS_CTES_SQL + """,
cats AS (
  SELECT product_id,
         list_filter(list_transform(string_split_regex(category_path, '[>/]'), lambda x: lower(trim(x))), lambda x: x <> '')
           AS parts
  FROM products),
ul AS (
  SELECT l.product_id, l.quantity,
         CAST(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * CAST(100 - l.discount_pct AS DECIMAL(10,0)) * 0.01
              AS DECIMAL(18,4)) * v.usd_rate AS line_usd
  FROM clean l JOIN valued v USING (order_id) WHERE v.usd_rate IS NOT NULL)
"""

CATEGORY_REVENUE_SHARE_SQL = "WITH " + USD_LINES_CTES_SQL + """,
agg AS (
  SELECT c.parts[1] AS top_category, c.parts[2] AS sub_category, CAST(sum(ul.quantity) AS BIGINT) AS units,
         CAST(round(sum(ul.line_usd), 2) AS DECIMAL(24,2)) AS net_usd
  FROM ul JOIN cats c USING (product_id) GROUP BY ALL)
SELECT *, CASE WHEN sum(net_usd) OVER (PARTITION BY top_category) <> 0
          THEN CAST(net_usd AS DOUBLE) / CAST(sum(net_usd) OVER (PARTITION BY top_category) AS DOUBLE) END
          AS share_of_top
FROM agg
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = "WITH " + USD_LINES_CTES_SQL + """,
per AS (
  SELECT ul.product_id, c.parts[1] AS top_category, CAST(round(sum(ul.line_usd), 2) AS DECIMAL(24,2)) AS net_usd
  FROM ul JOIN cats c USING (product_id) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY top_category ORDER BY net_usd DESC, product_id) AS position FROM per)
SELECT top_category, CAST(position AS INTEGER) AS position, product_id, net_usd FROM r WHERE position <= 5
"""

PRODUCT_RANK_IN_CATEGORY_SQL = "WITH " + ORDER_CTES_SQL + """,
units AS (
  SELECT l.product_id, sum(l.quantity) AS u FROM dlines l JOIN cur c USING (order_id)
  WHERE c.st <> 'cancelled' GROUP BY l.product_id),
p AS (
  SELECT product_id,
         nullif(array_to_string(list_filter(list_transform(string_split_regex(category_path, '[>/]'),
                                                           lambda x: lower(trim(x))), lambda x: x <> ''), ' > '), '')
           AS category
  FROM products)
SELECT p.product_id, p.category, CAST(coalesce(u.u, 0) AS BIGINT) AS units,
       CAST(dense_rank() OVER (PARTITION BY p.category ORDER BY coalesce(u.u, 0) DESC) AS INTEGER) AS unit_rank
FROM p LEFT JOIN units u USING (product_id)
"""

CAMPAIGN_PERFORMANCE_SQL = "WITH " + VALUED_ORDERS_CTES_SQL + """,
m AS (
  SELECT k.campaign_id, v.order_id, v.shopper_id, v.net_usd
  FROM vusd v JOIN cur c USING (order_id)
  JOIN campaigns k ON upper(trim(c.campaign_code)) = k.campaign_code AND k.start_ts <= v.order_ts
   AND (k.end_ts IS NULL OR v.order_ts < k.end_ts))
SELECT k.campaign_id, k.campaign_code, CAST(count(m.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT m.shopper_id) AS BIGINT) AS shoppers,
       CAST(coalesce(sum(m.net_usd), 0) AS DECIMAL(22,2)) AS net_usd
FROM campaigns k LEFT JOIN m USING (campaign_id) GROUP BY k.campaign_id, k.campaign_code
"""

MOVING_AVG_DAILY_REVENUE_SQL = "WITH " + VALUED_ORDERS_CTES_SQL + """,
d AS (SELECT order_date, sum(net_usd) AS s FROM vusd WHERE usd_rate IS NOT NULL GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
        FROM d),
f AS (SELECT cal.order_date, CAST(coalesce(d.s, 0) AS DECIMAL(22,2)) AS day_usd FROM cal LEFT JOIN d USING (order_date))
SELECT order_date, day_usd,
       avg(CAST(day_usd AS DOUBLE)) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM f
"""

RFM_SCORES_SQL = "WITH " + VALUED_ORDERS_CTES_SQL + """,
per AS (
  SELECT shopper_id,
         CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(order_ts))) / 86400000000)
              AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(net_usd) AS DECIMAL(28,2)) AS monetary
  FROM vusd WHERE shopper_id IS NOT NULL AND net_usd IS NOT NULL GROUP BY shopper_id),
pos AS (
  SELECT *, row_number() OVER (ORDER BY recency_days DESC, shopper_id) AS pr,
         row_number() OVER (ORDER BY frequency, shopper_id) AS pf,
         row_number() OVER (ORDER BY monetary, shopper_id) AS pm, count(*) OVER () AS n
  FROM per),
s AS (
  SELECT shopper_id, recency_days, frequency, monetary,
         CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER) AS m_score
  FROM pos)
SELECT *, r_score * 100 + f_score * 10 + m_score AS rfm FROM s
"""
