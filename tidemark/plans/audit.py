"""Checks of the raw feeds against each other: missing values, dangling references, untracked orders."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import strip_ws
from tidemark.plans.events import UNIQUE_EVENTS_CTE_SQL, unique_events
from tidemark.plans.orders import ORDER_CTES_SQL, current_orders, distinct_lines, line_net
from tidemark.sources import read_table

FEEDS = ("shoppers", "shopper_updates", "products", "web_orders", "order_lines", "web_events", "product_reviews",
         "fx_rates", "campaigns")
#: The table whose column of the same name a reference must be found in.
REFERENCES = {"product_id": "products", "order_id": "web_orders", "shopper_id": "shoppers", "campaign_code": "campaigns"}


def _unknown(feeds: dict[str, DataFrame], column: str) -> DataFrame:
    """Per feed that refers to ``column``, the rows whose value is not null and refers to nothing.

    Rows are counted per value before they are compared, so a busy account is one row.
    """
    known = feeds[REFERENCES[column]].select(column)
    if column == "shopper_id":
        known = known.unionByName(feeds["shopper_updates"].filter("op = 'I'").select(column))
    value = F.upper(strip_ws(column)) if column == "campaign_code" else F.col(column)
    used = [feed.filter(F.col(column).isNotNull()).groupBy(value.alias(column)).agg(F.count("*").alias("n"))
            .withColumn("table_name", F.lit(name))
            for name, feed in feeds.items() if column in feed.columns and name != REFERENCES[column]]
    return (reduce(DataFrame.unionByName, used).join(known, column, "left_anti")
            .groupBy("table_name").agg(F.sum("n").alias("unknown")).withColumn("column_name", F.lit(column)))


def audit_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: rows, missing values and dangling references of every column of every raw feed.

    ``unknown_count`` is null for columns that refer to no other table.
    """
    feeds = {name: read_table(spark, data_dir, name) for name in FEEDS}

    def missing(name: str, feed: DataFrame) -> DataFrame:
        counts = feed.agg(F.count("*").alias("_rows"), *(F.count_if(F.col(c).isNull()).alias(c) for c in feed.columns))
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"),
                                   F.lit(REFERENCES.get(c, name) != name).alias("_refers")) for c in feed.columns))
        return counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(cells))

    columns = reduce(DataFrame.unionByName, (missing(n, f) for n, f in feeds.items()))
    unknown = reduce(DataFrame.unionByName, (_unknown(feeds, c) for c in REFERENCES))
    return columns.join(unknown, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "row_count", "null_count",
        F.when(F.col("_refers"), F.coalesce("unknown", F.lit(0))).cast("bigint").alias("unknown_count"))


def reconcile_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: orders beside the purchases tracked on the site, with the first thing that is wrong.

    Covers every order with a tracked purchase and every order of the web and app channels,
    which should have one.
    """
    web_orders, order_lines, web_events = (read_table(spark, data_dir, t) for t in ("web_orders", "order_lines", "web_events"))
    orders = current_orders(web_orders, ["channel", "status"]).select("order_id", "channel", "status", F.lit(True).alias("_known"))
    tracked = (unique_events(web_events, ["event_type", "order_id", "value"])
               .filter((F.col("event_type") == "purchase") & F.col("order_id").isNotNull())
               .groupBy("order_id").agg(F.count("*").alias("_purchases"),
                                        F.max("value").cast("decimal(18,2)").alias("event_value")))
    lines = (distinct_lines(order_lines).filter(F.col("unit_price").isNotNull()).groupBy("order_id")
             .agg(F.round(F.sum(line_net()), 2).cast("decimal(18,2)").alias("order_value")))
    both = (orders.join(tracked, "order_id", "full")
            .filter(F.col("_purchases").isNotNull() | F.col("channel").isin("web", "app")).join(lines, "order_id", "left"))
    apart = (F.col("event_value").isNull() != F.col("order_value").isNull()) | F.coalesce(
        F.abs(F.col("event_value") - F.col("order_value")) > F.lit(Decimal("1.00")), F.lit(False))
    purchases = F.coalesce("_purchases", F.lit(0))
    outcome = (F.when(F.col("_known").isNull(), "no_order").when(purchases == 0, "no_purchase")
               .when(purchases > 1, "repeated_purchase").when(apart, "value_differs").otherwise("match"))
    return both.select("order_id", "channel", "status", purchases.alias("purchases"), "event_value", "order_value",
                       outcome.alias("outcome"))


# --- reference SQL ----------------------------------------------------------------------

RECONCILE_PURCHASES_SQL = "WITH " + ORDER_CTES_SQL + "," + UNIQUE_EVENTS_CTE_SQL + """,
bought AS (
  SELECT order_id, count(*) AS n, CAST(max(value) AS DECIMAL(18,2)) AS event_value
  FROM ev WHERE t = 'purchase' AND order_id IS NOT NULL GROUP BY order_id),
lined AS (
  SELECT order_id, CAST(round(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price * CAST(100 - discount_pct AS DECIMAL(10,0)) * 0.01), 2)
                        AS DECIMAL(18,2)) AS order_value
  FROM dlines WHERE unit_price IS NOT NULL GROUP BY order_id)
SELECT order_id, channel, st AS status, coalesce(n, 0) AS purchases, event_value, order_value,
       CASE WHEN st IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_purchase' WHEN n > 1 THEN 'repeated_purchase'
            WHEN (event_value IS NULL) <> (order_value IS NULL) OR abs(event_value - order_value) > 1 THEN 'value_differs'
            ELSE 'match' END AS outcome
FROM cur FULL JOIN bought USING (order_id) LEFT JOIN lined USING (order_id)
WHERE n IS NOT NULL OR channel IN ('web', 'app')
"""
