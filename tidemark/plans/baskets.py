"""Market-basket pairs with support, confidence and lift.

Pairs are only formed from products that are themselves in at least ``min_together``
baskets (a pair can never be more frequent than either product), which prunes the
per-basket pair generation before the self-join on order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.orders import distinct_lines, live_orders
from tidemark.sources import read_table


def baskets(web_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """(order_id, product_id) for live current orders and their positive-quantity lines."""
    live = live_orders(web_orders, ["status"]).select("order_id")
    return (distinct_lines(order_lines)
            .filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
            .join(live, "order_id", "left_semi")
            .select("order_id", "product_id").distinct())


def product_pairs(items: DataFrame, min_together: int = 5) -> DataFrame:
    """Product pairs a < b found together in at least ``min_together`` baskets."""
    n = items.select(F.count_distinct("order_id")).scalar()
    item_counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    frequent = item_counts.filter(F.col("_n") >= min_together)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    together = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
                .filter(F.col("together") >= min_together))
    ca = frequent.select(F.col("product_id").alias("product_a"), F.col("_n").alias("_na"))
    cb = frequent.select(F.col("product_id").alias("product_b"), F.col("_n").alias("_nb"))
    out = together.join(ca, "product_a").join(cb, "product_b").withColumn("_N", n)
    t = F.col("together").cast("double")
    return out.select(
        "product_a", "product_b", F.col("together").cast("bigint"),
        (t / F.col("_N")).alias("support"), (t / F.col("_na")).alias("confidence_ab"),
        (t / F.col("_nb")).alias("confidence_ba"),
        (t * F.col("_N") / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: pairs of products bought together in at least five orders."""
    return product_pairs(baskets(read_table(spark, data_dir, "web_orders"),
                                 read_table(spark, data_dir, "order_lines")))
