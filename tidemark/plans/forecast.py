"""Forecasts of unit demand for restocking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.orders import distinct_lines, live_orders
from tidemark.sources import read_table

FIRST_YEAR, MONTHS = 2025, 24
#: Weight of the latest month against the level before it.
SMOOTHING = 0.3


def smoothed(units: Column) -> Column:
    """Level after the last element of ``units`` and the sum of absolute differences to the level before each.

    The level starts at the first element; each later one moves it by ``SMOOTHING``.
    """
    start = F.struct(F.get(units, F.lit(0)).cast("double").alias("level"), F.lit(0.0).alias("error"))
    return F.aggregate(F.slice(units, F.lit(2), F.lit(MONTHS)), start, lambda s, month: F.struct(
        (F.lit(SMOOTHING) * month + F.lit(1 - SMOOTHING) * s["level"]).alias("level"),
        (s["error"] + F.abs(month - s["level"])).alias("error")))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: next month's unit demand of every catalog product, and how far past forecasts were off."""
    products, web_orders, order_lines = (read_table(spark, data_dir, t) for t in ("products", "web_orders", "order_lines"))
    month = (F.year("order_ts") - FIRST_YEAR) * 12 + F.month("order_ts") - 1
    orders = live_orders(web_orders, ["order_ts"]).select("order_id", month.alias("month")).filter(
        F.col("month").between(0, MONTHS - 1))
    sold = (distinct_lines(order_lines).filter(F.col("product_id").isNotNull()).join(orders, "order_id")
            .groupBy("product_id", "month").agg(F.sum("quantity").alias("units")))
    # At most one entry a month, so a product's history is a small array.
    history = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("_sold"))
    every = F.transform(F.sequence(F.lit(0), F.lit(MONTHS - 1)), lambda m: F.coalesce(
        F.try_element_at("_sold", m), F.lit(0).cast("bigint")))
    out = products.select("product_id").join(history, "product_id", "left").select("product_id", every.alias("_units"))
    return out.withColumn("_end", smoothed(F.col("_units"))).select(
        "product_id", F.aggregate(F.slice("_units", 13, 12), F.lit(0).cast("bigint"), lambda a, b: a + b).alias("units_2026"),
        F.greatest("_end.level", F.lit(0.0)).alias("forecast_units"), (F.col("_end.error") / (MONTHS - 1)).alias("mean_abs_error"))
