"""Exchange rates: latest publication per day, calendar fill and as-of lookup.

The rate table is small and bounded (a few currencies times the days of the
reporting span), so the as-of lookup never sorts order rows: it resolves a rate for
each distinct (currency, day) key the orders use and joins that back on equality,
a join Spark turns into a broadcast once adaptive execution sees the key table's size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import latest_by
from tidemark.sources import read_table

#: Last day covered by the filled daily rate calendar (end of the reporting span).
FILL_THROUGH = dt.date(2026, 12, 31)


def published_rates(fx_rates: DataFrame) -> DataFrame:
    """Per (currency, rate_date) the latest published non-null rate; ties take the greater rate.

    Columns: currency, rate_date, usd_per_unit, published_ts, restated (more than one
    non-null row for the pair).
    """
    present = fx_rates.filter(F.col("usd_per_unit").isNotNull())
    return (present.groupBy("currency", "rate_date")
            .agg(F.max_by(F.struct("usd_per_unit", "published_ts"),
                          F.struct("published_ts", "usd_per_unit")).alias("_r"),
                 F.count(F.lit(1)).alias("_n"))
            .select("currency", "rate_date", F.col("_r.usd_per_unit").alias("usd_per_unit"),
                    F.col("_r.published_ts").alias("published_ts"),
                    (F.col("_n") > 1).alias("restated")))


def rates_asof(keys: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """For each distinct (currency, day) of ``keys`` the latest published rate dated on or before it.

    USD always converts at 1. Returns currency, day, usd_rate (null when no rate exists).
    """
    wanted = keys.select("currency", "day").distinct()
    rates = published_rates(fx_rates).select(
        "currency", F.col("rate_date").alias("day"), F.col("usd_per_unit").alias("_rate"), F.lit(0).alias("_k"))
    probe = wanted.select("currency", "day", F.lit(None).cast("decimal(18,8)").alias("_rate"), F.lit(1).alias("_k"))
    w = (Window.partitionBy("currency").orderBy("day", "_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    resolved = (rates.unionByName(probe)
                .withColumn("usd_rate", F.last("_rate", ignorenulls=True).over(w))
                .filter(F.col("_k") == 1))
    return resolved.select(
        "currency", "day",
        F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(18,8)"))
         .otherwise(F.col("usd_rate")).cast("decimal(18,8)").alias("usd_rate"))


def with_usd_rate(df: DataFrame, fx_rates: DataFrame, currency: str = "currency",
                  day: str = "order_date", keys: DataFrame | None = None) -> DataFrame:
    """Add ``usd_rate``, the as-of rate of each row's currency on its day.

    ``keys`` (columns currency, day) may name a superset of the (currency, day) pairs
    of ``df`` taken from a cheaper source, so ``df`` itself is not computed twice.
    """
    if keys is None:
        keys = df.select(F.col(currency).alias("currency"), F.col(day).alias("day"))
    rates = rates_asof(keys, fx_rates).withColumnRenamed("currency", "_cur").withColumnRenamed("day", "_day")
    joined = df.join(rates, (df[currency] == rates["_cur"]) & (df[day] == rates["_day"]), "left")
    return joined.drop("_cur", "_day")


def daily_filled_rates(fx_rates: DataFrame, through: dt.date = FILL_THROUGH) -> DataFrame:
    """One row per currency and calendar day from its first published rate through ``through``."""
    pub = published_rates(fx_rates)
    spans = pub.groupBy("currency").agg(F.min("rate_date").alias("_first"))
    end = F.lit(through)
    days = (spans.filter(F.col("_first") <= end)
            .select("currency", F.explode(F.sequence("_first", end, F.expr("INTERVAL 1 DAY"))).alias("day")))
    rates = pub.select("currency", F.col("rate_date").alias("day"), "usd_per_unit",
                       F.col("rate_date").alias("_src"), F.lit(0).alias("_k"))
    probe = days.select("currency", "day", F.lit(None).cast("decimal(18,8)").alias("usd_per_unit"),
                        F.lit(None).cast("date").alias("_src"), F.lit(1).alias("_k"))
    w = (Window.partitionBy("currency").orderBy("day", "_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (rates.unionByName(probe)
              .withColumn("_rate", F.last("usd_per_unit", ignorenulls=True).over(w))
              .withColumn("source_date", F.last("_src", ignorenulls=True).over(w))
              .filter(F.col("_k") == 1))
    return filled.select("currency", "day", F.col("_rate").cast("decimal(18,8)").alias("usd_per_unit"),
                         "source_date", (F.col("source_date") < F.col("day")).alias("filled"))


def fx_rates_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: one rate per currency and day, the latest publication; missing rates dropped."""
    return published_rates(read_table(spark, data_dir, "fx_rates")).select(
        "currency", "rate_date", "usd_per_unit", "published_ts", "restated")


def fx_rates_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: a rate for every currency and calendar day, carrying the last publication forward."""
    return daily_filled_rates(read_table(spark, data_dir, "fx_rates"))


FX_RATES_LATEST_SQL = """
SELECT currency, rate_date,
       arg_max(usd_per_unit, (published_ts, usd_per_unit)) AS usd_per_unit,
       max(published_ts) AS published_ts,
       count(*) > 1 AS restated
FROM fx_rates WHERE usd_per_unit IS NOT NULL
GROUP BY currency, rate_date
"""

FX_RATES_DAILY_FILLED_SQL = """
WITH pub AS (
  SELECT currency, rate_date, arg_max(usd_per_unit, (published_ts, usd_per_unit)) AS r
  FROM fx_rates WHERE usd_per_unit IS NOT NULL GROUP BY ALL),
cal AS (
  SELECT currency, CAST(unnest(generate_series(min(rate_date), DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM pub GROUP BY currency)
SELECT cal.currency, cal.day, pub.r AS usd_per_unit, pub.rate_date AS source_date, pub.rate_date < cal.day AS filled
FROM cal ASOF JOIN pub ON cal.currency = pub.currency AND cal.day >= pub.rate_date
"""
