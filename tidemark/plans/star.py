"""Revenue over the shared TPC-H-style star schema (lineitem, orders, customer, nation, region)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import read_table


def region_year_revenue(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                        nation: DataFrame, region: DataFrame) -> DataFrame:
    """Net revenue and line count of non-returned lines per customer region and order year.

    Revenue is summed as exact decimals (price as decimal(18,2), discount as
    decimal(4,2)) so the result does not depend on summation order. The dimension
    tables are tiny and are broadcast by Spark's size-checked join selection; the
    lineitem-orders join shuffles on the order key.
    """
    lines = (lineitem.filter(F.col("l_returnflag") != "R")
             .select("l_orderkey",
                     (F.col("l_extendedprice").cast("decimal(18,2)")
                      * (F.lit(1) - F.col("l_discount").cast("decimal(4,2)"))).alias("_net")))
    ords = orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"))
    geo = (customer.select("c_custkey", "c_nationkey")
           .join(nation.select("n_nationkey", "n_regionkey"), F.col("c_nationkey") == F.col("n_nationkey"))
           .join(region.select("r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey"))
           .select("c_custkey", "r_name"))
    joined = (lines.join(ords, F.col("l_orderkey") == F.col("o_orderkey"))
              .join(geo, F.col("o_custkey") == F.col("c_custkey")))
    return (joined.groupBy("r_name", "order_year")
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum("_net").alias("_revenue"))
            .select("r_name", F.col("order_year").cast("int").alias("order_year"),
                    F.col("line_count").cast("bigint").alias("line_count"),
                    F.col("_revenue").cast("double").alias("revenue")))


def revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: revenue of non-returned lines by customer region and order year."""
    t = {n: read_table(spark, data_dir, n) for n in ("lineitem", "orders", "customer", "nation", "region")}
    return region_year_revenue(t["lineitem"], t["orders"], t["customer"], t["nation"], t["region"])


REVENUE_BY_REGION_YEAR_SQL = """
SELECT r_name,
       CAST(year(o_orderdate) AS INTEGER) AS order_year,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE l_returnflag <> 'R'
GROUP BY r_name, year(o_orderdate)
"""
