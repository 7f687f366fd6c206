"""Daily traffic kept up to date as events arrive, and audiences from small stored summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import category_parts, event_type_norm, utc_date
from tidemark.plans.events import unique_events
from tidemark.session import table_dir
from tidemark.sources import read_table

COUNTED = "event_id string, device_id string, purchase boolean, received_ts timestamp, run int, event_date date"
REPORT = "events long, devices long, purchases long, last_arrival_ts timestamp, run int, event_date date"
#: The job's second run takes in what arrived from here on.
SECOND_RUN = "2026-12-01 00:00:00+00:00"
#: Summaries keep up to 2**13 hashes (64 KB), for a standard error of 1.1 %; smaller audiences are exact.
LG_HASHES = 13


def _new_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    return table_dir(spark, job, data_dir, uuid.uuid4().hex)


# --- daily report -------------------------------------------------------------------------

def traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report stored in ``folder``: one row per day, with the number of the run that wrote it."""
    return spark.read.schema(REPORT).parquet(f"{folder}/report")


def take_in(arrived: DataFrame, folder: str, run: int) -> None:
    """Adds newly arrived events to the report in ``folder`` and rewrites only the days that gain one.

    Runs are numbered from 0. Each stores the events that it counted in a folder of its own, so a
    run that failed can be repeated with the same rows and number. Copies of events that earlier
    runs counted change nothing.
    """
    spark = arrived.sparkSession
    new = unique_events(arrived, ["event_ts", "device_id", "event_type", "received_ts"])

    def counted() -> DataFrame:
        return spark.read.schema(COUNTED).parquet(f"{folder}/events").filter(F.col("run") <= run)

    if run:
        new = new.join(counted().filter(F.col("run") < run).select("event_id"), "event_id", "left_anti")
    (new.select("event_id", "device_id", (F.col("event_type") == "purchase").alias("purchase"), "received_ts",
                utc_date("event_ts").alias("event_date"))
     .hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(f"{folder}/events/run={run}"))
    # One row per day, so Spark broadcasts the list and reads only these days' folders.
    days = counted().filter(F.col("run") == run).select("event_date").distinct()
    report = counted().join(days, "event_date", "left_semi").groupBy("event_date").agg(
        F.count("*").alias("events"), F.count_distinct("device_id").alias("devices"),
        F.count_if("purchase").alias("purchases"), F.max("received_ts").alias("last_arrival_ts"), F.lit(run).alias("run"))
    (report.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(f"{folder}/report"))


def daily_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: events, devices and purchases per day after two runs, and whether the second rewrote the day."""
    events, folder = read_table(spark, data_dir, "web_events"), _new_folder(spark, data_dir, "daily_traffic_report")
    second = F.col("received_ts") >= F.lit(SECOND_RUN).cast("timestamp")
    take_in(events.filter(~second), folder, 0)
    take_in(events.filter(second), folder, 1)
    return traffic_report(spark, folder).select(
        "event_date", "events", "devices", "purchases", "last_arrival_ts", (F.col("run") == 1).alias("rewritten"))


# --- audiences -----------------------------------------------------------------------------

def audience_summaries(web_events: DataFrame, products: DataFrame) -> DataFrame:
    """(category, event_date, visitors): a sketch of the devices that viewed a top-level category on a day."""
    categories = products.select("product_id", F.try_element_at(category_parts("category_path"), F.lit(1)).alias("category"))
    views = web_events.filter(event_type_norm("event_type") == "product_view")
    return (views.join(categories.filter("category IS NOT NULL"), "product_id")
            .groupBy("category", utc_date("event_ts").alias("event_date"))
            .agg(F.theta_sketch_agg("device_id", LG_HASHES).alias("visitors")))


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated audiences of every two categories per quarter, from daily summaries alone."""
    quarters = summaries.groupBy(F.trunc("event_date", "quarter").alias("quarter"), "category").agg(
        F.theta_union_agg("visitors", LG_HASHES).alias("visitors"))
    a, b = (quarters.select("quarter", F.col("category").alias(f"category_{x}"), F.col("visitors").alias(x)) for x in "ab")
    size = F.theta_sketch_estimate
    return a.join(b, "quarter").filter("category_a < category_b").select(
        "quarter", "category_a", "category_b", size("a").alias("visitors_a"), size("b").alias("visitors_b"),
        size(F.theta_union("a", "b", LG_HASHES)).alias("visitors_either"),
        size(F.theta_intersection("a", "b")).alias("visitors_both"))


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: how many visitors each two product categories share per quarter, estimated.

    The daily summaries are written first, and grow with days and categories, not with events.
    """
    path = _new_folder(spark, data_dir, "category_audience_overlap")
    summaries = audience_summaries(read_table(spark, data_dir, "web_events"), read_table(spark, data_dir, "products"))
    summaries.write.parquet(path)
    return audience_overlap(spark.read.schema(summaries.schema).parquet(path))
