"""The nightly refresh: ingest the feeds, apply changes, rebuild the reporting tables.

Steps run in dependency order and write to a folder of the run, so a rerun after a failure
simply repeats the night. The reports are built from the tables that the run refreshed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import catalog, ingest, orders, revenue, reviews, shoppers
from tidemark.plans.orders import write_keyed
from tidemark.session import OUTPUT_DIR_KEY, dataset_tag, output_root
from tidemark.sources import read_table
from tidemark.sources.tables import table_path

Job = Callable[[SparkSession, str], DataFrame]

#: Jobs that write their own table, in dependency order (ingest, then changes).
WRITING_STEPS: list[tuple[str, Job]] = [
    ("ingest_shopper_updates", shoppers.ingest_shopper_updates),
    ("ingest_order_lines", orders.ingest_order_lines),
    ("ingest_product_reviews", reviews.ingest_product_reviews),
    ("ingest_web_events", ingest.ingest_web_events),
    ("orders_current", orders.orders_current),
    ("shoppers_current", shoppers.shoppers_current),
    ("shopper_history_scd2", shoppers.shopper_history_scd2),
    ("catalog_normalized", catalog.catalog_normalized),
    ("shopper_profile", shoppers.shopper_profile),
]

#: Reporting tables rebuilt from the refreshed inputs: (name, job, key to cluster by).
REPORT_STEPS: list[tuple[str, Job, str]] = [
    ("order_net_revenue_usd", revenue.order_net_revenue_usd, "order_id"),
    ("daily_revenue_usd", revenue.daily_revenue_usd, "order_date"),
    ("category_revenue_share", revenue.category_revenue_share, "top_category"),
    ("top_shoppers", revenue.top_shoppers, "position"),
    ("campaign_performance", revenue.campaign_performance, "campaign_id"),
]


#: Tables the reports read besides orders and their lines.
REFERENCE_TABLES = ("products", "fx_rates", "campaigns", "shoppers")


def refresh_inputs(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the reports' inputs to ``folder``: orders in their current version, lines without copies."""
    web_orders, order_lines = (read_table(spark, data_dir, t) for t in ("web_orders", "order_lines"))
    current = orders.current_orders(web_orders, [c for c in web_orders.columns if c != "order_id"])
    write_keyed(current.select(*web_orders.columns), table_path(folder, "web_orders"), "order_id")
    write_keyed(orders.distinct_lines(order_lines), table_path(folder, "order_lines"), "order_id")
    for table in REFERENCE_TABLES:
        read_table(spark, data_dir, table).write.parquet(table_path(folder, table))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: run the night's steps in order and report (step, rows, seconds, path) for each.

    All tables of a run go to a folder of its own, so those of earlier runs and jobs stay
    readable. ``path`` is the folder that holds the step's tables.
    """
    root = f"{output_root(spark).rstrip('/')}/nightly_refresh/{dataset_tag(data_dir)}/{uuid.uuid4().hex}"
    before, report = spark.conf.get(OUTPUT_DIR_KEY, None), []
    spark.conf.set(OUTPUT_DIR_KEY, root)
    try:
        for name, job in WRITING_STEPS:
            start = time.time()
            rows = job(spark, data_dir).count()
            report.append((name, rows, round(time.time() - start, 3), f"{root}/{name}"))
    finally:
        if before is None:
            spark.conf.unset(OUTPUT_DIR_KEY)
        else:
            spark.conf.set(OUTPUT_DIR_KEY, before)
    inputs = f"{root}/inputs"
    refresh_inputs(spark, data_dir, inputs)
    for name, job, key in REPORT_STEPS:
        start = time.time()
        path = f"{root}/reports/{name}"
        write_keyed(job(spark, inputs), path, key)
        report.append((name, spark.read.parquet(path).count(), round(time.time() - start, 3), path))
    return spark.createDataFrame(report, "step string, rows bigint, seconds double, path string")
