"""Streaming jobs over the clickstream: windowed counts, dedup, running totals and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import event_type_norm, utc_date
from tidemark.operators import first_by
from tidemark.operators.rangejoin import time_bucket
from tidemark.session import state_dir, table_dir
from tidemark.streaming.feeds import (
    BATCH_COLUMN, read_version_log, run_available, table_stream, version_log_writer,
)

#: Bump when a job's streaming plan changes, so old checkpoints are not reused.
STATE_VERSION = "v3"
LATENESS = "2 hours"


def _paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    return (state_dir(spark, f"{job}-{STATE_VERSION}", data_dir, "checkpoint"),
            table_dir(spark, f"{job}-{STATE_VERSION}", data_dir, "sink"))


def _table_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return table_stream(spark, data_dir, table)


def _typed(events: DataFrame) -> DataFrame:
    return events.withColumn("event_type", event_type_norm("event_type"))


# --- windowed counts ----------------------------------------------------------------------

def windowed_counts(events: DataFrame, width: str, slide: str | None = None) -> DataFrame:
    """Distinct events per normalized type in event-time windows, with a two-hour watermark.

    Copies of an event may carry another event_ts, so every id is remembered for good: the
    state holds one id per event and belongs in the RocksDB state store.
    """
    deduped = (_typed(events).select("event_id", "event_ts", "event_type")
               .withWatermark("event_ts", LATENESS).dropDuplicates(["event_id"]))
    window = F.window("event_ts", width, slide) if slide else F.window("event_ts", width)
    return deduped.groupBy(window.alias("w"), "event_type").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type",
        F.col("events").cast("bigint"))


def run_windowed_counts(events: DataFrame, checkpoint: str, sink: str, width: str,
                        slide: str | None = None) -> None:
    """Run the counts in update mode into a version log keyed by window and type.

    Update mode emits every window a micro-batch changes, open windows included, so
    the sink holds the current count of every window after each batch.
    """
    counts = windowed_counts(events, width, slide)
    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(version_log_writer(sink)))


def read_window_counts(spark: SparkSession, sink: str) -> DataFrame:
    schema = "window_start timestamp, window_end timestamp, event_type string, events bigint"
    return read_version_log(spark, sink, ["window_start", "event_type"], schema=schema).select(
        "window_start", "window_end", "event_type", "events")


def event_counts_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: events per type in five-minute windows over the clickstream read as a stream."""
    checkpoint, sink = _paths(spark, "event_counts_tumbling", data_dir)
    run_windowed_counts(_table_feed(spark, data_dir, "web_events"), checkpoint, sink, "5 minutes")
    return read_window_counts(spark, sink)


def event_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: events per type in ten-minute windows sliding every five minutes, as a stream."""
    checkpoint, sink = _paths(spark, "event_counts_sliding", data_dir)
    run_windowed_counts(_table_feed(spark, data_dir, "web_events"), checkpoint, sink, "10 minutes", "5 minutes")
    return read_window_counts(spark, sink)


# --- deduplication --------------------------------------------------------------------------

DEDUP_COLUMNS = ["event_id", "event_ts", "received_ts", "device_id", "shopper_id", "event_type", "value"]
_PASSED_SCHEMA = ("event_id string, event_ts timestamp, received_ts timestamp, device_id string, shopper_id bigint, "
                  f"event_type string, value double, arrival_date date, {BATCH_COLUMN} bigint")


def pass_on_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Write the first-arriving copy of each event that was not passed on in the day before the batch.

    The sink is the only state. It is partitioned by arrival date, so a batch reads the ids of
    one day more than it spans. A replayed batch rewrites its own folder. Most of a batch arrived
    on one date, so adaptive execution splits its rows over several tasks and files.
    """
    rows = first_by(batch, ["event_id"], ["received_ts"], DEDUP_COLUMNS[1:], tiebreak=DEDUP_COLUMNS[1:])
    if batch_id:
        earliest = batch.agg(F.date_sub(utc_date(F.min("received_ts")), 1)).first()[0]
        passed = batch.sparkSession.read.schema(_PASSED_SCHEMA).parquet(sink).filter(
            (F.col(BATCH_COLUMN) < batch_id) & (F.col("arrival_date") >= F.lit(earliest)))
        rows = rows.join(passed.select("event_id"), "event_id", "left_anti")
    (rows.select(*DEDUP_COLUMNS, utc_date("received_ts").alias("arrival_date")).hint("rebalance", "arrival_date")
     .write.mode("overwrite").partitionBy("arrival_date").parquet(f"{sink.rstrip('/')}/{BATCH_COLUMN}={batch_id}"))


def run_deduplication(events: DataFrame, checkpoint: str, sink: str) -> None:
    """Append the events of each micro-batch to the sink, without copies that arrive within a day."""
    run_available(events.select(*DEDUP_COLUMNS).writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, batch_id: pass_on_batch(batch, batch_id, sink)))


def deduplicated_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the clickstream passed on as a stream with redelivered copies removed."""
    checkpoint, sink = _paths(spark, "deduplicated_events_stream", data_dir)
    run_deduplication(_table_feed(spark, data_dir, "web_events"), checkpoint, sink)
    return spark.read.schema(_PASSED_SCHEMA).parquet(sink).select(*DEDUP_COLUMNS)


# --- running totals -------------------------------------------------------------------------

def purchase_totals(events: DataFrame) -> DataFrame:
    """Per shopper purchase count, value and first/last purchase time, kept in streaming state.

    Every purchase counts however late it arrives, so the event-id dedup state is
    unbounded (one key per purchase) and lives in the state store.
    """
    purchases = (_typed(events).filter((F.col("event_type") == "purchase") & F.col("shopper_id").isNotNull())
                 .select("event_id", "shopper_id", "event_ts", "value").dropDuplicates(["event_id"]))
    return purchases.groupBy("shopper_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("value"), F.lit(0.0)).cast("double").alias("purchase_value"),
        F.min("event_ts").alias("first_purchase_ts"), F.max("event_ts").alias("last_purchase_ts"))


def run_purchase_totals(events: DataFrame, checkpoint: str, sink: str) -> None:
    run_available(purchase_totals(events).writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint).foreachBatch(version_log_writer(sink)))


def read_purchase_totals(spark: SparkSession, sink: str) -> DataFrame:
    schema = ("shopper_id bigint, purchases bigint, purchase_value double, first_purchase_ts timestamp, "
              "last_purchase_ts timestamp")
    return read_version_log(spark, sink, ["shopper_id"], schema=schema).select(
        "shopper_id", "purchases", "purchase_value", "first_purchase_ts", "last_purchase_ts")


def shopper_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: each logged-in shopper's purchase count and value kept across micro-batches."""
    checkpoint, sink = _paths(spark, "shopper_running_totals", data_dir)
    run_purchase_totals(_table_feed(spark, data_dir, "web_events"), checkpoint, sink)
    return read_purchase_totals(spark, sink)


# --- stream-stream join ---------------------------------------------------------------------

PAIR_COLUMNS = ["purchase_event_id", "view_event_id", "device_id", "purchase_ts", "view_ts", "product_id"]


def purchase_view_pairs(purchase_feed: DataFrame, view_feed: DataFrame) -> DataFrame:
    """Purchases joined with product views of the same device in the preceding hour.

    Both sides carry a two-hour watermark and the time-range condition, so Spark can
    drop join state for rows that can no longer match. A purchase meets the views of its
    own and the previous hour only, however many its device has in all.
    """
    def side(feed: DataFrame, kind: str, prefix: str) -> DataFrame:
        typed = _typed(feed).filter(F.col("event_type") == kind).select("event_id", "device_id", "event_ts", "product_id")
        typed = typed.withWatermark("event_ts", LATENESS).dropDuplicates(["event_id"])
        return typed.select(F.col("event_id").alias(f"{prefix}_event_id"), F.col("device_id").alias(f"{prefix}_device"),
                            F.col("event_ts").alias(f"{prefix}_ts"), F.col("product_id").alias(f"{prefix}_product"))

    hour = time_bucket("purchase_ts", 3600)
    buys = side(purchase_feed, "purchase", "purchase").withColumn("purchase_hour", F.explode(F.array(hour - 1, hour)))
    views = side(view_feed, "product_view", "view").withColumn("view_hour", time_bucket("view_ts", 3600))
    cond = ((buys["purchase_device"] == views["view_device"]) & (buys["purchase_hour"] == views["view_hour"])
            & (views["view_ts"] >= buys["purchase_ts"] - F.expr("INTERVAL 1 HOUR"))
            & (views["view_ts"] < buys["purchase_ts"]))
    return buys.join(views, cond).select(
        "purchase_event_id", "view_event_id", F.col("purchase_device").alias("device_id"), "purchase_ts", "view_ts",
        F.col("view_product").alias("product_id"))


def run_purchase_view_join(purchase_feed: DataFrame, view_feed: DataFrame, checkpoint: str, sink: str) -> None:
    run_available(purchase_view_pairs(purchase_feed, view_feed).writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", checkpoint).option("path", sink))


def purchase_view_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: purchases with the same device's product views in the hour before, both sides streamed."""
    checkpoint, sink = _paths(spark, "purchase_view_stream_join", data_dir)
    run_purchase_view_join(_table_feed(spark, data_dir, "web_events"), _table_feed(spark, data_dir, "web_events"),
                           checkpoint, sink)
    return spark.read.schema("purchase_event_id string, view_event_id string, device_id string, "
                             "purchase_ts timestamp, view_ts timestamp, product_id bigint").parquet(sink)
