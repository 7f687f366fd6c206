"""Device sessions kept up to date as events arrive.

Spark's ``session_window`` only emits a session once the watermark closes it, so
sessions still open at the end of the input would never reach the sink. Here each
micro-batch groups its own events into sessions and merges them with the stored
sessions that they touch. It appends every session that it creates or grows, plus a
deletion marker for a session key that disappears when a late event extends a session
backwards or bridges two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import event_type_norm
from tidemark.operators import sessionize
from tidemark.session import state_dir, table_dir
from tidemark.streaming.feeds import (
    BATCH_COLUMN, DELETED_COLUMN, read_version_log, run_available, table_stream, version_log_writer,
)

STATE_VERSION = "v2"
GAP_SECONDS = 30 * 60
SESSION_COLUMNS = ["device_id", "session_start", "session_end", "events", "shopper_id", "purchases"]
OUTPUT_SCHEMA = ("device_id string, session_start timestamp, session_end timestamp, events bigint, "
                 "shopper_id bigint, purchases bigint, _deleted boolean")


def distinct_events(events: DataFrame) -> DataFrame:
    """What sessions need of each distinct event of a stream (two-hour watermark)."""
    return (events.select("event_id", "device_id", "event_ts", "shopper_id",
                          (event_type_norm("event_type") == "purchase").alias("buy"))
            .withWatermark("event_ts", "2 hours").dropDuplicates(["event_id"]))


def batch_sessions(events: DataFrame) -> DataFrame:
    """The sessions that a micro-batch's events form by themselves; an event without a time is in none."""
    # Unlike a plain null, a struct that holds one equals another, so unknown devices stay a device.
    keyed = events.filter("event_ts is not null").withColumn("_device", F.struct("device_id"))
    found = sessionize(keyed, "_device", "event_ts", GAP_SECONDS, [
        ("events", F.count(F.lit(1)), "sum"), ("shopper_id", F.min("shopper_id"), "min"),
        ("purchases", F.count_if("buy"), "sum")])
    end = F.col("session_last") + F.make_dt_interval(secs=F.lit(GAP_SECONDS))
    return found.select("_device.device_id", "session_start", end.alias("session_end"), "events", "shopper_id", "purchases")


def merge_sessions(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Changes to ``stored`` sessions by ``new`` ones: merged sessions, and deletions of replaced keys."""
    parts = new.withColumn("_new", F.lit(True)).unionByName(stored.withColumn("_new", F.lit(False)))
    by_start = Window.partitionBy("device_id").orderBy("session_start")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_opens", F.when(reached.isNull() | (F.col("session_start") > reached), F.col("session_start")))
    parts = parts.withColumn("_start", F.last("_opens", ignorenulls=True).over(
        by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    replaced = ~F.col("_new") & (F.col("session_start") > F.col("_start"))

    def row(start, end, events, shopper, purchases, deleted: bool):
        return F.struct(start.alias("session_start"), end.alias("session_end"), events.cast("bigint").alias("events"),
                        shopper.cast("bigint").alias("shopper_id"), purchases.cast("bigint").alias("purchases"),
                        F.lit(deleted).alias(DELETED_COLUMN))

    merged = parts.groupBy("device_id", "_start").agg(
        F.max("session_end").alias("end"), F.sum("events").alias("events"), F.min("shopper_id").alias("shopper"),
        F.sum("purchases").alias("purchases"), F.max("_new").alias("changed"),
        F.collect_list(F.when(replaced, row(F.col("session_start"), F.col("session_end"), F.lit(0), F.lit(None), F.lit(0), True)))
        .alias("gone"))
    current = row(*(F.col(c) for c in ("_start", "end", "events", "shopper", "purchases")), False)
    return merged.filter("changed").select("device_id", F.inline(F.concat(F.array(current), "gone")))


def write_sessions(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Merge the sessions of one micro-batch into the version log at ``sink``.

    Only stored sessions within reach of the batch's times are read. Sessions never shrink, so
    that holds for all versions of a session alike. A replayed batch rewrites its own folder.
    """
    new = batch_sessions(batch)
    changes = new.withColumn(DELETED_COLUMN, F.lit(False))
    if batch_id:
        first, last = new.agg(F.min("session_start"), F.max("session_end")).first()
        if first is None:
            return
        stored = read_version_log(batch.sparkSession, sink, ["device_id", "session_start"], schema=OUTPUT_SCHEMA, where=(
            (F.col(BATCH_COLUMN) < batch_id) & (F.col("session_end") >= F.lit(first)) & (F.col("session_start") <= F.lit(last))))
        changes = merge_sessions(new, stored)
    version_log_writer(sink)(changes, batch_id)


def run_sessions(events: DataFrame, checkpoint: str, sink: str) -> None:
    run_available(distinct_events(events).writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, batch_id: write_sessions(batch, batch_id, sink)))


def read_sessions(spark: SparkSession, sink: str) -> DataFrame:
    return read_version_log(spark, sink, ["device_id", "session_start"], schema=OUTPUT_SCHEMA).select(*SESSION_COLUMNS)


def device_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: device sessions (30-minute gap) maintained over the clickstream read as a stream."""
    job = f"device_sessions_stream-{STATE_VERSION}"
    checkpoint = state_dir(spark, job, data_dir, "checkpoint")
    sink = table_dir(spark, job, data_dir, "sink")
    run_sessions(table_stream(spark, data_dir, "web_events"), checkpoint, sink)
    return read_sessions(spark, sink)
