"""Clickstream ingest: declared schema, validation with quarantine, dedup, date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import EVENT_TYPES, event_type_norm, is_json_object, utc_date
from tidemark.operators import first_by
from tidemark.session import table_dir
from tidemark.sources import read_table

CURATED_COLUMNS = ["event_id", "event_ts", "received_ts", "device_id", "shopper_id", "event_type", "event_date",
                   "page_url", "product_id", "order_id", "value", "props"]


def event_rejection(raw_type: str = "event_type"):
    """The first validation rule a raw event breaks, or null when it is valid."""
    t = event_type_norm(raw_type)
    missing = F.col("event_ts").isNull() | F.col("device_id").isNull() | F.col(raw_type).isNull()
    return (F.when(missing, F.lit("missing_field"))
            .when(~t.isin(*EVENT_TYPES), F.lit("unknown_event_type"))
            .when(F.col("props").isNotNull() & ~is_json_object("props"), F.lit("bad_props")))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every raw row failing validation (copies included) with the first rule it breaks."""
    return (raw.withColumn("reason", event_rejection())
            .filter(F.col("reason").isNotNull())
            .select("event_id", "received_ts", "event_type", "reason"))


def curated_events(raw: DataFrame) -> DataFrame:
    """Valid events, one per event_id (earliest arrival), with normalized type and UTC event_date."""
    valid = raw.filter(event_rejection().isNull())
    one = first_by(valid, ["event_id"], ["received_ts"], [c for c in CURATED_COLUMNS
                                                           if c not in ("event_id", "event_date")])
    return (one.withColumn("event_type", event_type_norm("event_type"))
            .withColumn("event_date", utc_date("event_ts"))
            .select(*CURATED_COLUMNS))


def write_by_event_date(events: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``events`` partitioned by event_date.

    The rebalance hint lets adaptive execution size the writer tasks from the real
    shuffle statistics: a busy day is split across several tasks, quiet days share
    one, so files stay few and large at any scale without a sampling pass.
    """
    (events.hint("rebalance", "event_date").write.mode("overwrite")
     .partitionBy("event_date").parquet(path))


def ingest_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: validate the raw clickstream, quarantine failures, write the deduplicated event table."""
    raw = read_table(spark, data_dir, "web_events")
    bad_path = table_dir(spark, "ingest_web_events", data_dir, "web_events_quarantine")
    good_path = table_dir(spark, "ingest_web_events", data_dir, "web_events_curated")
    quarantine_rows(raw).write.mode("overwrite").parquet(bad_path)
    write_by_event_date(curated_events(raw), good_path)
    return spark.read.parquet(good_path).select(*CURATED_COLUMNS)


def web_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the raw clickstream rows that fail validation, with the first rule broken."""
    return quarantine_rows(read_table(spark, data_dir, "web_events"))
