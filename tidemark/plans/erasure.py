"""Erases the personal data of deleted accounts from every table that holds it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import strip_ws
from tidemark.operators import latest_by
from tidemark.session import checkpoint_root, table_dir
from tidemark.sources import read_table
from tidemark.sources.tables import table_path

#: Tables with an account per row, and the name under which the log counts them.
COUNTED = {"shoppers": "account_rows", "shopper_updates": "update_rows", "web_orders": "order_rows",
           "web_events": "event_rows", "product_reviews": "review_rows"}
#: Tables whose rows stay for the books, and the columns that say who it was.
ANONYMISED = {"web_orders": ["shopper_id", "ship_to"], "product_reviews": ["shopper_id"]}
LOG = "erasure_log"


def deleted_accounts(shopper_updates: DataFrame) -> DataFrame:
    """(shopper_id, deleted_ts) of accounts whose latest change is a deletion."""
    last = latest_by(shopper_updates.filter(F.col("shopper_id").isNotNull()), ["shopper_id"], ["change_id"],
                     ["op", "changed_ts"], tiebreak=["op", "changed_ts"])
    return last.filter(F.upper(strip_ws("op")) == "D").select("shopper_id", F.col("changed_ts").alias("deleted_ts"))


def erased(table: DataFrame, deleted: DataFrame, columns: list[str] | None) -> DataFrame:
    """``table`` without the rows of ``deleted`` accounts, or with these ``columns`` emptied in them."""
    if not columns:
        return table.join(deleted.select("shopper_id"), "shopper_id", "left_anti").select(*table.columns)
    gone = deleted.select(F.col("shopper_id").alias("_gone"))
    marked = table.join(gone, F.col("shopper_id") == F.col("_gone"), "left")
    return marked.select(*(F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in columns else c for c in table.columns))


def erase_accounts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes the five tables to ``out_dir`` without deleted accounts' personal data, then the log.

    The log is written last: tables beside a log are complete. ``out_dir`` is laid out like
    ``data_dir``, so that jobs, this one included, run on it. Returns the log.
    """
    tables = {name: read_table(spark, data_dir, name) for name in COUNTED}
    log = deleted_accounts(tables["shopper_updates"])
    for name, count in COUNTED.items():
        # Counted per account before the join, so a busy account is one row per input partition.
        rows = tables[name].filter(F.col("shopper_id").isNotNull()).groupBy("shopper_id").agg(F.count("*").alias(count))
        log = log.join(rows, "shopper_id", "left")
    checkpoint_root(spark)
    log = log.fillna(0, list(COUNTED.values())).checkpoint()
    for name, table in tables.items():
        erased(table, log, ANONYMISED.get(name)).write.mode("overwrite").parquet(table_path(out_dir, name))
    log.write.mode("overwrite").parquet(f"{out_dir}/{LOG}")
    return spark.read.parquet(f"{out_dir}/{LOG}")


def erase_deleted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: new copies of all tables that name accounts, without the deleted ones, and a log of what was erased."""
    return erase_accounts(spark, data_dir, table_dir(spark, "erase_deleted_accounts", data_dir, "tables"))
