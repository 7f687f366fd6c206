"""Session construction and the shared folders jobs write to.

Jobs never invent machine-local folders: lineage cuts go under the folder the cluster
names in ``spark.checkpoint.dir``; written tables, and the streaming checkpoints that
belong to them, go under ``tidemark.output.dir`` when set, else under the session's
warehouse folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "tidemark.output.dir"
#: Keeps the state of streams on disk; Spark's default holds every key in executor memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        **DISK_STATE,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, registering it if needed.

    When the session names none, a folder under the job output root (the shared
    warehouse) is registered instead, never a machine-local temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or _join(output_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``tidemark.output.dir`` or the warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "tidemark")
    return root


def dataset_tag(source_dir: str) -> str:
    """A short stable name for an input folder, so runs on different inputs never collide."""
    name = os.path.basename(source_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def table_dir(spark: SparkSession, job: str, source_dir: str, table: str) -> str:
    """Output folder for one table written by ``job`` from the data in ``source_dir``."""
    return _join(output_root(spark), job, dataset_tag(source_dir), table)


def state_dir(spark: SparkSession, job: str, source_dir: str, name: str) -> str:
    """Streaming checkpoint of ``job`` over ``source_dir``, kept beside the tables it writes.

    Progress and sink must move together: a checkpoint that outlives its sink would
    skip input the sink never received.
    """
    return _join(output_root(spark), job, dataset_tag(source_dir), "_state", name)
