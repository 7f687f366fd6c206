"""Exact 1..n positions in a total order without funnelling all rows through one task.

A window without ``partitionBy`` sorts the whole table in a single task. Instead the
rows are range-partitioned on the sort keys (Spark samples the key distribution, so
even a value shared by a third of the rows is split across partitions because the
order is total), counted per partition, and each row's position is its partition's
offset plus its rank within the partition. Only the per-partition counts, one row per
partition, are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order`` (which must be total)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialized once so both uses below see the same range boundaries.
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.row_number().over(local)).cast("bigint"))
            .drop("_part", "_offset"))
