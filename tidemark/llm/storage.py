"""Tables and folders that a job makes for itself in the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

_BATCH_KEY, _SPARK_DEFAULT = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder path for ``name`` under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def limit_batches(spark: SparkSession) -> None:
    """Sends texts to Python workers in batches of at most 4 MB, unless the session sets a limit of its own.

    Spark's default is 64 MB, which the executor and the worker each hold more than once.
    """
    if spark.conf.get(_BATCH_KEY) == _SPARK_DEFAULT:
        spark.conf.set(_BATCH_KEY, "4m")


def saved(df: DataFrame, name: str, compression: str = "snappy", group_rows: int | None = None) -> DataFrame:
    """``df`` written once as Parquet to shared storage and read back.

    Cuts the lineage: a lost executor repeats only what follows, and steps that use the
    result several times see the same rows without computing them again.

    ``group_rows`` limits the rows of a row group. Spark reads up to 4,096 rows of a group at
    once, which for rows of several megabytes would be all that a large input file led to.
    """
    path = new_folder(df.sparkSession, name)
    limit_batches(df.sparkSession)
    writer = df.write.option("parquet.block.row.count.limit", group_rows) if group_rows else df.write
    writer.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a number of each row's own in ``column``, the same every time it is read.

    Rows are known by their place in the files that they are read from, so nothing is written
    for a stored table. Any other table is stored first.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = saved(df, "rows")
    path = F.col("_metadata.file_path")
    # One row per file, so one task can number them.
    files = saved(df.select(path.alias("_path")).distinct().withColumn(
        "_file", F.row_number().over(Window.orderBy("_path"))), "files")
    placed = df.select("*", path.alias("_path"), F.col("_metadata.row_index").alias("_row"))
    return placed.join(files, "_path").select(
        *df.columns, (F.shiftleft(F.col("_file").cast("long"), 40) + F.col("_row")).alias(column))
