"""Top-k rows per group with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """Rows 1..k of each group under ``order``, numbered in ``position``.

    ``row_number() <= k`` lets Spark insert a partial window-group limit before the
    shuffle, so at most k rows per group leave each map task even for a huge group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w))
              .filter(F.col(position) <= k)
              .withColumn(position, F.col(position).cast("int")))
