"""As-of lookups: for each left row, the latest right row of the same key within a horizon.

Implemented as a union of both sides sorted inside (key, time-bucket) windows, so the
cost is linear in the rows rather than in the matching pairs, and a busy key is split
across as many tasks as it has buckets. Right rows are copied into their own bucket
and the next one; with buckets as wide as the horizon every candidate of a left row
lies in the left row's bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.rangejoin import time_bucket


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                horizon_seconds: int, right_cols: Sequence[str],
                tie_break: Sequence[tuple[Column, bool]] = (),
                inclusive: bool = True) -> DataFrame:
    """Add to each left row the right row of the same ``key`` with the greatest ``right_ts``
    in [left_ts − horizon, left_ts] (``inclusive``) or [left_ts − horizon, left_ts).

    Among right rows with equal time the one sorting *last* under ``tie_break`` wins;
    it lists (expression over the right side, descending) pairs.
    The chosen right columns come back as ``right_cols`` (null when nothing matches).
    ``left`` must not already have those column names.
    """
    width = horizon_seconds
    lcols = left.columns
    l_part = left.select(
        *[F.col(c) for c in lcols],
        F.col(key).alias("_key"), F.col(left_ts).alias("_t"),
        time_bucket(F.col(left_ts), width).alias("_b"),
        F.lit(1 if inclusive else 0).alias("_side"),
        F.lit(None).cast("struct<" + ",".join(f"{c}:{t}" for c, t in _types(right, right_cols)) + ">").alias("_r"),
        *[F.lit(None).cast(t).alias(f"_tb{i}") for i, t in enumerate(_col_types(right, [e for e, _ in tie_break]))])
    rb = time_bucket(F.col(right_ts), width)
    r_part = right.select(
        *[F.lit(None).cast(t).alias(c) for c, t in _types(left, lcols)],
        F.col(key).alias("_key"), F.col(right_ts).alias("_t"),
        F.explode(F.array(rb, rb + F.lit(1))).alias("_b"),
        F.lit(0 if inclusive else 1).alias("_side"),
        F.struct(*[F.col(c) for c in right_cols]).alias("_r"),
        *[e.alias(f"_tb{i}") for i, (e, _) in enumerate(tie_break)])
    # At equal time, inclusive lookups sort right rows first so they are visible.
    order = [F.col("_t"), F.col("_side")] + [
        F.col(f"_tb{i}").desc() if desc else F.col(f"_tb{i}").asc() for i, (_, desc) in enumerate(tie_break)]
    w = (Window.partitionBy("_key", "_b").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lower = F.col("_t") - F.make_dt_interval(secs=F.lit(horizon_seconds))
    picked = (l_part.unionByName(r_part)
              .withColumn("_hit", F.last(F.when(F.col("_r").isNotNull(), F.struct(F.col("_t").alias("t"), "_r")),
                                         ignorenulls=True).over(w))
              .filter(F.col("_r").isNull()))
    hit_ok = F.col("_hit").isNotNull() & (F.col("_hit.t") >= lower)
    if not inclusive:
        hit_ok = hit_ok & (F.col("_hit.t") < F.col("_t"))
    return picked.select(*[F.col(c) for c in lcols],
                         *[F.when(hit_ok, F.col("_hit._r")[c]).alias(c) for c in right_cols])


def _types(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, str]]:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(c, fields[c]) for c in cols]


def _col_types(df: DataFrame, exprs: Sequence[Column]) -> list[str]:
    if not exprs:
        return []
    return [f.dataType.simpleString() for f in df.select(*exprs).schema.fields]
