"""Gap-based sessions over very large, skewed event tables.

A session of a key (device) continues while each next event follows the previous one
within ``gap``. The obvious plan, a window over the key ordered by time, sends every
event of a key to one task; a monitoring device with a tenth of all traffic would
then be sorted by a single core. Here time is cut into buckets and the work runs in
three steps, each bounded by a (key, bucket) or by the per-key bucket summary:

1. Window over (key, bucket): mark events more than ``gap`` after their predecessor
   in the bucket and aggregate each bucket into *pieces*: the leading piece (events
   before the first break, whose session may have begun in an earlier bucket) and
   one piece per break.
2. Per key, over its bucket summaries only (one row per active bucket): decide whether
   a bucket's leading piece continues the session open at the end of the previous
   active bucket, and carry that session's start forward.
3. Merge the pieces of each (key, session_start) with mergeable aggregates.

Buckets may be of any width; the answer is the same, only the balance of work moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.rangejoin import time_bucket
from tidemark.session import checkpoint_root

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int,
               measures: Sequence[tuple[str, Column, str]] = (),
               bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_last`` and the measures.

    ``measures`` are (name, aggregate over a piece's events, merge) with merge one of
    sum, min or max, e.g. ("events", F.count("*"), "sum").
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    ev = events.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))
    w = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(w)
    ev = ev.withColumn("_break", F.when(prev.isNotNull() & (F.col(ts) > prev + gap), F.col(ts)))
    ev = ev.withColumn("_local", F.last("_break", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = ev.groupBy(key, "_bucket", "_local").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        *[agg.alias(name) for name, agg, _ in measures])
    # Pieces feed both the bucket summary and the final merge; checkpointing them (a
    # table far smaller than the events) keeps the events from being read and sorted twice.
    checkpoint_root(events.sparkSession)
    pieces = pieces.checkpoint()

    buckets = pieces.groupBy(key, "_bucket").agg(
        F.min("_first").alias("_b_first"), F.max("_last").alias("_b_last"),
        F.max("_local").alias("_b_last_break"))
    wk = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_b_last").over(wk)
    buckets = buckets.withColumn(
        "_fresh", prev_last.isNull() | (F.col("_b_first") > prev_last + gap))
    # Start of the session still open at the end of each bucket.
    buckets = buckets.withColumn(
        "_anchor", F.coalesce(F.col("_b_last_break"), F.when(F.col("_fresh"), F.col("_b_first"))))
    carried = F.last("_anchor", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(
        key, "_bucket",
        F.when(F.col("_fresh"), F.col("_b_first")).otherwise(carried).alias("_lead_start"))

    placed = (pieces.join(buckets, [key, "_bucket"])
              .withColumn("session_start", F.coalesce(F.col("_local"), F.col("_lead_start"))))
    return placed.groupBy(key, "session_start").agg(
        F.max("_last").alias("session_last"),
        *[_MERGE[merge](name).alias(name) for name, _, merge in measures])
