"""Equi-joins with an extra time-range condition, made shuffle-friendly by time buckets.

A join on ``shopper_id`` alone with ``t_left - 1h <= t_right < t_left`` would compare a
busy account's every purchase with its every view. Cutting time into buckets at least
as wide as the range and joining on (key, bucket) keeps each comparison local: every
left row is copied into the few buckets its range touches, and the range predicate
runs only within those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_bucket(ts: Column | str, width_seconds: int) -> Column:
    """Index of the fixed-width UTC time bucket holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000))


def time_range_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                    lower_seconds: int, upper_seconds: int, how: str = "inner",
                    lower_inclusive: bool = True, upper_inclusive: bool = True) -> DataFrame:
    """Join rows with equal ``keys`` (names, or (left, right) name pairs) and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Bounds are offsets in seconds relative to the left time and may be negative; the
    inclusivity flags turn either bound strict. ``how`` is inner, left, left_semi or
    left_anti. The right side is copied into every bucket the range can reach from it,
    so each left row meets each matching right row exactly once.
    """
    width = max(upper_seconds - lower_seconds, 1)
    lb = time_bucket(F.col(left_ts), width)
    left_b = left.withColumn("_bucket", lb)
    # A right row at time t matches left times in [t - upper, t - lower]; those span
    # at most two buckets of this width.
    r = F.col(right_ts)
    first = time_bucket(r - F.make_dt_interval(secs=F.lit(upper_seconds)), width)
    last = time_bucket(r - F.make_dt_interval(secs=F.lit(lower_seconds)), width)
    right_b = right.withColumn("_bucket", F.explode(F.array_distinct(F.array(first, last))))
    lo = left_b[left_ts] + F.make_dt_interval(secs=F.lit(lower_seconds))
    hi = left_b[left_ts] + F.make_dt_interval(secs=F.lit(upper_seconds))
    pairs = [(k, k) if isinstance(k, str) else tuple(k) for k in keys]
    cond = [left_b[a] == right_b[b] for a, b in pairs] + [left_b["_bucket"] == right_b["_bucket"]]
    cond.append(right_b[right_ts] >= lo if lower_inclusive else right_b[right_ts] > lo)
    cond.append(right_b[right_ts] <= hi if upper_inclusive else right_b[right_ts] < hi)
    joined = left_b.join(right_b, on=cond, how=how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_bucket")
    joined = joined.drop(left_b["_bucket"]).drop(right_b["_bucket"])
    for a, b in pairs:
        if a == b:
            joined = joined.drop(right_b[b])
    return joined
