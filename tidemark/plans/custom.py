"""Apply caller-supplied Python functions to any table, on Spark's terms.

* Scalar functions run as Arrow-batched Pandas UDFs (Series in, Series out).
* Table-producing functions run per Arrow batch with ``mapInPandas`` (DataFrame in,
  any number of rows out), so they scale with the partitions.
* Aggregates are given as *mergeable* parts (create, merge, finish). Each partition
  folds its rows into one partial state per key, and only those partials are
  shuffled and merged, so a key holding a third of the table never reaches one Python
  worker whole. A Series-to-scalar grouped UDF would ship every row of the group.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import event_type_norm
from tidemark.sources import read_table


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], inputs: Sequence[str], output: str,
                 return_type: T.DataType) -> DataFrame:
    """Add ``output`` = fn(*input Series) computed in Arrow batches."""
    return df.withColumn(output, F.pandas_udf(fn, return_type)(*[F.col(c) for c in inputs]))


def apply_table(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType) -> DataFrame:
    """Replace every Arrow batch of ``df`` with the rows ``fn`` returns for it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class Aggregate:
    """A mergeable aggregate: ``create`` folds a Series into a state, ``merge`` combines
    two states, ``finish`` turns a state into the result value."""

    create: Callable[[pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]


def apply_aggregate(df: DataFrame, keys: Sequence[str], column: str, agg: Aggregate, output: str,
                    return_type: str) -> DataFrame:
    """Per key, ``agg`` over ``column``: partial states per partition, merged after the shuffle."""
    keys = list(keys)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for batch in batches:
            for key, group in batch.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                s = agg.create(group[column])
                states[key] = agg.merge(states[key], s) if key in states else s
        rows = [(*k, pickle.dumps(s)) for k, s in states.items()]
        yield pd.DataFrame(rows, columns=[*keys, "_state"])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        state = None
        for blob in pdf["_state"]:
            s = pickle.loads(blob)
            state = s if state is None else agg.merge(state, s)
        return pd.DataFrame([[*pdf.iloc[0][keys].tolist(), agg.finish(state)]], columns=[*keys, output])

    partials = df.select(*keys, column).mapInPandas(partial, f"{key_schema}, _state binary")
    return partials.groupBy(*keys).applyInPandas(final, f"{key_schema}, {output} {return_type}")


# --- the job -----------------------------------------------------------------------------

def _path_depth(urls: pd.Series) -> pd.Series:
    """Number of non-empty path segments of each page address."""
    path = urls.str.replace(r"^[a-z]+://[^/]+", "", regex=True).str.split("?", n=1).str[0]
    return path.str.split("/").map(lambda parts: sum(1 for p in parts if p) if isinstance(parts, list) else 0)


def _query_params(batch: pd.DataFrame) -> pd.DataFrame:
    """One row per query parameter name of each event's page address."""
    query = batch["page_url"].str.split("?", n=1).str[1].fillna("")
    names = query.str.split("&").map(lambda ps: sorted({p.split("=", 1)[0] for p in ps if p}))
    out = pd.DataFrame({"event_id": batch["event_id"], "param": names}).explode("param")
    return out.dropna(subset=["param"])


MEAN = Aggregate(create=lambda s: (float(s.sum()), int(s.count())),
                 merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
                 finish=lambda s: s[0] / s[1] if s[1] else None)


def custom_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: scalar, table and aggregate functions in Python applied to the clickstream.

    The scalar function measures each page's path depth, the table function lists
    the query parameters of each page address, and the mergeable aggregate averages
    the depth per event type. Result: event_type, events, mean_path_depth,
    events_with_params.
    """
    ev = read_table(spark, data_dir, "web_events").select(
        "event_id", event_type_norm("event_type").alias("event_type"), "page_url")
    ev = apply_scalar(ev, _path_depth, ["page_url"], "path_depth", T.LongType())
    depth = apply_aggregate(ev, ["event_type"], "path_depth", MEAN, "mean_path_depth", "double")
    params = apply_table(ev.select("event_id", "page_url"), _query_params, "event_id string, param string")
    with_params = (params.select("event_id").distinct().join(ev.select("event_id", "event_type"), "event_id")
                   .groupBy("event_type").agg(F.count(F.lit(1)).alias("events_with_params")))
    counts = ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return (counts.join(depth, "event_type", "left").join(with_params, "event_type", "left")
            .select("event_type", F.col("events").cast("bigint"), "mean_path_depth",
                    F.coalesce("events_with_params", F.lit(0)).cast("bigint").alias("events_with_params")))
