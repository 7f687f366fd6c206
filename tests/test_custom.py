"""Caller-supplied functions give the same answers as plain pandas over the whole input."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from tidemark.plans.custom import MEAN, Aggregate, apply_aggregate, apply_scalar, apply_table, custom_transforms


def test_mergeable_aggregate_matches_pandas_with_a_hot_key(spark):
    rows = [("hot", float(i)) for i in range(3000)] + [("cold", 1.0), ("cold", 4.0), (None, 2.0), ("cold", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(9)
    spread = Aggregate(create=lambda s: (s.min(), s.max()), merge=lambda a, b: (min(a[0], b[0]), max(a[1], b[1])),
                       finish=lambda s: float(s[1] - s[0]))
    got = {r["k"]: r["out"] for r in apply_aggregate(df, ["k"], "v", spread, "out", "double").collect()}
    assert got == {"hot": 2999.0, "cold": 3.0, None: 0.0}
    mean = {r["k"]: r["m"] for r in apply_aggregate(df, ["k"], "v", MEAN, "m", "double").collect()}
    assert mean["hot"] == 1499.5 and mean["cold"] == 2.5


def test_scalar_and_table_functions(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "id string, n int")
    doubled = apply_scalar(df, lambda s: s * 2, ["n"], "n2", T.LongType()).collect()
    assert {r["id"]: r["n2"] for r in doubled} == {"a": 2, "b": 4, "c": None}
    rows = apply_table(df, lambda b: b.loc[b.index.repeat(2), ["id"]], "id string").collect()
    assert sorted(r["id"] for r in rows) == ["a", "a", "b", "b", "c", "c"]


def test_custom_transforms_job_matches_pandas(spark):
    folder = data_dir("sf0.01")
    got = {r["event_type"]: (r["events"], round(r["mean_path_depth"], 9)) for r in custom_transforms(spark, folder).collect()}
    pdf = pd.read_parquet(f"{folder}/web_events.parquet", columns=["event_type", "page_url"])
    pdf["t"] = pdf["event_type"].str.strip().str.lower().str.replace("-", "_")
    path = pdf["page_url"].str.replace(r"^[a-z]+://[^/]+", "", regex=True).str.split("?", n=1).str[0]
    pdf["d"] = path.str.split("/").map(lambda ps: sum(1 for p in ps if p))
    want = {t: (len(g), round(g["d"].mean(), 9)) for t, g in pdf.groupby("t")}
    assert got == want
