"""Recommendations, demand forecasts and erasure against plain Python."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from tidemark.plans import erasure, recommend
from tidemark.plans.forecast import product_demand_forecast
from tidemark.plans.loyalty import order_history
from tidemark.plans.orders import ORDER_CTES_SQL
from tidemark.plans.revenue import daily_revenue_usd
from tidemark.plans.shoppers import current_accounts
from tidemark.sources import read_table

SCALES = ["sf0.01", "odd"]


def test_recommendations_predict_later_purchases(spark):
    folder, cut = data_dir("sf0.01"), "2026-07-01"
    orders, lines, products = (read_table(spark, folder, t) for t in ("web_orders", "order_lines", "products"))
    early = recommend.purchases(orders.filter(F.col("order_ts") < cut), lines, products)
    bought, later = {}, {}
    for rows, into in ((early, bought), (recommend.purchases(orders.filter(F.col("order_ts") >= cut), lines, products), later)):
        for shopper, product in rows.collect():
            into.setdefault(shopper, set()).add(product)
    offered = set().union(*bought.values()) & {r[0] for r in products.filter("is_active").select("product_id").collect()}
    lists: dict = {}
    # Several passes over the catalog must give what one pass gives.
    for r in recommend.recommend(early, products, at_once=70).orderBy("shopper_id", "rank").collect():
        lists.setdefault(r["shopper_id"], []).append(r)
    assert lists.keys() == bought.keys()
    hits = chance = n = 0
    for shopper, rows in lists.items():
        candidates = offered - bought[shopper]
        chosen = [r["product_id"] for r in rows]
        assert len(set(chosen)) == len(chosen) == min(10, len(candidates)) and set(chosen) <= candidates
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        wanted = later.get(shopper, set()) & candidates
        if wanted:
            missed = 1.0
            for i in range(10):
                missed *= max(0, len(candidates) - len(wanted) - i) / (len(candidates) - i)
            n, hits, chance = n + 1, hits + bool(wanted & set(chosen)), chance + 1 - missed
    assert n >= 100 and hits >= 1.5 * chance


def test_recommendations_without_purchases(spark):
    products = read_table(spark, data_dir("sf0.01"), "products")
    nothing = spark.createDataFrame([], "shopper_id long, product_id long")
    assert recommend.recommend(nothing, products).collect() == []
    one = spark.createDataFrame([(1, products.filter("is_active").first()["product_id"])], "shopper_id long, product_id long")
    assert recommend.recommend(one, products).collect() == []


@pytest.mark.parametrize("scale", SCALES)
def test_demand_forecast_equals_plain_recursion(spark, scale):
    folder = data_dir(scale)
    units = duck(folder).execute(f"""
        WITH {ORDER_CTES_SQL}
        SELECT product_id, (year(order_ts) - 2025) * 12 + month(order_ts) - 1 AS m, sum(quantity)
        FROM dlines JOIN cur USING (order_id) WHERE st <> 'cancelled' AND product_id IS NOT NULL GROUP BY ALL
    """).fetchall()
    sold = {(p, m): int(n) for p, m, n in units}
    rows = product_demand_forecast(spark, folder).collect()
    assert sorted(r["product_id"] for r in rows) == sorted(pd.read_parquet(f"{folder}/products.parquet")["product_id"])
    assert any(r["forecast_units"] > 0 for r in rows)
    for r in rows:
        months = [sold.get((r["product_id"], m), 0) for m in range(24)]
        level, error = months[0], 0.0
        for n in months[1:]:
            error += abs(n - level)
            level = 0.3 * n + 0.7 * level
        assert r["units_2026"] == sum(months[12:])
        assert r["forecast_units"] == pytest.approx(max(level, 0))
        assert r["mean_abs_error"] == pytest.approx(error / 23)


@pytest.mark.parametrize("scale", SCALES)
def test_erasure_leaves_no_trace_and_nothing_else_changed(spark, scratch_dir, scale):
    folder = data_dir(scale)
    before = {t: pd.read_parquet(f"{folder}/{t}.parquet") for t in erasure.COUNTED}
    last = before["shopper_updates"].sort_values("change_id").groupby("shopper_id").tail(1)
    gone = set(last[last["op"].str.strip().str.upper() == "D"]["shopper_id"])
    log = {r["shopper_id"]: r for r in erasure.erase_accounts(spark, folder, scratch_dir).collect()}
    assert log.keys() == gone and gone
    for table, count in erasure.COUNTED.items():
        rows = before[table]
        counts = rows["shopper_id"].value_counts()
        assert all(r[count] == counts.get(i, 0) for i, r in log.items())
        named, after = rows["shopper_id"].isin(gone), read_table(spark, scratch_dir, table)
        emptied = erasure.ANONYMISED.get(table)
        assert after.count() == (len(rows) if emptied else (~named).sum())
        assert after.filter(F.col("shopper_id").isin(*gone)).isEmpty()
        untouched = read_table(spark, folder, table).filter(F.col("shopper_id").isNull() | ~F.col("shopper_id").isin(*gone))
        assert untouched.exceptAll(after).isEmpty()
        if emptied:
            blank = read_table(spark, folder, table).filter(F.col("shopper_id").isin(*gone)).withColumns(
                {c: F.lit(None) for c in emptied})
            assert blank.exceptAll(after).isEmpty()
    assert erasure.erase_accounts(spark, scratch_dir, f"{scratch_dir}/again").isEmpty()
    accounts = [current_accounts(read_table(spark, d, "shoppers"), read_table(spark, d, "shopper_updates")) for d in (folder, scratch_dir)]
    assert accounts[0].exceptAll(accounts[1]).isEmpty() and accounts[1].exceptAll(accounts[0]).isEmpty()
    for table in ("order_lines", "products", "fx_rates", "campaigns"):
        os.symlink(f"{folder}/{table}.parquet", f"{scratch_dir}/{table}.parquet")
    revenue = [{tuple(r) for r in daily_revenue_usd(spark, d).collect()} for d in (folder, scratch_dir)]
    assert revenue[0] == revenue[1]


def test_order_history_of_a_busy_account(spark):
    """One account holds nearly all orders; days, ties and repeated amounts are made up for the test."""
    rows = [(1 if i % 10 else 2, i, (i * 7919) % 5000 * 600, (i * 37) % 90 - 5) for i in range(3000)]
    orders = spark.createDataFrame(rows, "shopper_id long, order_id long, s long, c long").select(
        "shopper_id", "order_id", F.timestamp_seconds(F.col("s") + 1_750_000_000).alias("order_ts"),
        (F.col("c") / 4).cast("decimal(18,2)").alias("net_usd"))
    found = {r["order_id"]: r for r in order_history(orders).collect()}
    assert len(found) == len(rows)
    for shopper in (1, 2):
        own = sorted((s, i, c / 4) for who, i, s, c in rows if who == shopper)
        amounts = sorted({c for _, _, c in own}, reverse=True)
        total = 0.0
        for n, (s, i, c) in enumerate(own):
            total += c
            r, before = found[i], own[n - 1] if n else None
            assert (r["order_seq"], float(r["running_usd"]), r["spend_rank"]) == (n + 1, total, amounts.index(c) + 1)
            assert (r["prev_usd"] is None) == (before is None)
            assert before is None or (float(r["prev_usd"]), r["days_since_prev"]) == (before[2], (s - before[0]) / 86_400)
