"""Traffic report, audience overlap and channel credit against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import channels, traffic
from tidemark.plans.events import campaign_touches_from_urls

SCALES = ["sf0.01", "odd"]


def first_copies(folder: str) -> pd.DataFrame:
    events = pd.read_parquet(f"{folder}/web_events.parquet").sort_values(
        ["event_id", "received_ts", "event_ts", "device_id"], kind="stable").drop_duplicates("event_id")
    events["type"] = events["event_type"].str.strip().str.lower().str.replace("-", "_")
    return events


@pytest.mark.parametrize("scale", SCALES)
def test_traffic_report_equals_one_built_at_once(spark, scale):
    events = first_copies(data_dir(scale))
    want = {day: (len(d), d["device_id"].nunique(), int((d["type"] == "purchase").sum()), d["received_ts"].max().timestamp(),
                  bool((d["received_ts"] >= pd.Timestamp("2026-12-01", tz="UTC")).any()))
            for day, d in events.groupby(events["event_ts"].dt.date)}
    rows = traffic.daily_traffic_report(spark, data_dir(scale)).withColumn("at", F.unix_micros("last_arrival_ts") / 1e6).collect()
    assert {r["event_date"]: (r["events"], r["devices"], r["purchases"], r["at"], r["rewritten"]) for r in rows} == want
    assert len(rows) == len(want)


def test_traffic_runs_leave_other_days_and_can_be_repeated(spark, scratch_dir):
    start = datetime(2025, 5, 1, 12, tzinfo=timezone.utc)

    def arrived(*events):
        return spark.createDataFrame(
            [(i, d, start + timedelta(days=day), start + timedelta(days=late), t) for i, d, day, late, t in events],
            "event_id string, device_id string, event_ts timestamp, received_ts timestamp, event_type string")

    def report():
        return {r["event_date"].day: (r["events"], r["devices"], r["purchases"], r["run"])
                for r in traffic.traffic_report(spark, scratch_dir).collect()}

    traffic.take_in(arrived(("a", "x", 0, 0, " Purchase"), ("b", "x", 1, 1, "login")), scratch_dir, 0)
    assert report() == {1: (1, 1, 1, 0), 2: (1, 1, 0, 0)}
    late = arrived(("a", "y", 1, 5, "login"), ("c", "y", 0, 5, "login"), ("c", "y", 0, 6, "login"))
    for _ in range(2):  # the second time as after a failure
        traffic.take_in(late, scratch_dir, 1)
        assert report() == {1: (2, 2, 1, 1), 2: (1, 1, 0, 0)}
    traffic.take_in(late, scratch_dir, 2)
    traffic.take_in(late.limit(0), scratch_dir, 3)
    assert report() == {1: (2, 2, 1, 1), 2: (1, 1, 0, 0)}


@pytest.mark.parametrize("scale", SCALES)
def test_audience_overlap_is_near_exact(spark, scale):
    folder = data_dir(scale)
    products = {r["product_id"]: r["c"] for r in spark.read.parquet(f"{folder}/products.parquet").select(
        "product_id", F.initcap(F.trim(F.split("category_path", "[>/]")[0])).alias("c")).collect()}
    events = pd.read_parquet(f"{folder}/web_events.parquet", columns=["event_ts", "event_type", "product_id", "device_id"])
    events = events[events["event_type"].str.strip().str.lower().str.replace("-", "_") == "product_view"]
    audiences = defaultdict(set)
    for at, product, device in zip(events["event_ts"], events["product_id"], events["device_id"]):
        if products.get(product):
            audiences[(at.year, (at.month + 2) // 3), products[product].lower()].add(device)
    want = {(q, a, b): (audiences[q, a], audiences[q, b]) for q in {q for q, _ in audiences}
            for a, b in combinations(sorted(c for p, c in audiences if p == q), 2)}
    rows = traffic.category_audience_overlap(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        q = (r["quarter"].year, (r["quarter"].month + 2) // 3)
        a, b = want[q, r["category_a"].lower(), r["category_b"].lower()]
        for got, exact, base in [(r["visitors_a"], a, a), (r["visitors_b"], b, b),
                                 (r["visitors_either"], a | b, a | b), (r["visitors_both"], a & b, a | b)]:
            assert abs(got - len(exact)) <= max(1, 0.05 * len(base))


def test_removal_effect_of_a_chain_worked_out_by_hand():
    a, b = channels.VISIT + "a", channels.VISIT + "b"
    # Journeys: a b bought; a left; b bought. P = 2/3; without a only "b bought" stays, without b none.
    counts = {(None, a): 2, (None, b): 1, (a, b): 1, (a, None): 1, (b, channels.PURCHASE): 2, (None, channels.PURCHASE): 4}
    rows = channels.removal_effects(counts)
    assert [r[:2] for r in rows] == [("a", 2), ("b", 2)]
    np.testing.assert_allclose([r[2:] for r in rows], [(0.5, 2 / 3), (1, 4 / 3)])
    assert channels.removal_effects({(None, a): 1, (a, None): 1}) == [("a", 1, 0.0, 0.0)]
    assert channels.removal_effects({}) == []


@pytest.mark.parametrize("scale", SCALES)
def test_channel_steps_equal_a_walk_over_each_device(spark, scale):
    folder = data_dir(scale)
    campaigns = pd.read_parquet(f"{folder}/campaigns.parquet").sort_values("campaign_id").drop_duplicates("campaign_code")
    channel = dict(zip(campaigns["campaign_code"], campaigns["channel"]))
    devices = defaultdict(list)
    for r in campaign_touches_from_urls(spark, folder).filter("known").withColumn("at", F.unix_micros("event_ts")).collect():
        devices[r["device_id"]].append((r["at"], False, r["event_id"], channels.VISIT + channel[r["utm_campaign"]]))
    events = first_copies(folder)
    for r in events[events["type"] == "purchase"].itertuples():
        devices[r.device_id].append((r.event_ts.value // 1000, True, r.event_id, channels.PURCHASE))
    want = Counter()
    for steps in devices.values():
        walk = [None, *(s[3] for s in sorted(steps)), None]
        want.update(zip(walk, walk[1:]))
    steps = channels.campaign_steps(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("web_events", "campaigns")))
    assert {(r["before"], r["after"]): r["n"] for r in channels.step_counts(steps).collect()} == dict(want)
    rows = channels.channel_credit(spark, folder).collect()
    bought = sum(n for (before, after), n in want.items()
                 if after == channels.PURCHASE and before not in (None, channels.PURCHASE))
    assert sum(r["credited_purchases"] for r in rows) == pytest.approx(bought)
