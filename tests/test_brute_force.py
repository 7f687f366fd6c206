"""Jobs without a SQL statement, checked against plain-Python versions over whole tables."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests.conftest import data_dir
from tidemark.plans import baskets, events, ingest, reviews, revenue, shoppers

SCALES = ["sf0.01", "odd"]


def _events(folder: str) -> pd.DataFrame:
    """One row per event_id: earliest received copy, then the least payload (nulls first)."""
    ev = pd.read_parquet(f"{folder}/web_events.parquet")
    order = ["event_id", "received_ts", "event_ts", "device_id", "shopper_id", "event_type", "page_url",
             "product_id", "order_id", "value", "props"]
    ev = ev.sort_values(order, kind="stable", na_position="first").drop_duplicates("event_id")
    ev["t"] = ev["event_type"].str.strip().str.lower().str.replace("-", "_")
    return ev


@pytest.mark.parametrize("scale", SCALES)
def test_device_identity_graph_matches_union_find(spark, scale):
    folder = data_dir(scale)
    raw = pd.read_parquet(f"{folder}/web_events.parquet", columns=["device_id", "shopper_id"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, s in raw.dropna().drop_duplicates().itertuples(index=False):
        a, b = find(("d", d)), find(("s", int(s)))
        if a != b:
            parent[a] = b
    comps = defaultdict(list)
    for n in list(parent):
        comps[find(n)].append(n)
    want = {}
    for members in comps.values():
        devs = [m[1] for m in members if m[0] == "d"]
        shops = [m[1] for m in members if m[0] == "s"]
        for d in devs:
            want[d] = (min(shops), len(devs), len(shops))
    for d in raw["device_id"].dropna().unique():
        want.setdefault(d, (None, 1, 0))
    got = {r["device_id"]: (r["identity_id"], r["devices"], r["shoppers"])
           for r in events.device_identity_graph(spark, folder).collect()}
    assert got == want


def _json_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return False
    return v if isinstance(v, dict) else False


@pytest.mark.parametrize("scale", SCALES)
def test_event_props_flatten_matches_json_module(spark, scale):
    folder = data_dir(scale)
    ev = _events(folder)

    def member(obj, path, kind):
        for p in path.split("."):
            if not isinstance(obj, dict) or p not in obj:
                return None
            obj = obj[p]
        if kind is str:
            return obj if isinstance(obj, str) else None
        return obj if isinstance(obj, int) and not isinstance(obj, bool) else None

    want = {}
    for eid, props in zip(ev["event_id"], ev["props"]):
        obj = _json_object(props)
        d = obj if isinstance(obj, dict) else {}
        want[eid] = (None if obj is None else isinstance(obj, dict), member(d, "query", str), member(d, "results", int),
                     member(d, "product.id", int), member(d, "qty", int), member(d, "order.id", int),
                     member(d, "referrer", str), member(d, "screen.w", int))
    got = {r[0]: tuple(r[1:]) for r in events.event_props_flatten(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_daily_event_properties_matches_json_module(spark, scale):
    folder = data_dir(scale)
    ev = _events(folder)
    count, devices = Counter(), defaultdict(set)
    for ts, dev, props in zip(ev["event_ts"], ev["device_id"], ev["props"]):
        obj = _json_object(props)
        if isinstance(obj, dict):
            for k in obj:
                count[(ts.date(), k)] += 1
                devices[(ts.date(), k)].add(dev)
    want = {k: (n, len(devices[k])) for k, n in count.items()}
    got = {(r["event_date"], r["prop_key"]): (r["events"], r["devices"])
           for r in events.daily_event_properties(spark, folder).collect()}
    assert got == want


def _utm(url, name):
    if url is None or "?" not in url:
        return None
    from urllib.parse import unquote
    for p in url.split("?", 1)[1].split("&"):
        k, _, v = p.partition("=")
        if k == name:
            return unquote(v).strip()
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_last_touch_attribution_brute_force(spark, scale):
    folder = data_dir(scale)
    ev = _events(folder)
    ev["code"] = [(_utm(u, "utm_campaign") or "").upper() for u in ev["page_url"]]
    touches = ev[(ev["code"] != "") & ev["shopper_id"].notna()]
    by_shopper = defaultdict(list)
    for eid, sid, ts, code in zip(touches["event_id"], touches["shopper_id"], touches["event_ts"], touches["code"]):
        by_shopper[int(sid)].append((ts, eid, code))
    got = {r["order_id"]: (r["touch_event_id"], r["campaign_code"])
           for r in events.last_touch_attribution(spark, folder).collect()}
    assert got
    for oid, sid, ots in [(r["order_id"], r["shopper_id"], r["order_ts"])
                          for r in events.last_touch_attribution(spark, folder).collect()]:
        ots = pd.Timestamp(ots, tz="UTC")
        cands = [t for t in by_shopper.get(sid, []) if ots - pd.Timedelta(days=30) <= t[0] <= ots]
        if not cands:
            assert got[oid] == (None, None)
            continue
        best = max(c[0] for c in cands)
        eid = min(c[1] for c in cands if c[0] == best)
        assert got[oid] == (eid, [c[2] for c in cands if c[1] == eid][0])


def test_approximations_stay_within_their_bounds(spark):
    folder = data_dir("sf0.01")
    raw = pd.read_parquet(f"{folder}/web_events.parquet", columns=["event_ts", "device_id"])
    exact = raw.groupby(raw["event_ts"].dt.date)["device_id"].nunique().to_dict()
    for r in events.approx_daily_visitors(spark, folder).collect():
        assert abs(r["visitors"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]
    values = defaultdict(list)
    for r in revenue.order_net_revenue_usd(spark, folder).collect():
        if r["net_usd"] is not None:
            values[r["channel"]].append(r["net_usd"])
    for r in revenue.approx_order_value_percentiles(spark, folder).collect():
        vs = sorted(values[r["channel"]])
        n = len(vs)
        assert r["orders"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ok and min(abs(p - target) for p in ok) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_basket_pairs_brute_force(spark, scale):
    folder = data_dir(scale)
    cur = {r["order_id"] for r in revenue.valued_orders(spark, folder, ["currency"]).select("order_id").collect()}
    from tidemark.plans.orders import live_orders
    from tidemark.sources import read_table
    live = {r["order_id"] for r in live_orders(read_table(spark, folder, "web_orders"), ["status"]).collect()}
    lines = pd.read_parquet(f"{folder}/order_lines.parquet").drop_duplicates(["order_id", "line_no"])
    lines = lines[(lines["quantity"] > 0) & lines["product_id"].notna() & lines["order_id"].isin(live)]
    sets = lines.groupby("order_id")["product_id"].apply(lambda s: sorted(set(int(x) for x in s)))
    n = len(sets)
    single, pair = Counter(), Counter()
    for items in sets:
        single.update(items)
        pair.update((a, b) for i, a in enumerate(items) for b in items[i + 1:])
    want = {k: (v, v / n, v / single[k[0]], v / single[k[1]], v * n / (single[k[0]] * single[k[1]]))
            for k, v in pair.items() if v >= 5}
    got = {(r[0], r[1]): tuple(r[2:]) for r in baskets.basket_pairs(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[k][1:], want[k][1:]))
    assert cur is not None


@pytest.mark.parametrize("scale", SCALES)
def test_review_term_frequencies_brute_force(spark, scale):
    folder = data_dir(scale)
    r = pd.read_parquet(f"{folder}/product_reviews.parquet")
    occ, revs = Counter(), Counter()
    for lang, body in zip(r["lang"], r["body"]):
        lang = (lang or "").strip().lower() or "unknown"
        terms = re.findall(r"[^\W_]+", unicodedata.normalize("NFC", body).lower())
        for t, c in Counter(terms).items():
            occ[(lang, t)] += c
            revs[(lang, t)] += 1
    got = {(x["lang"], x["term"]): (x["occurrences"], x["reviews"])
           for x in reviews.review_term_frequencies(spark, folder).collect()}
    assert got == {k: (occ[k], revs[k]) for k in occ}


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_accounts_by_email_brute_force(spark, scale):
    folder = data_dir(scale)
    acc = shoppers.shoppers_current(spark, folder).collect()
    groups = defaultdict(list)
    for a in acc:
        e = a["email"]
        if e is None:
            continue
        e = unicodedata.normalize("NFC", e).strip().lower()
        if e and "@" in e:
            groups[e].append(a["shopper_id"])
    want = {e: (sorted(ids), len(ids)) for e, ids in groups.items() if len(ids) > 1}
    got = {r["normalized_email"]: (list(r["shopper_ids"]), r["accounts"])
           for r in shoppers.duplicate_accounts_by_email(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_event_ingest_accounts_for_every_row(spark, scale):
    folder = data_dir(scale)
    curated = ingest.ingest_web_events(spark, folder)
    bad = ingest.web_events_quarantine(spark, folder)
    raw = spark.read.parquet(f"{folder}/web_events.parquet")
    bad_ids = {r["event_id"] for r in bad.select("event_id").collect()}
    good_ids = [r["event_id"] for r in curated.select("event_id").collect()]
    assert len(good_ids) == len(set(good_ids))
    raw_ids = {r["event_id"] for r in raw.select("event_id").collect()}
    assert set(good_ids) | bad_ids == raw_ids
    rerun = ingest.ingest_web_events(spark, folder)
    assert rerun.count() == len(good_ids)


@pytest.mark.parametrize("scale", SCALES)
def test_top_search_terms_monthly_brute_force(spark, scale):
    folder = data_dir(scale)
    ev = _events(folder)
    ev = ev[ev["t"] == "search"]
    searches, devices = Counter(), defaultdict(set)
    for ts, dev, props in zip(ev["event_ts"], ev["device_id"], ev["props"]):
        obj = _json_object(props)
        if not isinstance(obj, dict) or not isinstance(obj.get("query"), str):
            continue
        term = re.sub(r"\s+", " ", unicodedata.normalize("NFC", obj["query"]).lower().strip())
        if term:
            key = (ts.date().replace(day=1), term)
            searches[key] += 1
            devices[key].add(dev)
    by_month = defaultdict(list)
    for (month, term), n in searches.items():
        by_month[month].append((-n, term.encode("utf-8"), term))
    want = {}
    for month, items in by_month.items():
        for pos, (neg, _, term) in enumerate(sorted(items)[:20], start=1):
            want[(month, pos)] = (term, -neg, len(devices[(month, term)]))
    got = {(r["month"], r["position"]): (r["term"], r["searches"], r["devices"])
           for r in events.top_search_terms_monthly(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_stitched_daily_active_identities_brute_force(spark, scale):
    folder = data_dir(scale)
    identity = {r["device_id"]: r["identity_id"] for r in events.device_identity_graph(spark, folder).collect()}
    raw = pd.read_parquet(f"{folder}/web_events.parquet", columns=["event_ts", "device_id"])
    active, lone = defaultdict(set), defaultdict(set)
    for ts, dev in zip(raw["event_ts"], raw["device_id"]):
        ident = identity[dev]
        key = ("i", ident) if ident is not None else ("d", dev)
        active[ts.date()].add(key)
        if ident is None:
            lone[ts.date()].add(key)
    want = {d: (len(a), len(lone[d])) for d, a in active.items()}
    got = {r["event_date"]: (r["active"], r["anonymous_only"])
           for r in events.stitched_daily_active_identities(spark, folder).collect()}
    assert got == want
