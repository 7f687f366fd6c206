"""Clickstream analysis: sessions, funnels, attribution, traffic and event properties.

The raw feed holds exact copies and redelivered copies of events; most jobs start
from ``unique_events``: one row per event_id, the first-arrived copy, chosen with a
map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import (
    clean_spaces, event_type_norm, iso_weekday, json_integer, json_string, month_start, nfc,
    parse_props, query_param, utc_date, utc_hour,
)
from tidemark.operators import (
    asof_latest, connected_components, first_by, sessionize, time_range_join, top_k_per_group,
)
from tidemark.operators.sample import stratified_sample
from tidemark.plans.orders import ORDER_CTES_SQL, current_orders, distinct_lines, live_orders
from tidemark.session import checkpoint_root
from tidemark.sources import read_table

SESSION_GAP_SECONDS = 30 * 60


#: Decides between copies of an event that arrived at the same instant, as far as a job reads these columns.
COPY_TIEBREAK = ["event_ts", "device_id", "shopper_id", "event_type", "page_url", "product_id", "order_id",
                 "value", "props"]


def unique_events(web_events: DataFrame, cols: list[str]) -> DataFrame:
    """One row per event_id from the copy with the earliest received_ts; event_type normalized."""
    keep = [c for c in dict.fromkeys(cols) if c != "event_id"]
    out = first_by(web_events, ["event_id"], ["received_ts"], keep, tiebreak=[c for c in COPY_TIEBREAK if c in keep])
    if "event_type" in keep:
        out = out.withColumn("event_type", event_type_norm("event_type"))
    return out


def _events(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return unique_events(read_table(spark, data_dir, "web_events"), cols)


# --- sessions -------------------------------------------------------------------------

def device_session_table(events: DataFrame, measures=()) -> DataFrame:
    """Sessions per device: events at most 30 minutes apart belong together."""
    return sessionize(events, "device_id", "event_ts", SESSION_GAP_SECONDS, measures)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: every device's sessions over the whole table, with events, shopper and purchases."""
    ev = _events(spark, data_dir, ["device_id", "event_ts", "shopper_id", "event_type"])
    s = device_session_table(ev, [
        ("events", F.count(F.lit(1)), "sum"),
        ("shopper_id", F.min("shopper_id"), "min"),
        ("purchases", F.count(F.when(F.col("event_type") == "purchase", F.lit(1))), "sum"),
    ])
    gap = F.make_dt_interval(secs=F.lit(SESSION_GAP_SECONDS))
    return s.select("device_id", "session_start", (F.col("session_last") + gap).alias("session_end"),
                    F.col("events").cast("bigint"), "shopper_id", F.col("purchases").cast("bigint"))


def session_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per day, sessions reaching product view, cart, checkout and purchase."""
    ev = _events(spark, data_dir, ["device_id", "event_ts", "event_type"])
    steps = ["product_view", "add_to_cart", "checkout", "purchase"]
    s = device_session_table(ev, [
        (f"with_{t}", F.max((F.col("event_type") == t).cast("int")), "max") for t in steps])
    return s.groupBy(utc_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        *[F.sum(f"with_{t}").cast("bigint").alias(f"with_{t}") for t in steps])


# --- traffic --------------------------------------------------------------------------

def busiest_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the three devices with most events per day and their share of the day."""
    ev = _events(spark, data_dir, ["device_id", "event_ts"]).withColumn("event_date", utc_date("event_ts"))
    per = ev.groupBy("event_date", "device_id").agg(F.count(F.lit(1)).alias("events"))
    # Both the ranking and the day totals read the per-device counts; checkpointing
    # them once keeps the event dedup from running twice.
    checkpoint_root(spark)
    per = per.checkpoint()
    days = per.groupBy("event_date").agg(F.sum("events").alias("_day"))
    top = top_k_per_group(per, ["event_date"], [F.col("events").desc(), F.col("device_id").asc()], 3)
    return top.join(days, "event_date").select(
        "event_date", "position", "device_id", F.col("events").cast("bigint"),
        (F.col("events") / F.col("_day")).cast("double").alias("share"))


def hourly_traffic_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: events, devices and purchases by UTC weekday and hour."""
    ev = _events(spark, data_dir, ["device_id", "event_ts", "event_type"])
    return ev.groupBy(iso_weekday("event_ts").alias("weekday"), utc_hour("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("device_id").cast("bigint").alias("devices"),
        F.count(F.when(F.col("event_type") == "purchase", F.lit(1))).cast("bigint").alias("purchases"))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: events that reached the server more than ten minutes after they happened."""
    ev = _events(spark, data_dir, ["event_ts", "received_ts", "event_type", "device_id"])
    lateness = (F.unix_micros("received_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return ev.withColumn("lateness_seconds", lateness).filter(F.col("lateness_seconds") > 600).select(
        "event_id", "event_ts", "received_ts", "lateness_seconds", "event_type", "device_id")


def approx_daily_visitors(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Job: estimated distinct devices per UTC day from mergeable HyperLogLog sketches.

    DataSketches HLL (2^14 buckets, about 0.8 % relative standard error) counts small
    days exactly in its list and set modes, where a plain HyperLogLog++ can be off by a
    device out of ten; the per-day sketches are mergeable, so weeks or months can be
    estimated from stored day sketches without rescanning events.
    """
    ev = read_table(spark, data_dir, "web_events")
    return ev.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k)).cast("bigint").alias("visitors"))


def stratified_event_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Job: a reproducible 1 % sample of distinct events drawn within each event type."""
    ev = _events(spark, data_dir, ["event_type", "event_ts", "device_id", "shopper_id"])
    return stratified_sample(ev, "event_type", "event_id", fraction, seed).select(
        "event_id", "event_type", "event_ts", "device_id", "shopper_id")


# --- carts, views and purchases ---------------------------------------------------------

def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: cart additions with no purchase on the same device within the next 24 hours."""
    ev = _events(spark, data_dir, ["device_id", "shopper_id", "product_id", "event_ts", "event_type", "value"])
    carts = ev.filter(F.col("event_type") == "add_to_cart").select(
        "event_id", "device_id", "shopper_id", "product_id", F.col("event_ts").alias("cart_ts"), "value")
    buys = ev.filter(F.col("event_type") == "purchase").select(
        F.col("device_id").alias("_device"), F.col("event_ts").alias("_buy_ts"))
    return time_range_join(carts, buys, [("device_id", "_device")], "cart_ts", "_buy_ts",
                           0, 24 * 3600, how="left_anti")


def views_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: each purchase paired with its shopper's product views in the hour before it."""
    ev = _events(spark, data_dir, ["shopper_id", "event_ts", "event_type", "order_id", "product_id"])
    ev = ev.filter(F.col("shopper_id").isNotNull())
    buys = ev.filter(F.col("event_type") == "purchase").select(
        F.col("event_id").alias("purchase_event_id"), "order_id", "shopper_id",
        F.col("event_ts").alias("purchase_ts"))
    views = ev.filter(F.col("event_type") == "product_view").select(
        F.col("event_id").alias("view_event_id"), F.col("shopper_id").alias("_shopper"),
        F.col("event_ts").alias("view_ts"), "product_id")
    pairs = time_range_join(buys, views, [("shopper_id", "_shopper")], "purchase_ts", "view_ts",
                            -3600, 0, how="inner", upper_inclusive=False)
    return pairs.select("purchase_event_id", "order_id", "shopper_id", "purchase_ts",
                        "view_event_id", "view_ts", "product_id")


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per product, viewing devices, carting devices, buying orders and view-to-order ratio."""
    products, order_lines, web_orders = [read_table(spark, data_dir, n)
                                         for n in ("products", "order_lines", "web_orders")]
    ev = _events(spark, data_dir, ["device_id", "event_type", "product_id"]).filter(
        F.col("event_type").isin("product_view", "add_to_cart") & F.col("product_id").isNotNull())
    seen = ev.groupBy("product_id").agg(
        F.count_distinct(F.when(F.col("event_type") == "product_view", F.col("device_id"))).alias("_viewers"),
        F.count_distinct(F.when(F.col("event_type") == "add_to_cart", F.col("device_id"))).alias("_carters"))
    live = live_orders(web_orders, ["status"]).select("order_id")
    bought = (distinct_lines(order_lines).filter(F.col("quantity") > 0)
              .join(live, "order_id", "left_semi")
              .groupBy("product_id").agg(F.count_distinct("order_id").alias("_orders")))
    out = products.select("product_id").join(seen, "product_id", "left").join(bought, "product_id", "left")
    viewers = F.coalesce("_viewers", F.lit(0)).cast("bigint")
    orders = F.coalesce("_orders", F.lit(0)).cast("bigint")
    return out.select("product_id", viewers.alias("viewers"),
                      F.coalesce("_carters", F.lit(0)).cast("bigint").alias("carters"), orders.alias("orders"),
                      F.when(viewers > 0, (orders / viewers).cast("double")).alias("view_to_order"))


# --- campaigns ------------------------------------------------------------------------

def campaign_touch_events(events: DataFrame) -> DataFrame:
    """Events whose page address carries a non-empty utm_campaign; adds utm_source and utm_campaign."""
    return (events.withColumn("utm_source", query_param("page_url", "utm_source"))
            .withColumn("utm_campaign", F.upper(query_param("page_url", "utm_campaign")))
            .filter(F.col("utm_campaign").isNotNull() & (F.col("utm_campaign") != "")))


def campaign_touches_from_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: visits carrying campaign parameters, with parsed source, code and whether it is known."""
    campaigns = read_table(spark, data_dir, "campaigns")
    ev = campaign_touch_events(_events(spark, data_dir, ["event_ts", "device_id", "shopper_id", "page_url"]))
    codes = campaigns.select(F.col("campaign_code").alias("utm_campaign")).distinct().withColumn("_k", F.lit(True))
    return ev.join(codes, "utm_campaign", "left").select(
        "event_id", "event_ts", "device_id", "shopper_id", "utm_source", "utm_campaign",
        F.coalesce("_k", F.lit(False)).alias("known"))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: credit each live order to its shopper's latest campaign-tagged visit in the prior 30 days."""
    web_orders, campaigns = read_table(spark, data_dir, "web_orders"), read_table(spark, data_dir, "campaigns")
    orders = (live_orders(web_orders, ["shopper_id", "order_ts"]).filter(F.col("shopper_id").isNotNull())
              .select("order_id", "shopper_id", "order_ts"))
    touches = campaign_touch_events(
        _events(spark, data_dir, ["event_ts", "shopper_id", "page_url"]).filter(F.col("shopper_id").isNotNull())
    ).select(F.col("event_id").alias("touch_event_id"), "shopper_id", F.col("event_ts").alias("touch_ts"),
             F.col("utm_campaign").alias("campaign_code"))
    hit = asof_latest(orders, touches, "shopper_id", "order_ts", "touch_ts", 30 * 86400,
                      ["touch_event_id", "touch_ts", "campaign_code"],
                      tie_break=[(F.col("touch_event_id"), True)])
    ids = campaigns.groupBy("campaign_code").agg(F.min("campaign_id").alias("campaign_id"))
    return hit.join(ids, "campaign_code", "left").select(
        "order_id", "shopper_id", "order_ts", "touch_event_id", "touch_ts", "campaign_code", "campaign_id")


# --- event properties ---------------------------------------------------------------------

def event_props_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: typed columns from each event's JSON properties, with a validity flag."""
    ev = _events(spark, data_dir, ["props"]).withColumn("_v", parse_props("props"))
    v = F.col("_v")
    return ev.select(
        "event_id",
        F.when(F.col("props").isNotNull(), v.isNotNull()).alias("props_valid"),
        json_string(v, "$.query").alias("query"), json_integer(v, "$.results").alias("results"),
        json_integer(v, "$.product.id").alias("product_id"), json_integer(v, "$.qty").alias("qty"),
        json_integer(v, "$.order.id").alias("order_ref"), json_string(v, "$.referrer").alias("referrer"),
        json_integer(v, "$.screen.w").alias("screen_w"))


def daily_event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per day and top-level property key, the events and devices carrying it."""
    ev = _events(spark, data_dir, ["event_ts", "device_id", "props"])
    keyed = (ev.filter(parse_props("props").isNotNull())
             .select(utc_date("event_ts").alias("event_date"), "device_id", "event_id",
                     F.explode(F.array_distinct(F.json_object_keys("props"))).alias("prop_key")))
    return keyed.groupBy("event_date", "prop_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("device_id").cast("bigint").alias("devices"))


def top_search_terms_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the twenty most searched terms of each month."""
    ev = _events(spark, data_dir, ["event_ts", "device_id", "event_type", "props"]).filter(
        F.col("event_type") == "search")
    q = json_string(parse_props("props"), "$.query")
    terms = (ev.select(month_start("event_ts").alias("month"), "device_id", q.alias("_q"))
             .filter(F.col("_q").isNotNull())
             .withColumn("term", clean_spaces(F.lower(nfc("_q"))))
             .filter(F.col("term") != ""))
    per = terms.groupBy("month", "term").agg(F.count(F.lit(1)).cast("bigint").alias("searches"),
                                             F.count_distinct("device_id").cast("bigint").alias("devices"))
    return top_k_per_group(per, ["month"], [F.col("searches").desc(), F.col("term").asc()], 20).select(
        "month", "position", "term", "searches", "devices")


# --- identities -------------------------------------------------------------------------

def identity_of_devices(web_events: DataFrame) -> DataFrame:
    """Per device seen in the feed: its identity (least shopper id), devices and shoppers in it."""
    checkpoint_root(web_events.sparkSession)
    pairs = (web_events.filter(F.col("shopper_id").isNotNull())
             .select("device_id", "shopper_id").distinct())
    edges = pairs.select(F.concat(F.lit("d:"), "device_id").alias("u"),
                         F.concat(F.lit("s:"), F.col("shopper_id").cast("string")).alias("v"))
    comp = connected_components(edges)
    is_dev = F.startswith("node", F.lit("d:"))
    members = comp.select("component", is_dev.alias("_dev"),
                          F.when(~is_dev, F.substr("node", F.lit(3)).cast("bigint")).alias("_shopper"),
                          F.when(is_dev, F.substr("node", F.lit(3))).alias("device_id"))
    stats = members.groupBy("component").agg(
        F.count(F.when(F.col("_dev"), F.lit(1))).cast("bigint").alias("devices"),
        F.count(F.when(~F.col("_dev"), F.lit(1))).cast("bigint").alias("shoppers"),
        F.min("_shopper").alias("identity_id"))
    linked = members.filter("_dev").select("device_id", "component").join(stats, "component")
    devices = web_events.select("device_id").distinct()
    return devices.join(linked, "device_id", "left").select(
        "device_id", "identity_id",
        F.coalesce("devices", F.lit(1)).cast("bigint").alias("devices"),
        F.coalesce("shoppers", F.lit(0)).cast("bigint").alias("shoppers"))


def device_identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: link devices and shoppers seen together into identities named by their least shopper id."""
    return identity_of_devices(read_table(spark, data_dir, "web_events"))


def stitched_daily_active_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: daily active people, counting linked devices and accounts once."""
    ev = read_table(spark, data_dir, "web_events")
    ids = identity_of_devices(ev)
    active = ev.select(utc_date("event_ts").alias("event_date"), "device_id").distinct()
    tagged = active.join(ids, "device_id").select(
        "event_date",
        F.when(F.col("identity_id").isNotNull(), F.concat(F.lit("i:"), F.col("identity_id").cast("string")))
         .otherwise(F.concat(F.lit("d:"), "device_id")).alias("_identity"),
        F.col("identity_id").isNull().alias("_lone"))
    return tagged.groupBy("event_date").agg(
        F.count_distinct("_identity").cast("bigint").alias("active"),
        F.count_distinct(F.when(F.col("_lone"), F.col("_identity"))).cast("bigint").alias("anonymous_only"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

#: Clickstream with one row per event_id (earliest arrival) and normalized type ``t``.
UNIQUE_EVENTS_CTE_SQL = """
ev AS (
  SELECT DISTINCT ON (event_id) *, replace(lower(trim(event_type)), '-', '_') AS t
  FROM web_events
  ORDER BY event_id, received_ts, event_ts NULLS FIRST, device_id NULLS FIRST, shopper_id NULLS FIRST,
    event_type NULLS FIRST, page_url NULLS FIRST, product_id NULLS FIRST, order_id NULLS FIRST,
    value NULLS FIRST, props NULLS FIRST)
"""

DEVICE_SESSIONS_SQL = "WITH " + UNIQUE_EVENTS_CTE_SQL + """,
g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE
            THEN 1 ELSE 0 END AS brk
  FROM ev WINDOW w AS (PARTITION BY device_id ORDER BY event_ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY device_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS events, min(shopper_id) AS shopper_id,
       CAST(count(*) FILTER (WHERE t = 'purchase') AS BIGINT) AS purchases
FROM s GROUP BY device_id, sid
"""

LATE_EVENTS_SQL = "WITH " + UNIQUE_EVENTS_CTE_SQL + """
SELECT event_id, event_ts, received_ts,
       (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS lateness_seconds, t AS event_type, device_id
FROM ev WHERE epoch_us(received_ts) - epoch_us(event_ts) > 600 * 1000000
"""

HOURLY_TRAFFIC_BY_WEEKDAY_SQL = "WITH " + UNIQUE_EVENTS_CTE_SQL + """
SELECT CAST(isodow(timezone('UTC', event_ts)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', event_ts)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
       CAST(count(*) FILTER (WHERE t = 'purchase') AS BIGINT) AS purchases
FROM ev GROUP BY ALL
"""

BUSIEST_DEVICES_DAILY_SQL = "WITH " + UNIQUE_EVENTS_CTE_SQL + """,
per AS (
  SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, device_id, count(*) AS events
  FROM ev GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY events DESC, device_id) AS position,
         sum(events) OVER (PARTITION BY event_date) AS day_total
  FROM per)
SELECT event_date, CAST(position AS INTEGER) AS position, device_id, CAST(events AS BIGINT) AS events,
       events / day_total AS share
FROM r WHERE position <= 3
"""

ABANDONED_CARTS_SQL = "WITH " + UNIQUE_EVENTS_CTE_SQL + """
SELECT c.event_id, c.device_id, c.shopper_id, c.product_id, c.event_ts AS cart_ts, c.value
FROM ev c
WHERE c.t = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM ev p WHERE p.t = 'purchase' AND p.device_id = c.device_id
    AND p.event_ts >= c.event_ts AND p.event_ts <= c.event_ts + INTERVAL 24 HOUR)
"""

VIEWS_BEFORE_PURCHASE_SQL = "WITH " + UNIQUE_EVENTS_CTE_SQL + """
SELECT p.event_id AS purchase_event_id, p.order_id, p.shopper_id, p.event_ts AS purchase_ts,
       v.event_id AS view_event_id, v.event_ts AS view_ts, v.product_id
FROM ev p JOIN ev v ON v.shopper_id = p.shopper_id AND v.t = 'product_view'
  AND v.event_ts >= p.event_ts - INTERVAL 1 HOUR AND v.event_ts < p.event_ts
WHERE p.t = 'purchase' AND p.shopper_id IS NOT NULL
"""

SESSION_FUNNEL_DAILY_SQL = "WITH " + UNIQUE_EVENTS_CTE_SQL + """,
g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE
            THEN 1 ELSE 0 END AS brk
  FROM ev WINDOW w AS (PARTITION BY device_id ORDER BY event_ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY device_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g),
ss AS (
  SELECT device_id, sid, min(event_ts) AS start,
         bool_or(t = 'product_view') AS pv, bool_or(t = 'add_to_cart') AS ac,
         bool_or(t = 'checkout') AS co, bool_or(t = 'purchase') AS pu
  FROM s GROUP BY device_id, sid)
SELECT CAST(timezone('UTC', start) AS DATE) AS session_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE pv) AS BIGINT) AS with_product_view,
       CAST(count(*) FILTER (WHERE ac) AS BIGINT) AS with_add_to_cart,
       CAST(count(*) FILTER (WHERE co) AS BIGINT) AS with_checkout,
       CAST(count(*) FILTER (WHERE pu) AS BIGINT) AS with_purchase
FROM ss GROUP BY ALL
"""

PRODUCT_CONVERSION_SQL = "WITH " + ORDER_CTES_SQL + "," + UNIQUE_EVENTS_CTE_SQL + """,
s AS (
  SELECT product_id, count(DISTINCT device_id) FILTER (WHERE t = 'product_view') AS v,
         count(DISTINCT device_id) FILTER (WHERE t = 'add_to_cart') AS c
  FROM ev WHERE product_id IS NOT NULL GROUP BY ALL),
b AS (
  SELECT l.product_id, count(DISTINCT l.order_id) AS n FROM dlines l JOIN cur USING (order_id)
  WHERE cur.st <> 'cancelled' AND l.quantity > 0 GROUP BY ALL)
SELECT p.product_id, CAST(coalesce(s.v, 0) AS BIGINT) AS viewers, CAST(coalesce(s.c, 0) AS BIGINT) AS carters,
       CAST(coalesce(b.n, 0) AS BIGINT) AS orders,
       CASE WHEN coalesce(s.v, 0) > 0 THEN coalesce(b.n, 0) / s.v END AS view_to_order
FROM products p LEFT JOIN s USING (product_id) LEFT JOIN b USING (product_id)
"""

CAMPAIGN_TOUCHES_FROM_URLS_SQL = "WITH " + UNIQUE_EVENTS_CTE_SQL + """,
q AS (
  SELECT *, CASE WHEN strpos(page_url, '?') > 0 THEN string_split(substr(page_url, strpos(page_url, '?') + 1), '&')
                 ELSE [] END AS params
  FROM ev),
p AS (
  SELECT *,
         list_filter(params, lambda x: split_part(x, '=', 1) = 'utm_source')[1] AS src_p,
         list_filter(params, lambda x: split_part(x, '=', 1) = 'utm_campaign')[1] AS cmp_p
  FROM q),
v AS (
  SELECT *,
         CASE WHEN src_p IS NULL THEN NULL WHEN strpos(src_p, '=') > 0
              THEN trim(substr(src_p, strpos(src_p, '=') + 1)) ELSE '' END AS utm_source,
         CASE WHEN cmp_p IS NULL THEN NULL WHEN strpos(cmp_p, '=') > 0
              THEN upper(trim(substr(cmp_p, strpos(cmp_p, '=') + 1))) ELSE '' END AS utm_campaign
  FROM p)
SELECT event_id, event_ts, device_id, shopper_id, utm_source, utm_campaign,
       utm_campaign IN (SELECT campaign_code FROM campaigns) AS known
FROM v WHERE utm_campaign IS NOT NULL AND utm_campaign <> ''
"""
