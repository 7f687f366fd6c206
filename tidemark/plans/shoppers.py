"""Accounts: change-feed ingest, current table, type-2 history and as-of attributes.

The account snapshot is taken at 2025-01-01; a change feed (insert, update, delete,
each with a full after-image) follows, delivered out of order and sometimes twice.
Changes of one account apply in change_id order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import nfc, strip_ws
from tidemark.operators import first_by, top_k_per_group
from tidemark.plans.orders import live_orders, write_keyed
from tidemark.plans.events import UNIQUE_EVENTS_CTE_SQL as _EVENTS_CTE
from tidemark.plans.orders import ORDER_CTES_SQL as _ORDER_CTES
from tidemark.plans.revenue import VALUED_ORDERS_CTES_SQL as _VALUED
from tidemark.plans.revenue import shopper_spend
from tidemark.session import table_dir
from tidemark.sources import read_table

#: Instant the account snapshot was taken.
SNAPSHOT_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
ATTRIBUTES = ["email", "full_name", "country_code", "segment"]


def unique_changes(shopper_updates: DataFrame) -> DataFrame:
    """One row per change_id (the earliest-arrived copy), op trimmed and upper-cased."""
    changes = first_by(shopper_updates, ["change_id"], ["ingest_ts"],
                       ["shopper_id", "op", *ATTRIBUTES, "changed_ts", "ingest_ts"],
                       tiebreak=["shopper_id", "op", *ATTRIBUTES, "changed_ts"])
    return changes.withColumn("op", F.upper(strip_ws("op")))


def current_accounts(shoppers: DataFrame, shopper_updates: DataFrame) -> DataFrame:
    """The account table after applying every change in change_id order (deletes remove)."""
    changes = unique_changes(shopper_updates)
    writes = F.col("op").isin("I", "U")
    per = changes.groupBy("shopper_id").agg(
        F.max_by(F.struct("op", *ATTRIBUTES, "change_id"), F.col("change_id")).alias("_last"),
        F.min_by(F.col("changed_ts"), F.when(writes, F.col("change_id"))).alias("_created_ts"))
    snap = shoppers.select("shopper_id", *[F.col(c).alias(f"_s_{c}") for c in ATTRIBUTES], "signup_ts")
    both = snap.join(per, "shopper_id", "full_outer")
    changed = F.col("_last").isNotNull()
    out = both.filter(~changed | (F.col("_last.op") != "D")).select(
        "shopper_id",
        *[F.when(changed, F.col(f"_last.{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in ATTRIBUTES],
        F.coalesce("signup_ts", "_created_ts").alias("signup_ts"),
        F.when(changed, F.col("_last.change_id")).alias("last_change_id"))
    return out


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_accounts(read_table(spark, data_dir, "shoppers"), read_table(spark, data_dir, "shopper_updates"))


def shoppers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: merge the change feed into the current account table and write it."""
    out = _accounts(spark, data_dir)
    path = table_dir(spark, "shoppers_current", data_dir, "shoppers_current")
    write_keyed(out, path, "shopper_id")
    return spark.read.parquet(path)


def account_versions(shoppers: DataFrame, shopper_updates: DataFrame) -> DataFrame:
    """Type-2 history: one row per account version with its validity interval.

    A version starts with the snapshot or an insert/update and ends at the account's
    next change of any kind; a delete ends the open version and starts none.
    """
    changes = unique_changes(shopper_updates).select(
        "shopper_id", "change_id", "op", *ATTRIBUTES, F.col("changed_ts").alias("valid_from"))
    snap = shoppers.select("shopper_id", F.lit(None).cast("bigint").alias("change_id"), F.lit("S").alias("op"),
                           *ATTRIBUTES, F.lit(SNAPSHOT_TS).cast("timestamp").alias("valid_from"))
    all_rows = snap.unionByName(changes)
    w = Window.partitionBy("shopper_id").orderBy(F.col("change_id").asc_nulls_first())
    with_end = all_rows.withColumn("valid_to", F.lead("valid_from").over(w)).filter(F.col("op") != "D")
    wv = Window.partitionBy("shopper_id").orderBy(F.col("change_id").asc_nulls_first())
    return with_end.withColumn("version", F.row_number().over(wv).cast("int"))


def shopper_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the type-2 account history table."""
    hist = account_versions(read_table(spark, data_dir, "shoppers"), read_table(spark, data_dir, "shopper_updates"))
    out = hist.select("shopper_id", "version", *ATTRIBUTES, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))
    path = table_dir(spark, "shopper_history_scd2", data_dir, "shopper_history")
    write_keyed(out, path, "shopper_id")
    return spark.read.parquet(path)


def orders_with_shopper_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: each order with its shopper's account attributes as they were when it was placed.

    Accounts have few versions, so an equi-join on shopper_id filtered to the valid
    interval stays small even for the busiest account.
    """
    web_orders = read_table(spark, data_dir, "web_orders")
    hist = account_versions(read_table(spark, data_dir, "shoppers"), read_table(spark, data_dir, "shopper_updates"))
    orders = current_orders_with_shopper(web_orders)
    h = hist.select(F.col("shopper_id").alias("_sid"), F.coalesce("change_id", F.lit(-1)).alias("_cid"),
                    "valid_from", "valid_to", "email", "country_code", "segment")
    cond = ((orders["shopper_id"] == h["_sid"]) & (h["valid_from"] <= orders["order_ts"])
            & (h["valid_to"].isNull() | (orders["order_ts"] < h["valid_to"])))
    hits = (orders.join(h, cond).groupBy("order_id")
            .agg(F.max_by(F.struct("email", "country_code", "segment"), F.col("_cid")).alias("_v")))
    return orders.join(hits, "order_id", "left").select(
        "order_id", "shopper_id", "order_ts", F.col("_v.email").alias("email"),
        F.col("_v.country_code").alias("country_code"), F.col("_v.segment").alias("segment"),
        F.col("_v").isNotNull().alias("found"))


def current_orders_with_shopper(web_orders: DataFrame) -> DataFrame:
    from tidemark.plans.orders import current_orders
    return (current_orders(web_orders, ["shopper_id", "order_ts"]).filter(F.col("shopper_id").isNotNull())
            .select("order_id", "shopper_id", "order_ts"))


def normalized_email(c="email"):
    """E-mail in NFC, trimmed and lower-cased; null when empty or without '@'."""
    e = F.lower(strip_ws(nfc(c)))
    return F.when((e != "") & F.contains(e, F.lit("@")), e)


def duplicate_accounts_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: groups of current accounts sharing one normalized e-mail address."""
    acc = _accounts(spark, data_dir).select("shopper_id", normalized_email().alias("normalized_email"))
    groups = acc.filter(F.col("normalized_email").isNotNull()).groupBy("normalized_email").agg(
        F.array_sort(F.collect_list("shopper_id")).alias("shopper_ids"),
        F.count(F.lit(1)).cast("bigint").alias("accounts"))
    return groups.filter(F.col("accounts") >= 2)


def shopper_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: one profile row per current account with order history and browsing activity."""
    from tidemark.plans.events import unique_events
    acc = _accounts(spark, data_dir).select("shopper_id", F.upper(strip_ws("country_code")).alias("country_code"))
    orders = (live_orders(read_table(spark, data_dir, "web_orders"), ["shopper_id", "order_ts"])
              .filter(F.col("shopper_id").isNotNull())
              .groupBy("shopper_id").agg(F.count(F.lit(1)).alias("_orders"),
                                         F.min("order_ts").alias("first_order_ts"),
                                         F.max("order_ts").alias("last_order_ts")))
    ev = (unique_events(read_table(spark, data_dir, "web_events"), ["shopper_id", "device_id", "event_ts"])
          .filter(F.col("shopper_id").isNotNull())
          .groupBy("shopper_id").agg(F.count(F.lit(1)).alias("_events"),
                                     F.count_distinct("device_id").alias("_devices"),
                                     F.max("event_ts").alias("last_seen_ts")))
    out = acc.join(orders, "shopper_id", "left").join(ev, "shopper_id", "left").select(
        "shopper_id", "country_code", F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
        "first_order_ts", "last_order_ts", F.coalesce("_events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("_devices", F.lit(0)).cast("bigint").alias("devices"), "last_seen_ts")
    path = table_dir(spark, "shopper_profile", data_dir, "shopper_profile")
    write_keyed(out, path, "shopper_id")
    return spark.read.parquet(path)


def top_shoppers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the ten highest-spending shoppers of each current account country."""
    spend = shopper_spend(spark, data_dir)
    acc = _accounts(spark, data_dir).select("shopper_id", F.upper(strip_ws("country_code")).alias("country"))
    ranked = top_k_per_group(spend.join(acc, "shopper_id", "left"), ["country"],
                             [F.col("total_usd").desc(), F.col("shopper_id").asc()], 10)
    return ranked.select("country", "position", "shopper_id", "total_usd")


# --- ingest of the change feed ----------------------------------------------------------

def classify_changes(shopper_updates: DataFrame) -> DataFrame:
    """Change rows with op normalized and ``reason``, the first rule broken (null when valid)."""
    op = F.upper(strip_ws("op"))
    image_empty = F.coalesce(*[F.col(c) for c in ATTRIBUTES]).isNull()
    reason = (F.when(~F.coalesce(op.isin("I", "U", "D"), F.lit(False)), "bad_op")
              .when(F.col("change_id").isNull() | F.col("shopper_id").isNull() | F.col("changed_ts").isNull(),
                    "missing_key")
              .when(op.isin("I", "U") & image_empty, "empty_image"))
    return shopper_updates.withColumn("op", op).withColumn("reason", reason)


def ingest_shopper_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: validate the account change feed, collapse redelivered changes, write clean and quarantine tables."""
    checked = classify_changes(read_table(spark, data_dir, "shopper_updates")).persist()
    try:
        bad_path = table_dir(spark, "ingest_shopper_updates", data_dir, "shopper_updates_quarantine")
        clean_path = table_dir(spark, "ingest_shopper_updates", data_dir, "shopper_updates_clean")
        checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(bad_path)
        valid = checked.filter(F.col("reason").isNull())
        clean = first_by(valid, ["change_id"], ["ingest_ts"],
                         ["shopper_id", "op", *ATTRIBUTES, "changed_ts", "ingest_ts"],
                         tiebreak=["shopper_id", "op", *ATTRIBUTES, "changed_ts"])
        clean = clean.withColumn("late", F.col("ingest_ts") > F.col("changed_ts") + F.expr("INTERVAL 1 HOUR"))
        write_keyed(clean.select("change_id", "shopper_id", "op", *ATTRIBUTES, "changed_ts", "ingest_ts", "late"),
                    clean_path, "change_id")
    finally:
        checked.unpersist()
    return spark.read.parquet(clean_path)


# --- reference SQL (DuckDB) -----------------------------------------------------------------

SHOPPERS_CURRENT_SQL = """
WITH ch AS (
  SELECT DISTINCT ON (change_id) *, upper(trim(op)) AS o FROM shopper_updates
  ORDER BY change_id, ingest_ts, shopper_id NULLS FIRST, op NULLS FIRST, email NULLS FIRST, full_name NULLS FIRST,
    country_code NULLS FIRST, segment NULLS FIRST, changed_ts NULLS FIRST),
last AS (SELECT DISTINCT ON (shopper_id) * FROM ch ORDER BY shopper_id, change_id DESC),
created AS (SELECT shopper_id, arg_min(changed_ts, change_id) AS created_ts FROM ch WHERE o IN ('I', 'U') GROUP BY ALL),
ids AS (SELECT shopper_id FROM shoppers UNION SELECT shopper_id FROM ch)
SELECT i.shopper_id,
       CASE WHEN l.change_id IS NULL THEN s.email ELSE l.email END AS email,
       CASE WHEN l.change_id IS NULL THEN s.full_name ELSE l.full_name END AS full_name,
       CASE WHEN l.change_id IS NULL THEN s.country_code ELSE l.country_code END AS country_code,
       CASE WHEN l.change_id IS NULL THEN s.segment ELSE l.segment END AS segment,
       coalesce(s.signup_ts, c.created_ts) AS signup_ts,
       l.change_id AS last_change_id
FROM ids i LEFT JOIN shoppers s USING (shopper_id) LEFT JOIN last l USING (shopper_id)
LEFT JOIN created c USING (shopper_id)
WHERE l.change_id IS NULL OR l.o <> 'D'
"""

#: Account versions: snapshot, then inserts and updates, each ending at the next change of any kind.
ACCOUNT_VERSIONS_CTES_SQL = """
ch AS (
  SELECT DISTINCT ON (change_id) *, upper(trim(op)) AS o FROM shopper_updates
  ORDER BY change_id, ingest_ts, shopper_id NULLS FIRST, op NULLS FIRST, email NULLS FIRST, full_name NULLS FIRST,
    country_code NULLS FIRST, segment NULLS FIRST, changed_ts NULLS FIRST),
allv AS (
  SELECT shopper_id, CAST(NULL AS BIGINT) AS change_id, 'S' AS o, email, full_name, country_code, segment,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS valid_from FROM shoppers
  UNION ALL
  SELECT shopper_id, change_id, o, email, full_name, country_code, segment, changed_ts FROM ch),
hist AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY shopper_id ORDER BY change_id NULLS FIRST) AS valid_to FROM allv),
vers AS (
  SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY change_id NULLS FIRST) AS version
  FROM hist WHERE o <> 'D')
"""

SHOPPER_HISTORY_SCD2_SQL = "WITH " + ACCOUNT_VERSIONS_CTES_SQL + """
SELECT shopper_id, CAST(version AS INTEGER) AS version, email, full_name, country_code, segment, valid_from,
       valid_to, valid_to IS NULL AS is_current
FROM vers
"""

ORDERS_WITH_SHOPPER_ASOF_SQL = "WITH " + ACCOUNT_VERSIONS_CTES_SQL + """,
versions AS (
  SELECT *, CASE lower(trim(status)) WHEN 'placed' THEN 1 WHEN 'paid' THEN 2 WHEN 'shipped' THEN 3
              WHEN 'delivered' THEN 4 WHEN 'returned' THEN 5 WHEN 'cancelled' THEN 6 ELSE 0 END AS rk
  FROM web_orders),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC, rk DESC,
      shopper_id DESC NULLS LAST, order_ts DESC NULLS LAST, channel DESC NULLS LAST, currency DESC NULLS LAST,
      order_total DESC NULLS LAST, shipping_fee DESC NULLS LAST, campaign_code DESC NULLS LAST) AS rn
    FROM versions) WHERE rn = 1 AND shopper_id IS NOT NULL),
hit AS (
  SELECT c.order_id, arg_max((v.email, v.country_code, v.segment), coalesce(v.change_id, -1)) AS a
  FROM cur c JOIN vers v ON v.shopper_id = c.shopper_id AND v.valid_from <= c.order_ts
   AND (v.valid_to IS NULL OR c.order_ts < v.valid_to)
  GROUP BY c.order_id)
SELECT c.order_id, c.shopper_id, c.order_ts, h.a[1] AS email, h.a[2] AS country_code, h.a[3] AS segment,
       h.a IS NOT NULL AS found
FROM cur c LEFT JOIN hit h USING (order_id)
"""

INGEST_SHOPPER_UPDATES_SQL = """
WITH c AS (SELECT * REPLACE (upper(trim(op)) AS op) FROM shopper_updates),
v AS (
  SELECT * FROM c
  WHERE op IN ('I', 'U', 'D') AND change_id IS NOT NULL AND shopper_id IS NOT NULL AND changed_ts IS NOT NULL
    AND NOT (op IN ('I', 'U') AND coalesce(email, full_name, country_code, segment) IS NULL)),
one AS (
  SELECT DISTINCT ON (change_id) * FROM v
  ORDER BY change_id, ingest_ts, shopper_id NULLS FIRST, op NULLS FIRST, email NULLS FIRST, full_name NULLS FIRST,
    country_code NULLS FIRST, segment NULLS FIRST, changed_ts NULLS FIRST)
SELECT change_id, shopper_id, op, email, full_name, country_code, segment, changed_ts, ingest_ts,
       ingest_ts > changed_ts + INTERVAL 1 HOUR AS late
FROM one
"""

TOP_SHOPPERS_PER_COUNTRY_SQL = "WITH " + _VALUED + """,
acc AS (""" + SHOPPERS_CURRENT_SQL + """),
spend AS (
  SELECT shopper_id, CAST(sum(net_usd) AS DECIMAL(28,2)) AS total_usd FROM vusd
  WHERE usd_rate IS NOT NULL AND shopper_id IS NOT NULL GROUP BY shopper_id),
r AS (
  SELECT upper(trim(acc.country_code)) AS country, s.shopper_id, s.total_usd,
         row_number() OVER (PARTITION BY upper(trim(acc.country_code)) ORDER BY s.total_usd DESC, s.shopper_id)
           AS position
  FROM spend s LEFT JOIN acc USING (shopper_id))
SELECT country, CAST(position AS INTEGER) AS position, shopper_id, total_usd FROM r WHERE position <= 10
"""

SHOPPER_PROFILE_SQL = "WITH " + _ORDER_CTES + "," + _EVENTS_CTE + """,
acc AS (""" + SHOPPERS_CURRENT_SQL + """),
o AS (
  SELECT shopper_id, count(*) AS n, min(order_ts) AS f, max(order_ts) AS l FROM cur
  WHERE st <> 'cancelled' AND shopper_id IS NOT NULL GROUP BY ALL),
e AS (
  SELECT shopper_id, count(*) AS n, count(DISTINCT device_id) AS d, max(event_ts) AS m FROM ev
  WHERE shopper_id IS NOT NULL GROUP BY ALL)
SELECT a.shopper_id, upper(trim(a.country_code)) AS country_code, CAST(coalesce(o.n, 0) AS BIGINT) AS orders,
       o.f AS first_order_ts, o.l AS last_order_ts, CAST(coalesce(e.n, 0) AS BIGINT) AS events,
       CAST(coalesce(e.d, 0) AS BIGINT) AS devices, e.m AS last_seen_ts
FROM acc a LEFT JOIN o USING (shopper_id) LEFT JOIN e USING (shopper_id)
"""
