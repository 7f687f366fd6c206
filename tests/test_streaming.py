"""Streaming jobs over small multi-file feeds: copies, late rows, replays and restarts.

The feeds are made up for the tests: a few devices and shoppers with hand-picked times.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tidemark.streaming.sessions import merge_sessions

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 1, 10, 0, tzinfo=UTC)
EVENT_FIELDS = ["event_id", "event_ts", "received_ts", "device_id", "shopper_id", "event_type", "page_url",
                "product_id", "order_id", "value", "props", "user_agent"]
ARROW_EVENT = pa.schema([("event_id", pa.string()), ("event_ts", pa.timestamp("us", tz="UTC")),
                         ("received_ts", pa.timestamp("us", tz="UTC")), ("device_id", pa.string()),
                         ("shopper_id", pa.int64()), ("event_type", pa.string()), ("page_url", pa.string()),
                         ("product_id", pa.int64()), ("order_id", pa.int64()), ("value", pa.float64()),
                         ("props", pa.string()), ("user_agent", pa.string())])


def ev(eid, minute, device="d1", kind="page_view", shopper=None, arrive=None, value=None, props=None):
    t = T0 + dt.timedelta(minutes=minute)
    r = T0 + dt.timedelta(minutes=arrive if arrive is not None else minute)
    return {"event_id": eid, "event_ts": t, "received_ts": r, "device_id": device, "shopper_id": shopper,
            "event_type": kind, "page_url": "https://shop.example.com/", "product_id": None, "order_id": None,
            "value": value, "props": props, "user_agent": "test"}


def write_file(folder: str, index: int, rows: list[dict], schema: pa.Schema = ARROW_EVENT) -> None:
    """One feed file; modification times follow the index so files are read in order."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(cols, schema=schema), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


ARROW_ORDER = pa.schema([("order_id", pa.int64()), ("shopper_id", pa.int64()),
                         ("order_ts", pa.timestamp("us", tz="UTC")), ("updated_ts", pa.timestamp("us", tz="UTC")),
                         ("status", pa.string()), ("channel", pa.string()), ("currency", pa.string()),
                         ("order_total", pa.decimal128(14, 2)), ("shipping_fee", pa.decimal128(10, 2)),
                         ("campaign_code", pa.string()),
                         ("ship_to", pa.struct([("country", pa.string()), ("postal_code", pa.string()),
                                                ("city", pa.string())]))])


def order(oid, minute, status, total="1.00"):
    from decimal import Decimal
    return {"order_id": oid, "shopper_id": 1, "order_ts": T0, "updated_ts": T0 + dt.timedelta(minutes=minute),
            "status": status, "channel": "web", "currency": "USD", "order_total": Decimal(total),
            "shipping_fee": Decimal("0.00"), "campaign_code": None, "ship_to": None}


def test_new_sessions_merge_only_stored_ones_they_touch(spark):
    def sessions(*rows):
        return spark.createDataFrame(
            [(d, T0 + dt.timedelta(minutes=a), T0 + dt.timedelta(minutes=b), n, s, 0) for d, a, b, n, s in rows],
            "device_id string, session_start timestamp, session_end timestamp, events bigint, shopper_id bigint, purchases bigint")

    stored = sessions(("d1", 0, 30, 1, None), ("d1", 60, 90, 2, 9), ("d1", 200, 230, 1, None), (None, 0, 30, 1, None))
    new = sessions(("d1", 30, 60, 1, 5), ("d2", 0, 30, 1, None), (None, -20, 10, 1, None))
    got = {(r["device_id"], round((r["session_start"] - T0.replace(tzinfo=None)).total_seconds() / 60)):
           (r["events"], r["shopper_id"], r["_deleted"]) for r in merge_sessions(new, stored).collect()}
    assert got == {("d1", 0): (4, 5, False), ("d1", 60): (0, None, True), ("d2", 0): (1, None, False),
                   (None, -20): (2, None, False), (None, 0): (0, None, True)}
