"""Stream jobs on tables stored as folders of several files, some of whose rows are copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.sources import read_table
from tidemark.streaming import events, sessions

FEEDS = ("web_events", "order_lines", "products", "web_orders")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    for name in FEEDS:
        rows = read_table(spark, data_dir("odd"), name)
        if name == "web_events":
            ids = rows.select("device_id").distinct().orderBy("device_id").limit(40)
            rows = rows.join(ids, "device_id", "left_semi").select(*rows.columns)
        rows.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    events.event_counts_sliding, events.deduplicated_events_stream, events.shopper_running_totals,
    events.purchase_view_stream_join, sessions.device_sessions_stream
    ])
def test_reads_all_files(spark, folder, job):
    assert not job(spark, folder).isEmpty()


def test_each_event_counts_once(spark, folder):
    counted = events.event_counts_tumbling(spark, folder).agg(F.sum("events")).first()[0]
    raw = read_table(spark, folder, "web_events").filter("event_ts IS NOT NULL AND event_id IS NOT NULL")
    assert counted == raw.select("event_id").distinct().count()
