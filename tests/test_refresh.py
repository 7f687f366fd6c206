"""The nightly refresh: a run of its own folders, reports from the tables it refreshed."""

from __future__ import annotations

from tests.conftest import data_dir, normalized
from tidemark.plans import ingest
from tidemark.plans.refresh import REPORT_STEPS, WRITING_STEPS, nightly_refresh


def test_refresh_keeps_earlier_tables_and_builds_equal_reports(spark):
    folder = data_dir("sf0.001")
    earlier = ingest.ingest_web_events(spark, folder)
    before = earlier.count()
    steps = {r["step"]: r for r in nightly_refresh(spark, folder).collect()}
    assert list(steps) == [s[0] for s in (*WRITING_STEPS, *REPORT_STEPS)]
    assert earlier.count() == before == steps["ingest_web_events"]["rows"]
    for name, job, _ in REPORT_STEPS:
        report = spark.read.parquet(steps[name]["path"])
        expected = job(spark, folder).select(*report.columns)
        assert normalized(report.collect()) == normalized(expected.collect()), name
