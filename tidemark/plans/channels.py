"""Shares purchases out among marketing channels by what would be lost without each of them."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.operators import first_by
from tidemark.plans.events import campaign_touch_events, unique_events
from tidemark.sources import read_table

#: How a purchase stands among the visits of a device, whose steps are "visit" and the channel's name.
PURCHASE = "purchase"
VISIT = "visit "


def campaign_steps(web_events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(device_id, event_ts, event_id, step): visits from known campaigns, and purchases.

    A purchase whose address carries a campaign is both.
    """
    events = unique_events(web_events, ["event_ts", "device_id", "event_type", "page_url"])
    channels = first_by(campaigns, ["campaign_code"], ["campaign_id"], ["channel"])
    visits = campaign_touch_events(events).join(channels, F.col("utm_campaign") == F.col("campaign_code"))
    columns = ["device_id", "event_ts", "event_id"]
    return visits.select(*columns, F.concat(F.lit(VISIT), "channel").alias("step")).union(
        events.filter(F.col("event_type") == PURCHASE).select(*columns, F.lit(PURCHASE)))


def step_counts(steps: DataFrame) -> DataFrame:
    """(before, after, n): how often one step of a device follows another; null stands for none.

    Steps are put in order within a device's day, and days are joined by their first and last
    step, so a device with a large part of all events is spread over as many tasks as it has days.
    """
    order = Window.partitionBy("device_id", "day").orderBy("event_ts", F.col("step") == PURCHASE, "event_id")
    placed = steps.withColumn("day", utc_date("event_ts")).withColumns(
        {"before": F.lag("step").over(order), "after": F.lead("step").over(order)})
    within = placed.filter("before IS NOT NULL").select("before", F.col("step").alias("after"))
    days = placed.filter("before IS NULL OR after IS NULL").groupBy("device_id", "day").agg(
        F.max(F.when(F.col("before").isNull(), F.col("step"))).alias("first"),
        F.max(F.when(F.col("after").isNull(), F.col("step"))).alias("last"))
    by_day = Window.partitionBy("device_id").orderBy("day")
    between = days.select(
        F.lag("last").over(by_day).alias("before"), F.col("first").alias("after"),
        F.when(F.lead("day").over(by_day).isNull(), F.col("last")).alias("final"))
    ends = between.filter("final IS NOT NULL").select(F.col("final").alias("before"), F.lit(None).cast("string").alias("after"))
    return within.union(between.select("before", "after")).union(ends).groupBy("before", "after").agg(F.count("*").alias("n"))


def removal_effects(counts: Mapping[tuple[str | None, str | None], int]) -> list[tuple[str, int, float, float]]:
    """(channel, visits, removal effect, credited purchases) from the counts of ``step_counts``.

    Journeys are a Markov chain from a start through channels to a purchase or to leaving. A
    channel's effect is the share of purchases that the chain loses if every step into the
    channel leads to leaving instead.
    """
    names = sorted({step for pair in counts for step in pair if step and step != PURCHASE})
    place = {name: i + 1 for i, name in enumerate(names)}  # the start is 0
    steps, bought = np.zeros((len(names) + 1, len(names) + 1)), np.zeros(len(names) + 1)
    leaving = np.zeros(len(names) + 1)
    for (before, after), n in counts.items():
        if after in place:
            steps[place.get(before, 0), place[after]] += n
        elif before in place:
            (bought if after == PURCHASE else leaving)[place[before]] += n
    visits = steps.sum(axis=0)
    if not bought.any():
        return [(name[len(VISIT):], int(visits[place[name]]), 0.0, 0.0) for name in names]
    total = steps.sum(axis=1) + bought + leaving
    chain, purchase = steps / total[:, None], bought / total

    def reached(kept: np.ndarray) -> float:
        return float(np.linalg.solve(np.eye(len(total)) - chain * kept, purchase)[0])

    everything = reached(np.ones(len(total)))
    effects = [max(0.0, 1 - reached(np.arange(len(total)) != place[name]) / everything) for name in names]
    return [(name[len(VISIT):], int(visits[place[name]]), effect, float(bought.sum() * effect / sum(effects)))
            for name, effect in zip(names, effects)]


def channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: purchases shared out among marketing channels by how many would be lost without each.

    Only the counts of steps between channels reach the driver; campaigns name a few channels.
    """
    steps = campaign_steps(read_table(spark, data_dir, "web_events"), read_table(spark, data_dir, "campaigns"))
    counts = {(r["before"], r["after"]): r["n"] for r in step_counts(steps).collect()}
    return spark.createDataFrame(removal_effects(counts),
                                 "channel string, visits long, removal_effect double, credited_purchases double")
