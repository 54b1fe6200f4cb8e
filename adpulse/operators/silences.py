"""Campaigns that stop delivering, from per-minute totals that can be merged in any order.

A stream stores the totals of each micro-batch; an alert is worked out from all of them,
so a late event corrects the alerts that it changes and no campaign is kept in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.rates import exact_revenue
from adpulse.operators.running import activity_runs, time_bucket
from adpulse.operators.windows import merge_totals

BUCKET_SECONDS = 60


def activity_totals(events: DataFrame) -> DataFrame:
    """First and last time, rows and revenue per campaign and minute."""
    return events.where(F.col("campaign_id").isNotNull() & F.col("timestamp").isNotNull()).groupBy(
        "campaign_id", time_bucket("timestamp", BUCKET_SECONDS).alias("_bucket")).agg(
        F.min("timestamp").alias("first_event_at"), F.max("timestamp").alias("last_event_at"), F.count(F.lit(1)).alias("event_count"),
        F.sum(exact_revenue()).alias("revenue_raw"))


def silence_alerts(totals: DataFrame, gap: str = "1 hour") -> DataFrame:
    """One row per silence of more than ``gap``; the last one of a campaign is open until it has events again.

    A campaign's silence is noticed from the events of any other campaign.
    """
    minutes = merge_totals(totals.drop("_batch")).withColumnsRenamed({"first_event_at": "first_time", "last_event_at": "last_time"})
    runs = activity_runs(minutes, ["campaign_id"], gap, BUCKET_SECONDS).groupBy("campaign_id", "run_start").agg(
        F.max("last_time").alias("last_event_at"), F.sum("event_count").alias("events"),
        F.coalesce(F.sum("revenue_raw").cast("double"), F.lit(0.0)).alias("revenue"))
    resumed = F.lead("run_start").over(Window.partitionBy("campaign_id").orderBy("run_start"))  # one row per run
    latest = totals.agg(F.max("last_event_at").alias("_latest"))  # one row
    alert_at = F.col("last_event_at") + F.expr(f"INTERVAL {gap}")
    return runs.withColumn("resumed_at", resumed).crossJoin(F.broadcast(latest)).where(
        F.col("resumed_at").isNotNull() | (F.col("_latest") > alert_at)).select(
        "campaign_id", "last_event_at", alert_at.alias("alert_at"), "resumed_at", "events", "revenue")
