"""Bursts of clicks that look automated: many clicks of one user within a short time."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.rates import safe_ratio
from adpulse.operators.metrics import type_counts


def burst_times(events: DataFrame, limit: int = 3, span: str = "1 hour") -> DataFrame:
    """``user_id``, ``timestamp`` and ``event_type`` of the clicks in bursts, each once.

    A burst is a stretch of length ``span``, both ends included, with clicks of a user at
    ``limit`` or more different times.  A user's clicks are cut into stretches of time that
    overlap by ``span``, so that no task has to order all clicks of a busy user.
    """
    reach = int(pd.Timedelta(span).total_seconds() * 1_000_000)
    width = 12 * reach
    at = F.col("_at")
    clicks = events.where((F.col("event_type") == "click") & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", "timestamp", "event_type", F.unix_micros("timestamp").alias("_at")).distinct()
    parts = clicks.withColumn("_part", F.explode(F.sequence(F.floor((at - reach) / width), F.floor((at + reach) / width))))
    ordered = Window.partitionBy("user_id", "_part").orderBy("_at")
    begins = F.coalesce(F.lead("_at", limit - 1).over(ordered) <= at + reach, F.lit(False))
    inside = F.max("_begins").over(ordered.rowsBetween(1 - limit, 0))
    return parts.withColumn("_begins", begins).withColumn("_inside", inside).where(
        F.col("_inside") & (F.col("_part") == F.floor(at / width))).select("user_id", "timestamp", "event_type")


def click_rates(valid: DataFrame, invalid: DataFrame) -> DataFrame:
    """Click-through rate per campaign with and without the invalid clicks."""
    both = valid.select("campaign_id", "event_type", F.lit(0).alias("invalid")).unionByName(
        invalid.select("campaign_id", "event_type", F.lit(1).alias("invalid")))
    counts = both.groupBy("campaign_id").agg(*type_counts(("impression", "click")), F.sum("invalid").alias("invalid_clicks"))
    return counts.select("campaign_id", "impressions", "clicks", "invalid_clicks", safe_ratio("clicks", "impressions").alias("ctr"),
                         safe_ratio(F.col("clicks") - F.col("invalid_clicks"), "impressions").alias("valid_ctr"))
