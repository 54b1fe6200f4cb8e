"""Daily metrics kept current load by load.

Each load of events adds its own totals, stored under the load's date.  The metrics are
the sum over all loads, so late events correct days that are already stored.  Loading a
date again replaces its totals and changes nothing if the events are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.rates import decimal_ratio, exact_decimal
from adpulse.operators.lake import DatedTable
from adpulse.operators.metrics import type_counts
from adpulse.sources.schemas import columns

LOAD_TOTALS = columns("campaign_id STRING, date DATE, platform STRING, impressions BIGINT, clicks BIGINT, conversions BIGINT, "
                      "revenue_exact DECIMAL(38,18), load DATE")
KEYS = ["campaign_id", "date", "platform"]


def load_totals(events: DataFrame) -> DataFrame:
    """Totals per load (the UTC date of ``processed_at``) and serving key; rows with a NULL in either are left out."""
    keyed = events.select(F.to_date("processed_at").alias("load"), "campaign_id", F.to_date("timestamp").alias("date"), "platform",
                          "event_type", "revenue").dropna(subset=["load", *KEYS])
    return keyed.groupBy("load", *KEYS).agg(*type_counts(), F.coalesce(F.sum(exact_decimal("revenue")), F.lit(0)).cast("decimal(38,18)").alias("revenue_exact"))


def metrics_table(spark: SparkSession, name: str) -> DatedTable:
    return DatedTable(spark, name, LOAD_TOTALS, "load")


def apply_loads(table: DatedTable, events: DataFrame) -> list[str]:
    """Adds the loads in ``events`` to the table, or replaces them; returns their dates.  Each load must come whole."""
    return table.replace(load_totals(events))


def current_metrics(table: DatedTable) -> DataFrame:
    """The daily metrics after the last load, with the number of loads that had rows for the key and the latest of them."""
    merged = table.read().groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "conversions", "revenue_exact")],
        F.count(F.lit(1)).alias("loads"), F.max("load").alias("last_load"))
    return merged.select(
        *KEYS, "impressions", "clicks", "conversions", F.round("revenue_exact", 2).cast("decimal(18,2)").alias("revenue"),
        decimal_ratio("clicks", "impressions").cast("decimal(18,4)").alias("ctr"),
        decimal_ratio("conversions", "clicks").cast("decimal(18,4)").alias("cvr"), "loads", "last_load")
