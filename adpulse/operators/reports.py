"""Dashboard datasets, charts and alerts.

The window-metric charts read per-campaign 5-minute window metrics through the
dashboard filter.  ``avg_ctr`` and ``avg_cvr`` are unweighted means of the
per-window percent rates, zeros included, not ratios of sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.functions.rates import revenue_sum
from adpulse.operators.windows import events_near_range, window_metrics, window_start_filter

# Alert rules on the filtered means: name, measured column, threshold (percent).
KPI_ALERT_RULES = [("low_ctr", "avg_ctr", 1.0), ("low_cvr", "avg_cvr", 2.0)]

EVENTS_DATASET_COLUMNS = [
    "event_id", "user_id", "campaign_id", "event_type", "platform", "timestamp", "revenue",
    "country", "device_type", "processed_at",
]

METRICS_DATASET_COLUMNS = [
    "campaign_id", "window_start", "window_end", "impressions", "clicks", "conversions",
    "revenue", "ctr_percent", "cvr_percent", "processed_at",
]


def dashboard_windows(events: DataFrame, as_of: Column, days: int = 7, campaigns: list[str] | None = None,
                      window: str = "5 minutes") -> DataFrame:
    """Window metrics whose window_start lies in [as_of - days, as_of), optionally for listed campaigns."""
    recent = events_near_range(events, as_of, days, slack=window)
    return window_start_filter(window_metrics(recent, window), as_of, days, campaigns)


def ctr_trend(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("window_start", "campaign_id").agg(F.avg("ctr_percent").alias("avg_ctr"))


def cvr_trend(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("window_start", "campaign_id").agg(F.avg("cvr_percent").alias("avg_cvr"))


def revenue_by_campaign(metrics: DataFrame) -> DataFrame:
    """Total (rounded window) revenue per campaign, ranked largest first, ties by campaign id."""
    totals = metrics.groupBy("campaign_id").agg(revenue_sum("revenue").alias("total_revenue"))
    # One row per campaign: the ranking window sorts a table bounded by the campaign count.
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("campaign_id")))
    return totals.select(rank.cast("int").alias("rank"), "campaign_id", "total_revenue")


def performance_summary(metrics: DataFrame) -> DataFrame:
    """Per campaign sums of the window counts and revenue plus mean window rates, revenue descending."""
    return (
        metrics.groupBy("campaign_id").agg(
            F.sum("impressions").alias("total_impressions"),
            F.sum("clicks").alias("total_clicks"),
            F.sum("conversions").alias("total_conversions"),
            revenue_sum("revenue").alias("total_revenue"),
            F.avg("ctr_percent").alias("avg_ctr"),
            F.avg("cvr_percent").alias("avg_cvr"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("campaign_id"))
    )


def kpi_alerts(metrics: DataFrame, rules=KPI_ALERT_RULES) -> DataFrame:
    """One row per campaign and broken rule (mean strictly below the threshold)."""
    means = metrics.groupBy("campaign_id").agg(
        F.avg("ctr_percent").alias("avg_ctr"), F.avg("cvr_percent").alias("avg_cvr"))
    checks = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(col).alias("value"), (F.col(col) < F.lit(limit)).alias("hit"))
        for name, col, limit in rules
    ])
    return (
        means.select("campaign_id", F.inline(checks))
        .where(F.col("hit"))
        .select("campaign_id", "rule", "value")
    )


def metrics_audit(metrics: DataFrame) -> DataFrame:
    """Per campaign: window rows, mean rates and revenue; revenue descending."""
    return (
        metrics.groupBy("campaign_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("ctr_percent").alias("avg_ctr"),
            F.avg("cvr_percent").alias("avg_cvr"),
            revenue_sum("revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("campaign_id"))
    )


def metrics_dataset(metrics: DataFrame) -> DataFrame:
    """The 10-column window-metrics dataset (no installs, purchases or cpm)."""
    return metrics.select(*METRICS_DATASET_COLUMNS)


def events_dataset(events: DataFrame, as_of: Column, days: int = 7, campaigns: list[str] | None = None) -> DataFrame:
    """The 10-column events dataset for [as_of - days, as_of), optionally for listed campaigns."""
    lo = as_of - F.expr(f"INTERVAL {int(days)} DAYS")
    out = events.where((F.col("timestamp") >= lo) & (F.col("timestamp") < as_of))
    if campaigns:
        out = out.where(F.col("campaign_id").isin(*campaigns))
    return out.select(*EVENTS_DATASET_COLUMNS)


def daily_rate_trends(serving: DataFrame) -> DataFrame:
    """Mean stored ctr and cvr per date and campaign over its platform rows."""
    return serving.groupBy("date", "campaign_id").agg(
        F.avg(F.col("ctr").cast("double")).alias("avg_ctr"),
        F.avg(F.col("cvr").cast("double")).alias("avg_cvr"),
    )


def platform_performance(serving: DataFrame) -> DataFrame:
    return serving.select("campaign_id", "date", "platform", "impressions", "clicks", "conversions",
                          "revenue", "ctr", "cvr")


def avg_ctr_by_campaign(serving: DataFrame) -> DataFrame:
    """Mean stored daily ctr (double) and exact total revenue per campaign."""
    return serving.groupBy("campaign_id").agg(
        F.avg(F.col("ctr").cast("double")).alias("avg_ctr"),
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
    )


def daily_revenue_by_campaign(serving: DataFrame) -> DataFrame:
    """Total stored revenue per campaign from the serving table, largest first."""
    return (serving.groupBy("campaign_id").agg(F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), "campaign_id"))


def data_freshness(latest: dict[str, tuple[DataFrame, str]], as_of: Column, max_lag_seconds: int = 3600) -> DataFrame:
    """Per table: latest record time, whole seconds behind as_of (floored), and a stale flag."""
    parts = []
    for name, (df, col) in latest.items():
        parts.append(df.agg(F.max(col).alias("latest_at")).select(F.lit(name).alias("table_name"), "latest_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    lag_us = F.unix_micros(as_of) - F.unix_micros(F.col("latest_at"))
    lag = F.floor(lag_us / F.lit(1_000_000)).cast("bigint")
    return out.select(
        "table_name", "latest_at", lag.alias("lag_seconds"),
        (F.col("latest_at").isNull() | (lag > F.lit(max_lag_seconds))).alias("stale"),
    )
