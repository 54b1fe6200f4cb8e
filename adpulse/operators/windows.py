"""Event-time window metrics.

Plain window metrics work on a batch DataFrame and on a streaming one.  Reports that
count distinct users come in two steps, totals and report: a batch runs both at once, a
streaming job stores the totals of each micro-batch and reports over all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.rates import exact_revenue, rate_fractions, rate_percents, round2, unit_revenue
from adpulse.functions.text import campaign_platform_key, hour_label
from adpulse.operators.metrics import COUNT_COLUMNS, or_unknown, type_counts
from adpulse.operators.running import activity_runs, time_bucket
from adpulse.session import brought_together
from adpulse.sources.schemas import EVENT_TYPES

SKETCH_BITS = 13  # 2^13 registers: about 1.2 % standard error


def user_totals(events: DataFrame, **keys: Column) -> DataFrame:
    """Totals per group and user, from which :func:`merge_user_totals` counts distinct users.

    A streaming job stores these rows for each micro-batch, so late rows always count
    and no group's users are gathered in one place.
    """
    return events.groupBy(*[c.alias(k) for k, c in keys.items()], "user_id").agg(
        F.count(F.lit(1)).alias("event_count"), *type_counts(),
        F.sum(exact_revenue()).alias("revenue_raw"), F.count(exact_revenue()).alias("revenue_rows"))


def merge_user_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """One row per group: summed totals, ``total_revenue`` (NULL without revenue) and ``unique_users``."""
    return totals.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("event_count", "impressions", "clicks", "conversions", "revenue_rows")],
        F.sum("revenue_raw").cast("double").alias("total_revenue"), F.count_distinct("user_id").alias("unique_users"))


# How stored totals add up; every other column is a key.
MERGED_BY = {c: F.sum for c in ("event_count", "events", "revenue_raw", "revenue_rows", *COUNT_COLUMNS.values())} | {
    "first_event_at": F.min, "last_event_at": F.max, "processed_at": F.max, "users": F.hll_union_agg}


def merge_totals(totals: DataFrame) -> DataFrame:
    """One row per key from the totals of several parts of the events, with the same columns."""
    measures = [c for c in totals.columns if c in MERGED_BY]
    merged = totals.groupBy(*[c for c in totals.columns if c not in MERGED_BY]).agg(*[MERGED_BY[c](c).alias(c) for c in measures])
    return merged.select(*totals.columns)


def _window_bounds(w: str = "window") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def window_metric_aggs() -> list[Column]:
    """Partial window measures: five funnel counts, unrounded revenue, first and last event time."""
    return [
        *type_counts(EVENT_TYPES),
        F.sum(exact_revenue()).alias("revenue_raw"),
        F.min("timestamp").alias("first_event_at"),
        F.max("timestamp").alias("last_event_at"),
    ]


def finish_window_metrics(df: DataFrame, revenue_raw: str = "revenue_raw") -> DataFrame:
    """Round revenue and derive ctr_percent, cvr_percent and cpm from (merged) totals."""
    rev = F.coalesce(F.col(revenue_raw).cast("double"), F.lit(0.0))
    return df.withColumns({
        **rate_percents(),
        "cpm": unit_revenue(revenue=rev, include=("cpm",))["cpm"],
        "revenue": round2(rev),
    })


WINDOW_METRIC_COLUMNS = [
    "campaign_id", "window_start", "window_end", "first_event_at", "last_event_at",
    "impressions", "clicks", "conversions", "installs", "purchases", "revenue",
    "ctr_percent", "cvr_percent", "cpm",
]


def window_metrics(events: DataFrame, window: str = "5 minutes", slide: str | None = None,
                   with_event_count: bool = False) -> DataFrame:
    """Per campaign (NULL as 'unknown') and epoch-aligned event-time window [start, end).

    Rows without a timestamp get no window.  Revenue and the three rates are
    rounded to two places; the rates come from the window's own counts.
    """
    w = F.window("timestamp", window, slide) if slide else F.window("timestamp", window)
    aggs = window_metric_aggs()
    if with_event_count:
        aggs.append(F.count(F.lit(1)).alias("event_count"))
    out = (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(or_unknown("campaign_id"), w.alias("window"))
        .agg(*aggs)
        .select("campaign_id", *_window_bounds(), *[c for c in [
            "first_event_at", "last_event_at", "impressions", "clicks", "conversions", "installs",
            "purchases", "revenue_raw"] + (["event_count"] if with_event_count else [])])
    )
    out = finish_window_metrics(out)
    return out.select(*WINDOW_METRIC_COLUMNS, *(["event_count"] if with_event_count else []))


def sliding_metrics(events: DataFrame, window: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Window metrics over sliding windows; each event falls in window/slide windows."""
    return window_metrics(events, window, slide, with_event_count=True)


def window_totals(events: DataFrame, window: str = "5 minutes", slide: str | None = None) -> DataFrame:
    """Unrounded window measures of one part of the events, for :func:`window_report`."""
    w = F.window("timestamp", window, slide) if slide else F.window("timestamp", window)
    return events.where(F.col("timestamp").isNotNull()).groupBy(or_unknown("campaign_id"), w.alias("window")).agg(
        *window_metric_aggs(), F.count(F.lit(1)).alias("event_count"))


def window_report(totals: DataFrame) -> DataFrame:
    """:func:`window_metrics` from the totals of all parts."""
    merged = totals.groupBy("campaign_id", "window").agg(
        *[F.sum(c).alias(c) for c in (*COUNT_COLUMNS.values(), "revenue_raw")],
        F.min("first_event_at").alias("first_event_at"), F.max("last_event_at").alias("last_event_at"),
        F.sum("event_count").alias("event_count"))
    return finish_window_metrics(merged.select("*", *_window_bounds())).select(*WINDOW_METRIC_COLUMNS, "event_count")


def sliding_totals(events: DataFrame, window: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    return window_totals(events, window, slide)


def conversion_totals(events: DataFrame, window: str = "5 minutes", types=("conversion", "purchase")) -> DataFrame:
    return user_totals(events.where(F.col("event_type").isin(*types) & F.col("timestamp").isNotNull()),
                       campaign_platform=campaign_platform_key(), window=F.window("timestamp", window))


def conversion_report(totals: DataFrame) -> DataFrame:
    return merge_user_totals(totals, "campaign_platform", "window").select(
        "campaign_platform", *_window_bounds(), F.col("event_count").alias("conversion_count"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"), "unique_users")


def conversion_windows(events: DataFrame) -> DataFrame:
    """Conversions and purchases per campaign-platform key and 5-minute window."""
    return conversion_report(conversion_totals(events))


def realtime_totals(events: DataFrame, window: str = "1 minute") -> DataFrame:
    """Groups so small that summing up before the shuffle would hold nearly every event: they are brought together first, once for all steps."""
    keys = ["campaign_id", "platform", "event_type", "window"]
    together = brought_together(events.where(F.col("timestamp").isNotNull()).select(
        *keys[:3], F.window("timestamp", window).alias("window"), "user_id", "revenue"), *keys)
    return user_totals(together, **{k: F.col(k) for k in keys})


def realtime_report(totals: DataFrame) -> DataFrame:
    return merge_user_totals(totals, "campaign_id", "platform", "event_type", "window").select(
        "campaign_id", "platform", "event_type", *_window_bounds(), "event_count", "unique_users", "total_revenue",
        F.when(F.col("revenue_rows") > 0, F.col("total_revenue") / F.col("revenue_rows")).alias("avg_revenue"))


def realtime_metrics(events: DataFrame) -> DataFrame:
    """Per campaign, platform, event type and minute: rows, distinct users, revenue sum and mean."""
    return realtime_report(realtime_totals(events))


def hourly_kpi_totals(events: DataFrame) -> DataFrame:
    return user_totals(events, campaign_id=F.col("campaign_id"), platform=F.col("platform"), hour=hour_label())


def hourly_kpi_report(totals: DataFrame) -> DataFrame:
    """KPI totals and fraction rates per campaign, platform and UTC hour label."""
    return merge_user_totals(totals, "campaign_id", "platform", "hour").select(
        "campaign_id", "platform", "hour", F.col("event_count").alias("total_events"), "unique_users", "impressions", "clicks",
        "conversions", "total_revenue").withColumns(rate_fractions())


def hourly_window_totals(events: DataFrame, window: str = "1 hour") -> DataFrame:
    return user_totals(events.where(F.col("timestamp").isNotNull()),
                       campaign_id=F.col("campaign_id"), window=F.window("timestamp", window))


def late_tolerant_report(totals: DataFrame, as_of: Column) -> DataFrame:
    return merge_user_totals(totals, "campaign_id", "window").select(
        "campaign_id", *_window_bounds(), F.col("event_count").alias("total_events"), "impressions", "clicks", "conversions",
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"), "unique_users",
        ((F.col("window.end") - F.expr("INTERVAL 1 MILLISECOND")) < as_of).alias("is_late"))


def late_tolerant_windows(events: DataFrame, as_of: Column) -> DataFrame:
    """Hourly campaign totals; is_late marks windows whose last millisecond is before as_of."""
    return late_tolerant_report(hourly_window_totals(events), as_of)


def approximate_user_totals(events: DataFrame, window: str = "1 hour") -> DataFrame:
    """Rows and a fixed-size sketch of the users per campaign and window (ids are hashed, as sketches skip empty text)."""
    users = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return events.where(F.col("timestamp").isNotNull()).groupBy("campaign_id", F.window("timestamp", window).alias("window")).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg(users, F.lit(SKETCH_BITS)).alias("users"))


def approximate_user_report(totals: DataFrame) -> DataFrame:
    """Rows and about how many distinct users per campaign and window."""
    return totals.groupBy("campaign_id", "window").agg(
        F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")
    ).select("campaign_id", *_window_bounds(), "events", "approx_users")


def session_metrics(events: DataFrame, gap: str = "30 minutes", key: str = "user_id") -> DataFrame:
    """Window metrics per key over activity sessions that close after ``gap`` without events.

    A session spans its first event to its last event plus the gap; events
    exactly one gap apart share a session.  On a stream this is Spark's
    ``session_window``; in batch the rows are first summed up per key and minute,
    and only those totals are put in order, so a key holding a large share of all
    rows is not sorted in a single task.  The gap is at least a minute.
    """
    base = events.where(F.col(key).isNotNull() & F.col("timestamp").isNotNull())
    measures = [F.count(F.lit(1)).alias("event_count"), *type_counts(EVENT_TYPES),
                F.sum(exact_revenue()).alias("revenue_raw")]
    if events.isStreaming:
        out = base.groupBy(key, F.session_window("timestamp", gap).alias("window")).agg(*measures).select(
            key, *_window_bounds(), "event_count", "impressions", "clicks", "conversions", "installs", "purchases",
            "revenue_raw")
    else:
        minutes = base.groupBy(key, time_bucket("timestamp", 60).alias("_bucket")).agg(
            F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"), *measures)
        out = activity_runs(minutes, [key], gap, 60).groupBy(key, F.col("run_start").alias("window_start")).agg(
            (F.max("last_time") + F.expr(f"INTERVAL {gap}")).alias("window_end"),
            *[F.sum(c).alias(c) for c in ("event_count", *COUNT_COLUMNS.values(), "revenue_raw")])
    out = finish_window_metrics(out)
    return out.select(key, "window_start", "window_end", "event_count", "impressions", "clicks",
                      "conversions", "installs", "purchases", "revenue", "ctr_percent", "cvr_percent", "cpm")


def partial_window_metrics(events: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Unrounded per-campaign window partials: counts, revenue sum, first and last time."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(or_unknown("campaign_id"), F.window("timestamp", window).alias("window"))
        .agg(*window_metric_aggs())
        .select("campaign_id", *_window_bounds(), "impressions", "clicks", "conversions", "installs",
                "purchases", "revenue_raw", "first_event_at", "last_event_at")
    )


def merge_partial_metrics(partials: DataFrame, window: str = "1 hour") -> DataFrame:
    """Roll partial window metrics up to coarser epoch-aligned windows.

    Counts and unrounded revenue add up, first/last take min/max, and the rates
    are derived from the merged totals, so the result equals aggregating the
    coarse windows directly.  The finer windows must nest in the coarser ones.
    """
    merged = (
        partials.groupBy("campaign_id", F.window("window_start", window).alias("window"))
        .agg(
            *[F.sum(c).alias(c) for c in ("impressions", "clicks", "conversions", "installs", "purchases")],
            F.sum("revenue_raw").alias("revenue_raw"),
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
        )
        .select("campaign_id", *_window_bounds(), "first_event_at", "last_event_at", "impressions", "clicks",
                "conversions", "installs", "purchases", "revenue_raw")
    )
    return finish_window_metrics(merged).select(*WINDOW_METRIC_COLUMNS)


def window_start_filter(df: DataFrame, as_of: Column, days: int = 7, campaigns: list[str] | None = None,
                        column: str = "window_start") -> DataFrame:
    """Dashboard filter: ``column`` in [as_of - days, as_of) and campaign in the list (default all)."""
    lo = as_of - F.expr(f"INTERVAL {int(days)} DAYS")
    out = df.where((F.col(column) >= lo) & (F.col(column) < as_of))
    if campaigns:
        out = out.where(F.col("campaign_id").isin(*campaigns))
    return out


def events_near_range(events: DataFrame, as_of: Column, days: int = 7, slack: str = "1 hour") -> DataFrame:
    """Pre-filter raw events to a superset of those whose window can pass the dashboard filter.

    The range predicate on ``timestamp`` reaches the Parquet scan, so only the
    reporting period is read; the exact window filter runs afterwards.
    """
    lo = as_of - F.expr(f"INTERVAL {int(days)} DAYS")
    return events.where((F.col("timestamp") >= lo) & (F.col("timestamp") < as_of + F.expr(f"INTERVAL {slack}")))
