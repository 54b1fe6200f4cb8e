"""Whole-history KPI aggregates.

Counting is done once per group; rates are derived from the counts afterwards,
so Spark computes each aggregate a single time with a partial (map-side)
aggregation before the shuffle.  Hot campaigns or users therefore cost one
pre-aggregated row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.rates import (
    decimal_ratio,
    exact_decimal,
    rate_fractions,
    revenue_sum,
    rate_percents,
    round2,
    safe_ratio,
    unit_revenue,
)
from adpulse.functions.scores import engagement_metrics
from adpulse.sources.schemas import EVENT_TYPES

UNKNOWN = "unknown"

# Plural column names of the funnel counts, in event-type order.
COUNT_COLUMNS = {
    "impression": "impressions",
    "click": "clicks",
    "conversion": "conversions",
    "install": "installs",
    "purchase": "purchases",
}


def type_counts(types=("impression", "click", "conversion"), event_type: str = "event_type") -> list[Column]:
    """One exact-match row count per event type; case and spaces matter."""
    return [F.count_if(F.col(event_type) == t).alias(COUNT_COLUMNS[t]) for t in types]


def or_unknown(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN)).alias(col)


def _revenue_sum() -> Column:
    return revenue_sum("revenue")


def campaign_platform_totals(events: DataFrame) -> DataFrame:
    """Per campaign and platform: rows, distinct users, funnel counts and revenue (NULL when none)."""
    return events.groupBy("campaign_id", "platform").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        *type_counts(),
        _revenue_sum().alias("total_revenue"),
    )


def campaign_platform_kpis(events: DataFrame) -> DataFrame:
    """Campaign-platform totals plus ctr and cvr as unrounded fractions."""
    return campaign_platform_totals(events).withColumns(rate_fractions())


def lifetime_campaign_metrics(events: DataFrame) -> DataFrame:
    """Lifetime row per campaign (NULL campaign as 'unknown').

    Five funnel counts, unrounded revenue (0.0 when none), first and last event
    time, and ctr_percent, cvr_percent, cpm, cpa, cpi rounded to two places.
    """
    agg = events.groupBy(or_unknown("campaign_id")).agg(
        *type_counts(EVENT_TYPES),
        F.coalesce(_revenue_sum(), F.lit(0.0)).alias("revenue"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
    )
    return agg.withColumns({**rate_percents(), **unit_revenue()})


def campaign_metrics(events: DataFrame, campaign: str | None = None) -> DataFrame:
    """Lifetime campaign metrics, optionally for one campaign id (an unknown id gives no rows)."""
    if campaign is not None:
        if campaign == UNKNOWN:
            events = events.where(F.col("campaign_id").isNull() | (F.col("campaign_id") == UNKNOWN))
        else:
            events = events.where(F.col("campaign_id") == campaign)
    return lifetime_campaign_metrics(events)


def user_event_totals(events: DataFrame) -> DataFrame:
    """Per user: campaign-event rows and their revenue."""
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.coalesce(revenue_sum(), F.lit(0.0)).alias("total_revenue"),
    )


def user_metrics(behaviors: DataFrame, events: DataFrame | None = None,
                 user: str | None = None) -> DataFrame:
    """Lifetime behaviour metrics per user (NULL user as 'unknown'), with event totals and a score.

    Without an event input the event totals are 0, so the score is 0.
    """
    b = behaviors.select(or_unknown("user_id"), "duration", "timestamp")
    if user is not None:
        b = b.where(F.col("user_id") == user)
    agg = b.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("behavior_count"),
        F.count_if(F.col("duration") > 0).alias("duration_count"),
        F.avg(F.when(F.col("duration") > 0, F.col("duration"))).alias("avg_session_duration_raw"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
    )
    if events is not None:
        agg = agg.join(user_event_totals(events), "user_id", "left")
        totals = {
            "total_events": F.coalesce(F.col("total_events"), F.lit(0)).cast("bigint"),
            "total_revenue": F.coalesce(F.col("total_revenue"), F.lit(0.0)),
        }
    else:
        totals = {"total_events": F.lit(0).cast("bigint"), "total_revenue": F.lit(0.0)}
    agg = agg.withColumns(totals).withColumns(engagement_metrics())
    return agg.select(
        "user_id", "behavior_count", "duration_count", "avg_session_duration", "start_time",
        "end_time", "total_events", "total_revenue", "avg_revenue_per_event", "engagement_score",
    )


def overall_stats(events: DataFrame, behaviors: DataFrame) -> DataFrame:
    """One overview row: campaigns, behaviour users, impressions, clicks, revenue and overall ctr percent."""
    ev = events.agg(
        F.count_distinct(F.coalesce("campaign_id", F.lit(UNKNOWN))).alias("total_campaigns"),
        F.count_if(F.col("event_type") == "impression").alias("total_impressions"),
        F.count_if(F.col("event_type") == "click").alias("total_clicks"),
        F.coalesce(revenue_sum(), F.lit(0.0)).alias("revenue_raw"),
    )
    users = behaviors.agg(F.count_distinct(F.coalesce("user_id", F.lit(UNKNOWN))).alias("total_users"))
    return ev.crossJoin(users).select(
        "total_campaigns", "total_users", "total_impressions", "total_clicks",
        round2("revenue_raw").alias("total_revenue"),
        round2(safe_ratio("total_clicks", "total_impressions", 100)).alias("overall_ctr"),
    )


def hourly_metrics(events: DataFrame) -> DataFrame:
    """KPI totals and fraction rates per campaign, platform and UTC hour label."""
    hour = F.date_format("timestamp", "yyyy-MM-dd HH:00:00").alias("hour")
    return events.groupBy("campaign_id", "platform", hour).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        *type_counts(),
        _revenue_sum().alias("total_revenue"),
    ).withColumns(rate_fractions())


def event_type_breakdown(events: DataFrame) -> DataFrame:
    """Rows and revenue per event type text as stored."""
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"), _revenue_sum().alias("total_revenue")
    )


def daily_metrics(events: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Serving rollup per campaign, UTC date and platform with exact decimal revenue and rates.

    Revenue is the exact decimal sum of each value's shortest decimal form,
    rounded half-up to 2 places; ctr and cvr are half-up to 4 places.
    """
    run_time = F.current_timestamp() if run_time is None else run_time
    agg = (
        events.where(F.col("timestamp").isNotNull())
        .groupBy("campaign_id", F.to_date("timestamp").alias("date"), "platform")
        .agg(*type_counts(), F.sum(exact_decimal("revenue")).alias("revenue_exact"))
    )
    return agg.select(
        "campaign_id", "date", "platform", "impressions", "clicks", "conversions",
        F.round(F.coalesce("revenue_exact", F.lit(0)), 2).cast("decimal(18,2)").alias("revenue"),
        decimal_ratio("clicks", "impressions").cast("decimal(18,4)").alias("ctr"),
        decimal_ratio("conversions", "clicks").cast("decimal(18,4)").alias("cvr"),
        run_time.alias("updated_at"),
    )


def daily_summary(events: DataFrame, profiles: DataFrame, run_time: Column | None = None,
                  spend: DataFrame | None = None) -> DataFrame:
    """Daily campaign summary per campaign, date text and platform.

    new_users counts the day's distinct users whose registration date (from any
    of their profile rows) falls on that day.  cpc, cpa and roas need a spend
    input at the same grain (columns campaign_id, date, platform, spend); without
    one they are 0.0.
    """
    run_time = F.current_timestamp() if run_time is None else run_time
    ev = events.where(F.col("timestamp").isNotNull()).select(
        "campaign_id", F.date_format("timestamp", "yyyy-MM-dd").alias("date"), "platform",
        "user_id", "event_type", "revenue",
    )
    counts = ev.groupBy("campaign_id", "date", "platform").agg(
        *type_counts(),
        F.coalesce(revenue_sum(), F.lit(0.0)).alias("revenue"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    registered = (
        profiles.where(F.col("registration_date").isNotNull())
        .select("user_id", F.date_format("registration_date", "yyyy-MM-dd").alias("date"))
        .distinct()
    )
    day_users = ev.where(F.col("user_id").isNotNull()).select("campaign_id", "date", "platform", "user_id").distinct()
    new_users = (
        day_users.join(registered, ["user_id", "date"], "left_semi")
        .groupBy("campaign_id", "date", "platform")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    keys = ["campaign_id", "date", "platform"]
    out = counts.join(new_users, [counts[k].eqNullSafe(new_users[k]) for k in keys], "left").select(
        *[counts[k] for k in keys], *[counts[c] for c in ("impressions", "clicks", "conversions", "revenue", "unique_users")],
        F.coalesce(new_users["new_users"], F.lit(0)).cast("bigint").alias("new_users"),
    )
    out = out.withColumns(rate_fractions())
    if spend is not None:
        out = out.join(spend, [out[k].eqNullSafe(spend[k]) for k in keys], "left").select(
            out["*"], spend["spend"])
        out = out.withColumns({
            "cpc": F.coalesce(safe_ratio("spend", "clicks"), F.lit(0.0)),
            "cpa": F.coalesce(safe_ratio("spend", "conversions"), F.lit(0.0)),
            "roas": F.coalesce(safe_ratio("revenue", "spend"), F.lit(0.0)),
        })
    else:
        out = out.withColumns({"cpc": F.lit(0.0), "cpa": F.lit(0.0), "roas": F.lit(0.0)})
    return out.select(
        "campaign_id", "date", "platform", "impressions", "clicks", "conversions", "revenue",
        "ctr", "cvr", "cpc", "cpa", "roas", "unique_users", "new_users",
        run_time.alias("created_at"), run_time.alias("updated_at"),
    )


def table_row_counts(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Stack (table_name, row_count, table_type) for each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(kind).alias("table_type"))
        for name, (df, kind) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enrichment_stats(profiles: DataFrame, campaigns: DataFrame, behaviors: DataFrame | None = None) -> DataFrame:
    """Distinct non-empty lookup keys loaded per dimension, in one row."""
    def loaded(df, key, alias):
        return df.where(F.col(key).isNotNull() & (F.col(key) != "")).agg(F.count_distinct(key).alias(alias))

    out = loaded(profiles, "user_id", "user_profiles_loaded").crossJoin(
        loaded(campaigns, "campaign_id", "campaigns_loaded"))
    if behaviors is not None:
        out = out.crossJoin(loaded(behaviors, "user_id", "user_behaviors_loaded"))
    else:
        out = out.withColumn("user_behaviors_loaded", F.lit(0).cast("bigint"))
    return out


def user_behavior_features(behaviors: DataFrame) -> DataFrame:
    """Per user: distinct sessions, mean per-session duration sum, and most visited screen.

    Both parts are two-level aggregations (session or screen first, then user),
    so a hot user is pre-aggregated before it reaches one task.
    """
    b = behaviors.where(F.col("user_id").isNotNull())
    sessions = (
        b.where(F.col("session_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(F.sum("duration").alias("session_duration"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("session_count"), F.avg("session_duration").alias("avg_session_duration"))
    )
    screens = (
        b.where(F.col("screen_name").isNotNull())
        .groupBy("user_id", "screen_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        # Most rows first; on a tie the smallest name (by code point) wins.
        .agg(F.min_by("screen_name", F.struct(-F.col("n"), F.col("screen_name"))).alias("favorite_screen"))
    )
    users = b.select("user_id").distinct()
    return (
        users.join(sessions, "user_id", "left").join(screens, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("session_count", F.lit(0)).cast("bigint").alias("session_count"),
            "avg_session_duration",
            "favorite_screen",
        )
    )


def approx_daily_unique_users(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct users per campaign and UTC day."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy("campaign_id", F.to_date("timestamp").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )
