"""Batch reports over the stored tables: KPIs, windows, dashboards, filters and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.scores import performance_score
from adpulse.functions.text import campaign_platform_key, json_text_is_object, json_value
from adpulse.functions.text import event_time_keys as time_keys
from adpulse.operators import enrich, funnels, metrics, ranking, reports, running, windows
from adpulse.operators.parsing import filter_event_types
from adpulse.operators.tables import recent_event_detail as keep_recent
from adpulse.plans.params import CALENDAR, day, ts
from adpulse.sources.tables import read_table

EVENT_DETAIL = ["event_id", "user_id", "campaign_id", "event_type", "platform", "timestamp", "revenue"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_events")


# --- whole-history KPIs ----------------------------------------------------------------

def campaign_platform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and platform: rows, distinct users, impressions, clicks, conversions, revenue."""
    return metrics.campaign_platform_totals(_events(spark, data_dir))


def campaign_platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship KPI report: campaign-platform totals with ctr and cvr fractions."""
    return metrics.campaign_platform_kpis(_events(spark, data_dir))


def campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime metrics of every campaign."""
    return metrics.campaign_metrics(_events(spark, data_dir)).select(
        "campaign_id", "impressions", "clicks", "conversions", "installs", "purchases", "revenue",
        "start_time", "end_time", "ctr_percent", "cvr_percent", "cpm", "cpa", "cpi")


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime behaviour metrics per user with event totals and engagement score."""
    return metrics.user_metrics(read_table(spark, data_dir, "user_behaviors"), _events(spark, data_dir))


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.overall_stats(_events(spark, data_dir), read_table(spark, data_dir, "user_behaviors"))


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_metrics(_events(spark, data_dir))


def event_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.event_type_breakdown(_events(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per table with its kind (events or dimension)."""
    return metrics.table_row_counts({
        "campaign_events": (_events(spark, data_dir), "events"),
        "user_profiles": (read_table(spark, data_dir, "user_profiles"), "dimension"),
        "user_behaviors": (read_table(spark, data_dir, "user_behaviors"), "events"),
        "campaigns": (read_table(spark, data_dir, "campaigns"), "dimension"),
    })


def enrichment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.enrichment_stats(read_table(spark, data_dir, "user_profiles"),
                                    read_table(spark, data_dir, "campaigns"),
                                    read_table(spark, data_dir, "user_behaviors"))


def user_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_behavior_features(read_table(spark, data_dir, "user_behaviors"))


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_daily_unique_users(_events(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_summary(_events(spark, data_dir), read_table(spark, data_dir, "user_profiles"))


# --- event-time windows ------------------------------------------------------------------

def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign 5-minute window metrics."""
    return windows.window_metrics(_events(spark, data_dir), "5 minutes")


def hourly_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign 1-hour window metrics."""
    return windows.window_metrics(_events(spark, data_dir), "1 hour")


def sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.sliding_metrics(_events(spark, data_dir))


def conversion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.conversion_windows(_events(spark, data_dir))


def realtime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.realtime_metrics(_events(spark, data_dir))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.session_metrics(_events(spark, data_dir))


def rollup_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute partials merged into hourly windows."""
    return windows.merge_partial_metrics(windows.partial_window_metrics(_events(spark, data_dir)), "1 hour")


# --- dashboard ---------------------------------------------------------------------------

def _dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_windows(_events(spark, data_dir), ts(CALENDAR.as_of), CALENDAR.dashboard_days)


def ctr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ctr_trend(_dashboard(spark, data_dir))


def cvr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cvr_trend(_dashboard(spark, data_dir))


def revenue_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_campaign(_dashboard(spark, data_dir))


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.performance_summary(_dashboard(spark, data_dir))


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_alerts(_dashboard(spark, data_dir))


def metrics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metrics_audit(windows.window_metrics(_events(spark, data_dir)))


def metrics_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metrics_dataset(_dashboard(spark, data_dir).withColumn("processed_at", F.current_timestamp()))


def events_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.events_dataset(_events(spark, data_dir), ts(CALENDAR.as_of), CALENDAR.dashboard_days)


def daily_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_rate_trends(read_table(spark, data_dir, "serving_daily_metrics"))


def platform_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.platform_performance(read_table(spark, data_dir, "serving_daily_metrics"))


def avg_ctr_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_ctr_by_campaign(read_table(spark, data_dir, "serving_daily_metrics"))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_freshness({
        "campaign_events": (_events(spark, data_dir), "processed_at"),
        "user_behaviors": (read_table(spark, data_dir, "user_behaviors"), "timestamp"),
        "event_messages": (read_table(spark, data_dir, "event_messages"), "timestamp"),
        "serving_daily_metrics": (read_table(spark, data_dir, "serving_daily_metrics"), "updated_at"),
    }, ts(CALENDAR.as_of), CALENDAR.freshness_max_lag_seconds)


# --- filters and per-row expressions ------------------------------------------------------

def events_on_day(spark: SparkSession, data_dir: str, on: str = CALENDAR.report_day) -> DataFrame:
    """Events of the UTC day ``on`` (yyyy-MM-dd); the time range reaches the Parquet scan as a pushed filter."""
    d = day(on)
    e = _events(spark, data_dir)
    lo = F.to_timestamp(d)
    return e.where((F.col("timestamp") >= lo) & (F.col("timestamp") < lo + F.expr("INTERVAL 1 DAY"))).select(*EVENT_DETAIL)


def busiest(df: DataFrame, key: str) -> str | None:
    """The non-null key with the most rows (smallest key on a tie): one scalar to the driver."""
    row = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc(key)).limit(1).first())
    return row[0] if row else None


def events_for_campaign_platform(spark: SparkSession, data_dir: str, campaign: str | None = None,
                                 platform: str = "ios") -> DataFrame:
    """Events of one campaign (the busiest if none is given) on one platform."""
    e = _events(spark, data_dir)
    campaign = busiest(e, "campaign_id") if campaign is None else campaign
    return e.where((F.col("campaign_id") == F.lit(campaign)) & (F.col("platform") == platform)).select(*EVENT_DETAIL)


def conversions_since(spark: SparkSession, data_dir: str, since: str = CALENDAR.conversions_since) -> DataFrame:
    """Number of conversions from the UTC day ``since`` (yyyy-MM-dd) on."""
    lo = F.to_timestamp(day(since))
    return _events(spark, data_dir).where((F.col("event_type") == "conversion") & (F.col("timestamp") >= lo)).agg(
        F.count(F.lit(1)).alias("conversions"))


def conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_event_types(_events(spark, data_dir)).select(*EVENT_DETAIL)


def recent_event_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_recent(_events(spark, data_dir), ts(CALENDAR.as_of), CALENDAR.detail_retention_hours).select(
        "event_id", "campaign_id", "event_type", "timestamp", "revenue")


def event_performance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).select("event_id", "event_type", "revenue", performance_score().alias("score"))


def event_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = time_keys("timestamp")
    return _events(spark, data_dir).select(
        "event_id", *[v.alias(k) for k, v in keys.items()], campaign_platform_key().alias("campaign_platform"))


def metadata_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per top-level metadata key; values as text (strings unquoted, JSON null as NULL)."""
    m = F.when(json_text_is_object("metadata", json_value("metadata")), F.from_json("metadata", "map<string,string>"))
    return _events(spark, data_dir).select("event_id", F.explode(m).alias("meta_key", "meta_value"))


# --- dimensions and joins -----------------------------------------------------------------

def latest_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.latest_campaigns(read_table(spark, data_dir, "campaigns"))


def profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.profile_segments(read_table(spark, data_dir, "user_profiles"))


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.segment_kpis(_events(spark, data_dir), read_table(spark, data_dir, "user_profiles"))


def campaign_type_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.campaign_type_kpis(_events(spark, data_dir), read_table(spark, data_dir, "campaigns"))


def profiled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.profiled_events(_events(spark, data_dir), read_table(spark, data_dir, "user_profiles")).select(
        "event_id", "user_id", "campaign_id", "event_type", "timestamp", "user_age", "user_country",
        "user_platform", "user_premium")


def event_behavior_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.event_behavior_window_join(_events(spark, data_dir), read_table(spark, data_dir, "user_behaviors"))


def user_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.user_journey(_events(spark, data_dir))


def enriched_metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enriched_metrics_wide(_events(spark, data_dir), read_table(spark, data_dir, "user_profiles"),
                                        read_table(spark, data_dir, "user_behaviors"))


def behavior_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid behaviour rows with the latest profile attributes."""
    from adpulse.operators.parsing import validate_behaviors
    valid = validate_behaviors(read_table(spark, data_dir, "user_behaviors")).where("valid")
    return enrich.enrich_behaviors(valid, read_table(spark, data_dir, "user_profiles")).select(
        "user_id", "session_id", "event_name", "timestamp", "platform", "screen_name", "duration", "user_age",
        "user_gender", "user_country", "user_language", "user_registration_date", "enriched_at")


# --- running metrics and rankings ---------------------------------------------------------

def running_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_campaign_metrics(_events(spark, data_dir))


def running_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_user_metrics(read_table(spark, data_dir, "user_behaviors"))


def idle_reset_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.idle_reset_campaign_totals(_events(spark, data_dir))


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top campaigns by lifetime revenue."""
    return ranking.top_campaigns(metrics.campaign_metrics(_events(spark, data_dir)), "revenue", CALENDAR.top_limit)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top users by total revenue."""
    um = metrics.user_metrics(read_table(spark, data_dir, "user_behaviors"), _events(spark, data_dir))
    return ranking.top_users(um, "total_revenue", CALENDAR.top_limit)


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = metrics.campaign_platform_totals(_events(spark, data_dir))
    return ranking.ordered_report(totals, ["campaign_id", "platform"], CALENDAR.report_row_limit)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per campaign who saw it, then clicked, then converted within a day."""
    return funnels.conversion_funnel(read_table(spark, data_dir, "campaign_events"))


def install_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each campaign's installed users who are active again so many days later."""
    return funnels.install_retention(read_table(spark, data_dir, "campaign_events"), read_table(spark, data_dir, "user_behaviors"))


def campaign_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign totals at four levels, down to day, platform and country."""
    return funnels.campaign_drilldown(read_table(spark, data_dir, "campaign_events"))


def ab_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test bucket of a campaign against its other buckets."""
    return funnels.ab_test_report(read_table(spark, data_dir, "campaign_events"))


def install_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the users that each campaign brought to install spent within 1, 7 and 14 days."""
    return funnels.install_value(read_table(spark, data_dir, "campaign_events"))


def ad_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate of each campaign by the number of times that a user has seen it."""
    return funnels.ad_frequency(read_table(spark, data_dir, "campaign_events"))
