"""Campaign reports on what users do after seeing a campaign: funnels, retention, drill-down and A/B tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.rates import exact_revenue, rate_fractions, safe_ratio
from adpulse.functions.text import json_text_field
from adpulse.operators.metrics import type_counts
from adpulse.operators.running import time_bucket, two_level_running
from adpulse.session import brought_together

FUNNEL_STEPS = ["impression", "click", "conversion"]


def conversion_funnel(events: DataFrame, span: str = "24 hours", bucket_seconds: int = 3600) -> DataFrame:
    """Per campaign: users who saw it, then clicked, then converted, all within ``span`` of one impression.

    Each click is looked at with the latest impression before it and the first conversion after it:
    if these two aren't within ``span``, no others around the click are.  Steps at the same
    time count as being in order.  A user counts once per campaign and step.
    """
    step = F.array_position(F.array(*map(F.lit, FUNNEL_STEPS)), F.col("event_type"))
    keys = ["campaign_id", "user_id"]
    # The scan inside buckets and their totals both start from this one shuffle.
    rows = events.where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull() & F.col("timestamp").isNotNull()
                        & F.col("event_type").isin(*FUNNEL_STEPS)).select(
        *keys, "timestamp", step.alias("step"), time_bucket("timestamp", bucket_seconds).alias("_bucket")).repartition(*keys, "_bucket")
    around = two_level_running(rows, keys, [F.col("timestamp"), F.col("step")],
                               maxs={"impression_at": F.when(F.col("step") == 1, F.col("timestamp"))},
                               later_mins={"conversion_at": F.when(F.col("step") == 3, F.col("timestamp"))})
    end = F.col("impression_at") + F.expr(f"INTERVAL {span}")
    reached = {"impression": F.col("step") == 1,
               "click": (F.col("step") == 2) & (F.col("timestamp") <= end),
               "conversion": (F.col("step") == 2) & (F.col("conversion_at") <= end)}
    users = around.where(F.col("impression_at").isNotNull()).groupBy(*keys).agg(
        *[F.max(F.coalesce(hit, F.lit(False)).cast("int")).alias(s) for s, hit in reached.items()])
    return users.groupBy("campaign_id").agg(
        F.sum("impression").alias("impressed_users"), F.sum("click").alias("clicked_users"), F.sum("conversion").alias("converted_users"),
    ).withColumns({"click_rate": safe_ratio("clicked_users", "impressed_users"),
                   "conversion_rate": safe_ratio("converted_users", "clicked_users")})


def first_installs(events: DataFrame) -> DataFrame:
    """``user_id``, ``campaign_id`` and ``installed_at`` of each user's first install; of equal times the smallest campaign, NULL last."""
    return events.where((F.col("event_type") == "install") & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).groupBy(
        "user_id").agg(F.min(F.struct("timestamp", F.col("campaign_id").isNull().alias("none"), "campaign_id")).alias("first")).select(
        "user_id", "first.campaign_id", F.col("first.timestamp").alias("installed_at"))


def install_retention(events: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Per campaign and day after install: users active in the app, of those whose day has come by the last data.

    A user belongs to the campaign of their first install.  Users who installed too late to
    be seen on a day are left out of its denominator.
    """
    installs = first_installs(events).select("user_id", "campaign_id", F.to_date("installed_at").alias("installed"))
    days = behaviors.where(F.col("timestamp").isNotNull()).select("user_id", F.to_date("timestamp").alias("active")).distinct()
    active = installs.join(days, "user_id").where("active >= installed").groupBy(
        "campaign_id", F.date_diff("active", "installed").alias("day")).agg(F.count(F.lit(1)).alias("active_users"))
    last = behaviors.agg(F.max(F.to_date("timestamp")).alias("last"))  # one row
    asked = active.crossJoin(F.broadcast(last)).select("campaign_id", F.expr("date_sub(last, day)").alias("until"), "day", "active_users",
                                                       F.lit(0).cast("long").alias("users"))
    cohorts = installs.groupBy("campaign_id", F.col("installed").alias("until")).agg(F.count(F.lit(1)).alias("users")).select(
        "campaign_id", "until", F.lit(None).cast("int").alias("day"), F.lit(None).cast("long").alias("active_users"), "users")
    # One row per campaign and date: the users installed up to the last date that could be seen on the day.
    up_to = Window.partitionBy("campaign_id").orderBy("until").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return asked.unionByName(cohorts).withColumn("observed_users", F.sum("users").over(up_to)).where(F.col("day").isNotNull()).select(
        "campaign_id", "day", "observed_users", "active_users", safe_ratio("active_users", "observed_users").alias("retention"))


def install_value(events: DataFrame, horizons: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    """Per campaign and number of days: what the users it brought to install spent within so many days.

    Users who installed too late for the last data to cover the days are left out.
    Spending is summed up per user before the horizons are laid out.
    """
    installs = first_installs(events)

    def until(days: int):
        return F.col("installed_at") + F.expr(f"INTERVAL {24 * days} HOURS")

    spent = events.select("user_id", "timestamp", exact_revenue().alias("amount")).where(F.col("amount").isNotNull())
    inside = spent.join(installs.select("user_id", "installed_at"), "user_id").where(
        (F.col("timestamp") >= F.col("installed_at")) & (F.col("timestamp") < until(max(horizons))))
    per_user = inside.groupBy("user_id").agg(*[
        F.struct(F.sum(F.when(F.col("timestamp") < until(d), F.col("amount"))).alias("revenue"),
                 F.coalesce(F.max((F.col("timestamp") < until(d)) & (F.col("amount") > 0)), F.lit(False)).alias("paid")).alias(f"_{d}")
        for d in horizons])
    last = events.agg(F.max("timestamp").alias("last"))  # one row
    laid_out = installs.join(per_user, "user_id", "left").crossJoin(F.broadcast(last)).select("campaign_id", F.inline(F.array(*[
        F.struct(F.lit(d).alias("days"), (until(d) <= F.col("last")).alias("covered"), F.col(f"_{d}.revenue").alias("revenue"),
                 F.col(f"_{d}.paid").alias("paid")) for d in horizons])))
    return laid_out.where("covered").groupBy("campaign_id", "days").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("paid").alias("paying_users"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue")).withColumn(
        "revenue_per_user", F.col("revenue") / F.col("users"))


def ad_frequency(events: DataFrame, bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Per campaign and number of times seen: users who saw it so often, and those who clicked before seeing it again.

    Impressions of a user at one time are one exposure; a click at the same time belongs to it.
    """
    rows = events.where(F.col("event_type").isin("impression", "click") & F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull()
                        & F.col("timestamp").isNotNull()).select(
        "campaign_id", "user_id", "timestamp", "event_type", time_bucket("timestamp", bucket_seconds).alias("_bucket")).distinct()
    counted = two_level_running(rows, ["campaign_id", "user_id"], [F.col("timestamp")],
                                sums={"exposure": (F.col("event_type") == "impression").cast("long")})
    per_user = counted.where("exposure > 0").groupBy("campaign_id", "user_id", "exposure").agg(
        F.max((F.col("event_type") == "click").cast("long")).alias("clicked"))
    return per_user.groupBy("campaign_id", "exposure").agg(
        F.count(F.lit(1)).alias("users"), F.sum("clicked").alias("clicked_users")).withColumn(
        "click_rate", safe_ratio("clicked_users", "users"))


LEVELS = ["campaign_id", "date", "platform", "country"]


def campaign_drilldown(events: DataFrame) -> DataFrame:
    """Totals per campaign, then also per day, platform and country, each level with its distinct users.

    Events are first summed up per user and finest group; only these sums are repeated for the levels.
    Few events share such a group, so a campaign's events of one user are brought together
    before, and all sums per user are made there.
    """
    country = F.upper(F.trim("country"))
    together = brought_together(events.where(F.col("timestamp").isNotNull()).select(
        "campaign_id", F.to_date("timestamp").alias("date"), "platform", F.when(country != "", country).alias("country"), "user_id",
        "event_type", "revenue"), "campaign_id", "user_id")
    finest = together.groupBy(*LEVELS, "user_id").agg(
        F.count(F.lit(1)).alias("events"), *type_counts(), F.sum(exact_revenue()).alias("revenue"))
    measures = ["events", "impressions", "clicks", "conversions", "revenue"]
    leveled = finest.withColumn("level", F.explode(F.array(*[F.lit(i + 1) for i in range(len(LEVELS))]))).withColumns(
        {c: F.when(F.col("level") > i, F.col(c)) for i, c in enumerate(LEVELS) if i})
    per_user = leveled.groupBy("level", *LEVELS, "user_id").agg(*[F.sum(m).alias(m) for m in measures])
    return per_user.groupBy("level", *LEVELS).agg(
        F.sum("events").alias("events"), F.count("user_id").alias("unique_users"), *[F.sum(m).alias(m) for m in measures[1:4]],
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue")).withColumns(rate_fractions())


def ab_test_report(events: DataFrame) -> DataFrame:
    """Click-through rate of each campaign's test buckets against its other buckets, with a two-proportion z-score."""
    bucket = json_text_field("metadata", "ab_bucket")
    counts = events.where(F.col("campaign_id").isNotNull() & F.col("metadata").contains("ab_bucket")).select(
        "campaign_id", "event_type", bucket.alias("bucket")).where(F.col("bucket").isNotNull()).groupBy("campaign_id", "bucket").agg(
        *type_counts(("impression", "click")))
    campaign = Window.partitionBy("campaign_id")  # over one row per bucket
    rest = counts.withColumns({f"rest_{c}": F.sum(c).over(campaign) - F.col(c) for c in ("impressions", "clicks")}).withColumns({
        "ctr": safe_ratio("clicks", "impressions"), "rest_ctr": safe_ratio("rest_clicks", "rest_impressions")})
    p = (F.col("clicks") + F.col("rest_clicks")) / F.nullif(F.col("impressions") + F.col("rest_impressions"), F.lit(0))
    spread = p * (1 - p) * (1 / F.nullif("impressions", F.lit(0)) + 1 / F.nullif("rest_impressions", F.lit(0)))
    z = F.when((p > 0) & (p < 1), (F.col("ctr") - F.col("rest_ctr")) / F.sqrt(spread))
    return rest.select("campaign_id", "bucket", "impressions", "clicks", "ctr", "rest_impressions", "rest_clicks", "rest_ctr",
                       z.alias("z_score"))
