"""As-of lookups: for each event the newest earlier fact about its user or campaign.

Facts and events are put into one time order per key, and each event takes the last fact
before it.  No event is paired with all facts of its key.  A key is cut into time buckets;
what a bucket ends with is handed on to the later ones, so that one user or campaign with
a large share of all rows is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import json_text_field
from adpulse.operators.running import time_bucket

BUCKET_SECONDS = 6 * 3600


def carry_forward(rows: DataFrame, keys: list[str], bucket: str, order: list[str], facts: list[str]) -> DataFrame:
    """Replaces each column of ``facts`` by its last value that is not NULL, up to and including the row.

    ``order`` sorts a key's rows (NULLs first); ``bucket`` must never decrease along it.
    Rows with a NULL key or bucket take nothing from other buckets.
    """
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*keys, bucket).agg(*[
        F.max_by(f, F.when(F.col(f).isNotNull(), F.struct(*order))).alias(f) for f in facts])
    before = ends.select(*[F.col(k).alias(f"_k_{k}") for k in (*keys, bucket)], *[
        F.last(f, ignorenulls=True).over(earlier).alias(f"_before_{f}") for f in facts])
    inside = rows.withColumns({f: F.last(f, ignorenulls=True).over(within) for f in facts})
    same = [F.col(k) == F.col(f"_k_{k}") for k in (*keys, bucket)]  # plain equality: the sorted rows aren't shuffled again
    return inside.join(before, same, "left").select(*[
        F.coalesce(c, f"_before_{c}").alias(c) if c in facts else F.col(c) for c in rows.columns])


def version_at(events: DataFrame, versions: DataFrame, key: str, fields: dict[str, str], version_time: str,
               time: str = "timestamp", updated: str = "updated_at") -> DataFrame:
    """Adds the fields of the newest version of ``key`` not after the event, and its time as ``version_time``.

    ``fields`` maps columns of ``versions`` to new names.  Of versions with one time the
    greatest by these columns counts, NULLs lowest.  Events without a key, with an empty
    one or without a time have no version; nor have those before the first one.
    """
    known = versions.where((F.col(key) != "") & F.col(updated).isNotNull()).groupBy(key, updated).agg(
        F.max(F.struct(*fields)).alias("_fields")).select(
        key, F.col(updated).alias("_time"), F.lit(0).alias("_kind"), F.struct(F.col(updated).alias("_at"), "_fields").alias("_version"),
        F.lit(None).cast(events.schema).alias("_event"))
    asking = events.select(
        key, F.col(time).alias("_time"), F.lit(1).alias("_kind"), F.lit(None).cast(known.schema["_version"].dataType).alias("_version"),
        F.struct(*events.columns).alias("_event"))
    both = known.unionByName(asking).withColumn("_bucket", time_bucket("_time", BUCKET_SECONDS))
    found = carry_forward(both, [key], "_bucket", ["_time", "_kind"], ["_version"]).where(F.col("_kind") == 1)
    valid = (F.col(key) != "") & F.col("_time").isNotNull()
    return found.select("_event.*", F.when(valid, F.col("_version._at")).alias(version_time), *[
        F.when(valid, F.col(f"_version._fields.{c}")).alias(name) for c, name in fields.items()])


def enrich_as_of(events: DataFrame, profiles: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Events with the profile and campaign attributes that held when they happened."""
    base = events.select("event_id", "user_id", "campaign_id", "event_type", "timestamp", "revenue")
    with_profile = version_at(base, profiles, "user_id", {"age": "user_age", "country": "user_country", "premium_user": "user_premium"},
                              "profile_updated_at")
    return version_at(with_profile, campaigns, "campaign_id", {"type": "campaign_type", "budget": "campaign_budget"}, "campaign_updated_at")


CONVERSION_TYPES = ("conversion", "purchase")


def attribute_conversions(events: DataFrame, lookback: str = "7 days") -> DataFrame:
    """All events; conversions and purchases with the touch that gets the credit.

    That is the user's latest click before the conversion and within ``lookback``, or else
    the latest impression.  Touches at one time are ordered by event_id, campaign_id and
    metadata, the greatest counts.  Adds ``touch_event_id``, ``touch_type``, ``touch_time``,
    ``attribution_campaign`` and ``attribution_source``, NULL for all other events.
    """
    # Only touches and events that ask for credit are put in order; no other event is moved.
    kind = F.col("event_type")
    usable = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    asks = F.coalesce(usable & kind.isin(*CONVERSION_TYPES), F.lit(False))
    touch = F.struct("event_id", "campaign_id", "metadata", "event_type", "timestamp")
    asking = events.where(asks).select("user_id", "timestamp", F.lit(0).alias("_is_touch"), F.struct(*events.columns).alias("_event"))
    touches = events.where(usable & kind.isin("click", "impression")).select(
        "user_id", "timestamp", F.lit(1).alias("_is_touch"),  # after conversions of the same time
        F.when(kind == "click", touch).alias("_click"), F.when(kind == "impression", touch).alias("_impression"))
    both = touches.unionByName(asking, allowMissingColumns=True).withColumn("_bucket", time_bucket("timestamp", BUCKET_SECONDS))
    carried = carry_forward(both, ["user_id"], "_bucket", ["timestamp", "_is_touch", "_click", "_impression"], ["_click", "_impression"])
    since = F.col("timestamp") - F.expr(f"INTERVAL {lookback}")
    credit = F.when(F.col("_click.timestamp") >= since, F.col("_click")).when(F.col("_impression.timestamp") >= since, F.col("_impression"))
    credited = carried.where("_is_touch = 0").withColumn("_touch", credit).select(
        "_event.*", F.col("_touch.event_id").alias("touch_event_id"), F.col("_touch.event_type").alias("touch_type"),
        F.col("_touch.timestamp").alias("touch_time"), F.col("_touch.campaign_id").alias("attribution_campaign"),
        json_text_field("_touch.metadata", "source").alias("attribution_source"))
    return credited.unionByName(events.where(~asks), allowMissingColumns=True)
