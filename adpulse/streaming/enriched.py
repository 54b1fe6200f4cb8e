"""Publishing of event messages enriched with what is known about their user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import json_get, json_kind, json_text_is_object, json_value
from adpulse.operators.metrics import user_behavior_features
from adpulse.operators.parsing import REQUIRED_EVENT_KEYS
from adpulse.sources.schemas import columns
from adpulse.streaming.jobs import AVAILABLE_NOW, StreamRun, _start
from adpulse.streaming.sinks import MessageSink, read_batches, run_available

ENRICHED_MESSAGES = columns("topic STRING, partition INT, offset BIGINT, key STRING, user_age INT, user_country STRING, "
                            "user_device_type STRING, user_session_count BIGINT, user_favorite_screen STRING, value STRING")
USER_FIELDS = ["user_age", "user_country", "user_device_type", "user_session_count", "user_favorite_screen"]
FIELDS = "map<string,variant>"


def event_objects(messages: DataFrame) -> DataFrame:
    """Messages that hold an event, with that ``event`` as a VARIANT in place of their value.

    The event is the message's JSON object or the one under its key ``value``.  Messages
    without one, or whose event lacks a required key, are left out.
    """
    # As a generated column the parsed text is computed once, not again in each filter on it.
    parsed = messages.select("*", F.explode(F.array(json_value("value"))).alias("_v")).where(json_text_is_object("value", F.col("_v")))
    inner = json_get(F.col("_v"), "value")
    out = parsed.withColumn("event", F.when(json_kind(inner) == "OBJECT", inner).otherwise(F.col("_v"))).drop("_v", "value")
    for key in REQUIRED_EVENT_KEYS:
        out = out.where(json_get(F.col("event"), key).isNotNull())
    return out


def _text(field: str):
    """A field's string if it isn't empty."""
    value = json_get(F.col("event"), field)
    return F.when(json_kind(value) == "STRING", F.nullif(F.variant_get(value, "$", "string"), F.lit("")))


def enriched_messages(messages: DataFrame, profiles: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Keyed messages of a batch of events with the user's profile, sessions and favourite screen.

    Profiles and behaviours are first reduced to the users of the batch.  The user's fields
    replace those of the same names in the event.  Joins keep a task's users in memory, one row
    each, and let events and behaviours pass by unsorted, however many a user has.  Events
    are split into fields only after the join: each field repeats the names of all.
    """
    events = event_objects(messages).withColumn("_user", _text("user_id"))
    users = events.select(F.col("_user").alias("user_id")).where("user_id IS NOT NULL").distinct()
    in_batch = users.hint("shuffle_hash")
    profile = profiles.join(in_batch, "user_id", "left_semi").groupBy("user_id").agg(
        F.max(F.struct("updated_at", "age", "country", "device_type")).alias("_p"))
    known = users.join(profile, "user_id", "left").join(user_behavior_features(behaviors.join(in_batch, "user_id", "left_semi")), "user_id", "left")
    known = known.select(F.col("user_id").alias("_user"), F.col("_p.age").alias("user_age"), F.col("_p.country").alias("user_country"),
                         F.col("_p.device_type").alias("user_device_type"), "session_count", F.col("favorite_screen").alias("user_favorite_screen"))
    joined = events.join(known.hint("shuffle_hash"), "_user", "left").withColumn("user_session_count", F.coalesce("session_count", F.lit(0)))
    fields = F.variant_get("event", "$", FIELDS)
    added = F.variant_get(F.parse_json(F.to_json(F.struct(*USER_FIELDS), {"ignoreNullFields": "false"})), "$", FIELDS)
    value = F.to_json(F.map_concat(F.map_filter(fields, lambda k, _: ~k.isin(*USER_FIELDS)), added), {"ignoreNullFields": "false"})
    return joined.select("topic", "partition", "offset", F.coalesce(_text("event_id"), F.lit("unknown")).alias("key"), *USER_FIELDS,
                         value.alias("value"))


def enriched_event_publish_job(spark: SparkSession, messages: DataFrame, profiles: DataFrame, behaviors: DataFrame, root: str,
                               topic: str = "campaign_events", to: str = "enriched_events", servers: str | None = None,
                               trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Event topic -> events with user data -> topic ``to`` of the broker at ``servers``, or its file stand-in.

    A restart goes on where the last run stopped.  Returns the published messages.
    """
    run = StreamRun(root)
    sink = MessageSink(run.out(to), lambda batch: enriched_messages(batch, profiles, behaviors), servers, to)
    source = messages.where(F.col("topic") == topic).select("topic", "partition", "offset", "value")
    run_available(_start(source, run, to, trigger, sink=sink))
    return read_batches(spark, run.out(to), ENRICHED_MESSAGES).drop("_batch")
