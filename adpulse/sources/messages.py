"""Message envelopes and JSON documents.

Envelopes carry the event topic's columns (topic, partition, offset, key,
value, timestamp, headers).  The same readers serve a live Kafka source and
the stored envelope tables; offsets are left to Spark checkpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import iso_millis, json_get, json_kind, json_text_is_object, json_value

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
REPLAY_ARRAYS = ["events", "behaviors", "user_profiles"]


def kafka_event_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Unbounded read of a Kafka topic as envelopes with text key and value (needs the Kafka connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).option("includeHeaders", "true").load())
    return raw.select(
        "topic", "partition", "offset",
        F.nullif(F.col("key").cast("string"), F.lit("")).alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp",
        F.transform("headers", lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value"))).alias("headers"),
    )


def envelope_batch(messages: DataFrame, topic: str, n: int = 100) -> DataFrame:
    """The first ``n`` envelopes of ``topic`` by (partition, offset); empty keys read as NULL."""
    return (
        messages.where(F.col("topic") == topic)
        .select("topic", "partition", "offset", F.nullif(F.col("key"), F.lit("")).alias("key"), "value", "timestamp")
        .orderBy("partition", "offset")
        .limit(int(n))
    )


def topic_partitions(messages: DataFrame) -> DataFrame:
    """Per topic: sorted distinct partitions holding messages, and their count."""
    return messages.groupBy("topic").agg(F.sort_array(F.collect_set("partition")).alias("partitions")).withColumn(
        "partition_count", F.size("partitions").cast("int"))


def _add_publish_time(obj_json: Column, has_stamp: Column, stamp: Column) -> Column:
    entry = F.concat(F.lit('"kafka_timestamp":"'), stamp, F.lit('"}'))
    inner = F.regexp_replace(obj_json, r"\}$", "")
    return F.when(has_stamp, obj_json).when(obj_json == "{}", F.concat(F.lit("{"), entry)).otherwise(
        F.concat(inner, F.lit(","), entry))


def encode_event_messages(events: DataFrame, publish_time: Column | None = None,
                          exclude=("processed_at",)) -> DataFrame:
    """Keyed JSON messages: key event_id (else 'unknown'), value the non-null columns plus kafka_timestamp."""
    publish_time = F.current_timestamp() if publish_time is None else publish_time
    cols = [c for c in events.columns if c not in exclude]
    body = F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"})
    value = _add_publish_time(body, F.lit(False), iso_millis(publish_time))
    key = F.coalesce(F.nullif(F.col("event_id"), F.lit("")), F.lit("unknown")) if "event_id" in cols else F.lit("unknown")
    return events.select(key.alias("key"), value.alias("value"))


def replay_records(documents: DataFrame, kinds=REPLAY_ARRAYS) -> DataFrame:
    """One row per element of each listed array of each JSON document that parses as an object.

    Each body is parsed once; arrays are taken with a typed lookup (NULL when
    the key is absent or not an array), so no document schema is derived.
    """
    docs = documents.select("doc_id", "body", json_value(F.col("body")).alias("_v"))
    docs = docs.where(json_text_is_object(F.col("body"), F.col("_v"))).select(
        "doc_id", *[F.try_variant_get(F.col("_v"), f"$.{k}", "array<variant>").alias(f"_a_{k}") for k in kinds])
    parts = [docs.select("doc_id", F.lit(k).alias("kind"), F.posexplode(f"_a_{k}").alias("position", "element"))
             for k in kinds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    user = json_get(F.col("element"), "user_id")
    return out.select(
        "doc_id", "kind", F.col("position").cast("int").alias("position"),
        F.when(json_kind(user) == "STRING", F.variant_get(user, "$", "string")).alias("user_id"),
        F.to_json("element").alias("record"),
    )


def replay_event_messages(documents: DataFrame, publish_time: Column | None = None) -> DataFrame:
    """Messages for the ``events`` arrays of replay documents, in array order within each document."""
    publish_time = F.current_timestamp() if publish_time is None else publish_time
    rec = replay_records(documents, ["events"])
    el = json_value(F.col("record"))
    eid = json_get(el, "event_id")
    key = F.when((json_kind(eid) == "STRING") & (F.variant_get(eid, "$", "string") != ""),
                 F.variant_get(eid, "$", "string")).otherwise(F.lit("unknown"))
    is_obj = F.col("record").startswith("{")
    has_stamp = json_get(el, "kafka_timestamp").isNotNull()
    value = F.when(is_obj, _add_publish_time(F.col("record"), has_stamp, iso_millis(publish_time))).otherwise(F.col("record"))
    return rec.select("doc_id", "position", key.alias("key"), value.alias("value"))


def unparsed_documents(documents: DataFrame) -> DataFrame:
    """Documents whose body is not a JSON object."""
    return documents.where(~json_text_is_object(F.col("body"), json_value(F.col("body"))))
