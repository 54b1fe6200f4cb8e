"""Explicit schemas for every stored table and message shape.

Reads always pass a schema, so a file with an unexpected column type fails
fast instead of silently changing query results.
"""

import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE = {"STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(), "DOUBLE": DoubleType(),
           "BOOLEAN": BooleanType(), "TIMESTAMP": TimestampType(), "DATE": DateType()}
HEADERS = ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())]))


def _type(name: str) -> DataType:
    m = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    if name == "HEADERS":
        return HEADERS
    return _SIMPLE[name]


def columns(spec: str) -> StructType:
    """A flat schema from "name TYPE, name TYPE, ..." with the column types used by these tables."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, kind = part.split()
        fields.append(StructField(name, _type(kind.upper())))
    return StructType(fields)

CAMPAIGN_EVENTS = columns(
    "event_id STRING, user_id STRING, campaign_id STRING, event_type STRING, platform STRING, "
    "timestamp TIMESTAMP, revenue DOUBLE, currency STRING, country STRING, device_type STRING, "
    "app_version STRING, creative_id STRING, placement_id STRING, metadata STRING, "
    "processed_at TIMESTAMP"
)

EVENT_MESSAGES = columns(
    "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP, "
    "headers HEADERS"
)

DEAD_LETTER_MESSAGES = columns(
    "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP"
)

USER_BEHAVIORS = columns(
    "user_id STRING, session_id STRING, event_name STRING, timestamp TIMESTAMP, platform STRING, "
    "screen_name STRING, action_type STRING, duration INT, properties STRING"
)

USER_PROFILES = columns(
    "user_id STRING, age INT, gender STRING, country STRING, language STRING, platform STRING, "
    "registration_date TIMESTAMP, last_active TIMESTAMP, total_revenue DOUBLE, total_events INT, "
    "preferences STRING, premium_user BOOLEAN, total_sessions INT, device_type STRING, "
    "updated_at TIMESTAMP"
)

CAMPAIGNS = columns(
    "campaign_id STRING, name STRING, type STRING, budget DOUBLE, updated_at TIMESTAMP"
)

REPLAY_DOCUMENTS = columns("doc_id STRING, file_name STRING, body STRING")

SERVING_DAILY_METRICS = columns(
    "campaign_id STRING, date DATE, platform STRING, impressions BIGINT, clicks BIGINT, "
    "conversions BIGINT, revenue DECIMAL(18,2), ctr DECIMAL(18,4), cvr DECIMAL(18,4), "
    "created_at TIMESTAMP, updated_at TIMESTAMP"
)

# Attribution columns added to the event table by schema evolution.
EVENT_ATTRIBUTION_COLUMNS = [
    "attribution_source",
    "attribution_medium",
    "attribution_campaign",
    "user_segment",
    "experiment_variant",
]

ENRICHED_EVENTS = columns(
    "event_id STRING, user_id STRING, campaign_id STRING, event_type STRING, platform STRING, "
    "timestamp TIMESTAMP, revenue DOUBLE, currency STRING, country STRING, device_type STRING, "
    "app_version STRING, creative_id STRING, placement_id STRING, user_age INT, "
    "user_gender STRING, user_country STRING, user_device_type STRING, user_premium BOOLEAN, "
    "campaign_name STRING, campaign_type STRING, campaign_budget DOUBLE, enriched_at TIMESTAMP, "
    "metadata STRING, kafka_timestamp TIMESTAMP, processed_at TIMESTAMP"
)

WINDOW_METRICS = columns(
    "campaign_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "first_event_at TIMESTAMP, last_event_at TIMESTAMP, impressions BIGINT, clicks BIGINT, "
    "conversions BIGINT, installs BIGINT, purchases BIGINT, revenue DOUBLE, ctr_percent DOUBLE, "
    "cvr_percent DOUBLE, cpm DOUBLE, processed_at TIMESTAMP"
)

CAMPAIGN_SUMMARIES = columns(
    "campaign_id STRING, date STRING, platform STRING, impressions BIGINT, clicks BIGINT, "
    "conversions BIGINT, revenue DOUBLE, ctr DOUBLE, cvr DOUBLE, cpc DOUBLE, cpa DOUBLE, "
    "roas DOUBLE, unique_users BIGINT, new_users BIGINT, created_at TIMESTAMP, "
    "updated_at TIMESTAMP"
)

DAILY_METRICS = columns(
    "campaign_id STRING, date DATE, platform STRING, impressions BIGINT, clicks BIGINT, "
    "conversions BIGINT, revenue DECIMAL(18,2), ctr DECIMAL(18,4), cvr DECIMAL(18,4), "
    "updated_at TIMESTAMP"
)

TABLE_SCHEMAS = {
    "campaign_events": CAMPAIGN_EVENTS,
    "event_messages": EVENT_MESSAGES,
    "dead_letter_messages": DEAD_LETTER_MESSAGES,
    "user_behaviors": USER_BEHAVIORS,
    "user_profiles": USER_PROFILES,
    "campaigns": CAMPAIGNS,
    "replay_documents": REPLAY_DOCUMENTS,
    "serving_daily_metrics": SERVING_DAILY_METRICS,
}

# Event-type and platform vocabularies of the event schema.
EVENT_TYPES = ["impression", "click", "conversion", "install", "purchase"]
PLATFORMS = ["ios", "android", "web"]
