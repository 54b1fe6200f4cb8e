"""Small event tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from adpulse.sources.schemas import CAMPAIGN_EVENTS, USER_BEHAVIORS, USER_PROFILES

UTC = dt.timezone.utc


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def events(spark, rows: list[dict]):
    """Rows as campaign events; absent columns are NULL."""
    names = [f.name for f in CAMPAIGN_EVENTS.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, CAMPAIGN_EVENTS)


def behaviors(spark, rows: list[dict]):
    names = [f.name for f in USER_BEHAVIORS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], USER_BEHAVIORS)


def profiles(spark, rows: list[dict]):
    names = [f.name for f in USER_PROFILES.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], USER_PROFILES)


# Twelve made-up events of one day: five users over three campaigns (conversions carry revenue).
SAMPLE_EVENTS = [
    dict(event_id="evt_001", user_id="user_001", campaign_id="camp_001", event_type="impression", platform="ios", timestamp=t("2024-01-01 10:00:00")),
    dict(event_id="evt_002", user_id="user_001", campaign_id="camp_001", event_type="click", platform="ios", timestamp=t("2024-01-01 10:01:00")),
    dict(event_id="evt_003", user_id="user_001", campaign_id="camp_001", event_type="conversion", platform="ios", timestamp=t("2024-01-01 10:05:00"), revenue=25.0),
    dict(event_id="evt_004", user_id="user_002", campaign_id="camp_001", event_type="impression", platform="android", timestamp=t("2024-01-01 10:02:00")),
    dict(event_id="evt_005", user_id="user_002", campaign_id="camp_001", event_type="click", platform="android", timestamp=t("2024-01-01 10:03:00")),
    dict(event_id="evt_006", user_id="user_003", campaign_id="camp_002", event_type="impression", platform="ios", timestamp=t("2024-01-01 11:00:00")),
    dict(event_id="evt_007", user_id="user_003", campaign_id="camp_002", event_type="click", platform="ios", timestamp=t("2024-01-01 11:01:00")),
    dict(event_id="evt_008", user_id="user_004", campaign_id="camp_002", event_type="impression", platform="android", timestamp=t("2024-01-01 11:02:00")),
    dict(event_id="evt_009", user_id="user_004", campaign_id="camp_002", event_type="conversion", platform="android", timestamp=t("2024-01-01 11:05:00"), revenue=30.0),
    dict(event_id="evt_010", user_id="user_005", campaign_id="camp_003", event_type="impression", platform="ios", timestamp=t("2024-01-01 12:00:00")),
    dict(event_id="evt_011", user_id="user_005", campaign_id="camp_003", event_type="click", platform="ios", timestamp=t("2024-01-01 12:01:00")),
    dict(event_id="evt_012", user_id="user_005", campaign_id="camp_003", event_type="conversion", platform="ios", timestamp=t("2024-01-01 12:05:00"), revenue=20.0),
]
