"""Enriched event messages against plain Python, over a stop and restart."""

import json
from collections import Counter, defaultdict

from adpulse.sources.schemas import EVENT_MESSAGES
from adpulse.sources.tables import read_table
from adpulse.streaming.enriched import enriched_event_publish_job, enriched_messages
from tests.builders import t
from tests.frames import assert_same_rows, spark_rows
from tests.test_streaming import stream_of

NEEDED = ("event_id", "user_id", "campaign_id", "event_type")


def low(row):
    return [(v is not None, v if v is not None else 0) for v in row]


def test_each_message_is_published_once_over_restarts(spark, odd, tmp_path):
    base = dict(event_id="e", user_id="u", campaign_id="c", event_type="click")
    made = [{**base, "user_age": "old", "n": 1.50, "deep": {"a": [1, None]}, "none": None}, {**base, "event_id": 5, "user_id": 7},
            {"value": {**base, "event_id": ""}}, {**base, "value": 3}, {"event_id": "x"}, [base]]  # made-up messages
    extra = spark.createDataFrame([("campaign_events", 9, i, None, json.dumps(m), t("2026-03-02 10:00:00"), None) for i, m in enumerate(made)], EVENT_MESSAGES)
    messages = read_table(spark, odd, "event_messages").unionByName(extra)
    prof, acts = read_table(spark, odd, "user_profiles"), read_table(spark, odd, "user_behaviors")
    for i, part in enumerate(messages.randomSplit([1.0] * 3, seed=3)):
        part.coalesce(1).write.parquet(str(tmp_path / f"source/b{i}"))
        got = enriched_event_publish_job(spark, stream_of(spark, str(tmp_path / "source"), EVENT_MESSAGES), prof, acts, str(tmp_path / "run"))

    newest, sessions, screens = {}, defaultdict(set), defaultdict(Counter)
    for r in prof.collect():
        key = (r.updated_at, low([r.age, r.country, r.device_type]))
        if r.user_id not in newest or key > newest[r.user_id][0]:
            newest[r.user_id] = (key, [r.age, r.country, r.device_type])
    for r in acts.collect():
        sessions[r.user_id].add(r.session_id)
        screens[r.user_id][r.screen_name] += r.screen_name is not None
    expected, values = [], {}
    for m in messages.where("topic = 'campaign_events'").collect():
        try:
            event = json.loads(m.value or "")
        except ValueError:
            continue
        if isinstance(event, dict) and isinstance(event.get("value"), dict):
            event = event["value"]
        if not isinstance(event, dict) or any(k not in event for k in NEEDED):
            continue
        user = event["user_id"] if isinstance(event["user_id"], str) and event["user_id"] else None
        key = event["event_id"] if isinstance(event["event_id"], str) and event["event_id"] else "unknown"
        seen = {s: n for s, n in screens[user].items() if n} if user else {}
        added = [*newest.get(user, (None, [None] * 3))[1], len(sessions[user] - {None}) if user else 0,
                 min(seen, key=lambda s: (-seen[s], s.encode())) if seen else None]
        expected.append((m.topic, m.partition, m.offset, key, *added))
        values[m.partition, m.offset] = {**event, **dict(zip(
            ["user_age", "user_country", "user_device_type", "user_session_count", "user_favorite_screen"], added))}
    assert_same_rows(spark_rows(got, got.columns[:-1]), expected)
    for r in got.collect():
        assert json.loads(r.value) == values[r.partition, r.offset]


def test_events_pass_the_join_unsorted_and_unsplit(spark, odd):
    out = enriched_messages(*(read_table(spark, odd, name) for name in ("event_messages", "user_profiles", "user_behaviors")))
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Otherwise a task would hold all events of its users at once, each field with the names of all fields.
    assert "ShuffledHashJoin [_user" in plan and "SortMergeJoin [_user" not in plan
    assert "fields#" not in plan
