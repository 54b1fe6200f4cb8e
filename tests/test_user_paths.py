"""As-of lookups, attribution and campaign reports over users' paths against plain Python."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.operators import asof, funnels
from adpulse.sources.schemas import CAMPAIGNS
from adpulse.sources.tables import read_table
from tests.builders import behaviors, events, profiles, t
from tests.frames import assert_same_rows, spark_rows

DAY = dt.timedelta(days=1)


def low(value):
    """Sorts NULL below everything, text by code point."""
    return (value is not None, value.encode() if isinstance(value, str) else value if value is not None else 0)


@pytest.fixture(scope="module")
def busy(spark):
    """Made-up events of few users over few moments, so that ties and exact distances are frequent."""
    rng = random.Random(9)
    types = ["impression", "click", "conversion", "purchase", "install", "view", None]
    rows = [dict(event_id=f"e{rng.randrange(900)}", user_id=rng.choice(["u1", "u2", "u3", "", None]), campaign_id=rng.choice(["a", "b", "B", "", None]),
                 event_type=rng.choice(types), timestamp=None if rng.random() < 0.03 else t("2026-03-02 00:00:00") + rng.randrange(60) * DAY / 4,
                 country=rng.choice([" us", "US", "de", "  ", None]), platform=rng.choice(["ios", "web", None]), revenue=rng.choice([None, 0.1, 2.35]),
                 metadata=rng.choice([None, '{"source": "mail", "ab_bucket": "A"}', '{"source": 7, "ab_bucket": "B"}', '{"ab_bucket": null}', "[1]"]))
            for _ in range(1200)]
    return events(spark, rows).repartition(5).cache()



@pytest.fixture(params=["busy", "odd"])
def stored(request, spark, busy, odd):
    return busy if request.param == "busy" else read_table(spark, odd, "campaign_events")


def test_versions_as_of_the_event(spark, stored, odd):
    rng = random.Random(4)
    start = t("2026-03-02 00:00:00")
    prof = profiles(spark, [dict(user_id=rng.choice(["u1", "u2", ""]), age=rng.choice([None, 3, 30]), country=rng.choice([None, "DE", "ß"]),
                                 premium_user=rng.choice([None, True, False]), updated_at=start + rng.randrange(4, 50) * DAY / 4) for _ in range(60)])
    prof = prof.unionByName(read_table(spark, odd, "user_profiles"))
    camp = spark.createDataFrame([(rng.choice(["a", "b", ""]), None, rng.choice([None, "x", "y"]), rng.choice([None, 1.5, 9.0]),
                                   start + rng.randrange(4, 50) * DAY / 4) for _ in range(40)], CAMPAIGNS).unionByName(read_table(spark, odd, "campaigns"))

    def versions(frame, key, fields):
        out = defaultdict(list)
        for r in frame.collect():
            out[r[key]].append((r.updated_at, [r[f] for f in fields]))
        return out

    def at(known, key, time, width):
        fitting = [(v, [low(x) for x in row], row) for v, row in known[key] if key and time is not None and v <= time]
        best = max(fitting, default=(None, None, [None] * width), key=lambda x: x[:2])
        return [best[0], *best[2]]

    users, camps = versions(prof, "user_id", ["age", "country", "premium_user"]), versions(camp, "campaign_id", ["type", "budget"])
    expected = [(r.event_id, r.user_id, r.campaign_id, r.event_type, r.timestamp, r.revenue, *at(users, r.user_id, r.timestamp, 3),
                 *at(camps, r.campaign_id, r.timestamp, 2)) for r in stored.collect()]
    got = asof.enrich_as_of(stored, prof, camp)
    assert got.columns[6:] == ["profile_updated_at", "user_age", "user_country", "user_premium", "campaign_updated_at", "campaign_type", "campaign_budget"]
    assert sum(e[6] is not None for e in expected) > 50
    assert_same_rows(spark_rows(got), expected)


def test_conversions_are_credited_to_the_last_touch(stored):
    rows = stored.collect()
    expected = []
    for c in rows:
        if c.event_type not in ("conversion", "purchase"):
            continue
        near = [r for r in rows if c.user_id is not None and r.user_id == c.user_id and c.timestamp and r.timestamp
                and r.timestamp < c.timestamp <= r.timestamp + 7 * DAY]
        touches = [r for r in near if r.event_type == "click"] or [r for r in near if r.event_type == "impression"]
        touch = max(touches, default=None, key=lambda r: (r.timestamp, low(r.event_id), low(r.campaign_id), low(r.metadata)))
        found = [None] * 5
        if touch:
            source = json.loads(touch.metadata or "{}")
            source = source.get("source") if isinstance(source, dict) else None
            found = [touch.event_id, touch.event_type, touch.timestamp, touch.campaign_id, source if isinstance(source, str) else None]
        expected.append((c.event_id, c.user_id, c.campaign_id, c.event_type, c.timestamp, c.revenue, *found))
    got = asof.attribute_conversions(stored)
    assert got.count() == len(rows)
    others = got.where("event_type IS NULL OR event_type NOT IN ('conversion', 'purchase')")
    assert others.where("touch_event_id IS NOT NULL OR attribution_campaign IS NOT NULL").count() == 0
    conversions = got.where(F.col("event_type").isin("conversion", "purchase")).select(
        "event_id", "user_id", "campaign_id", "event_type", "timestamp", "revenue", "touch_event_id", "touch_type", "touch_time",
        "attribution_campaign", "attribution_source")
    assert_same_rows(spark_rows(conversions), expected)


def test_funnel_steps_in_order(stored):
    steps = defaultdict(lambda: defaultdict(list))
    for r in stored.collect():
        if r.user_id is not None and r.campaign_id is not None and r.timestamp is not None:
            steps[r.campaign_id, r.user_id][r.event_type].append(r.timestamp)
    totals = defaultdict(lambda: [0, 0, 0])
    for (campaign, _), found in steps.items():
        i, c, v = (found[s] for s in ("impression", "click", "conversion"))
        totals[campaign][0] += bool(i)
        totals[campaign][1] += any(a <= b <= a + DAY for a in i for b in c)
        totals[campaign][2] += any(a <= b <= x <= a + DAY for a in i for b in c for x in v)
    expected = [(c, a, b, x, b / a, x / b if b else 0.0) for c, (a, b, x) in totals.items() if a]
    assert_same_rows(spark_rows(funnels.conversion_funnel(stored)), expected)


def test_funnel_of_one_busy_user(spark):
    """Impressions long before, a click too late for the first of them, and rows that come twice."""
    steps = [("impression", "2026-03-02 10:00:00"), ("click", "2026-03-03 10:00:01"), ("conversion", "2026-03-03 10:00:01"),
             ("impression", "2026-03-04 10:00:00"), ("conversion", "2026-03-04 11:00:00"), ("click", "2026-03-04 12:00:00"), ("conversion", "2026-03-05 10:00:01")]
    rows = [dict(user_id="u", campaign_id="a", event_type=s, timestamp=t(at)) for s, at in steps * 2]
    rows += [dict(user_id="u", campaign_id="no impression", event_type=s, timestamp=t("2026-03-02 10:00:00")) for s in ("click", "conversion")]
    assert spark_rows(funnels.conversion_funnel(events(spark, rows))) == [("a", 1, 1, 0, 1.0, 0.0)]
    rows.append(dict(user_id="u", campaign_id="a", event_type="conversion", timestamp=t("2026-03-05 10:00:00")))
    assert spark_rows(funnels.conversion_funnel(events(spark, rows))) == [("a", 1, 1, 1, 1.0, 1.0)]


def test_retention_counts_only_days_that_can_be_seen(spark, stored, odd):
    rng = random.Random(2)
    acts = behaviors(spark, [dict(user_id=rng.choice(["u1", "u2", "u3", None]), timestamp=t("2026-03-01 12:00:00") + rng.randrange(12) * DAY) for _ in range(40)])
    acts = acts.unionByName(read_table(spark, odd, "user_behaviors"))
    first, active = {}, set()
    for r in stored.collect():
        if r.event_type == "install" and r.user_id is not None and r.timestamp is not None:
            key = (r.timestamp, r.campaign_id is None, r.campaign_id or "")
            first[r.user_id] = min(first.get(r.user_id, key), key)
    seen = [(r.user_id, r.timestamp.date()) for r in acts.collect() if r.timestamp]
    last, active = max(d for _, d in seen), set(seen)
    groups = defaultdict(list)
    for user, (at, none, campaign) in first.items():
        groups[None if none else campaign].append((user, at.date()))
    expected = []
    for campaign, users in groups.items():
        for day in range(100):
            n = sum((u, d + day * DAY) in active for u, d in users)
            if n:
                able = sum(d + day * DAY <= last for _, d in users)
                expected.append((campaign, day, able, n, n / able))
    assert_same_rows(spark_rows(funnels.install_retention(stored, acts)), expected)


def test_drilldown_levels(stored):
    groups = defaultdict(list)
    for r in stored.collect():
        if r.timestamp is not None:
            key = (r.campaign_id, r.timestamp.date(), r.platform, (r.country or "").strip(" ").upper() or None)
            for level in range(1, 5):
                groups[level, *key[:level], *[None] * (4 - level)].append(r)
    expected = []
    for key, rows in groups.items():
        i, c, v = (sum(r.event_type == s for r in rows) for s in ("impression", "click", "conversion"))
        expected.append((*key, len(rows), len({r.user_id for r in rows} - {None}), i, c, v, math.fsum(r.revenue or 0 for r in rows),
                         c / i if i else 0.0, v / c if c else 0.0))
    assert_same_rows(spark_rows(funnels.campaign_drilldown(stored)), expected)


def test_buckets_against_the_rest(stored):
    counts = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in stored.collect():
        meta = json.loads(r.metadata) if r.metadata else {}
        bucket = meta.get("ab_bucket") if isinstance(meta, dict) else None
        if isinstance(bucket, str) and r.campaign_id is not None:
            counts[r.campaign_id][bucket][0] += r.event_type == "impression"
            counts[r.campaign_id][bucket][1] += r.event_type == "click"
    expected = []
    for campaign, buckets in counts.items():
        for bucket, (i, c) in buckets.items():
            ri, rc = (sum(b[k] for name, b in buckets.items() if name != bucket) for k in (0, 1))
            ctr, rest = c / i if i else 0.0, rc / ri if ri else 0.0
            p = (c + rc) / (i + ri) if i + ri else 0
            z = (ctr - rest) / math.sqrt(p * (1 - p) * (1 / i + 1 / ri)) if i and ri and 0 < p < 1 else None
            expected.append((campaign, bucket, i, c, ctr, ri, rc, rest, z))
    assert expected
    assert_same_rows(spark_rows(funnels.ab_test_report(stored)), expected)
