"""Install value, ad frequency, click bursts and silent campaigns against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from adpulse.operators import click_bursts, funnels, silences
from adpulse.plans import jobs
from adpulse.sources.tables import read_table
from tests.builders import events, t
from tests.frames import assert_same_rows, spark_rows

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def busy(spark):
    """Made-up events of few users over few moments, so that ties and exact distances are frequent."""
    rng = random.Random(12)
    rows = [dict(event_id=f"e{rng.randrange(900)}", user_id=rng.choice(["u1", "u2", "u3", "u4", "", None]), campaign_id=rng.choice(["a", "b", "", None]),
                 event_type=rng.choice(["impression", "click", "click", "purchase", "install", "Click", None]), revenue=rng.choice([None, -1.0, 0.1, 2.35]),
                 timestamp=None if rng.random() < 0.03 else t("2026-03-02 00:00:00") + rng.randrange(1500) * HOUR / 2)
            for _ in range(900)]
    return events(spark, rows).repartition(5).cache()


@pytest.fixture(params=["busy", "odd"])
def stored(request, spark, busy, odd):
    return busy if request.param == "busy" else read_table(spark, odd, "campaign_events")


def test_install_value(stored):
    rows, first = stored.collect(), {}
    for r in rows:
        if r.event_type == "install" and r.user_id is not None and r.timestamp is not None:
            key = (r.timestamp, r.campaign_id is None, r.campaign_id or "")
            first[r.user_id] = min(first.get(r.user_id, key), key)
    last = max(r.timestamp for r in rows if r.timestamp)
    groups = defaultdict(list)
    for user, (at, none, campaign) in first.items():
        for days in (1, 7, 14):
            if at + days * 24 * HOUR <= last:
                groups[None if none else campaign, days].append([
                    r.revenue for r in rows if r.user_id == user and r.revenue is not None and r.timestamp and at <= r.timestamp < at + days * 24 * HOUR])
    expected = []
    for (campaign, days), users in groups.items():
        revenue = math.fsum(x for u in users for x in u)
        expected.append((campaign, days, len(users), sum(any(x > 0 for x in u) for u in users), revenue, revenue / len(users)))
    assert expected
    assert_same_rows(spark_rows(funnels.install_value(stored)), expected)


def test_clicks_by_exposure(stored):
    shown, clicked = defaultdict(set), defaultdict(set)
    for r in stored.collect():
        if None not in (r.user_id, r.campaign_id, r.timestamp) and r.event_type in ("impression", "click"):
            (shown if r.event_type == "impression" else clicked)[r.campaign_id, r.user_id].add(r.timestamp)
    counts = defaultdict(lambda: [0, 0])
    for key, times in shown.items():
        times = sorted(times)
        for i, (at, following) in enumerate(zip(times, [*times[1:], None])):
            counts[key[0], i + 1][0] += 1
            counts[key[0], i + 1][1] += any(at <= c and (following is None or c < following) for c in clicked[key])
    assert_same_rows(spark_rows(funnels.ad_frequency(stored)), [(*k, n, c, c / n) for k, (n, c) in counts.items()])


@pytest.mark.parametrize("limit, span", [(1, 1), (2, 1), (3, 6), (4, 24)])
def test_click_bursts(stored, limit, span):
    times = defaultdict(set)
    for r in stored.collect():
        if r.event_type == "click" and r.user_id is not None and r.timestamp is not None:
            times[r.user_id].add(r.timestamp)
    expected = set()
    for user, found in times.items():
        for start in found:
            stretch = {x for x in found if start <= x <= start + span * HOUR}
            expected |= {(user, x) for x in stretch} if len(stretch) >= limit else set()
    got = spark_rows(click_bursts.burst_times(stored, limit, f"{span} hours").drop("event_type"))
    assert_same_rows(got, sorted(expected))


def test_invalid_clicks_leave_the_event_table(spark, odd):
    stored = read_table(spark, odd, "campaign_events")
    name = f"adpulse_test.valid_{id(stored)}"
    for _ in range(2):
        report = jobs.invalid_click_filter_job(spark, odd, limit=2, span="24 hours", table=name).collect()
        valid, invalid = (spark.newSession().table(n).select(*stored.columns) for n in (name, f"{name}_invalid_clicks"))
        assert_same_rows(spark_rows(valid) + spark_rows(invalid), spark_rows(stored))
        assert invalid.count() == sum(r.invalid_clicks for r in report) > 0 and invalid.where("event_type = 'click'").count() == invalid.count()
    clicks = {r.campaign_id: r["count"] for r in stored.where("event_type = 'click'").groupBy("campaign_id").count().collect()}
    shown = {r.campaign_id: r["count"] for r in stored.where("event_type = 'impression'").groupBy("campaign_id").count().collect()}
    assert len(report) == stored.select("campaign_id").distinct().count()
    for r in report:
        i, c = shown.get(r.campaign_id, 0), clicks.get(r.campaign_id, 0)
        assert (r.impressions, r.clicks) == (i, c) and r.ctr == (c / i if i else 0.0) and r.valid_ctr == ((c - r.invalid_clicks) / i if i else 0.0)


def expected_silences(rows):
    found = defaultdict(list)
    for r in rows:
        if r.campaign_id is not None and r.timestamp is not None:
            found[r.campaign_id].append(r)
    latest = max(r.timestamp for rs in found.values() for r in rs)
    for campaign, rs in found.items():
        times, start = sorted({r.timestamp for r in rs}), None
        for at, following in zip(times, [*times[1:], None]):
            start = start or at
            if (following or latest) - at > HOUR:
                inside = [r.revenue or 0 for r in rs if start <= r.timestamp <= at]
                yield campaign, at, at + HOUR, following, len(inside), math.fsum(inside)
                start = None


def test_silences_in_any_order_of_arrival(spark, stored):
    totals = silences.activity_totals(stored.where("event_id < 'e5'")).unionByName(silences.activity_totals(stored.where("event_id >= 'e5'")))
    rows = stored.where("event_id is not null").collect()
    assert_same_rows(spark_rows(silences.silence_alerts(totals)), list(expected_silences(rows)))


def test_silence_alerts_of_a_stream(spark, odd):
    assert_same_rows(spark_rows(jobs.campaign_silence_alert_job(spark, odd)), list(expected_silences(read_table(spark, odd, "campaign_events").collect())))
