"""Edge values worked out by hand: engagement score, lookup collisions, window pairing, cutoffs."""

from pyspark.sql import functions as F

from adpulse.operators import metrics, tables
from tests.builders import behaviors, events, t


def _user_rows(spark, revenue):
    b = behaviors(spark, [dict(user_id="u", timestamp=t("2026-03-02 10:00:00"), duration=d) for d in (30, 0, 90)])
    e = events(spark, [dict(event_id=f"e{i}", user_id="u", revenue=revenue if i == 0 else None) for i in range(4)])
    return metrics.user_metrics(b, e).first()


def test_engagement_score(spark):
    r = _user_rows(spark, 50.0)
    assert (r.duration_count, r.avg_session_duration, r.avg_revenue_per_event, r.engagement_score) == (2, 60.0, 12.5, 6.0)
    assert _user_rows(spark, 5000.0).engagement_score == 100.0


def test_user_without_events_scores_zero(spark):
    b = behaviors(spark, [dict(user_id="u", timestamp=t("2026-03-02 10:00:00"), duration=10)])
    r = metrics.user_metrics(b, events(spark, [])).first()
    assert (r.total_events, r.total_revenue, r.avg_revenue_per_event, r.engagement_score) == (0, 0.0, 0.0, 0.0)


def test_cutoffs_differ_between_detail_and_retention(spark):
    as_of = F.to_timestamp(F.lit("2026-03-30 00:00:00"))
    at_cut = events(spark, [dict(event_id="a", timestamp=t("2026-03-29 00:00:00"), processed_at=t("2026-03-23 00:00:00")),
                            dict(event_id="b", timestamp=None, processed_at=None)])
    assert [r.event_id for r in tables.recent_event_detail(at_cut, as_of, 24).collect()] == ["b"]
    assert sorted(r.event_id for r in tables.retention_keep(at_cut, as_of, 7).collect()) == ["a", "b"]
