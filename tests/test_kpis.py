"""KPI reports on the twelve-event sample, worked out by hand."""

from pyspark.sql import functions as F

from adpulse.operators import metrics, ranking, reports, windows
from tests.builders import SAMPLE_EVENTS, events, t


def test_campaign_platform_kpis_on_sample(spark):
    out = {(r.campaign_id, r.platform): r for r in metrics.campaign_platform_kpis(events(spark, SAMPLE_EVENTS)).collect()}
    assert len(out) == 5
    r = out[("camp_001", "android")]
    assert (r.total_events, r.unique_users, r.impressions, r.clicks, r.conversions) == (2, 1, 1, 1, 0)
    assert r.total_revenue is None and r.ctr == 1.0 and r.cvr == 0.0
    r = out[("camp_002", "android")]
    assert (r.conversions, r.total_revenue, r.ctr, r.cvr) == (1, 30.0, 0.0, 0.0)
    r = out[("camp_003", "ios")]
    assert (r.total_events, r.total_revenue, r.ctr, r.cvr) == (3, 20.0, 1.0, 1.0)


def test_lifetime_campaign_metrics_on_sample(spark):
    out = {r.campaign_id: r for r in metrics.campaign_metrics(events(spark, SAMPLE_EVENTS)).collect()}
    r = out["camp_001"]
    assert (r.impressions, r.clicks, r.conversions, r.revenue) == (2, 2, 1, 25.0)
    assert (r.ctr_percent, r.cvr_percent, r.cpm, r.cpa, r.cpi) == (100.0, 50.0, 12500.0, 25.0, 0.0)
    assert out["camp_002"].ctr_percent == 50.0 and out["camp_002"].cpm == 15000.0
    assert out["camp_003"].cpm == 20000.0
    assert metrics.campaign_metrics(events(spark, SAMPLE_EVENTS), "camp_404").count() == 0


def test_window_metrics_on_sample(spark):
    rows = windows.window_metrics(events(spark, SAMPLE_EVENTS)).orderBy("campaign_id", "window_start").collect()
    assert len(rows) == 6
    first = rows[0]
    assert first.window_start == t("2024-01-01 10:00:00").replace(tzinfo=None)
    assert (first.impressions, first.clicks, first.conversions, first.revenue, first.ctr_percent) == (2, 2, 0, 0.0, 100.0)
    assert first.last_event_at == t("2024-01-01 10:03:00").replace(tzinfo=None)
    second = rows[1]
    assert (second.conversions, second.revenue, second.ctr_percent, second.cvr_percent, second.cpm) == (1, 25.0, 0.0, 0.0, 0.0)
    assert rows[2].ctr_percent == 50.0


def test_top_campaigns_order(spark):
    m = metrics.campaign_metrics(events(spark, SAMPLE_EVENTS))
    by_revenue = [r.campaign_id for r in ranking.top_campaigns(m, "revenue", 3).orderBy("rank").collect()]
    assert by_revenue == ["camp_002", "camp_001", "camp_003"]
    by_cpa = [r.campaign_id for r in ranking.top_campaigns(m, "cpa", 3).orderBy("rank").collect()]
    assert by_cpa == ["camp_003", "camp_001", "camp_002"]
    assert [r.campaign_id for r in ranking.top_campaigns(m, "ctr", 1).collect()] == ["camp_001"]


def test_unknown_sort_field_is_an_error(spark):
    import pytest
    m = metrics.campaign_metrics(events(spark, SAMPLE_EVENTS))
    with pytest.raises(ValueError):
        ranking.top_campaigns(m, "budget")


def test_dashboard_summary_and_alerts(spark):
    wm = windows.window_metrics(events(spark, SAMPLE_EVENTS))
    as_of = F.to_timestamp(F.lit("2024-01-02 00:00:00"))
    filtered = windows.window_start_filter(wm, as_of, 7)
    summary = {r.campaign_id: r for r in reports.performance_summary(filtered).collect()}
    assert [summary[c].avg_ctr for c in ("camp_001", "camp_002", "camp_003")] == [50.0, 25.0, 50.0]
    assert all(r.avg_cvr == 0.0 for r in summary.values())
    alerts = reports.kpi_alerts(filtered).collect()
    assert sorted((a.campaign_id, a.rule) for a in alerts) == [
        ("camp_001", "low_cvr"), ("camp_002", "low_cvr"), ("camp_003", "low_cvr")]


def test_alert_thresholds_are_strict(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("b", 0.99, 1.99)], "campaign_id string, ctr_percent double, cvr_percent double")
    alerts = sorted((r.campaign_id, r.rule) for r in reports.kpi_alerts(rows).collect())
    assert alerts == [("b", "low_ctr"), ("b", "low_cvr")]


def test_overall_stats_on_sample(spark):
    from adpulse.operators.metrics import overall_stats
    from tests.builders import behaviors
    empty = behaviors(spark, [])
    r = overall_stats(events(spark, SAMPLE_EVENTS), empty).first()
    assert (r.total_campaigns, r.total_users, r.total_impressions, r.total_clicks) == (3, 0, 5, 4)
    assert (r.total_revenue, r.overall_ctr) == (75.0, 80.0)


def test_null_keys_form_groups_and_unknown_campaign(spark):
    rows = SAMPLE_EVENTS + [dict(event_id="evt_x", campaign_id=None, platform=None, event_type="impression",
                                 timestamp=t("2024-01-01 13:00:00"))]
    totals = metrics.campaign_platform_totals(events(spark, rows)).where("campaign_id is null").collect()
    assert len(totals) == 1 and totals[0].total_events == 1 and totals[0].unique_users == 0
    life = {r.campaign_id for r in metrics.campaign_metrics(events(spark, rows)).collect()}
    assert "unknown" in life


def test_approximate_users_stay_within_bounds(spark, sf01):
    from adpulse.sources.tables import read_table
    ev = read_table(spark, sf01, "campaign_events")
    approx = metrics.approx_daily_unique_users(ev)
    exact = ev.where("timestamp is not null").groupBy("campaign_id", F.to_date("timestamp").alias("event_date")).agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, [approx.campaign_id.eqNullSafe(exact.campaign_id),
                               approx.event_date == exact.event_date]).collect()
    assert len(rows) == exact.count()
    assert all(r.events == r.n for r in rows)
    within = [abs(r.approx_users - r.exact) <= max(2, 0.05 * r.exact) for r in rows]
    assert sum(within) >= 0.95 * len(rows)
    assert all(abs(r.approx_users - r.exact) <= max(0.15 * r.exact, 2) for r in rows)


def test_daily_summary_with_spend_input(spark):
    from tests.builders import profiles
    ev = events(spark, SAMPLE_EVENTS)
    prof = profiles(spark, [dict(user_id="user_001", registration_date=t("2024-01-01 08:00:00"),
                                 updated_at=t("2024-01-01 08:00:00"))])
    spend = spark.createDataFrame([("camp_001", "2024-01-01", "ios", 10.0)],
                                  "campaign_id string, date string, platform string, spend double")
    rows = {(r.campaign_id, r.platform): r for r in metrics.daily_summary(ev, prof, spend=spend).collect()}
    r = rows[("camp_001", "ios")]
    assert (r.date, r.unique_users, r.new_users) == ("2024-01-01", 1, 1)
    assert (r.cpc, r.cpa, r.roas) == (10.0, 10.0, 2.5)
    other = rows[("camp_002", "ios")]
    assert (other.cpc, other.cpa, other.roas, other.new_users) == (0.0, 0.0, 0.0, 0)
    plain = {(x.campaign_id, x.platform): x for x in metrics.daily_summary(ev, prof).collect()}
    assert plain[("camp_001", "ios")].cpc == 0.0 and plain[("camp_001", "ios")].revenue == 25.0


def test_daily_summary_new_users_match_pandas(spark, odd):
    from adpulse.sources.tables import read_table
    ev = read_table(spark, odd, "campaign_events")
    prof = read_table(spark, odd, "user_profiles")
    got = {(r.campaign_id, r.date, r.platform): r for r in metrics.daily_summary(ev, prof).collect()}
    e = ev.toPandas()
    e = e[e["timestamp"].notna()].assign(date=lambda d: d["timestamp"].dt.strftime("%Y-%m-%d"))
    p = prof.toPandas()
    reg = set(zip(p["user_id"], p["registration_date"].dt.strftime("%Y-%m-%d")))
    assert len(got) == len(e.groupby(["campaign_id", "date", "platform"], dropna=False))
    for (c, d, pl), g in e.groupby(["campaign_id", "date", "platform"], dropna=False):
        key = (None if c != c else c, d, None if pl != pl else pl)
        r = got[key]
        users = set(g["user_id"].dropna())
        assert r.unique_users == len(users)
        assert r.new_users == sum(1 for u in users if (u, d) in reg)
        assert r.impressions == (g["event_type"] == "impression").sum()
