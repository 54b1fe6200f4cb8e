"""Results of jobs and reports against plain Python over the stored tables, or against the batch report they mirror."""

import json
from collections import Counter

from pyspark.sql import functions as F

from adpulse.operators.dead_letters import decode_dead_letters
from adpulse.plans import jobs, reports
from adpulse.sources.schemas import EVENT_ATTRIBUTION_COLUMNS
from adpulse.sources.tables import read_table


def rows(df, *without):
    return Counter(map(str, df.drop(*without).collect()))


def test_metadata_pairs(spark, sf001):
    want = Counter()
    for r in read_table(spark, sf001, "campaign_events").collect():
        try:
            found = json.loads(r.metadata or "")
        except ValueError:
            continue
        want.update((r.event_id, k) for k in found)
    got = reports.metadata_pairs(spark, sf001).collect()
    assert Counter((r.event_id, r.meta_key) for r in got) == want
    sources = {(r.event_id, r.meta_value) for r in got if r.meta_key == "source"}
    assert all(v is None or not v.startswith('"') for _, v in sources)


def test_top_users_rank_by_revenue(spark, sf001):
    got = reports.top_users(spark, sf001).orderBy("rank").collect()
    known = {r.user_id for r in read_table(spark, sf001, "user_behaviors").collect()}
    totals = {}
    for r in read_table(spark, sf001, "campaign_events").collect():
        if r.user_id in known and r.user_id and r.revenue is not None:
            totals[r.user_id] = totals.get(r.user_id, 0) + r.revenue
    best = sorted(totals.values(), reverse=True)[:len(got)]
    assert all(abs(r.metric_value - b) < 0.01 and abs(totals[r.user_id] - b) < 0.01 for r, b in zip(got, best))


def test_metrics_dataset_holds_recent_windows(spark, sf001):
    got = reports.metrics_dataset(spark, sf001)
    cols = ["campaign_id", "window_start", "window_end", "impressions", "clicks", "conversions", "revenue", "ctr_percent", "cvr_percent"]
    first = got.agg(F.min("window_start")).first()[0]
    assert rows(got.select(*cols)) == rows(reports.window_metrics(spark, sf001).where(F.col("window_start") >= F.lit(first)).select(*cols))


def test_full_refresh_equals_daily_metrics(spark, sf001):
    keys = ["campaign_id", "date", "platform"]
    cols = [*keys, "impressions", "clicks", "conversions", "revenue", "ctr", "cvr"]
    assert rows(jobs.sync_full_refresh(spark, sf001).select(*cols)) == rows(jobs.daily_metrics_job(spark, sf001).dropna(subset=keys).select(*cols))


def test_every_load_notice_runs_one_sync(spark, sf001):
    loads = {}
    for r in read_table(spark, sf001, "campaign_events").collect():
        if r.processed_at is not None:
            loads.setdefault(r.processed_at.date(), set()).add(r.timestamp and r.timestamp.date())
    per_day = Counter(r.date for r in jobs.daily_metrics_job(spark, sf001).dropna(subset=["campaign_id", "date", "platform"]).collect())
    log = jobs.sync_on_change(spark, sf001).collect()
    assert all(r.sync_status == "success" for r in log)
    assert Counter(r.records_synced for r in log) == Counter(sum(per_day[d] for d in days) for days in loads.values())


def test_streamed_reports_equal_their_batch_forms(spark, sf001):
    assert rows(jobs.stream_profile_inner_join(spark, sf001)) == rows(reports.profiled_events(spark, sf001))
    assert rows(jobs.stream_preview(spark, sf001)) == rows(reports.event_type_breakdown(spark, sf001))


def test_backfill_sets_one_users_events(spark, sf001):
    events = read_table(spark, sf001, "campaign_events")
    user = reports.busiest(events, "user_id")
    got = jobs.attribution_backfill(spark, sf001)
    assert rows(got.select("event_id", "user_id")) == rows(events.select("event_id", "user_id"))
    filled = [c for c in EVENT_ATTRIBUTION_COLUMNS if got.where(F.col(c).isNotNull()).count()]
    assert len(filled) == 3
    assert all(rows(got.where(F.col(c).isNotNull()).select("event_id")) == rows(events.where(F.col("user_id") == user).select("event_id")) for c in filled)


def test_rewritten_tables_keep_their_rows(spark, sf001):
    compact = jobs.compact_event_files(spark, sf001)
    assert rows(compact) == rows(read_table(spark, sf001, "campaign_events").select(*compact.columns))
    profiles = jobs.reshape_columns(spark, sf001)
    assert rows(profiles) == rows(read_table(spark, sf001, "user_profiles").select(*profiles.columns))


def test_created_tables_are_loaded(spark, sf001):
    made = {r.table_name: r for r in jobs.create_tables(spark, sf001).collect()}
    assert made["user_profiles"].row_count == read_table(spark, sf001, "user_profiles").count()
    assert made["campaign_events"].partition_columns == ["campaign_id", "platform", "event_type"] and len(made) == 5
