"""Large steps move the events between tasks once, and only those that they need."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.operators import asof, funnels, lake, windows
from adpulse.operators.running import time_bucket, two_level_running
from adpulse.operators.tables import newest_per_event, with_event_date
from adpulse.plans import jobs
from adpulse.plans.jobs import EVENTS_WITH_DATE
from tests.builders import events, t


def shuffles(frame):
    """Shuffles in the plan of ``frame``."""
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def some_events(spark):
    rows = [dict(event_id=str(i), user_id=f"u{i % 7}", campaign_id="c", event_type=("impression", "click", "conversion")[i % 3],
                 timestamp=t(f"2026-03-0{2 + i % 2} 10:00:{i % 60:02}"), processed_at=t("2026-03-04 10:00:00")) for i in range(90)]
    return events(spark, rows)


def test_minute_metrics_shuffle_once(spark):
    assert shuffles(windows.realtime_metrics(some_events(spark))) == 1


def test_drilldown_sums_per_user_without_a_shuffle_of_their_own(spark):
    assert shuffles(funnels.campaign_drilldown(some_events(spark))) == 2


def test_attribution_does_not_shuffle_ordered_events_again(spark):
    plan = asof.attribute_conversions(some_events(spark))._jdf.queryExecution().executedPlan().toString()
    # A join on keys that may be NULL would deal its rows out anew, by other expressions than the sort did.
    assert "hashpartitioning(user_id" in plan and "hashpartitioning(coalesce(" not in plan


def test_compaction_merges_files_written_without_a_shuffle(spark):
    table = lake.DatedTable(spark, "shuffle_test.events", EVENTS_WITH_DATE, "event_date")
    rows = with_event_date(some_events(spark)).repartition(3)
    table.replace(rows, whole=True, clustered=False)

    def files():
        return table.read().select("_metadata.file_path").distinct().count()

    assert files() == 6
    assert table.compact() == ["2026-03-02", "2026-03-03"]
    assert files() == 2 and table.read().count() == 90


def test_funnel_needs_one_running_pass(spark):
    # The events by bucket (planned twice, run once), bucket totals by user and back, users, campaigns.
    assert shuffles(funnels.conversion_funnel(some_events(spark))) == 6


def test_running_totals_are_sent_only_to_buckets_with_earlier_ones(spark):
    rows = some_events(spark).withColumn("_bucket", time_bucket())
    counted = two_level_running(rows, ["user_id"], [F.col("timestamp")], sums={"seen": F.when(F.col("event_type") == "click", 1)})
    assert "Filter isnotnull(_ps_seen" in counted._jdf.queryExecution().executedPlan().toString()
    clicks = {(r.user_id, r.timestamp) for r in counted.where("event_type = 'click'").collect()}
    assert all(r.seen == sum(u == r.user_id and at <= r.timestamp for u, at in clicks) for r in counted.collect())


def test_copies_of_an_event_are_shuffled_with_each_value_once(spark):
    node = newest_per_event(some_events(spark), count_as="copies")._jdf.queryExecution().sparkPlan()
    sent = []  # what each aggregation hands on, the one before the shuffle last
    while node.children().nonEmpty():
        if "Aggregate" in node.nodeName():
            sent.append(node.schema().catalogString())
        node = node.children().head()
    assert len(sent) == 2 and all(sent[1].count(f"{c}:") == 1 for c in ("event_id", "metadata", "processed_at"))


def test_folders_of_a_new_layout_are_listed_by_few_tasks(spark, tmp_path):
    rows = [dict(event_id=str(i), campaign_id=f"c{i % 40}", platform="web", event_type="click", processed_at=t("2026-03-04 10:00:00"),
                 timestamp=t(f"2026-03-0{2 + i % 3} 10:00:00")) for i in range(240)]
    events(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/campaign_events.parquet")
    context, status = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("new-layout", "rewrite the event table")
    try:
        table = jobs.event_table_repartition_job(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("new-layout") for s in status.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= context.defaultParallelism
    assert sorted((r.event_id, r.campaign_id, str(r.event_date)) for r in table.collect()) == sorted(
        (r["event_id"], r["campaign_id"], str(r["timestamp"].date())) for r in rows)


def one_busy_user(spark):
    """An impression, a click or a conversion of one user every seven minutes of two days."""
    start = t("2026-03-02 00:00:00")
    rows = [dict(event_id=str(i), user_id="u", campaign_id="c", event_type=("impression", "click", "conversion")[i % 3],
                 timestamp=start + i * dt.timedelta(minutes=7)) for i in range(400)]
    return rows, events(spark, rows)
