"""Physical plans: filters reach the scan, columns are pruned, and no Python stage runs in reports."""

import pytest
from pyspark.sql import functions as F

from adpulse.operators import tables
from adpulse.plans import reports
from adpulse.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["campaign_platform_kpis", "campaign_metrics", "window_metrics", "ctr_trend", "kpi_alerts",
           "running_campaign_metrics", "idle_reset_campaign_totals", "segment_kpis", "enriched_metrics_wide",
           "user_journey", "event_behavior_window_join", "session_metrics", "user_behavior_features"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_time_filters_reach_the_scan(spark, sf001):
    plan = plan_of(reports.events_on_day(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    dash = plan_of(reports.ctr_trend(spark, sf001))
    assert "GreaterThanOrEqual(timestamp" in dash and "LessThan(timestamp" in dash


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(reports.conversions_since(spark, sf001))
    assert "ReadSchema: struct<event_type:string,timestamp:timestamp>" in plan


def test_day_layout_prunes_partitions(spark, sf001, tmp_path):
    path = str(tmp_path / "events_by_day")
    tables.write_partitioned(tables.with_event_date(read_table(spark, sf001, "campaign_events")), path, ["event_date"])
    df = spark.read.parquet(path).where(F.col("event_date") == F.lit("2026-03-10").cast("date"))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert df.count() == read_table(spark, sf001, "campaign_events").where(
        F.to_date("timestamp") == F.lit("2026-03-10").cast("date")).count()


@pytest.mark.parametrize("name, scans, exchanges", [
    ("idle_reset_campaign_totals", 2, 7), ("session_metrics", 1, 2), ("segment_kpis", 2, 4), ("campaign_type_kpis", 2, 4)])
def test_events_are_summed_up_before_they_move(spark, sf001, name, scans, exchanges):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    assert plan.count("FileScan") <= scans
    assert plan.count("Exchange ") <= exchanges
