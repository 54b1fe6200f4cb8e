"""Tables stored as folders, text that is almost JSON, and tables that keep all their columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.functions.text import json_value, parse_iso_timestamp
from adpulse.plans import jobs, reports
from adpulse.sources.schemas import CAMPAIGN_EVENTS, ENRICHED_EVENTS
from adpulse.sources.tables import read_table, stream_table


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    """The stored tables again, each as a folder of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("campaign_events", "event_messages", "user_behaviors", "user_profiles", "dead_letter_messages"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *without):
    return sorted(map(str, df.drop(*without).collect()))


@pytest.mark.parametrize("job", ["campaign_state_stream_job", "user_state_stream_job", "hourly_metrics_stream", "event_ingest_job", "campaign_stream_job"])
def test_streams_read_folders_like_single_files(spark, sf001, folders, job):
    one, many = (rows(getattr(jobs, job)(spark, d), "processed_at") for d in (sf001, folders))
    assert one and one == many


def test_every_table_streams_from_a_folder(spark, folders):
    for name in ("campaign_events", "event_messages", "user_behaviors", "dead_letter_messages"):
        assert stream_table(spark, folders, name).isStreaming


# Deliberately broken JSON texts.
NOT_JSON = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] junk', '{"a":[1]}] x', '{"a":1}],[2', '{"a":1}}', "", "junk"]


def test_text_after_a_json_value_is_rejected(spark):
    good = ['{"a":1}', ' {"a":[1,2]} ', "[1,2]", '"x]"', "3", "[]"]
    parsed = spark.createDataFrame([(t,) for t in NOT_JSON + good], "t string").select("t", json_value("t").isNotNull().alias("ok")).collect()
    assert {r.t for r in parsed if r.ok} == set(good)


def test_times_need_a_date(spark):
    texts = ["10:15:00", "2026-03-02T10:15:00Z", "2026-03-02 10:15:00+02:00", "2026-03-02", "T10:15", "2026"]
    got = {r.t: r.v for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_seconds(parse_iso_timestamp("t")).alias("v")).collect()}
    noon = int(dt.datetime(2026, 3, 2, 10, 15, tzinfo=dt.timezone.utc).timestamp())
    assert got == {"10:15:00": None, "T10:15": None, "2026": None, "2026-03-02T10:15:00Z": noon,
                   "2026-03-02 10:15:00+02:00": noon - 7200, "2026-03-02": noon - 36900}


def test_written_tables_keep_all_columns(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "new_work_dir", lambda s, name: f"{tmp_path}/{name}")
    stored = {f.name for f in CAMPAIGN_EVENTS.fields}
    jobs.deduplicate_events(spark, sf001, table="adpulse_test.unique_events")
    assert stored <= set(spark.table("adpulse_test.unique_events").columns)
    jobs.correct_day_overwrite(spark, sf001)
    assert stored <= set(spark.read.parquet(f"{tmp_path}/day_overwrite/campaign_events").columns)
    jobs.validate_behaviors_job(spark, sf001)
    assert set(read_table(spark, sf001, "user_behaviors").columns) <= set(spark.read.parquet(f"{tmp_path}/validate_behaviors/behaviors").columns)
    jobs.event_enrichment_job(spark, sf001)
    assert set(ENRICHED_EVENTS.fieldNames()) == set(spark.read.parquet(f"{tmp_path}/enriched_events/enriched_events").columns)
    removed = jobs.event_retention_job(spark, sf001, table="adpulse_test.retained_events").count()
    report = spark.read.json(f"{tmp_path}/retention/report").first()
    assert report.rows_kept == removed and report.rows_removed == read_table(spark, sf001, "campaign_events").count() - removed


def test_jobs_take_parameters(spark, sf001):
    events = read_table(spark, sf001, "campaign_events")
    assert reports.events_on_day(spark, sf001, on="2026-03-05").count() == events.where("to_date(timestamp) = '2026-03-05'").count() > 0
    assert reports.conversions_since(spark, sf001, since="2026-03-20").first()[0] == events.where(
        "event_type = 'conversion' and timestamp >= '2026-03-20'").count()
    quoted = jobs.attribution_backfill(spark, sf001, user="o'brien", table="adpulse_test.quoted_user")  # a quote in an id is only text
    assert quoted.count() == events.count() and quoted.where("user_segment is not null").count() == 0


def test_sync_log_counts_synced_rows(spark, sf001):
    serving = jobs.serving_sync_job(spark, sf001)
    log = jobs.sync_run_log(spark, sf001).first()
    newest = serving.agg(F.max("updated_at")).first()[0]
    assert log.sync_status == "success" and log.records_synced == serving.where(F.col("updated_at") == F.lit(newest)).count() < serving.count()
