"""Streaming jobs: the stream result equals the batch result, also across a restart."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adpulse.operators import metrics, windows
from adpulse.plans import jobs
from adpulse.sources.schemas import CAMPAIGN_EVENTS, EVENT_MESSAGES, USER_BEHAVIORS
from adpulse.sources.tables import read_table
from adpulse.streaming import jobs as streams
from adpulse.streaming import sinks
from adpulse.streaming.replay import watermark_drops
from tests.builders import events, t
from tests.frames import assert_same_rows, spark_rows


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, each a later micro-batch."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part={i:03d}"))
    return [os.path.join(folder, f"part={i:03d}") for i in range(parts)]


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_campaign_state_stream_equals_batch_and_survives_restart(spark, odd):
    src = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-run-")
    ev = read_table(spark, odd, "campaign_events")
    chunks = ev.randomSplit([1.0] * 4, seed=11)
    for i, chunk in enumerate(chunks[:2]):
        chunk.coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
    streams.campaign_state_stream_job(spark, stream_of(spark, src, CAMPAIGN_EVENTS), root)
    for i, chunk in enumerate(chunks[2:], start=2):
        chunk.coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
    got = streams.campaign_state_stream_job(spark, stream_of(spark, src, CAMPAIGN_EVENTS), root)
    expected = metrics.campaign_metrics(ev).select(*got.columns)
    assert_same_rows(spark_rows(got), spark_rows(expected))
    batches = [d for d in os.listdir(os.path.join(root, "campaign_state")) if d.startswith("_batch=")]
    assert len(batches) == 4


def test_user_state_stream_equals_batch(spark, odd):
    src = tempfile.mkdtemp(prefix="stream-src-")
    split_into_files(read_table(spark, odd, "user_behaviors"), src, 3)
    got = streams.user_state_stream_job(spark, stream_of(spark, src, USER_BEHAVIORS), tempfile.mkdtemp())
    expected = metrics.user_metrics(read_table(spark, odd, "user_behaviors")).select(*got.columns)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_late_events_of_later_runs_count(spark, tmp_path):
    """Three runs on one checkpoint, the later ones with older events; made-up messages."""
    def message(offset, at, **more):
        event = dict(event_id=str(offset), user_id="u", campaign_id="c", event_type="click", timestamp=f"2026-03-02T{at}:00", **more)
        return ("campaign_events", 0, offset, None, json.dumps(event), t("2026-03-02 12:00:00"), None)

    runs = [[message(1, "12:00"), message(2, "12:04", revenue="2.50")], [message(3, "10:00", revenue="12d")],
            [message(4, "11:00", revenue=1.25), message(5, "12:01"), message(6, "10:02")]]
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, EVENT_MESSAGES).coalesce(1).write.parquet(str(tmp_path / f"source/b{i}"))
        got = streams.campaign_stream_job(spark, stream_of(spark, str(tmp_path / "source"), EVENT_MESSAGES), str(tmp_path / "run"))
    assert {(str(r.window_start)[11:16], r.clicks, r.revenue) for r in got.collect()} == {("10:00", 2, 0.0), ("11:00", 1, 1.25), ("12:00", 3, 2.5)}
    events_written = spark.read.parquet(str(tmp_path / "run/campaign_events"))
    assert events_written.count() == 6


def test_compacted_batches_are_read_instead_of_the_old_ones(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks.KeyedUpdateSink.__init__, "__defaults__", (None, None, 3))
    ev = read_table(spark, odd, "campaign_events")
    split_into_files(ev, str(tmp_path / "source"), 8)
    source = stream_of(spark, str(tmp_path / "source"), CAMPAIGN_EVENTS)
    for name, totals, report, expected in [
            ("windows", windows.window_totals, windows.window_report, lambda x: windows.window_metrics(x, with_event_count=True)),
            ("realtime", windows.realtime_totals, windows.realtime_report, windows.realtime_metrics)]:
        got = streams.totals_stream_job(spark, source, str(tmp_path / "run"), totals, report, name)
        stored = sinks.read_batches(spark, str(tmp_path / "run" / name), totals(ev).schema)
        files = stored.select(F.input_file_name().alias("file")).distinct().collect()
        assert {r.file.split(name)[1].split("/part")[0] for r in files} == {"_compacted/upto=5", "/_batch=6", "/_batch=7"}
        assert_same_rows(spark_rows(got), spark_rows(expected(ev).select(*got.columns)))
    state = streams.campaign_state_stream_job(spark, source, str(tmp_path / "run"))
    assert_same_rows(spark_rows(state), spark_rows(metrics.campaign_metrics(ev).select(*state.columns)))


def test_replay_counts_events_missing_from_closed_windows(spark, tmp_path):
    rows = [dict(event_id="a", timestamp=t("2026-03-02 10:00:00"), processed_at=t("2026-03-02 10:00:01")),
            dict(event_id="b", timestamp=t("2026-03-02 10:20:00"), processed_at=t("2026-03-02 10:20:01")),
            dict(event_id="c", timestamp=t("2026-03-02 10:01:00"), processed_at=t("2026-03-03 09:00:00")),
            dict(event_id="d", timestamp=t("2026-03-02 10:19:58"), processed_at=t("2026-03-03 09:00:00")),
            dict(event_id="e", timestamp=None, processed_at=t("2026-03-03 09:00:00"))]
    out = watermark_drops(spark, events(spark, rows), str(tmp_path / "replay"))
    assert {(str(r.arrival_date), r.events, r.dropped_events) for r in out.collect()} == {
        ("2026-03-02", 2, 0), ("2026-03-03", 2, 1), ("None", 4, 1)}


def test_replay_drops_events_that_are_late_on_the_same_day(spark, tmp_path):
    arrivals = [("10:00:00", "10:00:01"), ("10:20:00", "10:20:01"), ("10:01:00", "10:40:00"), ("10:02:00", "13:00:00"),
                ("13:00:00", "13:00:01"), ("12:59:58", "14:00:00"), ("10:03:00", "23:00:00")]
    rows = [dict(event_id=str(i), timestamp=t(f"2026-03-02 {at}"), processed_at=t(f"2026-03-02 {arrived}"))
            for i, (at, arrived) in enumerate(arrivals)]
    for batch, dropped in (("1 hour", 2), ("1 minute", 3)):
        out = watermark_drops(spark, events(spark, rows), str(tmp_path / batch.replace(" ", "_")), batch=batch)
        assert {(str(r.arrival_date), r.events, r.dropped_events) for r in out.collect()} == {
            ("2026-03-02", 7, dropped), ("None", 7, dropped)}


AS_OF = "2026-03-30 00:00:00"


@pytest.mark.parametrize("totals, report, expected", [
    (windows.conversion_totals, windows.conversion_report, windows.conversion_windows),
    (windows.realtime_totals, windows.realtime_report, windows.realtime_metrics),
    (windows.window_totals, windows.window_report, lambda x: windows.window_metrics(x, with_event_count=True)),
    (windows.sliding_totals, windows.window_report, windows.sliding_metrics),
    (windows.hourly_kpi_totals, windows.hourly_kpi_report, metrics.hourly_metrics),
    (windows.hourly_window_totals, lambda x: windows.late_tolerant_report(x, F.lit(AS_OF).cast("timestamp")),
     lambda x: windows.late_tolerant_windows(x, F.lit(AS_OF).cast("timestamp")))])
def test_stored_totals_count_late_rows_and_users_once(spark, odd, tmp_path, totals, report, expected):
    ev = read_table(spark, odd, "campaign_events")
    split_into_files(ev, str(tmp_path / "source"), 3)
    got = streams.totals_stream_job(spark, stream_of(spark, str(tmp_path / "source"), CAMPAIGN_EVENTS), str(tmp_path / "run"),
                                    totals, report, "totals")
    assert_same_rows(spark_rows(got), spark_rows(expected(ev).select(*got.columns)))


@pytest.mark.parametrize("job, expected", [(jobs.window_metrics_stream, windows.window_metrics),
                                           (jobs.sliding_metrics_stream, windows.sliding_metrics)])
def test_window_streams_count_late_rows_of_later_batches(spark, odd, tmp_path, monkeypatch, job, expected):
    ev = read_table(spark, odd, "campaign_events")
    split_into_files(ev, str(tmp_path / "source"), 3)
    monkeypatch.setattr(jobs, "stream_table", lambda *_: stream_of(spark, str(tmp_path / "source"), CAMPAIGN_EVENTS))
    got = job(spark, odd)
    assert_same_rows(spark_rows(got), spark_rows(expected(ev).select(*got.columns)))


def test_approximate_users_over_several_batches(spark, sf001, tmp_path):
    ev = read_table(spark, sf001, "campaign_events")
    split_into_files(ev, str(tmp_path / "source"), 3)
    got = streams.totals_stream_job(spark, stream_of(spark, str(tmp_path / "source"), CAMPAIGN_EVENTS), str(tmp_path / "run"),
                                    windows.approximate_user_totals, windows.approximate_user_report, "users")
    exact = {(r.campaign_id, r.window_start): r for r in windows.late_tolerant_windows(ev, F.current_timestamp()).collect()}
    found = got.collect()
    assert len(found) == len(exact)
    for r in found:
        want = exact[r.campaign_id, r.window_start]
        assert r.events == want.total_events and abs(r.approx_users - want.unique_users) <= max(2, 0.05 * want.unique_users)


def test_window_reports_stream_equals_batch(spark, odd, tmp_path):
    ev = read_table(spark, odd, "campaign_events")
    ev.coalesce(1).write.parquet(str(tmp_path / "source"))
    got = streams.window_report_stream_job(spark, stream_of(spark, str(tmp_path / "source"), CAMPAIGN_EVENTS), str(tmp_path / "run"),
                                           windows.sliding_metrics, ["campaign_id", "window_start"], "sliding")
    assert_same_rows(spark_rows(got), spark_rows(windows.sliding_metrics(ev).select(*got.columns)))


def test_event_view_reads_fields_by_type(spark, odd):
    import datetime as dt
    msgs = read_table(spark, odd, "event_messages")
    src = tempfile.mkdtemp(prefix="stream-src-")
    split_into_files(msgs, src, 1)
    got = streams.event_stream_view_job(spark, stream_of(spark, src, EVENT_MESSAGES), tempfile.mkdtemp())
    expected = []
    for m in msgs.where(F.col("topic") == "campaign_events").collect():
        try:
            ev = json.loads(m.value) if m.value is not None else None
        except ValueError:
            ev = None
        ev = ev if isinstance(ev, dict) else {}

        def text(k):
            return ev.get(k) if isinstance(ev.get(k), str) else None

        ts = None
        if text("timestamp"):
            try:
                ts = dt.datetime.fromisoformat(text("timestamp"))
                ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
            except ValueError:
                ts = None
        rev = ev.get("revenue")
        rev = float(rev) if isinstance(rev, (int, float)) and not isinstance(rev, bool) else None
        expected.append((text("event_id"), text("user_id"), text("campaign_id"), text("event_type"),
                         text("platform"), ts, rev, text("currency")))
    assert_same_rows(spark_rows(got), expected)
