"""Tables that outlive a run: loads, failures, replaced dates, and what other sessions see."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adpulse.operators import incremental, lake, sync
from adpulse.operators.lake import DatedTable, setting
from adpulse.plans import jobs
from adpulse.session import checkpointed
from adpulse.sources.schemas import SERVING_DAILY_METRICS, columns
from adpulse.sources.tables import read_table
from tests.builders import events, t
from tests.frames import assert_same_rows, spark_rows


def ratio(a, b):
    return (Decimal(a) / Decimal(b)).quantize(Decimal("0.0001"), ROUND_HALF_UP) if b else Decimal(0)


def expected_metrics(rows):
    groups = defaultdict(list)
    for r in rows:
        if None not in (r.campaign_id, r.timestamp, r.platform, r.processed_at):
            groups[r.campaign_id, r.timestamp.date(), r.platform].append(r)
    for key, found in groups.items():
        i, c, v = (sum(r.event_type == s for r in found) for s in ("impression", "click", "conversion"))
        revenue = sum((Decimal(repr(r.revenue)) for r in found if r.revenue is not None), Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        loads = {r.processed_at.date() for r in found}
        yield (*key, i, c, v, float(revenue), float(ratio(c, i)), float(ratio(v, c)), len(loads), max(loads))


def test_loads_add_up_and_can_be_repeated(spark, odd):
    rows = read_table(spark, odd, "campaign_events").cache()
    table = incremental.metrics_table(spark, f"adpulse_test.metrics_{id(rows)}")
    days = sorted({r.day for r in rows.select(F.to_date("processed_at").alias("day")).distinct().collect()})
    half = F.to_date("processed_at") <= F.lit(days[len(days) // 2])
    incremental.apply_loads(table, rows.where(half))
    early = sorted(map(str, spark_rows(incremental.current_metrics(table))))
    assert_same_rows(spark_rows(incremental.current_metrics(table)), list(expected_metrics(rows.where(half).collect())))
    incremental.apply_loads(table, rows.where(F.to_date("processed_at") == F.lit(days[0])))
    assert sorted(map(str, spark_rows(incremental.current_metrics(table)))) == early
    with pytest.raises(PySparkException):  # the load breaks off while it is read
        incremental.apply_loads(table, rows.where(~half).withColumn("platform", F.raise_error(F.lit("broken off")).cast("string")))
    assert sorted(map(str, spark_rows(incremental.current_metrics(table)))) == early
    incremental.apply_loads(table, rows.where(~half))
    again = incremental.metrics_table(spark.newSession(), table.name)
    assert_same_rows(spark_rows(incremental.current_metrics(again)), list(expected_metrics(rows.collect())))


def test_only_dates_with_rows_are_replaced(spark):
    schema = columns("name STRING, day DATE")
    table = DatedTable(spark, f"adpulse_test.dated_{id(schema)}", schema, "day")
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert table.replace(spark.createDataFrame([("a", first), ("b", second), ("c", None)], schema)) == ["2026-03-01", "2026-03-02", "__HIVE_DEFAULT_PARTITION__"]
    files = set(table.read().where(F.col("day") == F.lit(first)).select(F.input_file_name()).first())
    table.replace(spark.createDataFrame([("B", second)], schema))
    assert sorted(map(tuple, table.read().collect()), key=str) == [("B", second), ("a", first), ("c", None)]
    assert set(table.read().where(F.col("day") == F.lit(first)).select(F.input_file_name()).first()) == files
    table.replace(spark.createDataFrame([("n", None)], schema), whole=True)
    assert [tuple(r) for r in spark.newSession().table(table.name).collect()] == [("n", None)]


def files_per_day(table):
    found = table.read().select("day", F.input_file_name().alias("file")).distinct().collect()
    return {str(d): {r.file for r in found if r.day == d} for d in {r.day for r in found}}


def test_changes_rewrite_only_their_days(spark):
    schema = columns("name STRING, size INT, day DATE")
    table = DatedTable(spark, f"adpulse_test.changed_{id(schema)}", schema, "day")
    days = [dt.date(2026, 3, d) for d in (1, 2, 3)]

    def rows():
        return sorted((tuple(r) for r in spark.newSession().table(table.name).select("name", "size", "day").collect()), key=str)

    first = [("a", 1, days[0]), ("b", 2, days[1]), ("c", 3, None), (None, 4, days[0])]
    table.upsert(spark.createDataFrame(first, schema), ["name"])
    assert rows() == sorted(first, key=str) and table.version() == 1
    before = files_per_day(table)
    # One key moves to another day, a NULL key is replaced, one key is new.
    table.upsert(spark.createDataFrame([("c", 5, days[2]), (None, 6, days[2]), ("d", 7, days[2])], schema), ["name"])
    assert rows() == sorted([("a", 1, days[0]), ("b", 2, days[1]), ("c", 5, days[2]), (None, 6, days[2]), ("d", 7, days[2])], key=str)
    assert table.dates() == {"2026-03-01", "2026-03-02", "2026-03-03"}
    assert files_per_day(table)["2026-03-02"] == before["2026-03-02"]
    assert table.delete(F.col("size") > 5) == 2 and table.delete(F.col("size") > 100) == 0
    table.add_columns({"note": "STRING"})
    table.add_columns({"note": "STRING"})
    assert table.update(F.col("name") == "a", {"note": F.lit("seen")}) == 1
    assert {r["name"]: r.note for r in table.read().collect()} == {"a": "seen", "b": None, "c": None}
    assert files_per_day(table)["2026-03-02"] == before["2026-03-02"] and table.version() == 4
    assert table.delete(F.lit(True)) == 3 and table.dates() == set() and rows() == []


def test_a_new_table_is_written_without_a_copy_of_its_rows(spark, monkeypatch):
    schema = columns("name STRING, size INT, day DATE")
    table = DatedTable(spark, f"adpulse_test.first_{id(schema)}", schema, "day")
    copies = []
    monkeypatch.setattr(lake, "checkpointed", lambda rows: copies.append(rows) or checkpointed(rows))
    first = [("a", 1, dt.date(2026, 3, 1)), (None, 2, None)]
    table.upsert(spark.createDataFrame(first, schema), ["name"])
    assert not copies and sorted(map(tuple, table.read().collect()), key=str) == sorted(first, key=str)
    table.upsert(table.read().withColumn("size", F.col("size") + 1), ["name"])
    assert len(copies) == 1 and sorted(r["size"] for r in table.read().collect()) == [2, 3]


def test_compaction_merges_small_files_only(spark):
    schema = columns("name STRING, day DATE")
    table = DatedTable(spark, f"adpulse_test.compacted_{id(schema)}", schema, "day")
    days = [dt.date(2026, 3, d) for d in (1, 2)]
    many = spark.createDataFrame([(str(i), days[0]) for i in range(50)] + [("x", days[1])], schema)
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "10"):
        table.replace(many)
    before = files_per_day(table)
    assert len(before["2026-03-01"]) >= 5
    assert table.compact() == ["2026-03-01"] and table.compact() == []
    after = files_per_day(table)
    assert len(after["2026-03-01"]) == 1 and after["2026-03-02"] == before["2026-03-02"]
    assert_same_rows(spark_rows(table.read()), spark_rows(many))


def test_second_runs_change_the_same_tables(spark, odd):
    stored = read_table(spark, odd, "campaign_events")
    for job in (jobs.deduplicate_events, jobs.daily_summary_job, jobs.event_retention_job, jobs.attribution_backfill, jobs.compact_event_files):
        name = f"adpulse_test.{job.__name__}_{id(stored)}"
        once = spark_rows(job(spark, odd, table=name).drop("created_at", "updated_at"))
        again = job(spark, odd, table=name).drop("created_at", "updated_at")
        assert once and spark.newSession().table(name).count() == len(once)
        assert_same_rows(spark_rows(again), once)


def test_attribution_job_keeps_all_events_under_one_name(spark, odd):
    stored = read_table(spark, odd, "campaign_events")
    name = f"adpulse_test.attributed_{id(stored)}"
    for _ in range(2):
        got = jobs.conversion_attribution_job(spark, odd, table=name)
        kept = spark.newSession().table(name)
        assert got.count() == stored.where("event_type IN ('conversion', 'purchase')").count()
        assert_same_rows(spark_rows(kept, stored.columns), spark_rows(stored))
        assert kept.where("touch_event_id IS NOT NULL").count() == got.where("touch_event_id IS NOT NULL").count() > 0


def test_reconciliation_tells_null_from_zero(spark):
    """Made-up serving rows: equal, off by one, with a NULL, and without events."""
    day = t("2026-03-02 10:00:00")
    made = events(spark, [dict(event_id="1", campaign_id=c, platform="ios", timestamp=day, event_type="click", revenue=0.1) for c in "abcd"]
                  + [dict(event_id="2", campaign_id=None, platform="ios", timestamp=day, event_type="click")])

    def served(campaign, impressions, clicks, revenue="0.10"):
        return (campaign, day.date(), "ios", impressions, clicks, 0, Decimal(revenue), Decimal(0), Decimal(0), day, day)

    serving = spark.createDataFrame([served("a", 0, 1), served("b", 0, 3, "0.05"), served("c", None, 1), served("x", 5, None)], SERVING_DAILY_METRICS)
    from adpulse.operators.metrics import daily_metrics

    got = {r.campaign_id: tuple(r)[3:] for r in sync.reconcile(daily_metrics(made), serving).collect()}
    zero = Decimal("0.00")
    assert got == {"a": ("equal", 0, 0, 0, zero), "b": ("different", 0, 2, 0, Decimal("-0.05")), "c": ("different", 0, 0, 0, zero),
                   "d": ("missing", 0, -1, 0, Decimal("-0.10")), "x": ("extra", 5, 0, 0, Decimal("0.10"))}
