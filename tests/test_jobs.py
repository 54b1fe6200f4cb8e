"""Jobs that write tables and sinks: each result is checked against a direct computation."""

import json
import random
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from adpulse.operators import sync, tables
from adpulse.plans import jobs
from adpulse.sources.tables import read_table
from tests.builders import t
from tests.frames import assert_same_rows, spark_rows


def test_retention_keeps_null_and_boundary_rows(spark, sf001):
    got = jobs.event_retention_job(spark, sf001)
    exp = duckdb.sql(f"""SELECT event_id, campaign_id, event_type, "timestamp", processed_at
        FROM read_parquet('{sf001}/campaign_events.parquet')
        WHERE processed_at IS NULL OR processed_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00'""").df()
    assert got.count() == len(exp)


def test_day_overwrite_keeps_other_days(spark, sf001):
    got = jobs.correct_day_overwrite(spark, sf001)
    ev = read_table(spark, sf001, "campaign_events")
    on_day = F.coalesce(F.to_date("timestamp") == F.lit("2026-03-10").cast("date"), F.lit(False))
    others = ev.where(~on_day).count()
    day_ids = ev.where(on_day).select("event_id").distinct().count()
    assert got.count() == others + day_ids
    assert got.where(on_day).groupBy("event_id").count().where("count > 1").count() == 0


def test_sync_upsert_semantics(spark):
    schema = ("campaign_id string, date date, platform string, impressions bigint, clicks bigint, conversions bigint, "
              "revenue decimal(18,2), ctr decimal(18,4), cvr decimal(18,4)")
    import datetime as dt
    from decimal import Decimal as D
    d = dt.date(2026, 3, 2)

    def row(c, p, n):
        return (c, d, p, n, n, n, D(n), D(n), D(n))

    target = spark.createDataFrame([row("a", "ios", 1), row("b", "ios", 2)], schema).withColumns({
        "created_at": F.to_timestamp(F.lit("2026-01-01 00:00:00")), "updated_at": F.to_timestamp(F.lit("2026-01-01 00:00:00"))})
    source = spark.createDataFrame([row("b", "ios", 9), row("c", "web", 5), row(None, "web", 7)], schema)
    run = F.to_timestamp(F.lit("2026-03-30 00:00:00"))
    out = {r.campaign_id: r for r in sync.sync_upsert(source, target, run).collect()}
    assert set(out) == {"a", "b", "c"}
    assert out["a"].impressions == 1 and str(out["a"].updated_at) == "2026-01-01 00:00:00"
    assert out["b"].impressions == 9 and str(out["b"].created_at) == "2026-01-01 00:00:00"
    assert str(out["b"].updated_at) == "2026-03-30 00:00:00"
    assert str(out["c"].created_at) == "2026-03-30 00:00:00"
    twice = sync.sync_upsert(source, sync.sync_upsert(source, target, run), run)
    assert_same_rows(spark_rows(twice), spark_rows(sync.sync_upsert(source, target, run)))


def test_deduplicate_events(spark, sf001):
    got = jobs.deduplicate_events(spark, sf001)
    ev = read_table(spark, sf001, "campaign_events")
    assert got.count() == ev.select("event_id").distinct().count()
    assert got.agg(F.sum("copies")).first()[0] == ev.count()
    latest = ev.groupBy("event_id").agg(F.max("processed_at").alias("m"))
    assert got.join(latest, "event_id").where(F.col("processed_at") != F.col("m")).count() == 0


def test_newest_copy_of_equal_times_has_the_greatest_values(spark):
    rng = random.Random(3)
    times = [None, t("2026-03-02 10:00:00"), t("2026-03-02 11:00:00")]
    rows = [(rng.choice(["a", "b", "c", "", None]), rng.choice([None, "", "u", "v"]), rng.choice([None, 0.5, 2.0]), rng.choice(times)) for _ in range(40)]
    rows += [("never processed", user, None, None) for user in ("u", None, "v")]
    frame = spark.createDataFrame(rows, "event_id STRING, user_id STRING, revenue DOUBLE, processed_at TIMESTAMP").repartition(4)
    groups = defaultdict(list)
    for r in frame.collect():
        groups[r.event_id].append(r)
    # NULL is less than any value.
    expected = [(*max(g, key=lambda r: [(v is not None, v if v is not None else 0) for v in (r.processed_at, *r)]), len(g)) for g in groups.values()]
    got = tables.newest_per_event(frame, count_as="copies")
    assert got.columns == [*frame.columns, "copies"]
    assert_same_rows(spark_rows(got), expected)


def test_csv_export_round_trip(spark, sf001):
    got = {r.event_type: r for r in jobs.report_csv_export(spark, sf001).collect()}
    direct = {r.event_type: r for r in read_table(spark, sf001, "campaign_events").groupBy("event_type").count().collect()}
    assert set(got) == set(direct)
    assert all(int(got[k].event_count) == direct[k]["count"] for k in direct)


def test_event_publish_round_trip(spark, sf001):
    got = jobs.event_publish(spark, sf001).collect()
    rows = read_table(spark, sf001, "campaign_events").drop("processed_at").collect()
    assert len(got) == len(rows)
    decoded = sorted((json.loads(r.value) for r in got), key=lambda d: (d["event_id"], d.get("timestamp", "")))
    sample = decoded[0]
    assert "kafka_timestamp" in sample and "processed_at" not in sample
    assert all(r.key == json.loads(r.value)["event_id"] for r in got)
    assert all(v is not None for d in decoded for v in d.values())


def test_profile_upsert_one_row_per_user(spark, sf001):
    got = jobs.profile_upsert_job(spark, sf001)
    assert got.groupBy("user_id").count().where("count > 1").count() == 0
    assert got.where("total_revenue is null or total_events is null").count() == 0
    assert got.where("platform not in ('ios', 'android', 'web') or user_id = ''").count() == 0


def test_daily_metrics_decimals_match_exact_arithmetic(spark, sf01):
    from adpulse.operators.metrics import daily_metrics
    run = F.to_timestamp(F.lit("2026-03-30 00:00:00"))
    got = daily_metrics(read_table(spark, sf01, "campaign_events"), run).drop("updated_at")
    # Half-up rounding of the ratios done with integers: floor((20000 n + d) / (2 d)) / 10000.
    exp = duckdb.sql(f"""
        WITH t AS (
          SELECT campaign_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, platform,
                 count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
                 count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
                 count(*) FILTER (WHERE event_type = 'conversion')::BIGINT AS conversions,
                 coalesce(sum(CAST(revenue AS DECIMAL(38,12))), 0) AS rev
          FROM read_parquet('{sf01}/campaign_events.parquet') WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3)
        SELECT campaign_id, date, platform, impressions, clicks, conversions,
               CAST(round(rev, 2) AS DECIMAL(18,2)) AS revenue,
               CAST(CASE WHEN impressions > 0 THEN (20000 * clicks + impressions) // (2 * impressions) ELSE 0 END
                    / 10000 AS DECIMAL(18,4)) AS ctr,
               CAST(CASE WHEN clicks > 0 THEN (20000 * conversions + clicks) // (2 * clicks) ELSE 0 END
                    / 10000 AS DECIMAL(18,4)) AS cvr
        FROM t""").df()
    from tests.frames import rows_of
    assert_same_rows(spark_rows(got), rows_of(exp, got.columns), rel=0)


def test_merge_statement_names_keys_and_measures():
    from adpulse.sources.jdbc import merge_statement
    sql = merge_statement("daily_metrics", "daily_metrics_staging")
    assert "ON t.campaign_id = s.campaign_id AND t.date = s.date AND t.platform = s.platform" in sql
    assert "UPDATE SET impressions = s.impressions" in sql and "updated_at = s.updated_at" in sql
    assert "created_at = s.created_at" not in sql.split("WHEN NOT MATCHED")[0]
