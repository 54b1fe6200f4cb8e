"""Versioned tables: numbering, reads as of a version or time, history and rollback."""

import tempfile

import pytest
from pyspark.sql import functions as F

from adpulse.operators import versioning
from tests.builders import profiles, t


def test_dense_sequence_numbers_in_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7 % 5000).alias("v")).unionByName(
        spark.range(0, 100).select(F.col("id").alias("v")))
    seq = versioning.dense_sequence(df.repartition(5), "v", "n").orderBy("v").collect()
    assert [r.n for r in seq] == list(range(1, 5001))
    assert [r.v for r in seq] == list(range(5000))


def _history(spark):
    rows = [
        dict(user_id="u1", age=20, platform="ios", updated_at=t("2026-03-01 00:00:00")),
        dict(user_id="u2", age=30, platform="web", updated_at=t("2026-03-01 00:00:00")),
        dict(user_id="u1", age=21, platform="ios", updated_at=t("2026-03-05 00:00:00")),
        dict(user_id="u3", age=40, platform="android", updated_at=t("2026-03-09 00:00:00")),
        dict(user_id="", age=99, platform="ios", updated_at=t("2026-03-10 00:00:00")),
    ]
    return versioning.commits_from_column(profiles(spark, rows), "user_id")


def test_read_versions_and_time(spark):
    hist = _history(spark)
    assert versioning.version_count(hist) == 3
    v1 = {r.user_id: r.age for r in versioning.read_version(hist, "user_id", 1).collect()}
    assert v1 == {"u1": 20, "u2": 30}
    v2 = {r.user_id: r.age for r in versioning.read_version(hist, "user_id", 2).collect()}
    assert v2 == {"u1": 21, "u2": 30}
    with pytest.raises(ValueError):
        versioning.read_version(hist, "user_id", 4)
    at = {r.user_id for r in versioning.latest_rows(hist, "user_id", until=F.to_timestamp(F.lit("2026-03-04 00:00:00"))).collect()}
    assert at == {"u1", "u2"}
    before = versioning.latest_rows(hist, "user_id", until=F.to_timestamp(F.lit("2026-02-01 00:00:00")))
    assert before.count() == 0


def test_history_rows(spark):
    rows = versioning.table_history(_history(spark), "user_id").orderBy("version").collect()
    assert [(r.version, r.operation, r.records, r.new_keys) for r in rows] == [
        (1, "append", 2, 2), (2, "upsert", 1, 0), (3, "append", 1, 1)]


def test_rollback_is_a_new_version(spark):
    table = versioning.VersionedTable(spark, tempfile.mkdtemp() + "/profiles", "user_id")
    table.write_history(_history(spark))
    before = {r.user_id: r.age for r in table.snapshot(3).collect()}
    assert table.rollback(1) == 4
    assert {r.user_id: r.age for r in table.snapshot().collect()} == {"u1": 20, "u2": 30}
    assert {r.user_id: r.age for r in table.snapshot(3).collect()} == before
    hist = versioning.table_history(table.history_rows(), "user_id").orderBy("version").collect()
    assert hist[-1].operation == "rollback"


def _pandas_history(pdf):
    pdf = pdf[pdf["user_id"].notna() & (pdf["user_id"] != "")]
    commits = sorted(pdf["updated_at"].unique())
    return pdf, {c: i + 1 for i, c in enumerate(commits)}
