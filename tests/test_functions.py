"""Scalar expressions: rounding, scores, segments, error categories, time keys."""

import pytest
from pyspark.sql import functions as F

from adpulse.functions.rates import decimal_ratio, round2, safe_ratio
from adpulse.functions.scores import performance_score, user_segment
from adpulse.functions.text import error_category, event_time_keys


def test_round2_follows_exact_binary_value(spark):
    values = [0.125, 0.375, 2.675, 1234567.125, -1.005, 0.0, 1e-9, 145034.965, 10.0 / 3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [round(v, 2) for v in values]


def test_round2_matches_python_on_many_ties(spark):
    values = [i / 1000 for i in range(-5000, 5000, 5)] + [i / 8 for i in range(-200, 200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]


def test_safe_ratio_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (3, -1)], "n long, d long")
    assert [r[0] for r in df.select(safe_ratio("n", "d", 100)).collect()] == [0.0, 25.0, 0.0]


def test_decimal_ratio_half_up(spark):
    df = spark.createDataFrame([(1, 8), (5, 40000), (1, 3), (0, 0)], "n long, d long")
    got = [str(r[0]) for r in df.select(decimal_ratio("n", "d").cast("decimal(18,4)")).collect()]
    assert got == ["0.1250", "0.0001", "0.3333", "0.0000"]


@pytest.mark.parametrize("event_type,revenue,score", [
    ("impression", None, 1.0), ("click", 10.0, 30.0), ("install", 100.0, 80.0), ("conversion", 25.0, 100.0),
    ("purchase", 5.0, 100.0), ("other", 3.0, 6.0), ("click", -20.0, -30.0), (None, None, 0.0)])
def test_performance_score(spark, event_type, revenue, score):
    df = spark.createDataFrame([(event_type, revenue)], "event_type string, revenue double")
    assert df.select(performance_score()).first()[0] == score


@pytest.mark.parametrize("premium,age,sessions,segment", [
    (True, 30, 0, "premium"), (False, 24, 500, "young"), (None, None, 500, "young"), (False, 56, 0, "senior"),
    (False, 25, 100, "casual"), (False, 55, 101, "active"), (False, 40, None, "casual")])
def test_user_segment(spark, premium, age, sessions, segment):
    df = spark.createDataFrame([(premium, age, sessions)], "premium_user boolean, age int, total_sessions int")
    assert df.select(user_segment()).first()[0] == segment


@pytest.mark.parametrize("message,category", [
    ("Invalid timeout", "validation_error"), ("Connection timeout", "timeout_error"),
    ("Missing required field: user_id", "not_found_error"), ("timed out", "unknown_error"),
    ("NETWORK unreachable", "network_error"), ("Access denied", "permission_error"), ("Unknown error", "unknown_error")])
def test_error_category(spark, message, category):
    df = spark.createDataFrame([(message,)], "m string")
    assert df.select(error_category("m")).first()[0] == category


def test_event_time_keys(spark):
    df = spark.createDataFrame([("2026-03-02 10:04:05.123",), (None,)], "s string").select(
        F.col("s").cast("timestamp").alias("timestamp"))
    keys = event_time_keys()
    rows = df.select(*[v.alias(k) for k, v in keys.items()]).collect()
    assert rows[0].hour_label == "2026-03-02 10:00:00"
    assert rows[0].iso_time == "2026-03-02T10:04:05.123Z"
    assert rows[0].epoch_ms == 1772445845123
    assert rows[1].epoch_ms is None and rows[1].iso_time is None
