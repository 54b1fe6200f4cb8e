"""Running (cumulative) metrics in event-time order.

A plain ``Window.partitionBy(campaign)`` would put a whole campaign -- and a
hot campaign may hold a third of all rows -- into one task.  These operators
use a two-level scan instead:

1. rows are split into (key, time bucket) partitions and scanned there;
2. per-bucket totals (one small row per key and bucket) are prefix-summed per key;
3. each row adds the totals of all earlier buckets of its key.

The result equals one ordered scan per key, while no task holds more than one
bucket of one key.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.functions.rates import exact_revenue, rate_percents, round2, safe_ratio, unit_revenue
from adpulse.operators.metrics import COUNT_COLUMNS, UNKNOWN
from adpulse.sources.schemas import EVENT_TYPES

MIN_BUCKET = -(2 ** 63)  # bucket of rows without a time; sorts before every real bucket


def time_bucket(ts: str = "timestamp", seconds: int = 60) -> Column:
    """Bucket number of a timestamp; NULL times go to the first bucket, as NULLs sort first."""
    return F.coalesce(F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint"),
                      F.lit(MIN_BUCKET).cast("bigint"))


def two_level_running(df: DataFrame, keys: list[str], order: list[Column], bucket: str = "_bucket",
                      sums: dict[str, Column] | None = None, mins: dict[str, Column] | None = None,
                      maxs: dict[str, Column] | None = None, later_mins: dict[str, Column] | None = None) -> DataFrame:
    """Add running sums, minimums and maximums per ``keys`` in ``order`` (ties share a value).

    ``later_mins`` run the other way: minimums of the row and all that follow it; ``order`` must then be plain columns.
    ``bucket`` must be a column of ``df`` that never decreases along ``order``.
    Output columns are named after the keys of ``sums``, ``mins``, ``maxs`` and ``later_mins``.
    """
    sums, mins, maxs, later_mins = sums or {}, mins or {}, maxs or {}, later_mins or {}
    staged = df.withColumns({
        **{f"_s_{k}": v for k, v in sums.items()},
        **{f"_mn_{k}": v for k, v in mins.items()},
        **{f"_mx_{k}": v for k, v in maxs.items()},
        **{f"_lt_{k}": v for k, v in later_mins.items()},
    })
    w_row = Window.partitionBy(*keys, bucket).orderBy(*order)
    w_row_back = Window.partitionBy(*keys, bucket).orderBy(*[c.desc() for c in order]) if later_mins else None
    running = staged.withColumns({
        **{f"_rs_{k}": F.sum(f"_s_{k}").over(w_row) for k in sums},
        **{f"_rmn_{k}": F.min(f"_mn_{k}").over(w_row) for k in mins},
        **{f"_rmx_{k}": F.max(f"_mx_{k}").over(w_row) for k in maxs},
        **{f"_rlt_{k}": F.min(f"_lt_{k}").over(w_row_back) for k in later_mins},
    })
    per_bucket = staged.groupBy(*keys, bucket).agg(
        *[F.sum(f"_s_{k}").alias(f"_bs_{k}") for k in sums],
        *[F.min(f"_mn_{k}").alias(f"_bmn_{k}") for k in mins],
        *[F.max(f"_mx_{k}").alias(f"_bmx_{k}") for k in maxs],
        *[F.min(f"_lt_{k}").alias(f"_blt_{k}") for k in later_mins],
    )
    w_prior = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    w_later = Window.partitionBy(*keys).orderBy(F.desc(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(
        *keys, bucket,
        *[F.sum(f"_bs_{k}").over(w_prior).alias(f"_ps_{k}") for k in sums],
        *[F.min(f"_bmn_{k}").over(w_prior).alias(f"_pmn_{k}") for k in mins],
        *[F.max(f"_bmx_{k}").over(w_prior).alias(f"_pmx_{k}") for k in maxs],
        *[F.min(f"_blt_{k}").over(w_later).alias(f"_plt_{k}") for k in later_mins],
    )
    # Buckets to which the others of their key add nothing, such as a key's only one, needn't be sent to the rows.
    found = reduce(Column.__or__, [F.col(c).isNotNull() for c in prior.columns[len(keys) + 1:]], F.lit(False))
    joined = running.join(prior.where(found), [*keys, bucket], "left")
    out = joined.withColumns({
        **{k: F.coalesce(F.col(f"_ps_{k}"), F.lit(0)) + F.coalesce(F.col(f"_rs_{k}"), F.lit(0)) for k in sums},
        **{k: F.least(f"_pmn_{k}", f"_rmn_{k}") for k in mins},
        **{k: F.greatest(f"_pmx_{k}", f"_rmx_{k}") for k in maxs},
        **{k: F.least(f"_plt_{k}", f"_rlt_{k}") for k in later_mins},
    })
    helper = [c for c in out.columns if c.startswith((
        "_s_", "_mn_", "_mx_", "_lt_", "_rs_", "_rmn_", "_rmx_", "_rlt_", "_ps_", "_pmn_", "_pmx_", "_plt_"))]
    return out.drop(*helper)


def running_campaign_metrics(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """For each event, its campaign's lifetime metrics up to and including it.

    Order within a campaign (NULL as 'unknown') is timestamp (NULLs first) then
    event_id; rows equal in both see the same totals.
    """
    df = events.select(
        F.coalesce("campaign_id", F.lit(UNKNOWN)).alias("campaign_id"), "event_id", "timestamp",
        "event_type", "revenue", time_bucket("timestamp", bucket_seconds).alias("_bucket"))
    sums = {COUNT_COLUMNS[t]: F.when(F.col("event_type") == t, 1).otherwise(0).cast("bigint") for t in EVENT_TYPES}
    sums["_revenue"] = exact_revenue()
    out = two_level_running(
        df, ["campaign_id"], [F.col("timestamp").asc_nulls_first(), F.col("event_id").asc_nulls_first()],
        sums=sums, mins={"start_time": F.col("timestamp")}, maxs={"end_time": F.col("timestamp")})
    out = out.withColumn("revenue", F.col("_revenue").cast("double")).withColumns({**rate_percents(), **unit_revenue()})
    return out.select("campaign_id", "event_id", "timestamp", "impressions", "clicks", "conversions", "installs",
                      "purchases", "revenue", "start_time", "end_time", "ctr_percent", "cvr_percent", "cpm", "cpa", "cpi")


def running_user_metrics(behaviors: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """For each behaviour row, its user's behaviour metrics so far (equal timestamps count together)."""
    df = behaviors.select(
        F.coalesce("user_id", F.lit(UNKNOWN)).alias("user_id"), "session_id", "timestamp", "duration",
        time_bucket("timestamp", bucket_seconds).alias("_bucket"))
    positive = F.col("duration") > 0
    out = two_level_running(
        df, ["user_id"], [F.col("timestamp").asc_nulls_first()],
        sums={"behavior_count": F.lit(1).cast("bigint"),
              "duration_count": F.when(positive, 1).otherwise(0).cast("bigint"),
              "_duration_sum": F.when(positive, F.col("duration")).otherwise(0).cast("bigint")},
        mins={"start_time": F.col("timestamp")}, maxs={"end_time": F.col("timestamp")})
    return out.select(
        "user_id", "session_id", "timestamp", "behavior_count", "duration_count",
        round2(safe_ratio("_duration_sum", "duration_count")).alias("avg_session_duration"),
        "start_time", "end_time")


def activity_runs(buckets: DataFrame, keys: list[str], gap: str, bucket_seconds: int) -> DataFrame:
    """Add ``run_start`` to per-bucket totals: the first time of the activity run the bucket belongs to.

    ``buckets`` has one row per key and ``_bucket`` with its ``first_time`` and
    ``last_time``.  A run ends when the next row is more than ``gap`` later (a
    gap of exactly ``gap`` stays in the run).  Buckets are no longer than the
    gap, so a run never starts in the middle of one, and only these small rows
    are put in order.
    """
    if pd.Timedelta(gap).total_seconds() < bucket_seconds:
        raise ValueError(f"buckets of {bucket_seconds} seconds are longer than the gap of {gap}")
    ordered = Window.partitionBy(*keys).orderBy("_bucket")
    previous = F.lag("last_time").over(ordered)
    starts = previous.isNull() | (F.col("first_time") > previous + F.expr(f"INTERVAL {gap}"))
    return buckets.withColumn("_start", F.when(starts, F.col("first_time"))).withColumn(
        "run_start", F.max("_start").over(ordered)).drop("_start")


def idle_reset_campaign_totals(events: DataFrame, idle: str = "1 hour", bucket_seconds: int = 60) -> DataFrame:
    """Running campaign totals that restart when a campaign is idle for more than ``idle``.

    Rows are ordered by timestamp then event_id per campaign; rows without a
    time or campaign are left out.  Each row adds the totals of its run's earlier
    buckets to those inside its own bucket, so a hot campaign never lands in one task.
    """
    df = events.where(F.col("timestamp").isNotNull() & F.col("campaign_id").isNotNull()).select(
        "campaign_id", "event_id", "timestamp", F.coalesce(exact_revenue(), F.lit(0).cast("decimal(38,12)")).alias("_revenue"),
        time_bucket("timestamp", bucket_seconds).alias("_bucket"))
    keys = ["campaign_id", "_bucket"]
    buckets = df.groupBy(*keys).agg(
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("_n"), F.sum("_revenue").alias("_sum"))
    earlier = Window.partitionBy("campaign_id", "run_start").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = activity_runs(buckets, ["campaign_id"], idle, bucket_seconds).select(
        *keys, "run_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"))
    so_far = Window.partitionBy(*keys).orderBy(F.col("timestamp"), F.col("event_id").asc_nulls_first())
    within = df.withColumns({"_n": F.count(F.lit(1)).over(so_far), "_sum": F.sum("_revenue").over(so_far)})
    return within.join(before, keys).select(
        "campaign_id", "event_id", "timestamp", "run_start",
        (F.col("_n") + F.col("_n_before")).alias("run_events"),
        (F.col("_sum") + F.col("_sum_before")).cast("double").alias("run_revenue"))
