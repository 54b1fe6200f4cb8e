"""Sync of daily metrics to the serving store.

The upsert is a full outer join on (campaign_id, date, platform) where the
freshly computed side wins: matched keys take the new measures and
``updated_at`` but keep ``created_at``.  For a JDBC database the same result
is reached by writing the source to a staging table and running one ``MERGE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYNC_KEYS = ["campaign_id", "date", "platform"]
SYNC_MEASURES = ["impressions", "clicks", "conversions", "revenue", "ctr", "cvr"]
SERVING_COLUMNS = SYNC_KEYS + SYNC_MEASURES + ["created_at", "updated_at"]


def sync_upsert(source: DataFrame, target: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Serving table after upserting ``source``; source rows with a NULL key are skipped."""
    run_time = F.current_timestamp() if run_time is None else run_time
    src = source.where(F.col("campaign_id").isNotNull() & F.col("date").isNotNull() & F.col("platform").isNotNull())
    s = src.select(*SYNC_KEYS, *[F.col(m).alias(f"_s_{m}") for m in SYNC_MEASURES], F.lit(True).alias("_in_source"))
    t = target.select(*SYNC_KEYS, *SYNC_MEASURES, "created_at", "updated_at", F.lit(True).alias("_in_target"))
    j = t.join(s, SYNC_KEYS, "full_outer")
    fresh = F.coalesce(F.col("_in_source"), F.lit(False))
    return j.select(
        *SYNC_KEYS,
        *[F.when(fresh, F.col(f"_s_{m}")).otherwise(F.col(m)).alias(m) for m in SYNC_MEASURES],
        F.when(F.col("_in_target").isNull(), run_time).otherwise(F.col("created_at")).alias("created_at"),
        F.when(fresh, run_time).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def full_refresh(source: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Serving contents replaced by ``source`` (NULL keys skipped); created_at = updated_at = run time."""
    run_time = F.current_timestamp() if run_time is None else run_time
    src = source.where(F.col("campaign_id").isNotNull() & F.col("date").isNotNull() & F.col("platform").isNotNull())
    return src.select(*SYNC_KEYS, *SYNC_MEASURES, run_time.alias("created_at"), run_time.alias("updated_at"))


def sync_health(source_keys: DataFrame, target: DataFrame) -> DataFrame:
    """source_count (distinct keys), target_count (rows) and healthy = equal."""
    s = source_keys.select(*SYNC_KEYS).distinct().agg(F.count(F.lit(1)).alias("source_count"))
    t = target.agg(F.count(F.lit(1)).alias("target_count"))
    return s.crossJoin(t).withColumn("healthy", F.col("source_count") == F.col("target_count"))


def change_notices(history: DataFrame, table_name: str) -> DataFrame:
    """One change notice per commit: table, operation, time, and the JSON message to publish."""
    iso = F.date_format("committed_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return history.select(
        F.lit(table_name).alias("table_name"), "operation", F.col("committed_at").alias("notice_time"),
        F.to_json(F.struct(F.lit(table_name).alias("table"), F.col("operation").alias("operation"),
                           iso.alias("timestamp"))).alias("message"),
    )


RECONCILED = ["impressions", "clicks", "conversions", "revenue"]


def reconcile(expected: DataFrame, serving: DataFrame) -> DataFrame:
    """One row per key of either table: ``status`` and how far the serving values are off.

    ``expected`` are recomputed daily metrics; its rows with a NULL key are left out.
    'missing' keys are only expected, 'extra' ones only served.  A NULL measure is
    'different' from every number; in the differences it counts as 0.
    """
    e = expected.where(" AND ".join(f"{k} IS NOT NULL" for k in SYNC_KEYS)).select(
        *SYNC_KEYS, F.struct(*RECONCILED).alias("_expected"))
    s = serving.select(*SYNC_KEYS, F.struct(*RECONCILED).alias("_served"))
    equal = F.lit(True)
    for m in RECONCILED:
        equal = equal & F.col(f"_expected.{m}").eqNullSafe(F.col(f"_served.{m}"))
    status = F.when(F.col("_served").isNull(), "missing").when(F.col("_expected").isNull(), "extra").when(equal, "equal").otherwise("different")
    zero = F.lit(0)
    return e.join(s, SYNC_KEYS, "full_outer").select(*SYNC_KEYS, status.alias("status"), *[
        (F.coalesce(f"_served.{m}", zero) - F.coalesce(f"_expected.{m}", zero)).cast(
            "decimal(18,2)" if m == "revenue" else "bigint").alias(f"{m}_diff") for m in RECONCILED])
