"""Top-k and capped, ordered reports.

The sort is a ``TakeOrderedAndProject`` (a per-partition top-k and a final
merge); the rank is numbered only over the at most ``limit`` kept rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

CAMPAIGN_SORT_FIELDS = ["impressions", "clicks", "conversions", "installs", "purchases", "revenue",
                        "ctr_percent", "cvr_percent", "cpm", "cpa", "cpi"]
CAMPAIGN_SORT_ALIASES = {"ctr": "ctr_percent", "cvr": "cvr_percent"}
ASCENDING_CAMPAIGN_FIELDS = {"cpa", "cpi"}
USER_SORT_FIELDS = ["behavior_count", "duration_count", "avg_session_duration", "total_events",
                    "total_revenue", "avg_revenue_per_event", "engagement_score"]


def _ranked(df: DataFrame, key: str, metric: str, ascending: bool, limit: int) -> DataFrame:
    m = F.col(metric).cast("double")
    order = [m.asc_nulls_last() if ascending else m.desc_nulls_last(), F.col(key).asc()]
    top = df.select(key, m.alias("metric_value")).orderBy(*order).limit(int(limit))
    m2 = F.col("metric_value")
    order2 = [m2.asc_nulls_last() if ascending else m2.desc_nulls_last(), F.col(key).asc()]
    return top.select(F.row_number().over(Window.orderBy(*order2)).cast("int").alias("rank"), key, "metric_value")


def top_campaigns(metrics: DataFrame, sort_by: str = "revenue", limit: int = 10) -> DataFrame:
    """Top ``limit`` campaigns of lifetime metrics; ascending for cpa and cpi, ties by id."""
    field = CAMPAIGN_SORT_ALIASES.get(sort_by, sort_by)
    if field not in CAMPAIGN_SORT_FIELDS:
        raise ValueError(f"unknown campaign metric: {sort_by!r}")
    return _ranked(metrics, "campaign_id", field, field in ASCENDING_CAMPAIGN_FIELDS, limit)


def top_users(metrics: DataFrame, sort_by: str = "total_revenue", limit: int = 10) -> DataFrame:
    """Top ``limit`` users of lifetime user metrics, descending, ties by id."""
    if sort_by not in USER_SORT_FIELDS:
        raise ValueError(f"unknown user metric: {sort_by!r}")
    return _ranked(metrics, "user_id", sort_by, False, limit)


def ordered_report(df: DataFrame, order: list[str], row_limit: int = 5000) -> DataFrame:
    """Sort by ``order`` ascending with NULLs last, keep ``row_limit`` rows, number them from 1."""
    cols = [F.col(c).asc_nulls_last() for c in order]
    top = df.orderBy(*cols).limit(int(row_limit))
    return top.select(F.row_number().over(Window.orderBy(*cols)).cast("int").alias("position"), *df.columns)
