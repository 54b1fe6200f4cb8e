"""Reporting parameters used by the ready-made plans.

The operators take every parameter explicitly (``as_of`` defaults to the
current time there); the plans pin them to one reporting calendar so a
scheduled run is reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReportCalendar:
    as_of: str = "2026-03-30 00:00:00"       # close of the reporting period (UTC)
    report_day: str = "2026-03-10"           # day read by the single-day reports and corrections
    conversions_since: str = "2026-03-20"    # first day counted by the conversions-since report
    profiles_as_of: str = "2026-03-15 00:00:00"
    dashboard_days: int = 7
    retention_days: int = 7
    detail_retention_hours: int = 24
    freshness_max_lag_seconds: int = 3600
    top_limit: int = 10
    report_row_limit: int = 5000
    envelope_batch_size: int = 100
    event_topic: str = "campaign_events"
    monitor_seconds: int = 300


CALENDAR = ReportCalendar()


def ts(text: str) -> Column:
    """A UTC timestamp literal."""
    return F.to_timestamp(F.lit(text))


def day(text: str) -> Column:
    return F.to_date(F.lit(text))
