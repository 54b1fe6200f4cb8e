"""Scores and segments derived per event, user or profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.rates import round2, safe_ratio

# Base score per event type; any other type scores 0.
EVENT_TYPE_BASE_SCORES = {"impression": 1.0, "click": 10.0, "install": 30.0, "conversion": 50.0, "purchase": 100.0}


def performance_score(event_type="event_type", revenue="revenue") -> Column:
    """min(base(type) + min(2 * revenue, 50), 100); NULL revenue counts as 0, no lower bound."""
    et = F.col(event_type) if isinstance(event_type, str) else event_type
    rev = F.coalesce(F.col(revenue) if isinstance(revenue, str) else revenue, F.lit(0.0))
    base = F.lit(0.0)
    for name, score in reversed(list(EVENT_TYPE_BASE_SCORES.items())):
        base = F.when(et == name, F.lit(score)).otherwise(base)
    bonus = F.least(rev * 2.0, F.lit(50.0))
    return F.least(base + bonus, F.lit(100.0))


def user_segment(premium_user="premium_user", age="age", total_sessions="total_sessions") -> Column:
    """First match: premium, young (< 25), senior (> 55), active (> 100 sessions), else casual.

    A NULL age counts as 0 and NULL sessions as 0, as an absent value does.
    """
    prem = F.coalesce(F.col(premium_user), F.lit(False))
    a = F.coalesce(F.col(age), F.lit(0))
    s = F.coalesce(F.col(total_sessions), F.lit(0))
    return (
        F.when(prem, "premium")
        .when(a < 25, "young")
        .when(a > 55, "senior")
        .when(s > 100, "active")
        .otherwise("casual")
    )


def engagement_metrics(duration_count="duration_count", avg_duration="avg_session_duration_raw",
                       total_revenue="total_revenue", total_events="total_events") -> dict[str, Column]:
    """avg_session_duration, avg_revenue_per_event and engagement_score, each rounded to two places.

    The score is min(duration_count * mean duration * total_revenue / 1000, 100),
    computed from the unrounded mean.
    """
    mean = F.coalesce(F.col(avg_duration), F.lit(0.0))
    score = F.least(F.col(duration_count) * mean * F.col(total_revenue) / 1000.0, F.lit(100.0))
    return {
        "avg_session_duration": round2(mean),
        "avg_revenue_per_event": round2(safe_ratio(total_revenue, total_events)),
        "engagement_score": round2(score),
    }
