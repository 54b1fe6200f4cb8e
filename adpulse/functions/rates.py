"""KPI ratios and rounding.

Two dialects exist and both are kept: the SQL reports give ``ctr``/``cvr`` as
unrounded fractions, the running accumulators give ``*_percent`` values and
unit revenue rounded to two places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(numerator, denominator, scale: float | None = None) -> Column:
    """numerator / denominator (times scale), 0.0 unless the denominator is positive.

    The division comes first and the scaling second, so the doubles equal a
    plain ``n / d * 100`` evaluation.
    """
    n, d = _c(numerator), _c(denominator)
    value = n / d
    if scale is not None:
        value = value * F.lit(float(scale))
    return F.when(d > 0, value).otherwise(F.lit(0.0))


def round2(x) -> Column:
    """Round a double to two places by its exact binary value, half to even.

    ``format_number`` formats the exact binary expansion, so 2.675 (stored as
    2.67499...) gives 2.67 and 0.125 gives 0.12, as the accumulator reports do.
    Plain ``round``/``bround`` round the shortest decimal form instead.
    """
    return F.regexp_replace(F.format_number(_c(x), 2), ",", "").cast("double")


def rate_fractions(clicks="clicks", impressions="impressions", conversions="conversions") -> dict[str, Column]:
    """ctr = clicks / impressions and cvr = conversions / clicks as fractions."""
    return {
        "ctr": safe_ratio(clicks, impressions),
        "cvr": safe_ratio(conversions, clicks),
    }


def rate_percents(clicks="clicks", impressions="impressions", conversions="conversions") -> dict[str, Column]:
    """ctr_percent and cvr_percent, rounded to two places."""
    return {
        "ctr_percent": round2(safe_ratio(clicks, impressions, 100)),
        "cvr_percent": round2(safe_ratio(conversions, clicks, 100)),
    }


def unit_revenue(revenue="revenue", impressions="impressions", conversions="conversions",
                 installs="installs", include=("cpm", "cpa", "cpi")) -> dict[str, Column]:
    """Revenue per thousand impressions (cpm), per conversion (cpa) and per install (cpi)."""
    exprs = {
        "cpm": round2(safe_ratio(revenue, impressions, 1000)),
        "cpa": round2(safe_ratio(revenue, conversions)),
        "cpi": round2(safe_ratio(revenue, installs)),
    }
    return {k: v for k, v in exprs.items() if k in include}


def exact_decimal(x, scale: int = 18) -> Column:
    """A double as an exact decimal of its shortest decimal form (NaN and infinities become NULL)."""
    return _c(x).try_cast(f"decimal(38,{scale})")


REVENUE_SCALE = 12


def exact_revenue(x="revenue") -> Column:
    """Revenue as an exact decimal, so sums do not depend on the order Spark adds them in."""
    return exact_decimal(x, REVENUE_SCALE)


def revenue_sum(x="revenue") -> Column:
    """Exact decimal sum of the non-null values, as a double (NULL when there are none).

    Double sums vary with partitioning in the last bits, which can flip a
    two-place rounding of a derived ratio; the exact sum rounds the same way on
    every run and every cluster size.
    """
    return F.sum(exact_revenue(x)).cast("double")


def decimal_ratio(numerator, denominator, places: int = 4) -> Column:
    """Exact count ratio rounded half-up to ``places`` decimals, 0 on a zero denominator."""
    n = _c(numerator).cast("decimal(20,0)")
    d = _c(denominator).cast("decimal(20,0)")
    return F.when(_c(denominator) > 0, F.round(n / d, places)).otherwise(F.lit(Decimal(0)))
