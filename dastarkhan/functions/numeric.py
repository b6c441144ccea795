"""Exact rounding of ratios of integers, half away from zero at .5 (half-up for positives)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    return (a - F.pmod(a, b)) / b


def round_ratio(num: Column, den: Column, scale: int, result_type: str) -> Column:
    """``round(num / den, scale)`` half-up, computed exactly on decimals.

    ``num`` and ``den`` are integral (counts, sums of integers or of micros);
    ``den`` > 0.  NULL when ``den`` is 0 or NULL.
    """
    factor = 10**scale
    n = num.cast("decimal(38,0)") * F.lit(factor).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = _floor_div(n * 2 + d, d * 2)
    return F.when(den > 0, (q.cast("decimal(38,0)") / F.lit(factor)).cast(result_type))


def round_decimal_mean(total: Column, count: Column, total_scale: int, scale: int, result_type: str) -> Column:
    """Mean of decimal values with ``total_scale`` places, rounded half-up to ``scale`` places."""
    unscaled = (total * F.lit(10**total_scale)).cast("decimal(38,0)")
    return round_ratio(unscaled, count * F.lit(10**total_scale), scale, result_type)
