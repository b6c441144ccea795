"""Report clocks: the instant a report is taken at and its trailing windows.

Reports never read the wall clock; they take ``as_of`` as a parameter.  All
times are UTC, and the session time zone must be UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = "2024-03-25 18:00:00"

# Lookback of each analytics period and its bucket unit for date_trunc.
PERIODS = {
    "7d": ("7 days", "day"),
    "30d": ("30 days", "day"),
    "3m": ("90 days", "week"),
    "1y": ("1 year", "month"),
}


def instant(ts: str | dt.datetime) -> dt.datetime:
    """A timestamp from text (ISO format, UTC) or a datetime."""
    if isinstance(ts, dt.datetime):
        return ts
    return dt.datetime.fromisoformat(ts)


def ts_lit(ts: str | dt.datetime) -> Column:
    """A timestamp literal column for an instant."""
    return F.lit(instant(ts).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def day_bounds(as_of: str | dt.datetime) -> tuple[Column, Column]:
    """Half-open [start, end) of the UTC calendar day holding ``as_of``."""
    day = instant(as_of).date()
    start = dt.datetime.combine(day, dt.time())
    return ts_lit(start), ts_lit(start + dt.timedelta(days=1))


def minus_days(as_of: str | dt.datetime, days: int) -> Column:
    """The instant ``days`` days before ``as_of``."""
    return ts_lit(instant(as_of) - dt.timedelta(days=days))


def month_bounds(year: int, month: int) -> tuple[Column, Column]:
    """Half-open [first instant, first instant of next month) of a UTC calendar month."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return ts_lit(start), ts_lit(end)


def lookback_start(period: str, as_of: str | dt.datetime) -> Column:
    """Start of a period's lookback; unknown periods mean '7d'."""
    span, _ = PERIODS.get(period, PERIODS["7d"])
    return ts_lit(as_of) - F.expr(f"INTERVAL {span}")


def bucket_unit(period: str) -> str:
    """The date_trunc unit of a period's buckets: day, week or month."""
    return PERIODS.get(period, PERIODS["7d"])[1]


def micros_between(later: Column, earlier: Column) -> Column:
    """Microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(later) - F.unix_micros(earlier)
