"""Calendar keys of bar instants in the exchange's time zone.

Bars are instants (UTC).  The trading day of a bar is its calendar date in
the exchange zone, whatever the session's time zone is.  Filters on a span of
exchange days are also given as an instant range on the raw column, so that
Parquet can skip row groups by their statistics.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_TZ = "Asia/Jakarta"


def local_timestamp(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Wall-clock time of an instant in ``tz``, as a zone-less timestamp."""
    return F.convert_timezone(None, F.lit(tz), F.col(ts) if isinstance(ts, str) else ts)


def local_day(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(local_timestamp(ts, tz))


def period_start(day: Column, interval: str) -> Column:
    """First day of the day's period: the day itself, its month or its year."""
    if interval == "daily":
        return day
    if interval == "monthly":
        return F.trunc(day, "month")
    if interval == "yearly":
        return F.trunc(day, "year")
    raise ValueError(f"unknown interval {interval!r}")


def day_start_instant(day: dt.date, tz: str = MARKET_TZ) -> dt.datetime:
    """The instant at which ``day`` begins in ``tz``, as an aware datetime."""
    return dt.datetime.combine(day, dt.time(0), tzinfo=ZoneInfo(tz)).astimezone(dt.timezone.utc)


def days_between(ts: Column | str, after: dt.date, through: dt.date, tz: str = MARKET_TZ) -> Column:
    """True when the exchange day of ``ts`` is after ``after`` and on or before
    ``through``, written as a pushable instant range on ``ts`` itself."""
    col = F.col(ts) if isinstance(ts, str) else ts
    lo = day_start_instant(after + dt.timedelta(days=1), tz)
    hi = day_start_instant(through + dt.timedelta(days=1), tz)
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def months_before(day: dt.date, months: int) -> dt.date:
    """``day`` moved back by whole months, clamped to the month's last day
    (the rule of Spark's ``add_months``)."""
    y, m = divmod(day.year * 12 + (day.month - 1) - months, 12)
    m += 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(y, m, min(day.day, last))
