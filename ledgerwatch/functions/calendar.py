"""Run dates, day bounds, month shards and half-month billing periods.

Jobs never read the clock: each takes a run date ``as_of`` and derives its
windows from it. Bounds are midnight ``timestamp_ntz`` literals so Spark can
push them into the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def shift_days(day, n: int) -> dt.date:
    return as_date(day) + dt.timedelta(days=n)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal (midnight when given a date)."""
    return F.lit(as_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def month_of(day) -> int:
    """``YYYYMM`` of a date: the monthly shard that holds it."""
    d = as_date(day)
    return d.year * 100 + d.month


def year_month(col) -> Column:
    """``year * 100 + month`` of a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def add_months(day, n: int) -> dt.date:
    """Same day ``n`` calendar months later, clipped to the month's last day."""
    d = as_date(day)
    m = d.year * 12 + (d.month - 1) + n
    year, month = m // 12, m % 12 + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


# Billing periods are cut on these days of the month.
PERIOD_CUT_DAYS = (4, 18)


def billing_period(as_of) -> tuple[dt.date, dt.date]:
    """Half-month period the balance check covers on run date ``as_of``.

    On the 18th it is [4th, 18th) of the month; on any other day it is
    [18th of the previous calendar month, 4th of this month).
    """
    d = as_date(as_of)
    first, second = PERIOD_CUT_DAYS
    if d.day == second:
        return d.replace(day=first), d.replace(day=second)
    prev = add_months(d.replace(day=1), -1)
    return prev.replace(day=second), d.replace(day=first)


def billing_period_start_col(run_date: Column) -> Column:
    """Column form of :func:`billing_period` start for a date column."""
    first, second = PERIOD_CUT_DAYS
    month_start = F.trunc(run_date, "month")
    return F.when(
        F.dayofmonth(run_date) == second, F.date_add(month_start, first - 1)
    ).otherwise(F.date_add(F.add_months(month_start, -1), second - 1))


def billing_period_end_col(run_date: Column) -> Column:
    first, second = PERIOD_CUT_DAYS
    month_start = F.trunc(run_date, "month")
    return F.when(
        F.dayofmonth(run_date) == second, F.date_add(month_start, second - 1)
    ).otherwise(F.date_add(month_start, first - 1))


def period_containing_col(ts: Column) -> tuple[Column, Column]:
    """Start and end (dates) of the half-month period holding timestamp ``ts``:
    [4th, 18th) or [18th, next month's 4th)."""
    first, second = PERIOD_CUT_DAYS
    day = F.dayofmonth(ts)
    month_start = F.trunc(F.to_date(ts), "month")
    start = (
        F.when(day < first, F.date_add(F.add_months(month_start, -1), second - 1))
        .when(day < second, F.date_add(month_start, first - 1))
        .otherwise(F.date_add(month_start, second - 1))
    )
    end = (
        F.when(day < first, F.date_add(month_start, first - 1))
        .when(day < second, F.date_add(month_start, second - 1))
        .otherwise(F.date_add(F.add_months(month_start, 1), first - 1))
    )
    return start, end



def date_range(start, end) -> list[dt.date]:
    """Every date from ``start`` through ``end`` inclusive."""
    a, b = as_date(start), as_date(end)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
