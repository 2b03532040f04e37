"""Time expressions. All boundaries are UTC; jobs pin the session to UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period units accepted by the by-period queries, and Spark's name for each.
UNITS = {"D": "day", "W": "week", "M": "month", "Y": "year"}

# Preset trailing windows, in days.
TRAILING_DAYS = (7, 14, 28, 91, 182, 365, 730)

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_lit(value: DateLike) -> Column:
    """A DATE literal."""
    return F.lit(as_date(value).isoformat()).cast("date")


def midnight_lit(value: DateLike) -> Column:
    """A TIMESTAMP literal at 00:00 of the date (UTC session)."""
    return date_lit(value).cast("timestamp")


def floor_to_unit(ts: Column, unit: str) -> Column:
    """Floors a time to the start of its day, week (Monday), month or year."""
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; expected one of {sorted(UNITS)}")
    return F.date_trunc(UNITS[unit], ts)


def time_in_range(ts: Column, start: DateLike, end: DateLike) -> Column:
    """``start 00:00 <= ts <= end 00:00``: the rest of the end day is excluded.

    NULL times are out of range.
    """
    return (ts >= midnight_lit(start)) & (ts <= midnight_lit(end))


def date_in_range(d: Column, start: DateLike, end: DateLike) -> Column:
    """``start <= d <= end`` on dates, both days whole."""
    return (d >= date_lit(start)) & (d <= date_lit(end))


def day_start(d: Column) -> Column:
    """The date as a timestamp at 00:00 UTC."""
    return d.cast("timestamp")


def days_between(start: DateLike, end: DateLike) -> int:
    """``end - start`` in days, not counting both ends."""
    return (as_date(end) - as_date(start)).days
