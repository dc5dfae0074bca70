"""Report instants and windows, as UTC literals the optimizer can push down."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(value: str | datetime | date) -> datetime:
    """A timezone-aware UTC datetime from text (``YYYY-MM-DD[ HH:MM:SS]``,
    naive means UTC), a datetime or a date."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = value.strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def day(value: str | datetime | date) -> date:
    if isinstance(value, datetime):
        return instant(value).date()
    if isinstance(value, date):
        return value
    return instant(value).date()


def ts_lit(value: str | datetime | date) -> Column:
    """Timestamp literal of a UTC instant."""
    return F.lit(instant(value)).cast("timestamp")


def trailing_window(started_on: Column, as_of, days: int) -> Column:
    """Runs started at or after ``as_of`` minus ``days`` times 24 hours; no
    upper bound, and a NULL start never qualifies."""
    cutoff = instant(as_of) - timedelta(days=days)
    return started_on >= ts_lit(cutoff)


def between(started_on: Column, lower, upper) -> Column:
    """``lower <= started_on < upper`` for UTC instants."""
    return (started_on >= ts_lit(lower)) & (started_on < ts_lit(upper))
