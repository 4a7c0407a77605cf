"""Time parsing and bucketing (the session runs in UTC, see ``session.ensure_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Text such as ``2024-01-01 12:45:00+00:00`` (optionally with microseconds or another
    offset) as a UTC timestamp; text that is not a valid time becomes NULL instead of failing."""
    return _col(text).try_cast("timestamp")


def hour_bucket(ts: Column | str) -> Column:
    """The clock hour a time falls in (floored, never rounded up)."""
    return F.date_trunc("hour", _col(ts))


def utc_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def utc_month(ts: Column | str) -> Column:
    """First day of the calendar month of a time."""
    return F.trunc(F.to_date(_col(ts)), "month")


def lookback_cutoff(anchor: Column, days: int) -> Column:
    """``anchor`` minus a period of whole days."""
    return anchor - F.make_dt_interval(F.lit(days))
