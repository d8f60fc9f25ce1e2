"""Timestamp and calendar month helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.columns import as_column


def wall_clock(moment: datetime) -> Column:
    """Return ``moment`` as a timestamp_ntz literal."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds between two timestamp_ntz values, truncating fractional seconds."""
    return (as_column(end) - as_column(start)).cast("long")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def value_months_earlier(column: str, months: int, *, series: str, day: str) -> Column:
    """Return ``column`` lagged by exactly ``months`` calendar months within ``series``, or null if no row matches."""
    frame_bound = f"INTERVAL {months} MONTHS PRECEDING"
    return F.expr(
        f"max({column}) OVER (PARTITION BY {series} ORDER BY {day} RANGE BETWEEN {frame_bound} AND {frame_bound})"
    )
