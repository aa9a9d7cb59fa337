"""Time-slice filters of the hourly and daily loads.

`exact` keeps [T, T + width).  `truncated` reproduces a filter that compares a
whole-unit difference with zero: because the difference truncates toward zero,
it also keeps the last unit before T, i.e. (T - unit, T + width).  The hourly
unit is a minute, the daily unit an hour.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column

from loghaul.functions.times import instant_lit

EXACT = "exact"
TRUNCATED = "truncated"
BOUNDARIES = (EXACT, TRUNCATED)


def check_boundary(boundary: str) -> str:
    if boundary not in BOUNDARIES:
        raise ValueError(f"boundary must be one of {BOUNDARIES}, got {boundary!r}")
    return boundary


def slice_filter(event_time: Column, start: datetime, width: timedelta, unit: timedelta,
                 boundary: str = EXACT) -> Column:
    check_boundary(boundary)
    upper = event_time < instant_lit(start + width)
    if boundary == EXACT:
        return (event_time >= instant_lit(start)) & upper
    return (event_time > instant_lit(start - unit)) & upper


def hour_filter(event_time: Column, t: datetime, boundary: str = EXACT) -> Column:
    """Rows of the hour starting at `t`."""
    return slice_filter(event_time, t, timedelta(hours=1), timedelta(minutes=1), boundary)


def day_filter(event_time: Column, t: datetime, boundary: str = EXACT) -> Column:
    """Rows of the 24 hours starting at `t` (which need not be midnight)."""
    return slice_filter(event_time, t, timedelta(hours=24), timedelta(hours=1), boundary)
