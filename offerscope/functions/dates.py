"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down: one hour before the start is -1."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_c(ts), "EEEE")


def weekday_order(ts: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(_c(ts)) + 5) % 7 + 1).cast("int")


def period_start(ts: str | Column, grain: str) -> Column:
    """Monday of the week (``grain='week'``) or first day of the month (``'month'``)."""
    if grain not in ("week", "month"):
        raise ValueError(f"grain must be 'week' or 'month', not {grain!r}")
    return F.trunc(F.to_date(_c(ts)), grain)


def month_label(ts: str | Column) -> Column:
    """``yyyy-MM`` label of a timestamp or date."""
    return F.date_format(_c(ts), "yyyy-MM")


# Period label layouts used by the reports: month key, week label, month name.
PERIOD_LABELS = {"month": "yyyy-MM", "week": "MMM dd", "month_name": "MMM"}


def period_label(ts: str | Column, layout: str = "month") -> Column:
    """Display label of a timestamp or date: ``2024-01`` (month), ``Jan 01`` (week), ``Jan``."""
    return F.date_format(_c(ts), PERIOD_LABELS.get(layout, layout))
