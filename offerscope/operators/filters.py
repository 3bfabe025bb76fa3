"""Slicing the offer history: send-date windows and dimension filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_DIMENSIONS = ("offer_type", "region", "subcategory", "segment", "loyalty_tier", "customer_journey")


def _as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def send_date_between(start: str | dt.date | None, end: str | dt.date | None, ts: str = "send_ts") -> Column:
    """Predicate: the date part of ``ts`` lies in [start, end], both ends inclusive.

    Written as a half-open timestamp range so that Parquet min/max statistics can skip row
    groups; a NULL timestamp never passes. ``None`` leaves that end open.
    """
    cond = F.col(ts).isNotNull()
    # Literals are built from text so no time-zone conversion can shift the wall-clock bounds.
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(f"{_as_date(start).isoformat()} 00:00:00").cast("timestamp_ntz"))
    if end is not None:
        upper = _as_date(end) + dt.timedelta(days=1)
        cond = cond & (F.col(ts) < F.lit(f"{upper.isoformat()} 00:00:00").cast("timestamp_ntz"))
    return cond


def filter_dates(offers: DataFrame, start: str | dt.date | None = None, end: str | dt.date | None = None) -> DataFrame:
    """Offers sent on a date in [start, end]."""
    return offers.where(send_date_between(start, end))


def slice_offers(offers: DataFrame, **dims: str | None) -> DataFrame:
    """Exact-match filters on slicer dimensions; a value of ``None`` disables that filter."""
    unknown = set(dims) - set(SLICE_DIMENSIONS)
    if unknown:
        raise ValueError(f"unknown slicer dimensions: {sorted(unknown)}")
    for name, value in dims.items():
        if value is not None:
            offers = offers.where(F.col(name) == F.lit(value))
    return offers
