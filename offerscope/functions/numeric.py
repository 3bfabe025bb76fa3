"""Null-safe arithmetic used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100``, NULL when ``den`` is 0."""
    return ratio(num, den) * F.lit(100.0)


def sum0(col: str | Column) -> Column:
    """Sum that is 0 rather than NULL when there is nothing to add."""
    return F.coalesce(F.sum(_c(col)), F.lit(0))


def sum0_double(col: str | Column) -> Column:
    return F.coalesce(F.sum(_c(col)), F.lit(0.0))


def round_even(col: str | Column, digits: int) -> Column:
    """Round half to even, as Python and NumPy do."""
    return F.bround(_c(col), digits)
