"""Window helpers shared by the reports: gradients, shares and running positions.

These run over already-aggregated rows (curve points, breakdown rows, waterfall steps); a
window without ``keys`` orders all rows in one partition, so it is used only on such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_gradient(df: DataFrame, keys: list[str], x: str, y: str, name: str = "slope") -> DataFrame:
    """Slope of ``y`` against ``x`` per ``keys``: central difference inside, one-sided at the
    ends (equal to NumPy's gradient on an evenly spaced grid)."""
    w = Window.partitionBy(*keys).orderBy(x)
    nxt_y, prv_y = F.lead(y).over(w), F.lag(y).over(w)
    nxt_x, prv_x = F.lead(x).over(w), F.lag(x).over(w)
    dy = F.coalesce(nxt_y, F.col(y)) - F.coalesce(prv_y, F.col(y))
    dx = (F.coalesce(nxt_x, F.col(x)) - F.coalesce(prv_x, F.col(x))).cast("double")
    return df.withColumn(name, F.try_divide(dy.cast("double"), dx))


def with_share(df: DataFrame, y: str, keys: list[str] | None = None, name: str = "share_pct") -> DataFrame:
    """``y`` as a percentage of its total (within ``keys``, or over all rows)."""
    w = Window.partitionBy(*(keys or []))
    return df.withColumn(name, F.try_divide(F.col(y).cast("double"), F.sum(y).over(w).cast("double")) * 100.0)


def with_position(df: DataFrame, order: str, y: str) -> DataFrame:
    """Row position by ``order`` and the running total of ``y`` before and after each row."""
    w = Window.orderBy(F.col(order).asc())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumns({"step_order": F.row_number().over(w).cast("int"),
                          "running_start": F.coalesce(F.sum(y).over(before), F.lit(0.0))})
    return out.withColumn("running_end", F.col("running_start") + F.col(y))
