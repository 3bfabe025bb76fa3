"""Declarative ad-hoc questions over the ROI-enriched offer history, and chart reshaping.

A question is a :class:`QuerySpec` (filters, an x dimension or time grain, an optional group,
named measures, ordering and a limit); :func:`run_query` turns it into one
``where → groupBy → agg → orderBy → limit`` plan. No user code is executed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.functions.dates import period_start
from offerscope.functions.numeric import sum0_double
from offerscope.operators.windows import with_position, with_share

AGGREGATES = {
    "sum": F.sum,
    "mean": F.avg,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "distinct": F.count_distinct,
}

# Words users write for measures, mapped to the enriched history's columns.
MEASURE_ALIASES = {"roi": "base_roi", "achievement": "redeemed", "revenue": "incremental_revenue"}


@dataclass(frozen=True)
class Measure:
    """``agg`` of ``column`` reported as ``name``."""

    name: str
    agg: str
    column: str


@dataclass(frozen=True)
class QuerySpec:
    """A chart question: filters, an x axis, an optional group, measures, order and limit.

    ``x`` is a column, or ``week``/``month``/``day`` for a time axis on ``send_ts``.
    ``filters`` maps a column to a value (equality) or a list of values (membership).
    ``order_by`` names an output column; ``descending`` flips it. ``limit`` keeps the first rows.
    """

    x: str
    measures: tuple[Measure, ...]
    group: str | None = None
    filters: dict[str, object] = field(default_factory=dict)
    order_by: str | None = None
    descending: bool = False
    limit: int | None = None


def _x_column(x: str) -> Column:
    if x in ("week", "month"):
        return period_start("send_ts", x).alias(x)
    if x == "day":
        return F.to_date("send_ts").alias("day")
    return F.col(x)


def run_query(df: DataFrame, spec: QuerySpec) -> DataFrame:
    """Evaluate ``spec`` over ``df``; rows with a NULL x or group value form no group."""
    out = df
    for col, value in spec.filters.items():
        col = MEASURE_ALIASES.get(col, col)
        out = out.where(F.col(col).isin(list(value)) if isinstance(value, (list, tuple, set)) else F.col(col) == F.lit(value))
    keys = [_x_column(spec.x)]
    if spec.group:
        keys.append(F.col(spec.group))
    aggs = []
    for m in spec.measures:
        if m.agg not in AGGREGATES:
            raise ValueError(f"unknown aggregate {m.agg!r}; use one of {sorted(AGGREGATES)}")
        aggs.append(AGGREGATES[m.agg](F.col(MEASURE_ALIASES.get(m.column, m.column))).alias(m.name))
    grouped = out.groupBy(*keys).agg(*aggs)
    key_names = [spec.x] + ([spec.group] if spec.group else [])
    for name in key_names:
        grouped = grouped.where(F.col(name).isNotNull())
    if spec.order_by:
        first = F.col(spec.order_by).desc_nulls_last() if spec.descending else F.col(spec.order_by).asc_nulls_last()
        grouped = grouped.orderBy(first, *[F.col(k).asc() for k in key_names])
    else:
        grouped = grouped.orderBy(*[F.col(k).asc() for k in key_names])
    if spec.limit is not None:
        grouped = grouped.limit(spec.limit)
    return grouped


def share_by(df: DataFrame, x: str, y: str) -> DataFrame:
    """Sum of ``y`` per ``x`` and its share of the total (pie chart rows)."""
    per = df.where(F.col(x).isNotNull()).groupBy(x).agg(sum0_double(y).alias(y))
    return with_share(per, y)


def melt_measures(df: DataFrame, x: str, ys: list[str]) -> DataFrame:
    """Wide to long: (x, variable, value), e.g. for a radar chart."""
    return df.select(x, *[F.col(y).cast("double") for y in ys]).unpivot(x, ys, "variable", "value")


def waterfall(df: DataFrame, x: str, y: str, order: str | None = None) -> DataFrame:
    """Each step with its position and running start and end; ``df`` holds one row per step."""
    steps = with_position(df.select(x, *([order] if order and order != x else []), F.col(y).alias("value")),
                          order or x, "value")
    return steps.select(x, "step_order", "value", "running_start", "running_end")


def uplift_waterfall(offers: DataFrame) -> DataFrame:
    """Incremental revenue by subcategory as waterfall steps in subcategory order."""
    per = (offers.where(F.col("subcategory").isNotNull())
           .groupBy("subcategory").agg(sum0_double("incremental_revenue").alias("value")))
    return waterfall(per, "subcategory", "value")


def uplift_waterfall_for_segment(offers: DataFrame, segment: str) -> DataFrame:
    """The uplift waterfall of one customer segment (exact match)."""
    return uplift_waterfall(offers.where(F.col("segment") == F.lit(segment)))


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42, key: str | None = None) -> DataFrame:
    """``min(n, rows)`` repeatable rows: the ``n`` smallest by a seeded hash of ``key``, or of the whole row.

    The hash depends only on values, so the choice is the same for any partitioning or cluster size. With a ``key``
    only that column is read to choose; the chosen rows are then fetched by it.
    """
    cols = [F.col(c) for c in df.columns]
    if key is not None:
        chosen = [r[0] for r in df.select(key).orderBy(F.xxhash64(F.lit(seed), key), key).limit(n).collect()]
        df = df.where(F.col(key).isin([v for v in chosen if v is not None]) | (F.col(key).isNull() & F.lit(None in chosen)))
    return df.orderBy(F.xxhash64(F.lit(seed), key) if key else F.xxhash64(F.lit(seed), *cols), *cols).limit(n)
