"""Lasting shifts in daily quality metrics: when a metric moved, from what level to what level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.operators.quality import QC_METRICS, metric_status

_FOUND = "journey string, metric string, date date, before double, after double"


def level_starts(values: np.ndarray, min_days: int = 7, strictness: float = 3.0) -> list[int]:
    """Where the runs of a series begin that describe it best by their means, the first at 0.

    The best split has the smallest sum of squared distances from the runs' means plus, for each run after the first,
    ``strictness * ln(n)`` times the noise: half the mean squared step from one value to the next. Runs have
    ``min_days`` values or more; of equally good splits that with the fewest runs is taken.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * min_days or noise == 0:
        return [0]
    price, centred = strictness * np.log(n) * noise, values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    total, runs, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[0] = -price
    for end in range(min_days, n + 1):
        start = np.arange(end - min_days + 1)
        cost = total[start] + price + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        best = np.flatnonzero(cost <= cost.min() + 1e-12 * squares[n])
        came_from[end] = best[np.argmin(runs[best])]
        total[end], runs[end] = cost[came_from[end]], runs[came_from[end]] + 1
    starts = [int(came_from[n])]
    while starts[-1]:
        starts.append(int(came_from[starts[-1]]))
    return starts[::-1]


def metric_alerts(daily: DataFrame, min_days: int = 7, strictness: float = 3.0) -> DataFrame:
    """One row per lasting shift of a journey's metric: ``date`` it began, mean ``before`` and ``after``, and the new ``status``.

    ``daily`` is the daily quality table; days without a value are skipped. A series has one value per day, so it
    fits in a task.
    """
    series = daily.select("journey", "date", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in QC_METRICS]))).where("value is not null")

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        starts = level_starts(rows.value.to_numpy(), min_days, strictness)
        means = [part.mean() for part in np.split(rows.value.to_numpy(), starts[1:])]
        found = rows.iloc[starts[1:]]
        return pd.DataFrame({"journey": found.journey, "metric": found.metric, "date": found.date, "before": means[:-1], "after": means[1:]})

    return series.groupBy("journey", "metric").applyInPandas(shifts, _FOUND).withColumn("status", metric_status("after"))
