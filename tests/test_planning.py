"""Revenue forecasts see only the past; budgets are spent about as well as an exact search would."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerscope.operators import audience, budget, forecasting
from offerscope.operators import scenarios as sc
from offerscope.plans import planning
from offerscope.sources.tables import read_aliases, read_constraints, read_offer_history
from tests.frames import assert_same_rows


def plain_forecast(series: dict[str, list[float]]) -> dict[str, list[float | None]]:
    """The forecasts of monthly series of equal length, by their definition."""
    months = len(next(iter(series.values())))
    levels = {s: [[None] * len(forecasting.WEIGHTS)] for s in series}
    for s, actuals in series.items():
        for n, actual in enumerate(actuals):
            w = [max(w, 1 / (n + 1)) for w in forecasting.WEIGHTS]
            levels[s].append([x * actual + (1 - x) * (old or 0.0) for x, old in zip(w, levels[s][-1])])
    out = {s: [None] for s in series}
    for month in range(1, months + 1):
        errors = [sum(abs(series[s][m] - levels[s][m][i]) for s in series for m in range(1, month)) for i in range(len(forecasting.WEIGHTS))]
        errors = [errors[0], *(e / forecasting.ADVANTAGE for e in errors[1:])]
        best = errors.index(min(errors))
        for s in series:
            out[s].append(levels[s][month][best])
    return out


def test_forecasts_equal_their_definition(spark):
    rng = np.random.default_rng(4)
    series = {s: rng.normal(100, 30, 9).round(2).tolist() for s in "ABC"}
    series["C"][3] = 0.0  # a month without offers
    rows = [(s, f"2023-{m + 1:02d}-15 10:00:00", x) for s, xs in series.items() for m, x in enumerate(xs) if (s, m) != ("C", 3)]
    rows += [("A", None, 5.0), (None, "2023-01-01 00:00:00", 5.0), ("B", "2023-02-01 00:00:00", None)]
    offers = spark.createDataFrame(rows, "subcategory string, t string, incremental_revenue double").withColumn("send_ts", F.expr("cast(t as timestamp_ntz)"))
    given = spark.createDataFrame([("A", "2023-02", 50.0), ("A", "2023-03", None)], "subcategory string, month string, forecast double")
    expected = plain_forecast(series)
    got = {(r.subcategory, r.month): r for r in forecasting.revenue_forecast(offers, given).collect()}
    assert len(got) == 30
    for s, forecasts in expected.items():
        for m, forecast in enumerate(forecasts):
            row = got[s, f"2023-{m + 1:02d}"]
            assert row.actual == (pytest.approx(series[s][m]) if m < 9 else None)
            assert row.forecast == (50.0 if (s, m) == ("A", 1) else None if m == 0 else pytest.approx(forecast))
    assert got["A", "2023-02"].index_pct == pytest.approx((series["A"][1] / 50 - 1) * 100)
    assert forecasting.revenue_forecast(offers.limit(0)).count() == 0


def test_forecasts_use_only_earlier_months_and_beat_repeating(spark, sf_small):
    offers = read_offer_history(spark, sf_small)
    whole = planning.incremental_revenue_forecast(spark, sf_small).toPandas().sort_values(["subcategory", "month"])
    past = forecasting.revenue_forecast(offers.where("send_ts < timestamp_ntz'2024-05-01'")).toPandas()
    both = whole.merge(past, on=["subcategory", "month"])
    assert len(both) == len(past) and np.allclose(both.forecast_x, both.forecast_y, rtol=1e-12, equal_nan=True)
    whole["last"] = whole.groupby("subcategory").actual.shift()
    known = whole.dropna(subset=["actual", "forecast"])
    assert (known.actual - known.forecast).abs().sum() <= (known.actual - known["last"]).abs().sum()


def _options(spark, cells):
    kind = "array<struct<generosity: int, redemptions: double, cost: double, profit: double>>"
    rows = [(f"s{i}", "a", "b", 1.0, [(5 * (g + 1), 1.0, float(c), float(p)) for g, (c, p) in enumerate(o)]) for i, o in enumerate(cells)]
    return spark.createDataFrame(rows, f"subcategory string, segment string, offer_type string, base_cost double, options {kind}")


def _all_plans(cell):
    return np.array([(0.0, 0.0)] + [(c * k / 100, p * k / 100) for c, p in cell for k in range(5, 101)])


@pytest.mark.parametrize("seed", range(8))
def test_small_budgets_against_an_exact_search(spark, seed):
    """Two cells with any options, among them loss-making and free ones, and budgets that hardly allow the smallest coverage."""
    rng = np.random.default_rng(seed)
    cells = [np.column_stack([rng.uniform(0, 100, 4) * 10 ** rng.integers(0, 2), rng.uniform(-20, 80, 4) * 10 ** rng.integers(0, 2)]) for _ in range(2)]
    if seed == 3:
        cells[0][1, 0] = 0.0
    total = float(rng.uniform(0.02, 1.2) * sum(c[:, 0].max() for c in cells))
    a, b = map(_all_plans, cells)
    cost, profit = a[:, None, 0] + b[None, :, 0], a[:, None, 1] + b[None, :, 1]
    best = profit[cost <= total].max()
    plan = [r.campaign for r in budget.allocate(_options(spark, cells), total).collect() if r.campaign]
    assert sum(c.cost for c in plan) <= total and sum(c.profit for c in plan) >= 0.99 * best


@pytest.mark.parametrize("share", [None, 0.01, 0.4])
def test_allocation_of_the_history(spark, odd_root, share):
    """Against the bound that any price on cost gives, and against every single change."""
    offers = read_offer_history(spark, odd_root)
    base = sc.cell_baselines(offers).toPandas().set_index(sc.CELL)
    able = base[base.rate0.notna() & (base.reward >= 0)]
    total = able.base_cost.sum() * (share or 1.0)
    plan = planning.campaign_budget_allocation(spark, odd_root, None if share is None else total).toPandas().set_index(sc.CELL)
    assert len(plan) == len(base) and plan.cost.sum() <= total
    assert plan[~plan.index.isin(able.index)].coverage.isna().all()
    options = budget.campaign_options(sc.cell_baselines(offers), sc.constraint_signals(read_constraints(spark, odd_root)), read_aliases(spark, odd_root)).collect()
    price = budget.find_price(_options(spark, [[(o.cost, o.profit) for o in r.options] for r in options]), total)
    bound = price * total + sum(max(0.0, *(o.profit - price * o.cost for o in r.options)) for r in options)
    assert plan.profit.sum() >= 0.99 * bound
    slack = total - plan.cost.sum()
    for r in options:
        mine = plan.loc[tuple(r[c] for c in sc.CELL)]
        if mine.coverage > 0:
            o = r.options[int(mine.generosity) // 5 - 1]
            assert (mine.cost, mine.profit, mine.redemptions) == pytest.approx(tuple(x * mine.coverage / 100 for x in (o.cost, o.profit, o.redemptions)))
        for o in r.options:
            coverage = min(100, math.floor(100 * (mine.cost + slack * (1 - 1e-6)) / o.cost)) if o.cost else 100
            assert coverage < 5 or o.profit * coverage / 100 <= mine.profit + 1e-6 * (1 + mine.profit)


@pytest.mark.parametrize("as_of", ["2024-01-01", "2024-06-01"])
def test_chosen_customers_redeem_more_often_later(spark, as_of):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    offers = read_offer_history(spark, root)
    chances = audience.redemption_chances(offers.where(F.col("send_ts") < F.lit(as_of).cast("timestamp_ntz")))
    chosen = planning.campaign_audience(spark, root, as_of=as_of)
    marked = chances.join(chosen.select(*sc.CELL, "customer_id", "rank"), [*sc.CELL, "customer_id"], "left")
    later = offers.where(F.col("send_ts") >= F.lit(as_of).cast("timestamp_ntz")).where("redeemed is not null").join(marked, [*sc.CELL, "customer_id"])
    got = {r.chosen: r for r in later.groupBy(F.col("rank").isNotNull().alias("chosen")).agg(
        F.count("*").alias("n"), F.avg("redeemed").alias("rate"), F.avg("probability").alias("probability")).collect()}
    assert min(r.n for r in got.values()) > 5_000 and got[True].rate >= got[False].rate
    assert abs(got[True].rate - got[True].probability) < 0.05


def test_audience_ranks_and_sizes(spark, odd_root):
    offers = read_offer_history(spark, odd_root)
    chances = audience.redemption_chances(offers).toPandas()
    assert chances.probability.between(0, 1).all() and (chances.customer_id != "C0000000000").all()
    cells = sorted({tuple(c) for c in chances[sc.CELL].itertuples(index=False)})
    plan = spark.createDataFrame([(*c, None if i % 7 == 0 else i % 100 + 1) for i, c in enumerate(cells)], "subcategory string, segment string, offer_type string, coverage int")
    for coverage in (30, plan):
        got = audience.campaign_audience(offers.repartition(5), coverage).toPandas()
        share = {c: coverage if isinstance(coverage, int) else (i % 100 + 1) * (i % 7 != 0) for i, c in enumerate(cells)}
        want = chances.sort_values(["probability", "customer_id"], ascending=[False, True])
        want["rank"] = want.groupby(sc.CELL).cumcount() + 1
        places = want.groupby(sc.CELL).customer_id.transform("size") * [share[tuple(c)] for c in want[sc.CELL].itertuples(index=False)] // 100
        assert_same_rows(got, want[want["rank"] <= places][list(got.columns)], rel=0, abs_=0)


def test_audience_joins_stages_without_a_shuffle_by_stage(spark):
    """With three lifecycle stages, such a shuffle would leave all offers to three tasks."""
    from offerscope.operators.audience import redemption_chances

    offers = spark.createDataFrame(
        [(k, f"c{k % 7}", "A", "S", "T", "In-Life", dt.datetime(2024, 1, 1), k % 2) for k in range(40)],
        "send_id long, customer_id string, subcategory string, segment string, offer_type string, customer_journey string, "
        "send_ts timestamp_ntz, redeemed int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = redemption_chances(offers)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin [customer_id" in plan and "SortMergeJoin [customer_journey" not in plan
