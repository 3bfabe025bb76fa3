"""Companion titles, rate ranges, reach, lapse risk, quality alerts and restated months against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from offerscope.operators import alerts, collisions, lifecycle, reach, responses
from offerscope.operators.kpis import SLICER_DIMENSIONS
from offerscope.plans import models, planning, quality
from offerscope.sources.tables import read_offer_history
from tests.conftest import duck_views
from tests.frames import assert_same_rows


def test_companions_of_a_customer_with_many_titles(spark, monkeypatch):
    """The titles of one customer are spread over several chunks; no pair is lost or counted twice."""
    monkeypatch.setattr(responses, "CHUNK_TITLES", 7)
    bought = {"many": range(60), "few": range(0, 60, 7), "one": [3], responses.GUEST_CARD: range(60)}
    rows = [(c, f"t{t}", 1) for c, titles in bought.items() for t in titles for _ in range(2)] + [("few", "t1", 0), ("few", None, 1)]
    offers = spark.createDataFrame(rows, "customer_id string, offer_title string, redeemed int")
    got = {(r.offer_title, r["rank"]): (r.companion, r.both, r.similarity) for r in responses.offer_companions(offers, k=60).collect()}
    holders = {f"t{t}": {c for c, titles in bought.items() if t in titles and c != responses.GUEST_CARD} for t in range(60)}
    for title, mine in holders.items():
        others = [(-len(mine & h) / len(mine | h), -len(mine & h), t) for t, h in holders.items() if t != title]
        assert [got[title, i + 1] for i in range(59)] == [(t, -n, pytest.approx(-s)) for s, n, t in sorted(others)]
    assert len(got) == 60 * 59


def _offers(spark, rows, columns):
    missing = [d for d in SLICER_DIMENSIONS if d not in columns]
    return spark.createDataFrame(rows, columns).withColumns({d: F.lit(None).cast("string") for d in missing})


def test_ranges_against_drawing_customers_one_by_one(spark):
    rng = np.random.default_rng(5)
    people = [(f"c{i}", int(n), int(rng.binomial(n, p))) for i, (n, p) in enumerate(zip(rng.integers(1, 9, 400), rng.beta(2, 5, 400)))]
    rows = [(c, "North", int(j < r)) for c, n, r in people for j in range(n)]
    rows += [(responses.GUEST_CARD, "North", int(i % 5 == 0)) for i in range(300)] + [("c1", None, 1), ("c2", "South", None)]
    offers = _offers(spark, rows, "customer_id string, region string, redeemed int")
    got = {r.value: r for r in responses.redemption_rate_ranges(offers).collect()}
    kinds = np.array([(n, r) for _, n, r in people] + [(1, int(i % 5 == 0)) for i in range(300)])
    picks = kinds[rng.integers(0, len(kinds), (20_000, len(kinds)))].sum(axis=1)
    low, high = np.quantile(100 * picks[:, 1] / picks[:, 0], [0.025, 0.975])
    north = got["North"]
    assert (north.offers, north.redeemed) == tuple(kinds.sum(axis=0)) and north.rate == pytest.approx(100 * north.redeemed / north.offers)
    assert abs(north.low - low) < 0.1 * (high - low) and abs(north.high - high) < 0.1 * (high - low)
    assert tuple(got["South"])[2:] == (1, 0, 0.0, 0.0, 0.0)
    again = responses.redemption_rate_ranges(offers.orderBy(F.rand(1)).repartition(5)).collect()
    assert {r.value: r for r in again} == got


def test_ranges_cover_known_rates(spark):
    """Invented customers with a mean rate of 30%: about 95 of 100 ranges hold it."""
    rng = np.random.default_rng(6)
    rows = [(f"{v}-{c}", f"v{v}", int(x)) for v in range(100) for c, p in enumerate(rng.beta(3, 7, 150)) for x in rng.random(6) < p]
    got = responses.redemption_rate_ranges(_offers(spark, rows, "customer_id string, region string, redeemed int"), resamples=1000).collect()
    assert 88 <= sum(r.low <= 30 <= r.high for r in got) <= 100


def test_reach_of_other_windows(spark, odd_root):
    """Any span of days is answered from the stored table."""
    planning.rolling_reach(spark, odd_root)
    con = duck_views(odd_root)
    for start, end in [("2023-03-05", "2023-04-20"), ("2022-01-01", "2025-12-31"), ("2024-02-29", "2024-02-29")]:
        got = planning.reach_between(spark, odd_root, start, end).where("slicer in ('All', 'region')").toPandas()
        span = f"FROM offer_history WHERE send_ts::DATE BETWEEN '{start}' AND '{end}'"
        want = con.execute(f"SELECT 'All' AS slicer, 'All' AS choice, count(*) AS offers, count(DISTINCT customer_id) AS customers {span} HAVING count(*) > 0 "
                           f"UNION ALL SELECT 'region', region, count(*), count(DISTINCT customer_id) {span} AND region IS NOT NULL GROUP BY region").df()
        assert_same_rows(got, want)
    with pytest.raises(ValueError):
        planning.reach_between(spark, "/nowhere", "2023-01-01", "2023-01-02")
    assert reach.rolling_reach(reach.daily_reach(read_offer_history(spark, odd_root).limit(0))).count() == 0


@pytest.mark.parametrize("as_of", ["2023-07-01", "2024-01-01", "2024-07-01", "2024-10-15"])
def test_lapse_risk_is_calibrated_and_sees_only_the_past(spark, as_of):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    offers = read_offer_history(spark, root)
    risks = models.customer_lapse_risk(spark, root, as_of)
    past = lifecycle.lapse_risk(offers.where(F.col("send_ts") < F.lit(as_of).cast("timestamp_ntz")).repartition(7))
    risks, past = (r.toPandas().sort_values("customer_id", ignore_index=True) for r in (risks, past))
    assert risks.equals(past) and risks.lapse_risk.between(0, 1).all() and risks.customer_id.is_unique
    stages = lifecycle.monthly_stages(offers).toPandas().sort_values("month")
    later = stages.merge(risks, on="customer_id").query("month > last_month").groupby("customer_id").first()
    assert len(later) >= 400 and abs(later.lapse_risk.mean() - (later.stage == "Lapsed").mean()) < 0.05


def test_lapse_risk_of_few_customers(spark):
    rows = [("a", "2024-01-05", "In-Life"), ("b", "2024-01-05", "In-Life"), ("b", "2024-02-05", "Lapsed"), ("c", None, "In-Life"), ("d", "2024-01-01", None)]
    offers = spark.createDataFrame(rows, "customer_id string, t string, customer_journey string").selectExpr(
        "customer_id", "cast(t as timestamp_ntz) as send_ts", "customer_journey", "1L as send_id")
    assert [(r.customer_id, r.last_month, 0 < r.lapse_risk < 1) for r in lifecycle.lapse_risk(offers).collect()] == [("a", dt.date(2024, 1, 1), True)]
    assert lifecycle.lapse_risk(offers.where("customer_id = 'a'")).first().lapse_risk == 0.5
    assert lifecycle.lapse_risk(offers.limit(0)).count() == 0


def plain_starts(x, least, strictness):
    """The best split of a short series by trying all of them."""
    n, noise = len(x), np.mean(np.diff(x) ** 2) / 2
    best = (np.inf, 0, [0])
    for runs in range(1, n // least + 1):
        for cuts in itertools.combinations(range(1, n), runs - 1):
            ends = [0, *cuts, n]
            if min(np.diff(ends)) >= least:
                cost = sum(((p - p.mean()) ** 2).sum() for p in np.split(x, cuts)) + (runs - 1) * strictness * np.log(n) * noise
                if cost < best[0] - 1e-9:
                    best = (cost, runs, [0, *cuts])
    return best[2]


def test_shifts_equal_the_best_of_all_splits():
    rng = np.random.default_rng(7)
    for trial in range(60):
        levels = rng.choice([0, 1, 4], 3).repeat(rng.integers(2, 7, 3))
        series = levels + rng.normal(0, 0.7, len(levels))
        assert alerts.level_starts(series, 3, 1.5) == (plain_starts(series, 3, 1.5) if len(series) >= 6 else [0])
    assert alerts.level_starts(np.full(50, 0.1)) == [0] and alerts.level_starts(np.array([])) == [0] and alerts.level_starts(np.arange(13.0)) == [0]
    assert sum(len(alerts.level_starts(rng.normal(50, 5, 150))) > 1 for _ in range(500)) < 10


def test_alerts_of_a_daily_table(spark, odd_root):
    rng = np.random.default_rng(8)
    days = pd.date_range("2024-01-01", periods=60).date
    daily = pd.DataFrame({"journey": "Lapsed", "date": days, **{m: 95.0 for m in alerts.QC_METRICS}})
    daily["qc_timing_compliance"] = np.where(np.arange(60) < 25, 96, 60) + rng.normal(0, 1, 60)
    daily.loc[[3, 40], "qc_timing_compliance"] = None
    found = alerts.metric_alerts(spark.createDataFrame(daily.sample(frac=1, random_state=1))).collect()
    assert [(r.journey, r.metric, r.date, round(r.before / 10), round(r.after / 10), r.status) for r in found] == [
        ("Lapsed", "qc_timing_compliance", days[25], 10, 6, "Urgent Attention")]
    stored = quality.qc_alerts(spark, odd_root)
    assert stored.columns == ["journey", "metric", "date", "before", "after", "status"]


def test_kept_offers_are_the_best_without_collisions(spark):
    """Small sets of offers against every subset; some end before they start, and some have no end."""
    rng = np.random.default_rng(9)
    start, rows = dt.datetime(2024, 1, 1), []
    for customer in [f"c{i}" for i in range(40)] + [responses.GUEST_CARD]:
        for _ in range(rng.integers(1, 11)):
            begin = int(rng.integers(0, 20))
            end = None if rng.random() < 0.1 else start + dt.timedelta(days=begin + int(rng.integers(-2, 8)))
            rows.append((len(rows), customer, f"s{rng.integers(0, 5)}", None if rng.random() < 0.1 else start + dt.timedelta(days=begin), end))
    offers = spark.createDataFrame([*rows, rows[0]], "send_id long, customer_id string, subcategory string, start_ts timestamp_ntz, end_ts timestamp_ntz").selectExpr(
        "*", "'a' as segment", "'b' as offer_type")
    worth = {"s0": 0.0, "s1": 1.5, "s2": 2.0, "s3": -4.0}
    baselines = spark.createDataFrame([(s, "a", "b", v) for s, v in worth.items()], "subcategory string, segment string, offer_type string, incr double")
    got = {r.send_id: r for r in collisions.collision_free(offers, baselines).collect()}
    assert len(got) == len(rows)
    value = {r[0]: max(0.0, worth.get(r[2], 0.0)) for r in rows}
    assert all(got[i].value == v for i, v in value.items())
    for customer in {r[1] for r in rows}:
        mine = sorted((r[3], r[0], r[4]) for r in rows if r[1] == customer and r[3] is not None)
        hit = {(a[1], b[1]) for a, b in itertools.combinations(mine, 2) if a[2] is not None and a[2] >= b[0]} if customer != responses.GUEST_CARD else set()
        kept = {r[0] for r in rows if r[1] == customer and got[r[0]].kept}
        assert not any({a, b} <= kept for a, b in hit)
        assert all(any({i, k} in ({a, b} for a, b in hit) for k in kept) for i in {r[0] for r in rows if r[1] == customer} - kept)
        ids = [m[1] for m in mine]
        sets = (set(c) for n in range(len(ids) + 1) for c in itertools.combinations(ids, n))
        best = max(sum(value[i] for i in s) for s in sets if not any({a, b} <= s for a, b in hit))
        assert sum(value[i] for i in kept & set(ids)) == pytest.approx(best)


def test_collision_free_history(spark, odd_root):
    """Over a whole table: one row per record, and no two kept offers of a customer overlap."""
    kept = planning.collision_free_offers(spark, odd_root)
    offers = read_offer_history(spark, odd_root)
    assert kept.count() == offers.select("send_id").distinct().count()
    left = offers.where(F.col("customer_id") != responses.GUEST_CARD).where("start_ts is not null").dropDuplicates(["send_id"]).join(
        kept.where("kept").select("send_id"), "send_id").toPandas().sort_values(["customer_id", "start_ts", "send_id"])
    latest = left.groupby("customer_id").end_ts.transform(lambda e: e.cummax().shift())
    assert not (latest >= left.start_ts).any()
