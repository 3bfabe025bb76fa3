"""Hand-built rows for the boundary cases of each operator (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from offerscope.functions import text
from offerscope.functions.dates import elapsed_days, period_label
from offerscope.operators import enrich, filters, kpis, quality, rankings, roi, scenarios, trends
from offerscope.operators.tiles import headline_tiles
from offerscope.sources import csv as csv_source
from offerscope.sources.tables import OFFER_HISTORY_COLUMNS, schema_ddl

D = dt.datetime


def offers_df(spark, rows: list[dict]):
    """Offer rows with every unspecified column NULL and send_id numbered from 1."""
    names = [n for n, _ in OFFER_HISTORY_COLUMNS]
    data = []
    for i, r in enumerate(rows, start=1):
        rec = {n: None for n in names}
        rec.update({"send_id": i, "offer_id": f"OF{i}", "customer_id": "C1"})
        rec.update(r)
        data.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(data, schema_ddl(OFFER_HISTORY_COLUMNS))


def test_csv_export_keeps_bad_dates_as_null_and_date_filter_drops_them(spark):
    folder = tempfile.mkdtemp(prefix="offerscope-csv-")
    path = os.path.join(folder, "offers.csv")
    with open(path, "w") as fh:
        fh.write("Offer_ID,Customer_ID,Offer_Type,Offer_Send_Date,Offer_Start_Date,Redeemed,Reward_Value_USD\n")
        fh.write("OF1,C1,Cash_Back,2024-01-31 23:59:00,2024-02-01 00:00:00,1,2.5\n")
        fh.write("OF2,C2,Cash_Back,not-a-date,2024-02-01,0,n/a\n")
    offers = csv_source.read_offers(spark, path)
    rows = {r["offer_id"]: r for r in offers.collect()}
    assert rows["OF2"]["send_ts"] is None and rows["OF2"]["reward_usd"] is None
    assert rows["OF1"]["send_ts"] == D(2024, 1, 31, 23, 59) and rows["OF1"]["redeemed"] == 1
    kept = filters.filter_dates(offers, "2024-01-01", "2024-01-31").collect()
    assert [r["offer_id"] for r in kept] == ["OF1"]


def test_constraint_export_numbers_rows_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="offerscope-csv-")
    path = os.path.join(folder, "constraints.csv")
    with open(path, "w") as fh:
        fh.write("SubCategory2,Segment,Offer_Type,Generosity,Generosity_Numeric,Scenario_Insight\n")
        for i in range(5):
            fh.write(f"Bakery,Commuter,Cash_Back,{10 * i}%,{10 * i},note {i}\n")
    got = csv_source.read_constraints(spark, path).orderBy("constraint_id").collect()
    assert [r["constraint_id"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["generosity_numeric"] for r in got] == [0.0, 10.0, 20.0, 30.0, 40.0]


def test_elapsed_days_round_down(spark):
    df = spark.createDataFrame([(D(2024, 1, 2), D(2024, 1, 1, 23)), (D(2024, 1, 1, 23), D(2024, 1, 2, 1))],
                               "start_ts timestamp_ntz, redeem_ts timestamp_ntz")
    assert [r[0] for r in df.select(elapsed_days("start_ts", "redeem_ts")).collect()] == [-1, 0]


def test_offer_rating_thresholds(spark):
    df = spark.createDataFrame([(5.0,), (3.0,), (1.5,), (1.49,), (None,)], "uplift_per_markdown double")
    got = [r["offer_rating"] for r in enrich.with_offer_rating(df).collect()]
    assert got == ["VERY GOOD", "GOOD", "QUESTION", "REVIEW", "REVIEW"]


def test_reward_bands_close_on_the_right(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (1.01,), (4.0,), (4.01,)], "reward_usd double")
    got = [r["band"] for r in kpis.with_reward_band(df).collect()]
    assert got == [None, "$0-1", "$0-1", "$1-2", "$3-4", "$4+"]


def test_kpis_of_no_rows(spark):
    row = kpis.kpi_summary(offers_df(spark, []).where(F.lit(False))).first()
    assert row["offers_sent"] == 0 and row["offers_activated"] == 0 and row["offers_redeemed"] == 0
    assert row["visit_rate"] == 0.0 and row["incremental_revenue"] == 0.0
    assert row["activation_rate"] is None and row["avg_days_to_redeem"] is None


@pytest.mark.parametrize("months,factors", [(2, [0.9, 0.9]), (3, [0.9, 1.2, 0.9]), (4, [0.9, 1.2, 0.9, 1.1])])
def test_default_forecast_factors(spark, months, factors):
    rows = [{"send_ts": D(2024, m, 5), "incremental_revenue": 10.0} for m in range(1, months + 1)]
    got = trends.monthly_vs_forecast(offers_df(spark, rows)).orderBy("month").collect()
    assert [round(r["forecast"] / r["actual"], 6) for r in got] == factors


def test_weekly_trend_fills_empty_weeks(spark):
    rows = [{"send_ts": D(2024, 1, 7, 23), "redeemed": 1}, {"send_ts": D(2024, 1, 15), "redeemed": 0}]
    got = trends.rate_trend(offers_df(spark, rows), "week").orderBy("week_end").collect()
    assert [r["week_end"] for r in got] == [dt.date(2024, 1, 7), dt.date(2024, 1, 14), dt.date(2024, 1, 21)]
    assert got[1]["offers"] == 0 and got[1]["redemption_rate"] is None


def test_monthly_trend_labels_month_ends(spark):
    rows = [{"send_ts": D(2024, 2, 10)}, {"send_ts": D(2024, 4, 10)}]
    got = trends.rate_trend(offers_df(spark, rows), "month").orderBy("month_end").collect()
    assert [r["month_end"] for r in got] == [dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)]
    assert got[1]["offers"] == 0


def test_title_summary_skips_null_first_subcategory_and_ties_sort_by_title(spark):
    rows = [{"offer_title": "B", "subcategory": None, "redeemed": 1},
            {"offer_title": "B", "subcategory": "Bakery", "redeemed": 0},
            {"offer_title": "A", "subcategory": "Snacks", "redeemed": 1},
            {"offer_title": "A", "subcategory": "Snacks", "redeemed": 0}]
    offers = offers_df(spark, rows)
    summary = {r["offer_title"]: r for r in rankings.offer_summary(offers).collect()}
    assert summary["B"]["subcategory"] == "Bakery"
    top = rankings.top_offers(offers, 10).collect()
    assert [(r["rank"], r["offer_title"]) for r in top] == [(1, "A"), (2, "B")]


def test_never_redeemed_group_has_null_roi(spark):
    rows = [{"segment": "S", "subcategory": "X", "offer_type": "T", "redeemed": 0, "incremental_revenue": 0.0,
             "reward_usd": 2.0},
            {"offer_id": "OF9", "segment": "S", "subcategory": "X", "offer_type": "T", "redeemed": 1,
             "incremental_revenue": 4.0, "reward_usd": 4.0}]
    got = {r["offer_id"]: r for r in roi.offer_roi(offers_df(spark, rows)).collect()}
    assert got["OF1"]["base_roi"] is None
    assert math.isclose(got["OF9"]["base_roi"], 4.0 / (1.0 * 3.0))


def _baseline_rows(spark, rows):
    return spark.createDataFrame(rows, "scenario_id long, generosity int, coverage int, rate0 double, reward double, "
                                       "customers long, incr double, penalty double, boost double")


def test_worked_scoring_examples(spark):
    # rate0 0.25, 1,000 customers, reward 2 and coverage 30, with boost and penalty given directly.
    cases = [(30, 0.0, 0.0, 0.389761, 116.9283, 701.5701, 233.8567, 251.5701, 467.7134, 1.075745),
             (30, 0.05, 0.0, 0.439761, 131.9283, 791.5701, 263.8567, 341.5701, 527.7134, 1.294529),
             (40, 0.05, 0.05, 0.409621, 122.8862, 737.3173, 258.0610, 287.3173, 479.2562, 1.113369),
             (10, 0.0, 0.1, 0.215936, 64.7808, 388.6848, 142.5178, -61.3152, 246.1670, -0.430229),
             (60, 0.0, 0.2, 0.231856, 69.5569, 417.3415, 166.9366, -32.6585, 250.4049, -0.195634)]
    df = _baseline_rows(spark, [(i, g, 30, 0.25, 2.0, 1000, 1.0, p, b) for i, (g, b, p, *_) in enumerate(cases)])
    got = {r["scenario_id"]: r for r in scenarios.score(df).collect()}
    for i, (_, _, _, rate, red, rev, cost, inc, profit, roi_) in enumerate(cases):
        r = got[i]
        for name, want in [("rate", rate), ("redemptions", red), ("revenue", rev), ("cost", cost),
                           ("incremental", inc), ("profit", profit), ("roi", roi_)]:
            assert math.isclose(r[name], want, rel_tol=1e-5, abs_tol=1e-4), (i, name, r[name], want)


def test_rate_clamps_and_missing_history(spark):
    df = _baseline_rows(spark, [(1, 5, 30, 0.0, 2.0, 100, 1.0, 0.2, 0.0), (2, 100, 30, 0.95, 2.0, 100, 1.0, 0.0, 0.0),
                                (3, 50, 30, None, None, 0, None, 0.0, 0.0)])
    got = {r["scenario_id"]: r for r in scenarios.score(df).collect()}
    assert got[1]["rate"] == 0.01 and got[2]["rate"] == 1.0
    assert got[3]["rate"] is None and got[3]["roi"] is None


def test_insight_signals(spark):
    texts = ["Too low to move this segment", "30–45% is the optimal range", "Steady response expected",
             "Ineffective beyond 20–30%", "Avoid: good volume but no margin", "20–30% works", "Ideal 20–30%",
             "20%–30%", "20-30%", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    penalty, boost = text.insight_penalty_boost("s")
    low, high = text.ideal_range("s")
    got = df.select(penalty.alias("p"), boost.alias("b"), low.alias("lo"), high.alias("hi")).collect()
    assert [(r["p"], r["b"]) for r in got[:5]] == [(0.1, 0.0), (0.0, 0.05), (0.0, 0.0), (0.0, 0.05), (0.2, 0.0)]
    assert [(r["lo"], r["hi"]) for r in got] == [(None, None), (30, 45), (None, None), (None, None), (None, None),
                                                (20, 30), (None, None), (None, None), (None, None), (None, None)]
    assert (got[-1]["p"], got[-1]["b"]) == (0.0, 0.0)


def test_inflection_of_an_unconstrained_cell(spark):
    cells = spark.createDataFrame([("X", "S", "T", 0.25, 2.0, 1000)],
                                  "subcategory string, segment string, offer_type string, rate0 double, reward double, customers long")
    no_constraints = spark.createDataFrame([], "constraint_id long, subcategory string, segment string, offer_type string, "
                                               "level double, penalty double, boost double, ideal_low int, ideal_high int, insight string")
    aliases = spark.createDataFrame([("X", "X")], "subcategory string, constraint_subcategory string")
    curve = scenarios.response_curve(cells, no_constraints, aliases, 30)
    point = scenarios.inflection_points(curve, 0.2).first()
    assert point["inflection_generosity"] == 35
    assert math.isclose(point["rate_pct"], 40.0681, abs_tol=1e-4)


def _qc_rows(spark, values):
    cols = quality.QC_METRICS
    rows = [(dt.date(2024, 1, 1), j, 10, 5, *v) for j, v in values]
    return spark.createDataFrame(rows, "date date, journey string, offers_sent long, unique_customers long, "
                                       + ", ".join(f"{c} double" for c in cols))


def test_status_thresholds_and_inverted_errors(spark):
    qc = _qc_rows(spark, [("Early Life", [100.0] * 6 + [0.0, 100.0]), ("In-Life", [90.0] * 8), ("Lapsed", [70.0] * 8)])
    scores = {r["journey"]: r for r in quality.qc_journey_scores(qc).collect()}
    assert scores["Early Life"]["score"] == 87.5 and scores["Early Life"]["status"] == "Can Be Reviewed"
    assert scores["In-Life"]["status"] == "Can Be Reviewed" and scores["Lapsed"]["status"] == "Needs Attention"
    inverted = {r["journey"]: r for r in quality.qc_journey_scores(qc, invert_errors=True).collect()}
    assert inverted["Early Life"]["score"] == 100.0
    chosen = {r["journey"]: r for r in quality.qc_journey_scores(qc, journeys=("Lapsed",)).collect()}
    assert chosen["Early Life"]["status"] == "No Data" and chosen["Early Life"]["score"] is None
    status = {r["metric"]: r["status"] for r in quality.qc_metric_status(_qc_rows(spark, [("In-Life", [90.0] * 8)])).collect()}
    assert set(status.values()) == {"Review Suggested"}
    status70 = {r["metric"]: r["status"] for r in quality.qc_metric_status(_qc_rows(spark, [("In-Life", [70.0] * 8)])).collect()}
    assert set(status70.values()) == {"Urgent Attention"}


def test_labels_and_formats(spark):
    df = spark.createDataFrame([(D(2024, 1, 5), 12.25, 12345.0, "North_East")],
                               "ts timestamp_ntz, p double, n double, region string")
    row = df.select(period_label("ts", "month").alias("m"), period_label("ts", "week").alias("w"),
                    period_label("ts", "month_name").alias("mn"), text.signed_pct("p").alias("sp"),
                    text.thousands("n").alias("t"), text.compact_count("n").alias("c")).first()
    assert (row["m"], row["w"], row["mn"]) == ("2024-01", "Jan 05", "Jan")
    assert row["sp"] == "+12.2%" and row["t"] == "12,345" and row["c"] == "12K"
    labelled = enrich.with_display_labels(df.select("region"), ["region"], {"region": "Region"}).first()
    assert labelled["Region"] == "North East"


def test_headline_tiles(spark):
    """1,500 offers, a third redeemed in the second of two months."""
    rows = [(i, D(2024, 1 + i % 2, 5), 1, int(i % 3 == 0 and i % 2), 2.5) for i in range(1500)]
    offers = spark.createDataFrame(rows, "send_id long, send_ts timestamp_ntz, activated int, redeemed int, incremental_revenue double").selectExpr(
        "*", "0 as visited", "'c' as customer_id", "send_ts as start_ts", "send_ts as redeem_ts")
    assert [(r.tile, r.text) for r in headline_tiles(offers).orderBy("position").collect()] == [
        ("Offers sent", "2K"), ("Offers activated", "2K"), ("Offers redeemed", "250"), ("Activation rate", "100.0%"), ("Redemption rate", "16.7%"),
        ("Incremental revenue", "$3,750"), ("Revenue against forecast", "+11.1% in Feb")]
    assert {r.tile: r.text for r in headline_tiles(offers.limit(0)).collect()}["Redemption rate"] is None
