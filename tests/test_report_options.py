"""Reports over a date window, slicers, a supplied forecast and a CSV export."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from offerscope.operators import kpis
from offerscope.operators.filters import filter_dates, slice_offers
from offerscope.plans import reports
from offerscope.sources.csv import OFFER_EXPORT_COLUMNS
from offerscope.sources.tables import read_offer_history
from tests.frames import assert_same_rows

JOBS = [f for name, f in inspect.getmembers(reports, inspect.isfunction) if f.__module__ == reports.__name__ and not name.startswith("_")]


@pytest.fixture
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_every_report_takes_a_window_and_slicers(spark, root, job):
    plan = job(spark, root, start="2023-06-01", end="2023-12-31", region="North")._jdf.queryExecution().optimizedPlan().toString()
    assert "2023-06-01" in plan and "2024-01-01" in plan and "North" in plan


def test_selected_funnel_equals_the_filtered_history(spark, root):
    offers = slice_offers(filter_dates(read_offer_history(spark, root), "2023-06-01", "2023-12-31"), region="North", segment=None)
    got = reports.offer_funnel(spark, root, start="2023-06-01", end="2023-12-31", region="North").toPandas()
    assert_same_rows(got, kpis.funnel(offers).toPandas())


def test_report_from_a_csv_export(spark, root):
    path = tempfile.mkdtemp(prefix="offerscope-csv-") + "/export.csv"
    named = read_offer_history(spark, root).selectExpr(*[f"cast({own} as string) as {name}" for name, own in OFFER_EXPORT_COLUMNS.items()])
    named.write.option("header", True).option("escape", '"').csv(path)
    assert_same_rows(reports.performance_by_region(spark, path).toPandas(), reports.performance_by_region(spark, root).toPandas())


def test_a_supplied_forecast_is_compared(spark, root):
    forecast = spark.createDataFrame([("2023-03", 50.0)], "month string, forecast double")
    rows = {r.month: r for r in reports.monthly_vs_forecast(spark, root, forecast).collect()}
    assert rows["2023-03"].forecast == 50.0


def test_exports_with_line_breaks_in_titles(spark, tmp_path):
    """Read whole with ``multi_line``; without it, half a record is an error and not a row."""
    values = {"Offer_Title": '"Two\nlines"', "Offer_Type": "Discount", "Redeemed": "1"}
    path = tmp_path / "offers.csv"
    path.write_text(",".join(values) + "\n" + ",".join(values.values()) + "\n")
    rows = reports.performance_by_offer_type(spark, str(path), multi_line=True).collect()
    assert [(r.offer_type, r.offers, r.redeemed) for r in rows] == [("Discount", 1, 1)]
    with pytest.raises(Exception, match="MALFORMED"):
        reports.performance_by_offer_type(spark, str(path)).collect()
