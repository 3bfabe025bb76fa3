"""Physical-plan properties: column pruning and filter pushdown reach the Parquet scan, and no
row-at-a-time Python runs in the reports."""

from __future__ import annotations

import os

import pytest

from offerscope.operators import filters, kpis
from offerscope.plans import quality, reports
from offerscope.sources.tables import read_offer_history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_narrow_report_reads_only_its_columns(spark):
    plan = _plan(reports.performance_by_region(spark, _root()))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "region" in schema and "redeemed" in schema
    assert "offer_title" not in schema and "customer_id" not in schema


def test_date_window_is_pushed_to_the_scan(spark):
    offers = filters.filter_dates(read_offer_history(spark, _root()), "2024-01-01", "2024-03-31")
    plan = _plan(kpis.funnel(offers))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "send_ts" in pushed and "GreaterThanOrEqual" in pushed and "LessThan" in pushed


@pytest.mark.parametrize("job", [reports.offer_summary, reports.all_dimension_breakdowns, reports.offer_ratings,
                                 quality.offer_flags, quality.qc_daily, quality.journey_migration,
                                 ])
def test_reports_run_without_row_at_a_time_python(spark, job):
    plan = _plan(job(spark, _root()))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quality_windows_are_partitioned_by_customer(spark):
    plan = _plan(quality.offer_flags(spark, _root()))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("customer_id" in line for line in windows)
