"""Jobs that store tables: stored roll-ups agree with the direct reports."""

from __future__ import annotations

import os
from offerscope.plans import runs
from offerscope.plans.storage import output_path, read_latest, write_table
from offerscope.sources.tables import read_offer_history
from offerscope.operators.filters import filter_dates


def test_roi_enrichment_keeps_every_row(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = runs.roi_enrichment_run(spark, root)
    assert out.count() == read_offer_history(spark, root).count()


def test_an_earlier_result_stays_readable_after_a_rerun(spark):
    path = output_path(spark, "rerun", "somewhere", "numbers")
    first = write_table(spark.range(3), path)
    second = write_table(spark.range(5), path)
    assert (first.count(), second.count(), read_latest(spark, path).count()) == (3, 5, 5)
    assert read_latest(spark, f"{path}-none") is None


def test_tables_of_other_inputs_and_options_have_other_places(spark):
    places = [output_path(spark, "job", root, "t", **options) for root, options in
              [("s3://a/b", {}), ("s3://a/b/", {}), ("s3://a/c", {}), ("s3://a/b", {"region": "North"}), ("s3://a/b", {"region": None})]]
    assert places[0] == places[1] == places[4] and len(set(places)) == 3


def test_panels_multiply_a_bounded_number_of_cells_in_a_task(spark, monkeypatch):
    from offerscope.operators import slicer_panels

    cells = slicer_panels.offer_cells(read_offer_history(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    monkeypatch.setattr(slicer_panels, "TASK_CELLS", 100)
    plan = slicer_panels.all_panels(cells)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [offer_id" in plan and f", {-(-cells.count() // 100)}" in plan
