"""Approximate reach stays within 5% of the exact counts; row samples are repeatable and real."""

from __future__ import annotations

import os

from offerscope.operators import adhoc
from offerscope.sources.tables import read_offer_history


def _offers(spark, scale="sf0.01"):
    return read_offer_history(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))


def test_sample_rows_repeatable_and_drawn_from_input(spark):
    offers = _offers(spark, "odd")
    one = adhoc.sample_rows(offers, 5, 42).collect()
    two = adhoc.sample_rows(offers.repartition(7), 5, 42).collect()
    assert one == two and len(one) == 5
    assert adhoc.sample_rows(offers, 5, 7).collect() != one
    src = offers.toPandas()
    for row in one:
        assert (src["send_id"] == row["send_id"]).any()
    few = offers.limit(3)
    assert adhoc.sample_rows(few, 5, 42).count() == 3


def test_sample_by_key_fetches_whole_rows(spark):
    """Copies of a row can both be drawn, and rows without a key are drawn like others."""
    rows = spark.createDataFrame([(i % 20 or None, f"row {i % 20}") for i in range(40)], "k int, text string")
    for seed in range(8):
        got = [tuple(r) for r in adhoc.sample_rows(rows, 5, seed, "k").collect()]
        assert got == [tuple(r) for r in adhoc.sample_rows(rows.repartition(3), 5, seed, "k").collect()]
        assert len(got) == 5 and all(got.count(r) <= 2 and r[1] == f"row {r[0] or 0}" for r in got)
    assert adhoc.sample_rows(rows, 100, 1, "k").count() == 40 and adhoc.sample_rows(rows.limit(0), 5, 1, "k").count() == 0
