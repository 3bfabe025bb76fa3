"""Ad-hoc question specs and reshaping helpers against pandas computations of the same rows."""

from __future__ import annotations

import os

import pandas as pd

from offerscope.operators import adhoc, roi
from offerscope.operators.adhoc import Measure, QuerySpec
from offerscope.sources.tables import read_offer_history
from tests.frames import assert_same_rows


def _offers(spark):
    return read_offer_history(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_weekly_grouped_spec_matches_pandas(spark):
    offers = _offers(spark)
    spec = QuerySpec(x="week", group="offer_type", filters={"segment": ["Commuter", "Student"]},
                     measures=(Measure("redemptions", "sum", "redeemed"), Measure("roi", "mean", "roi")),
                     order_by="redemptions", descending=True, limit=15)
    got = adhoc.run_query(roi.enrich_with_roi(offers), spec).toPandas()
    pdf = roi.enrich_with_roi(offers).toPandas()
    pdf = pdf[pdf["segment"].isin(["Commuter", "Student"]) & pdf["send_ts"].notna() & pdf["offer_type"].notna()]
    pdf["week"] = (pdf["send_ts"].dt.normalize() - pd.to_timedelta(pdf["send_ts"].dt.weekday, unit="D")).dt.date
    want = (pdf.groupby(["week", "offer_type"]).agg(redemptions=("redeemed", "sum"), roi=("base_roi", "mean"))
            .reset_index())
    want = want.sort_values(["redemptions", "week", "offer_type"], ascending=[False, True, True]).head(15)
    assert list(got["redemptions"]) == [int(x) for x in want["redemptions"]]
    assert_same_rows(got, want[list(got.columns)].astype({"redemptions": "int64"}), rel=1e-9)
