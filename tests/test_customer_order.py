"""Overlaps and previous offers of one customer with very many offers, against a direct count."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from offerscope.operators import customer_order

SCHEMA = "customer_id string, send_id long, send_ts timestamp_ntz, start_ts timestamp_ntz, end_ts timestamp_ntz, redeemed int"


def _offers():
    """Invented offers: most start on the same day, some have no dates, some rows are repeated."""
    rng, rows = random.Random(1), []
    day = dt.datetime(2024, 3, 31)
    for i in range(300):
        start = rng.choice([day, day, day, day + dt.timedelta(days=rng.randrange(1, 9)), None])
        end = start and rng.choice([start + dt.timedelta(days=rng.randrange(-3, 3)), None])
        sent = rng.choice([None, day + dt.timedelta(minutes=rng.randrange(200), seconds=rng.randrange(60))])
        rows += [(rng.choice(["card", "card", "card", "a"]), i, sent, start, end, rng.choice([0, 1, None]))] * rng.choice([1, 1, 2])
    return rows


@pytest.fixture(params=[10, 200, 1_000_000], ids=["all cut", "one cut", "none cut"])
def offers(spark, monkeypatch, request):
    monkeypatch.setattr(customer_order, "CHUNK_SENDS", request.param)
    return spark.createDataFrame(_offers(), SCHEMA)


def test_overlaps_across_chunks(offers):
    rows = _offers()
    got = sorted((r.send_id, r.collision, r.collision_redeemed_together) for r in customer_order.with_earlier_overlap(offers).collect())
    expected = []
    for customer, send, _, start, _, redeemed in rows:
        earlier = [] if start is None else [r for r in rows if r[0] == customer and r[3] and (r[3], r[1]) < (start, send) and r[4] and r[4] >= start]
        expected.append((send, bool(earlier), redeemed == 1 and any(r[5] == 1 for r in earlier)))
    assert got == sorted(expected)


def test_previous_offer_across_chunks(offers):
    rows = _offers()
    got = sorted((r.send_id, str(r.prev_send_ts), str(r.prev_redeemed)) for r in customer_order.with_previous_offer(offers, ["redeemed"]).collect())
    expected = []
    for customer, send, sent, *_ in rows:
        if sent is not None:
            earlier = [r for r in rows if r[0] == customer and r[2] and (r[2], r[1]) < (sent, send)]
            last = max(earlier, key=lambda r: (r[2], r[1]), default=(None,) * 6)
            expected.append((send, str(last[2]), str(last[5])))
    assert got == sorted(expected)


def test_one_customer_and_start_date_use_several_window_partitions(offers):
    plan = customer_order.with_earlier_overlap(offers)._jdf.queryExecution().optimizedPlan().toString()
    assert "[customer_id" in plan and "_range" in plan.split("Window")[1]
    assert offers.where("customer_id = 'card' and start_ts = timestamp_ntz'2024-03-31'").selectExpr("floor(send_id / 10)").distinct().count() > 5
