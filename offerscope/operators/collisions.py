"""Which of a customer's overlapping offers to keep, so that none collide and most expected revenue remains."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.operators.responses import GUEST_CARD
from offerscope.operators.scenarios import CELL


class _Customer:
    """Picks the best collision-free offers while they come in by start time.

    ``free`` is the best choice among offers that have ended, as (value, number of offers, chain of offers);
    ``open`` holds the best choice that ends with each offer still running. Once nothing runs, the choice is settled.
    """

    def __init__(self):
        self.free, self.open, self.held = (0.0, 0, None), [], []

    def add(self, offer: tuple, start: int, end: int | None, value: float) -> Iterator[tuple]:
        """Take in the next offer; gives earlier offers, with whether they are kept, when nothing runs any more."""
        while self.open and self.open[0][0] < start:
            ended = heapq.heappop(self.open)[2]
            self.free = max(self.free, ended, key=lambda choice: choice[:2])
        if not self.open:
            yield from self.settle()
        total, count, chain = self.free
        best = (total + value, count + 1, (len(self.held), chain))
        heapq.heappush(self.open, (end if end is not None else start - 1, len(self.held), best))
        self.held.append(offer)

    def settle(self) -> Iterator[tuple]:
        """Every offer held, with whether it is kept."""
        kept, chain = set(), max([self.free, *(choice for _, _, choice in self.open)], key=lambda choice: choice[:2])[2]
        while chain:
            kept.add(chain[0])
            chain = chain[1]
        for i, offer in enumerate(self.held):
            yield (*offer, i in kept)
        self.free, self.open, self.held = (0.0, 0, None), [], []


def _resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["send_id", "customer_id", "value", "kept"]
    types = [pa.int64(), pa.string(), pa.float64(), pa.bool_()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    customer, state, rows = None, _Customer(), []
    for part in batches:
        for send_id, who, value, start, end in zip(*(c.to_pylist() for c in part.columns)):
            if who != customer:
                rows += state.settle()
                customer = who
            rows += state.add((send_id, who, value), start, end, value)
        if rows:
            yield batch(rows)
            rows = []
    rows = list(state.settle())
    if rows:
        yield batch(rows)


def collision_free(offers: DataFrame, baselines: DataFrame, guest_card: str | None = GUEST_CARD) -> DataFrame:
    """``send_id``, ``customer_id``, expected ``value`` and ``kept`` for every offer record.

    Two offers of a customer collide when the one that starts earlier ends at or after the other's start. Of all choices
    without collisions the kept offers have the highest total value, then the most offers, so every offer left out
    collides with a kept one. An offer's value is the mean revenue of its cell in ``baselines``, but at least 0. Offers
    without a start and those of the shared guest card collide with none.

    Offers are sorted by customer and start, and a task holds only those that overlap one another.
    """
    worth = baselines.select(*CELL, F.greatest(F.coalesce("incr", F.lit(0.0)), F.lit(0.0)).alias("worth"))
    valued = offers.dropDuplicates(["send_id"]).join(worth, CELL, "left").select(
        "send_id", "customer_id", F.coalesce("worth", F.lit(0.0)).alias("value"), *[
            F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c)).alias(c) for c in ("start_ts", "end_ts")])
    alone = F.col("start_ts").isNull() | F.col("customer_id").eqNullSafe(guest_card)
    order = ["customer_id", "start_ts", "send_id"]
    found = valued.where(~alone).repartition("customer_id").sortWithinPartitions(*order).mapInArrow(
        _resolved, "send_id long, customer_id string, value double, kept boolean")
    return found.unionByName(valued.where(alone).select("send_id", "customer_id", "value", F.lit(True).alias("kept")))
