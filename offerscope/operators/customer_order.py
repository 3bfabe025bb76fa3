"""Per-customer ordered features that stay balanced when one customer holds a large share of rows.

Most customers have few offers, so one window partition holds all of a customer's. Those of busy
ones are cut into chunks that follow their order: by start time and a range of send ids, or by the
minute sent. Windows run within a chunk, and what earlier chunks contribute comes from one summary
row per chunk, carried forward per customer. A shared card with a large share of all offers is
therefore spread over many tasks, even if all its offers start on one day.

Exact repeats of a row (same ``send_id``) are never "earlier" than each other: values that
look back past the current row are taken from the first copy of each ``(order key, send_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Send ids that offers with one start time may span before they are cut into another chunk, and
# offers that a customer may have before they are cut at all.
CHUNK_SENDS = 1_000_000
# At most so many customers are busy, however large the history is, so their ids can be broadcast.
MOST_BUSY = 100_000


def _busy_customers(offers: DataFrame) -> DataFrame:
    """Customers with more than ``CHUNK_SENDS`` offers and more than one in ``MOST_BUSY`` of all."""
    counts = offers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_all"))
    busy = counts.where(F.col("_n") > CHUNK_SENDS).join(F.broadcast(total), F.col("_n") * MOST_BUSY > F.col("_all"))
    return F.broadcast(busy.select("customer_id", F.lit(True).alias("_busy")))


def _first_copy(w, key: str) -> Column:
    """True unless the row before has the same place in the order, ``key`` and ``send_id``."""
    same = F.lag("send_id", 1).over(w).eqNullSafe(F.col("send_id")) & F.lag(key, 1).over(w).eqNullSafe(F.col(key))
    return (F.row_number().over(w) == 1) | ~same


def with_earlier_overlap(offers: DataFrame, carry: DataFrame | None = None) -> DataFrame:
    """Adds ``collision`` and ``collision_redeemed_together``.

    ``collision``: an earlier offer of the same customer (strictly smaller ``(start_ts, send_id)``,
    non-NULL start) ends at or after this row's ``start_ts``. ``collision_redeemed_together``:
    this row is redeemed and such an overlapping earlier offer was redeemed as well. Rows with
    a NULL ``start_ts`` never collide and are nobody's earlier offer.

    ``carry`` (``customer_id``, ``carry_end``, ``carry_red_end``) stands for earlier offers that
    are not in ``offers``: the latest end, and latest end of a redeemed offer, among offers of
    the customer that start before every row of ``offers``.
    """
    chunk = ["customer_id", "_start", "_range"]
    busy = _busy_customers(offers)
    cut = {"_start": F.when(F.col("_busy"), F.col("start_ts")),
           "_range": F.when(F.col("_busy"), F.floor(F.col("send_id") / CHUNK_SENDS))}
    ranged = offers.join(busy, "customer_id", "left").withColumns(cut)

    end = F.when(F.col("start_ts").isNotNull(), F.col("end_ts"))
    red_end = F.when(F.col("redeemed") == 1, end)
    chunks = offers.where(F.col("start_ts").isNotNull()).join(busy, "customer_id").withColumns(cut).groupBy(*chunk).agg(
        F.max("end_ts").alias("_d_end"), F.max(red_end).alias("_d_red_end"))
    before = Window.partitionBy("customer_id").orderBy("_start", "_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*chunk, F.max("_d_end").over(before).alias("_p_end"),
                            F.max("_d_red_end").over(before).alias("_p_red_end"))

    w = Window.partitionBy(*chunk).orderBy("start_ts", "send_id")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step1 = ranged.withColumns({
        "_first": _first_copy(w, "start_ts"),
        "_m": F.max(end).over(prior),
        "_m_red": F.max(red_end).over(prior),
    })
    step2 = step1.withColumns({
        "_w_end": F.max(F.when(F.col("_first"), F.col("_m"))).over(upto),
        "_w_red_end": F.max(F.when(F.col("_first"), F.col("_m_red"))).over(upto),
    })
    joined = step2.join(carried, chunk, "left")
    latest_end = F.greatest(F.col("_w_end"), F.col("_p_end"))
    latest_red_end = F.greatest(F.col("_w_red_end"), F.col("_p_red_end"))
    if carry is not None:
        joined = joined.join(carry.select("customer_id", "carry_end", "carry_red_end"), "customer_id", "left")
        latest_end = F.greatest(latest_end, F.col("carry_end"))
        latest_red_end = F.greatest(latest_red_end, F.col("carry_red_end"))
    collision = F.coalesce(latest_end >= F.col("start_ts"), F.lit(False))
    together = F.coalesce((F.col("redeemed") == 1) & (latest_red_end >= F.col("start_ts")), F.lit(False))
    flagged = joined.withColumns({"collision": collision, "collision_redeemed_together": together})
    return flagged.select(*offers.columns, "collision", "collision_redeemed_together")


def with_previous_offer(offers: DataFrame, cols: list[str], source: DataFrame | None = None) -> DataFrame:
    """Adds ``prev_<col>`` for each of ``cols`` (and always ``prev_send_ts``) from the customer's
    previous offer: the row with the next smaller ``(send_ts, send_id)``. Rows with a NULL
    ``send_ts`` are dropped, since they have no place in the order.

    ``source`` holds the same offers as ``offers`` (at least the customer, ordering and
    ``cols`` columns); the summaries are taken from it, so that when ``offers`` is an
    expensive derived table only its cheap origin is read a second time.
    """
    cols = ["send_ts"] + [c for c in cols if c != "send_ts"]
    origin = (offers if source is None else source).where(F.col("send_ts").isNotNull())
    busy = _busy_customers(origin)
    minute = F.unix_date(F.to_date("send_ts")) * 1440 + F.hour("send_ts") * 60 + F.minute("send_ts")
    dated = offers.where(F.col("send_ts").isNotNull()).join(busy, "customer_id", "left").withColumn("_minute", F.when(F.col("_busy"), minute))
    payload = F.struct(*[F.col(c).alias(c) for c in cols])

    minutes = (origin.join(busy, "customer_id").withColumn("_minute", minute).groupBy("customer_id", "_minute")
               .agg(F.max_by(payload, F.struct("send_ts", "send_id")).alias("_last")))
    by_minute = Window.partitionBy("customer_id").orderBy("_minute")
    carried = minutes.select("customer_id", "_minute", F.lag("_last", 1).over(by_minute).alias("_p_last"))

    w = Window.partitionBy("customer_id", "_minute").orderBy("send_ts", "send_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step1 = dated.withColumns({"_first": _first_copy(w, "send_ts"), "_lag": F.lag(payload, 1).over(w)})
    step2 = step1.withColumn("_w_prev", F.last(F.when(F.col("_first"), F.col("_lag")), ignorenulls=True).over(upto))
    joined = step2.join(carried, ["customer_id", "_minute"], "left")
    prev = F.coalesce(F.col("_w_prev"), F.col("_p_last"))
    out = joined.withColumn("_prev", prev)
    return out.select(*offers.columns, *[F.col("_prev")[c].alias(f"prev_{c}") for c in cols])
