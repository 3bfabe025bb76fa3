"""How and when customers respond: companions of an offer, time to redemption, and how certain a rate is.

One shared guest card stands for many people, so where single customers matter it is left out or its offers
count as sent to different people.
"""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.functions.dates import elapsed_days
from offerscope.functions.numeric import pct
from offerscope.operators.kpis import SLICER_DIMENSIONS

GUEST_CARD = "C0000000000"
# Titles of one customer that a task pairs with that customer's other titles.
CHUNK_TITLES = 256
RESAMPLES = 2000


def offer_companions(offers: DataFrame, k: int = 5, guest_card: str | None = GUEST_CARD) -> DataFrame:
    """For each title, the ``k`` titles that its redeemers redeem too, by the share of redeemers of either who redeemed both.

    Titles travel as 64-bit hashes until the pairs are counted. The titles of a customer are cut into chunks that
    each meet all of them, so a customer with very many titles is spread over tasks.
    """
    redeemed = offers.where((F.col("redeemed") == 1) & F.col("offer_title").isNotNull() & ~F.col("customer_id").eqNullSafe(guest_card))
    held = redeemed.select("customer_id", "offer_title", F.xxhash64("offer_title").alias("title"))
    each = held.groupBy("customer_id", "title").agg(F.first("offer_title").alias("offer_title"))
    titles = each.groupBy("title").agg(F.first("offer_title").alias("offer_title"), F.count("*").alias("customers"))
    chunks = each.groupBy("customer_id").agg(F.ceil(F.count("*") / CHUNK_TITLES).cast("int").alias("chunks")).where("chunks is not null")
    mine = each.select("customer_id", "title").join(chunks, "customer_id")
    left = mine.select("customer_id", F.col("title").alias("a"), F.pmod("title", "chunks").cast("int").alias("chunk"))
    right = mine.select("customer_id", F.col("title").alias("b"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    pairs = left.join(right, ["customer_id", "chunk"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("both"))
    ways = pairs.select("both", F.inline(F.array(F.struct(F.col("a").alias("title"), F.col("b").alias("other")), F.struct(F.col("b").alias("title"), F.col("a").alias("other")))))
    named = ways.join(titles, "title").join(titles.select(F.col("title").alias("other"), F.col("offer_title").alias("companion"), F.col("customers").alias("others")), "other")
    named = named.withColumn("similarity", F.col("both") / (F.col("customers") + F.col("others") - F.col("both")))
    rank = F.row_number().over(Window.partitionBy("title").orderBy(F.desc("similarity"), F.desc("both"), "companion"))
    return named.withColumn("rank", rank).where(F.col("rank") <= k).select("offer_title", "rank", "companion", "both", "similarity")


def time_to_redemption(offers: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Share of offers redeemed by each day since their start, per duration and offer type (product-limit estimate).

    ``as_of``, the latest send time by default, is how far redemptions are known. An offer that is still open then
    counts as at risk up to that day only, so it is neither a redemption nor a refusal.
    """
    if as_of is None:
        known = offers.crossJoin(offers.agg(F.max("send_ts").alias("as_of")))  # a single row
    else:
        known = offers.withColumn("as_of", F.lit(str(as_of)).cast("timestamp_ntz"))
    group = ["duration_type", "offer_type"]
    counted = known.where(F.expr("redeemed is not null and end_ts is not null and duration_type is not null and offer_type is not null "
                                 "and start_ts <= as_of and not (redeemed = 1 and redeem_ts is null)"))
    done = (F.col("redeemed") == 1) & (F.col("redeem_ts") <= F.col("as_of"))
    last = F.when(done, F.greatest(elapsed_days("start_ts", "redeem_ts"), F.lit(0))).when(
        F.col("end_ts") > F.col("as_of"), elapsed_days("start_ts", "as_of")).otherwise(F.lit(np.iinfo(np.int64).max))
    days = counted.groupBy(*group, last.alias("day")).agg(F.count_if(done).alias("redeemed"), F.count("*").alias("rows"))
    later = Window.partitionBy(*group).orderBy(F.desc("day"))
    so_far = Window.partitionBy(*group).orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("rows").over(later))
    left = F.product(1 - F.col("redeemed") / F.col("at_risk")).over(so_far)
    return at_risk.withColumn("redeemed_share", 1 - left).where("redeemed > 0").select(*group, "day", "at_risk", "redeemed", "redeemed_share")


def _by_value(columns: list[Column]) -> Column:
    """One row per slicer dimension, with ``columns``."""
    return F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), *columns) for d in SLICER_DIMENSIONS]))


def redemption_rate_ranges(offers: DataFrame, guest_card: str | None = GUEST_CARD, resamples: int = RESAMPLES) -> DataFrame:
    """Redemption rate of every slicer value, with the range that holds 95% of the rates if its customers were drawn anew.

    Customers with the same numbers of offers and redemptions are alike in such a draw. So only their number is kept,
    and a draw picks how many of each kind come up: its cost depends on the kinds, not on the customers.
    """
    flags = offers.select("customer_id", *SLICER_DIMENSIONS, F.coalesce("redeemed", F.lit(0)).alias("redeemed"))
    guest = F.col("customer_id").eqNullSafe(guest_card) if guest_card is not None else F.lit(False)
    long = flags.withColumn("guest", guest).select(_by_value([F.col("customer_id"), F.col("guest"), F.col("redeemed").cast("long").alias("redeemed")])).where("value is not null")
    key = ["dimension", "value"]
    people = long.where("not guest").groupBy(*key, "customer_id").agg(F.count("*").alias("offers"), F.sum("redeemed").alias("redeemed"))
    kinds = people.groupBy(*key, "offers", "redeemed").agg(F.count("*").alias("people")).unionByName(
        long.where("guest").groupBy(*key, "redeemed").agg(F.count("*").alias("people")).withColumn("offers", F.lit(1).cast("long")))
    kinds = kinds.groupBy(*key, "offers", "redeemed").agg(F.sum("people").alias("people"))

    def drawn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["offers", "redeemed"])
        n, r, people = (rows[c].to_numpy() for c in ("offers", "redeemed", "people"))
        rng, rates = np.random.default_rng(zlib.crc32("\n".join(rows[key].iloc[0]).encode())), []
        step = max(1, 2_000_000 // len(rows))
        for start in range(0, resamples, step):
            picks = rng.multinomial(people.sum(), people / people.sum(), min(step, resamples - start))
            rates.append(100.0 * (picks @ r) / (picks @ n))
        total, hits = int(people @ n), int(people @ r)
        low, high = np.quantile(np.concatenate(rates), [0.025, 0.975])
        rate = hits / total * 100.0
        return pd.DataFrame({"dimension": rows.dimension.iloc[:1], "value": rows.value.iloc[:1], "offers": total, "redeemed": hits,
                             "low": min(low, rate), "high": max(high, rate)})

    found = kinds.groupBy(*key).applyInPandas(drawn, "dimension string, value string, offers long, redeemed long, low double, high double")
    rate = pct("redeemed", "offers")
    return found.select(*key, "offers", "redeemed", rate.alias("rate"), F.least("low", rate).alias("low"), F.greatest("high", rate).alias("high"))
