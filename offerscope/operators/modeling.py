"""Models learned from the offer history: response elasticity per cell, redemption
propensity per offer, and a next-best-offer recommendation per customer.

The offer history records rewards in dollars, not generosity percentages. An offer's
generosity is taken as its reward relative to the most generous offer of its cell, in
5-point levels from 5 to 100; the response curve is fitted against those levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.functions.text import canonical_name
from offerscope.operators.scenarios import CELL, DEFAULT_MODEL, ResponseModel, match_constraints, score

# Elasticities tried by the curve fit: 0.005, 0.010, … 0.300, then 5% more each time up to 2. There the response has
# reached its maximum at the lowest generosity level (5) already, so steeper curves cannot be told apart.
ELASTICITY_GRID = [round(0.005 * i, 3) for i in range(1, 61)] + [round(0.3 * 1.05**i, 3) for i in range(1, 39)] + [2.0]


def _cell_present() -> Column:
    return (F.col("send_ts").isNotNull() & F.col("subcategory").isNotNull() & F.col("segment").isNotNull()
            & F.col("offer_type").isNotNull())


def generosity_points(offers: DataFrame) -> DataFrame:
    """(cell, generosity level) → offers with a redemption flag and their redemption rate.

    One pass over the history aggregates to (cell, reward); everything after works on that
    small table (bounded by distinct rewards per cell).
    """
    per_reward = (offers.where(_cell_present() & (F.col("reward_usd") >= 0) & F.col("redeemed").isNotNull())
                  .groupBy(*CELL, "reward_usd")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("redeemed").alias("r")))
    top = per_reward.groupBy(*CELL).agg(F.max("reward_usd").alias("_top"))
    level = F.when(F.col("_top") > 0, F.greatest(F.lit(5.0), F.least(
        F.lit(100.0), F.ceil(F.col("reward_usd") / F.col("_top") * 20) * 5.0))).otherwise(F.lit(100.0))
    leveled = per_reward.join(top, CELL).withColumn("g", level)
    return leveled.groupBy(*CELL, "g").agg(F.sum("n").alias("n"), F.sum("r").alias("r")).withColumn(
        "rate", F.col("r") / F.col("n"))


def fit_response_elasticity(points: DataFrame, grid: list[float] = ELASTICITY_GRID) -> DataFrame:
    """Weighted least-squares fit of ``rate = base + max_lift * (1 - exp(-elasticity * g))`` per cell.

    For every elasticity on ``grid`` the best base and lift have a closed form (a weighted
    linear regression on ``x = 1 - exp(-k g)``); the elasticity with the smallest weighted
    squared error wins (ties to the smaller one). Cells with fewer than two levels get NULL.
    ``at_limit`` is true where the steepest curve on the grid fits best, so the elasticity may be higher still.
    """
    ks = F.array(*[F.lit(k) for k in grid])
    x = F.lit(1.0) - F.exp(-F.col("k") * F.col("g"))
    pts = points.select(*CELL, "g", "n", "rate", F.explode(ks).alias("k")).withColumn("x", x)
    w = F.col("n").cast("double")
    sums = pts.groupBy(*CELL, "k").agg(
        F.sum(w).alias("sw"), F.sum(w * F.col("x")).alias("sx"), F.sum(w * F.col("rate")).alias("sy"),
        F.sum(w * F.col("x") * F.col("x")).alias("sxx"), F.sum(w * F.col("x") * F.col("rate")).alias("sxy"),
        F.sum(w * F.col("rate") * F.col("rate")).alias("syy"), F.count(F.lit(1)).alias("levels"))
    den = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    lift = F.try_divide(F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy"), den)
    fitted = sums.withColumn("max_lift", F.when(F.col("levels") >= 2, lift))
    fitted = fitted.withColumn("base_rate", (F.col("sy") - F.col("max_lift") * F.col("sx")) / F.col("sw"))
    sse = F.col("syy") - F.col("base_rate") * F.col("sy") - F.col("max_lift") * F.col("sxy")
    fitted = fitted.withColumn("sse", F.greatest(sse, F.lit(0.0)))
    plausible = ((F.col("max_lift") >= 0) & (F.col("base_rate") >= 0) & (F.col("base_rate") <= 1)
                 & (F.col("base_rate") + F.col("max_lift") <= 1))
    curve = F.when(plausible, F.struct(F.col("sse"), F.lit(1).alias("shape"), F.col("k")))
    best = fitted.groupBy(*CELL).agg(
        F.first("sw").cast("bigint").alias("offers"), F.first("levels").alias("levels"),
        F.first("sy").alias("sy"), F.first("syy").alias("syy"), F.first("sw").alias("sw"),
        F.min_by(F.struct("k", "max_lift", "base_rate", "sse"), curve).alias("_b"))
    # A flat response (no lift) is always a candidate and wins ties against a curve.
    flat_base = F.col("sy") / F.col("sw")
    flat_sse = F.greatest(F.col("syy") - F.col("sy") * F.col("sy") / F.col("sw"), F.lit(0.0))
    use_curve = F.col("_b").isNotNull() & (F.col("_b.sse") < flat_sse)
    return best.select(
        *CELL, "offers", "levels",
        F.when(use_curve, F.col("_b.k")).alias("elasticity"),
        F.coalesce(use_curve & (F.col("_b.k") == max(grid)), F.lit(False)).alias("at_limit"),
        F.when(use_curve, F.col("_b.max_lift")).otherwise(F.lit(0.0)).alias("max_lift"),
        F.when(use_curve, F.col("_b.base_rate")).otherwise(flat_base).alias("base_rate"),
        F.when(use_curve, F.col("_b.sse")).otherwise(flat_sse).alias("sse"))


def planner_assumptions(constraints: DataFrame, aliases: DataFrame) -> DataFrame:
    """Mean planner elasticity and maximum lift per history cell (through the aliases)."""
    alias = aliases.groupBy("constraint_subcategory").agg(F.collect_set("subcategory").alias("_subs"))
    per = constraints.groupBy(F.col("subcategory").alias("constraint_subcategory"), "segment", "offer_type").agg(
        F.avg("elasticity").alias("planner_elasticity"), F.avg("max_inc").alias("planner_max_lift"))
    return (per.join(alias, "constraint_subcategory")
            .select(F.explode("_subs").alias("subcategory"), "segment", "offer_type",
                    "planner_elasticity", "planner_max_lift"))


def elasticity_report(offers: DataFrame, constraints: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fitted elasticity and maximum lift per cell beside the planners' assumptions."""
    fit = fit_response_elasticity(generosity_points(offers))
    return fit.join(planner_assumptions(constraints, aliases), CELL, "left")


PROPENSITY_FEATURES = ["offer_type", "region", "subcategory", "segment", "loyalty_tier", "customer_journey",
                       "duration_type"]


def _propensity_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    indexed = [f"{c}_idx" for c in PROPENSITY_FEATURES]
    encoded = [f"{c}_vec" for c in PROPENSITY_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=PROPENSITY_FEATURES, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + ["reward", "reward_missing"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])


def _propensity_frame(offers: DataFrame) -> DataFrame:
    return offers.select(
        "send_id", "customer_id", "offer_id", *PROPENSITY_FEATURES,
        F.coalesce(F.col("reward_usd"), F.lit(0.0)).alias("reward"),
        F.col("reward_usd").isNull().cast("double").alias("reward_missing"),
        F.col("redeemed").cast("double").alias("label"))


def holdout_split(offers: DataFrame, holdout_pct: int = 20) -> tuple[DataFrame, DataFrame]:
    """Repeatable split by a hash of send_id (copies of a row stay on the same side)."""
    bucket = F.pmod(F.xxhash64("send_id"), F.lit(100))
    return offers.where(bucket >= holdout_pct), offers.where(bucket < holdout_pct)


def fit_propensity(train: DataFrame):
    """Logistic regression on one-hot offer and customer attributes plus the reward value."""
    labeled = _propensity_frame(train).where(F.col("label").isin(0.0, 1.0))
    return _propensity_pipeline().fit(labeled)


def score_propensity(model, offers: DataFrame) -> DataFrame:
    """send_id, customer_id, offer_id and the learned probability of redemption."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_propensity_frame(offers))
    return scored.select("send_id", "customer_id", "offer_id",
                         vector_to_array("probability")[1].alias("redeem_probability"))


def redemption_propensity(offers: DataFrame, holdout_pct: int = 20) -> DataFrame:
    """Train on all but a hashed hold-out share of rows, score every offer row."""
    train, _ = holdout_split(offers, holdout_pct)
    return score_propensity(fit_propensity(train), offers)


def customer_profiles(offers: DataFrame, prior_offers: float = 20.0) -> DataFrame:
    """Per customer: latest segment, most frequent subcategory, and a redemption lift
    relative to their segment, shrunk toward 1 with ``prior_offers`` pseudo-offers."""
    # One shuffle of (customer, subcategory) partial aggregates serves volumes, the favourite
    # subcategory and the latest segment (the largest (send_ts, send_id) among rows with one).
    has_segment = F.col("segment").isNotNull() & F.col("send_ts").isNotNull()
    per_sub = offers.groupBy("customer_id", "subcategory").agg(
        F.count(F.lit(1)).alias("c"), F.count("redeemed").alias("n"), F.sum("redeemed").alias("r"),
        F.max(F.when(has_segment, F.struct("send_ts", "send_id", "segment"))).alias("_last"))
    favourite = F.when(F.col("subcategory").isNotNull(), F.struct((-F.col("c")).alias("c"), F.col("subcategory")))
    cust = per_sub.groupBy("customer_id").agg(
        F.max("_last").alias("_last"), F.sum("n").alias("n"), F.sum("r").alias("r"),
        F.min_by("subcategory", favourite).alias("subcategory"))
    cust = cust.select("customer_id", F.col("_last.segment").alias("segment"), "n", "r", "subcategory")
    seg_rate = offers.where(F.col("segment").isNotNull()).groupBy("segment").agg(F.avg("redeemed").alias("seg_rate"))
    prof = cust.join(seg_rate, "segment", "left")
    shrunk = (F.coalesce(F.col("r"), F.lit(0)) + F.lit(prior_offers) * F.col("seg_rate")) / (
        F.col("n") + F.lit(prior_offers))
    lift = F.when(F.col("seg_rate") > 0, shrunk / F.col("seg_rate")).otherwise(F.lit(1.0))
    return prof.select("customer_id", "segment", "subcategory", F.coalesce(lift, F.lit(1.0)).alias("lift"))


def offer_candidates(offers: DataFrame, signals: DataFrame, aliases: DataFrame, model: ResponseModel = DEFAULT_MODEL,
                     prior_offers: float = 200.0) -> DataFrame:
    """Every offer type at generosity 5 … 100 for each (segment, subcategory), scored without a customer.

    ``offers`` must spell each offer type in one way. A cell's redemption rate is shrunk toward
    its offer type's overall rate by ``prior_offers`` pseudo-offers, so a handful of lucky sends
    cannot win. ``reward_paid`` is the share of the cell's most generous reward that the level
    stands for, raised by the penalty.
    """
    rated = offers.where(_cell_present()).groupBy(*CELL).agg(
        F.count("redeemed").alias("n"), F.sum("redeemed").alias("r"), F.avg("reward_usd").alias("reward"),
        F.max(F.when(F.col("reward_usd") >= 0, F.col("reward_usd"))).alias("top_reward"))
    overall = rated.groupBy("offer_type").agg((F.sum("r") / F.sum("n")).alias("type_rate"))
    shrunk = (F.coalesce("r", F.lit(0)) + prior_offers * F.col("type_rate")) / (F.col("n") + prior_offers)
    cells = rated.join(overall, "offer_type").withColumn("rate0", shrunk)
    grid = cells.select(*CELL, "rate0", "reward", "top_reward", F.lit(1).alias("customers"), F.lit(100).alias("coverage"),
                        F.explode(F.sequence(F.lit(5), F.lit(100), F.lit(5))).alias("generosity"))
    matched = match_constraints(grid, signals, aliases, CELL + ["generosity"])
    scored = score(grid.join(matched, CELL + ["generosity"], "left"), model)
    paid = F.col("top_reward") * F.col("generosity") / 100.0 * (F.lit(1.0) + F.col("penalty"))
    return scored.select(*CELL, "generosity", "rate0", "rate", paid.alias("reward_paid")).where(
        "rate is not null and reward_paid is not null")


def next_best_offer(offers: DataFrame, signals: DataFrame, aliases: DataFrame, model: ResponseModel = DEFAULT_MODEL) -> DataFrame:
    """For each customer, the offer type and generosity with the best expected payback.

    Candidates are those of the customer's segment and favourite subcategory, scored with the
    customer's lift on the response rate. Payback is expected incremental revenue minus
    expected reward cost; ties go to the lower generosity, then the offer type that sorts
    first. Spelling variants of an offer type count as one. Customers without a scorable cell
    get no row. The candidates of a segment and subcategory travel as one array, so each customer
    is joined once.
    """
    offers = offers.withColumn("offer_type", canonical_name("offer_type"))
    choices = offer_candidates(offers, signals, aliases, model).groupBy("segment", "subcategory").agg(
        F.collect_list(F.struct("offer_type", "generosity", "rate0", "rate", "reward_paid")).alias("choices"))

    def expected(choice: Column) -> Column:
        rate, base = (F.least(F.lit(1.0), choice[c] * F.col("lift")) for c in ("rate", "rate0"))
        payback = F.lit(model.revenue_per_redemption) * (rate - base) - rate * choice["reward_paid"]
        return F.struct((-payback).alias("loss"), choice["generosity"].alias("generosity"), choice["offer_type"].alias("offer_type"),
                        rate.alias("expected_rate"))

    best = customer_profiles(offers).join(choices, ["segment", "subcategory"]).withColumn(
        "best", F.array_min(F.transform("choices", expected)))
    return best.select("customer_id", "segment", "subcategory", "best.offer_type", "best.generosity", "best.expected_rate",
                       (-F.col("best.loss")).alias("expected_payback"), "lift")
