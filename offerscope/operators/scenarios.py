"""What-if scenario scoring.

A scenario asks: for one cell (subcategory, segment, offer_type), at a generosity ``g`` and
coverage ``c`` (both percent), what response, cost and return should we expect? Each scenario
is scored against its own baseline, aggregated from the history of its cell inside its date
window, and adjusted by the nearest planning constraint for that cell.

Baseline and scenario are deliberately not like for like: only the baseline multiplies by
mean incremental revenue, and only the scenario applies coverage. ROI and profit use the
penalized cost (``cost``); the cost-benefit reports use the unpenalized ``offer_cost``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.functions.text import ideal_range, insight_penalty_boost, scenario_label
from offerscope.operators.filters import filter_dates
from offerscope.session import shared_dir
from offerscope.operators.window_stats import window_cell_stats
from offerscope.operators.windows import with_gradient

CELL = ["subcategory", "segment", "offer_type"]
RANGE_PENALTY = 0.05


@dataclass(frozen=True)
class ResponseModel:
    """Saturating response: ``rate0 + max_lift * (1 - exp(-elasticity * g))``, clamped to
    [``floor``, 1]. ``revenue_per_redemption`` prices each redemption."""

    revenue_per_redemption: float = 6.0
    elasticity: float = 0.04
    max_lift: float = 0.2
    floor: float = 0.01


DEFAULT_MODEL = ResponseModel()


def map_subcategory(requests: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds ``constraint_subcategory``: the request's subcategory in constraint names (NULL when
    the subcategory is not listed, which then matches no constraint)."""
    alias = aliases.groupBy("subcategory").agg(F.first("constraint_subcategory").alias("constraint_subcategory"))
    return requests.join(alias, "subcategory", "left")


def scenario_grid(cells: DataFrame, levels: tuple[int, int, int] = (5, 100, 5), coverage: int = 30) -> DataFrame:
    """Each cell row once per generosity level ``lo, lo+step, … hi`` at a fixed coverage."""
    lo, hi, step = levels
    return cells.select("*", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.lit(step))).alias("generosity")).withColumn(
        "coverage", F.lit(coverage))


def constraint_signals(constraints: DataFrame) -> DataFrame:
    """Each constraint row with ``level`` and the penalty, boost and ideal range of its insight."""
    penalty, boost = insight_penalty_boost("scenario_insight")
    low, high = ideal_range("scenario_insight")
    return constraints.select(
        "constraint_id", "subcategory", "segment", "offer_type",
        F.col("generosity_numeric").alias("level"),
        penalty.alias("penalty"), boost.alias("boost"),
        low.alias("ideal_low"), high.alias("ideal_high"),
        F.col("scenario_insight").alias("insight"))


def match_constraints(requests: DataFrame, signals: DataFrame, aliases: DataFrame, key: list[str]) -> DataFrame:
    """Nearest planning constraint for each request row.

    ``requests`` has ``key`` columns, the cell and ``generosity``. The subcategory is mapped
    through ``aliases`` (unlisted names match nothing); among the cell's constraints with a
    level, the one with the smallest ``(|level - g5|, constraint_id)`` wins, ``g5`` being the
    generosity rounded to a multiple of 5. Outside the winner's ideal range the penalty grows
    by 0.05 and ``range_position`` says 'below' or 'above'. No match (or NULL generosity):
    NULL constraint, insight and position, penalty and boost 0.

    The constraint table is a small, fixed planning table; the join is an equi-join on the
    cell, so each request meets only its own cell's few constraint rows.
    """
    cols = list(dict.fromkeys(key + CELL + ["generosity"]))
    req = map_subcategory(requests.select(*cols), aliases).withColumnRenamed("constraint_subcategory", "_csub")
    req = req.withColumn("_g5", F.bround(F.col("generosity") / 5.0, 0) * 5.0)
    cons = signals.where(F.col("level").isNotNull()).select(
        F.col("subcategory").alias("_c_sub"), F.col("segment").alias("_c_seg"), F.col("offer_type").alias("_c_type"),
        "constraint_id", "level", "penalty", "boost", "ideal_low", "ideal_high", "insight")
    cond = ((req["_csub"] == cons["_c_sub"]) & (req["segment"] == cons["_c_seg"])
            & (req["offer_type"] == cons["_c_type"]) & req["generosity"].isNotNull())
    cand = req.join(cons, cond, "left")
    match = F.struct("constraint_id", "penalty", "boost", "ideal_low", "ideal_high", "insight")
    order = F.when(F.col("constraint_id").isNotNull(),
                   F.struct(F.abs(F.col("level") - F.col("_g5")).alias("dist"), F.col("constraint_id")))
    best = cand.groupBy(*key).agg(F.first("generosity").alias("_g"), F.min_by(match, order).alias("_m"))
    g = F.col("_g")
    low, high = F.col("_m.ideal_low"), F.col("_m.ideal_high")
    has_range = low.isNotNull() & high.isNotNull()
    position = F.when(has_range & (g < low), F.lit("below")).when(has_range & (g > high), F.lit("above"))
    return best.select(
        *key,
        F.col("_m.constraint_id").alias("constraint_id"),
        F.col("_m.insight").alias("insight"),
        (F.coalesce(F.col("_m.penalty"), F.lit(0.0))
         + F.when(position.isNotNull(), F.lit(RANGE_PENALTY)).otherwise(F.lit(0.0))).alias("penalty"),
        F.coalesce(F.col("_m.boost"), F.lit(0.0)).alias("boost"),
        position.alias("range_position"))


def baseline_measures(rate0: Column, reward: Column, customers: Column, incr: Column,
                      model: ResponseModel = DEFAULT_MODEL) -> dict[str, Column]:
    """The baseline economics of a cell from its mean redemption, reward, reach and revenue."""
    rpr = F.lit(model.revenue_per_redemption)
    base_redemptions = rate0 * customers
    base_revenue = incr * base_redemptions * rpr
    base_cost = base_redemptions * reward
    base_incremental = base_revenue - rpr * base_redemptions
    base_profit = base_revenue - base_cost
    base_roi = F.when(base_cost == 0, F.lit(0.0)).otherwise(F.try_divide(base_incremental, base_cost))
    return {"base_redemptions": base_redemptions, "base_revenue": base_revenue, "base_cost": base_cost,
            "base_incremental": base_incremental, "base_profit": base_profit, "base_roi": base_roi}


def cell_baselines(offers: DataFrame, model: ResponseModel = DEFAULT_MODEL, start=None, end=None) -> DataFrame:
    """Baseline redemption, reward, reach and economics per cell over the dated history, or over
    offers sent in [``start``, ``end``] when a window is given."""
    if start is not None or end is not None:
        offers = filter_dates(offers, start, end)
    agg = (offers.where(F.col("send_ts").isNotNull() & F.col("subcategory").isNotNull()
                        & F.col("segment").isNotNull() & F.col("offer_type").isNotNull())
           .groupBy(*CELL)
           .agg(F.avg("redeemed").alias("rate0"), F.avg("reward_usd").alias("reward"),
                F.count_distinct("customer_id").alias("customers"), F.avg("incremental_revenue").alias("incr")))
    return agg.withColumns(baseline_measures(F.col("rate0"), F.col("reward"), F.col("customers"), F.col("incr"), model))


def scenario_baselines(offers: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per scenario: rate0, reward, customers and incr over its cell's rows in its window."""
    windows = scenarios.select(F.col("scenario_id").alias("window_key"), *CELL, "window_start", "window_end")
    stats = window_cell_stats(offers, windows, CELL, ["redeemed", "reward_usd", "incremental_revenue"])
    return stats.select(
        F.col("window_key").alias("scenario_id"),
        F.try_divide(F.col("s_redeemed"), F.col("n_redeemed").cast("double")).alias("rate0"),
        F.try_divide(F.col("s_reward_usd"), F.col("n_reward_usd").cast("double")).alias("reward"),
        F.col("customers"),
        F.try_divide(F.col("s_incremental_revenue"), F.col("n_incremental_revenue").cast("double")).alias("incr"))


def response_rate(rate0: Column, g: Column, adjustment: Column, model: ResponseModel = DEFAULT_MODEL) -> Column:
    """Clamped saturating response; NULL when rate0 or g is NULL (no silent clamp of NULL)."""
    raw = (rate0 + F.lit(model.max_lift) * (F.lit(1.0) - F.exp(-F.lit(model.elasticity) * g)) + adjustment)
    clamped = F.least(F.lit(1.0), F.greatest(F.lit(model.floor), raw))
    return F.when(rate0.isNotNull() & g.isNotNull(), clamped)


def score(df: DataFrame, model: ResponseModel = DEFAULT_MODEL) -> DataFrame:
    """Scenario measures from rate0, reward, customers, generosity, coverage, penalty, boost."""
    rpr = F.lit(model.revenue_per_redemption)
    g = F.col("generosity").cast("double")
    c = F.col("coverage").cast("double")
    audience = F.col("customers") * c / 100.0
    rate = response_rate(F.col("rate0"), g, F.col("boost") - F.col("penalty"), model)
    df = df.withColumns({"_audience": audience, "rate": rate})
    df = df.withColumn("redemptions", F.col("rate") * F.col("_audience"))
    df = df.withColumns({
        "revenue": rpr * F.col("redemptions"),
        "cost": F.col("redemptions") * F.col("reward") * (F.lit(1.0) + F.col("penalty")),
        "offer_cost": F.col("redemptions") * F.col("reward"),
    })
    df = df.withColumns({
        "incremental": F.col("revenue") - rpr * F.col("rate0") * F.col("_audience"),
        "profit": F.col("revenue") - F.col("cost"),
    })
    return df.withColumn("roi", F.when(F.col("cost") == 0, F.lit(0.0))
                         .otherwise(F.try_divide(F.col("incremental"), F.col("cost")))).drop("_audience")


SCORED_COLUMNS = ["scenario_id", "rate0", "customers", "rate", "redemptions", "revenue", "cost", "incremental",
                  "profit", "roi", "offer_cost", "base_redemptions", "base_revenue", "base_cost",
                  "base_incremental", "base_roi"]


def score_scenarios(offers: DataFrame, scenarios: DataFrame, signals: DataFrame, aliases: DataFrame,
                    model: ResponseModel = DEFAULT_MODEL) -> DataFrame:
    """Score every scenario against its windowed baseline and nearest constraint.

    Result: ``SCORED_COLUMNS`` plus ``generosity``, ``coverage``, ``penalty``, ``boost``,
    ``insight``, ``base_profit`` and ``reward``. Scenarios whose cell has no rows in the window,
    and those without a generosity, keep their row with NULL measures, the baseline's included.
    """
    base = scenario_baselines(offers, scenarios)
    matched = match_constraints(scenarios, signals, aliases, ["scenario_id"])
    df = (scenarios.select("scenario_id", "generosity", "coverage")
          .join(base, "scenario_id", "left").join(matched, "scenario_id", "left"))
    reached = F.when(F.col("generosity").isNotNull(), F.col("customers"))
    df = df.withColumns(baseline_measures(F.col("rate0"), F.col("reward"), reached, F.col("incr"), model))
    return score(df, model)


def score_campaigns(offers: DataFrame, scenarios: DataFrame, model: ResponseModel = DEFAULT_MODEL) -> DataFrame:
    """The simpler campaign rule: a 0.1 saturation penalty when c > 80 and g > 30, no boost,
    no penalty factor on cost, and NULL ROI at zero cost."""
    rpr = F.lit(model.revenue_per_redemption)
    base = scenario_baselines(offers, scenarios)
    df = scenarios.select("scenario_id", "generosity", "coverage").join(base, "scenario_id", "left")
    g = F.col("generosity").cast("double")
    c = F.col("coverage").cast("double")
    penalty = F.when((c > 80) & (g > 30), F.lit(0.1)).otherwise(F.lit(0.0))
    df = df.withColumns({"penalty": penalty, "_audience": F.col("customers") * c / 100.0})
    df = df.withColumn("rate", response_rate(F.col("rate0"), g, -F.col("penalty"), model))
    df = df.withColumn("redemptions", F.col("rate") * F.col("_audience"))
    df = df.withColumns({"revenue": rpr * F.col("redemptions"), "cost": F.col("redemptions") * F.col("reward")})
    df = df.withColumns({"incremental": F.col("revenue") - rpr * F.col("rate0") * F.col("_audience"),
                         "profit": F.col("revenue") - F.col("cost")})
    df = df.withColumn("roi", F.try_divide(F.col("incremental"), F.col("cost")))
    return df.select("scenario_id", "penalty", "rate", "redemptions", "revenue", "cost", "incremental", "profit", "roi")


def compare_to_baseline(scored: DataFrame) -> DataFrame:
    """Four rows per scenario: base and scenario value, delta and direction (up only if > 0)."""
    metrics = [("achievement_rate", F.col("rate0") * 100.0, F.col("rate") * 100.0),
               ("incremental_revenue", F.col("base_incremental"), F.col("incremental")),
               ("roi", F.col("base_roi") * 100.0, F.col("roi") * 100.0),
               ("redemptions", F.col("base_redemptions"), F.col("redemptions"))]
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), b.cast("double").alias("base"),
                              s.cast("double").alias("scenario")) for name, b, s in metrics])
    out = scored.select("scenario_id", F.inline(rows)).withColumn("delta", F.col("scenario") - F.col("base"))
    direction = F.when(F.col("delta").isNull(), F.lit(None).cast("string")).when(F.col("delta") > 0, F.lit("up")).otherwise(F.lit("down"))
    return out.withColumn("direction", direction)


def cost_flow(scored: DataFrame) -> DataFrame:
    """Gross, cost and net for the baseline and the scenario: six rows per scenario."""
    steps = [("base", "gross", 1, F.col("base_revenue")), ("base", "cost", 2, -F.col("base_cost")),
             ("base", "net", 3, F.col("base_incremental")),
             ("scenario", "gross", 1, F.col("incremental") + F.col("offer_cost")),
             ("scenario", "cost", 2, -F.col("offer_cost")), ("scenario", "net", 3, F.col("incremental"))]
    rows = F.array(*[F.struct(F.lit(b).alias("basis"), F.lit(s).alias("step"), F.lit(o).alias("step_order"),
                              v.cast("double").alias("value")) for b, s, o, v in steps])
    return scored.select("scenario_id", F.inline(rows))


def cost_benefit_verdict(scored: DataFrame) -> DataFrame:
    """strong / monitor_margin / over_invested / ineffective, from incremental revenue and
    whether the offer cost runs more than 20% above the baseline cost."""
    inc, oc, bc, binc = F.col("incremental"), F.col("offer_cost"), F.col("base_cost"), F.col("base_incremental")
    high = oc > F.lit(1.2) * bc
    over = high & F.coalesce(inc > binc, F.lit(False))
    verdict = (F.when(inc.isNull() | oc.isNull() | bc.isNull(), F.lit(None).cast("string"))
               .when(inc > 0, F.when(high, F.lit("monitor_margin")).otherwise(F.lit("strong")))
               .when(over, F.lit("over_invested")).otherwise(F.lit("ineffective")))
    return scored.select("scenario_id", verdict.alias("verdict"))


def shortlist(scenarios: DataFrame, scored: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most profitable scenarios of each cell, to whole cents, with a label and their verdict.

    Ties go to the smaller id; scenarios without a profit are left out.
    """
    rank = F.row_number().over(Window.partitionBy(*CELL).orderBy(F.desc("cents"), "scenario_id"))
    measured = scored.where("profit is not null").select("scenario_id", "profit", "incremental", "roi", F.round(F.col("profit") * 100).alias("cents"))
    best = scenarios.join(measured, "scenario_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(cost_benefit_verdict(scored), "scenario_id").select(
        "scenario_id", "rank", scenario_label().alias("label"), "profit", "incremental", "roi", "verdict")


GENEROSITY_LEVELS = (5, 100, 5)


def response_curve(baselines: DataFrame, signals: DataFrame, aliases: DataFrame, coverage: int = 30,
                   model: ResponseModel = DEFAULT_MODEL) -> DataFrame:
    """Rate (%) and incremental revenue at generosity 5, 10, … 100 for every baseline cell."""
    grid = scenario_grid(baselines.select(*CELL, "rate0", "reward", "customers"), GENEROSITY_LEVELS, coverage)
    matched = match_constraints(grid, signals, aliases, CELL + ["generosity"])
    out = score(grid.join(matched, CELL + ["generosity"], "left"), model)
    return out.select(*CELL, F.col("generosity").cast("int").alias("generosity"),
                      (F.col("rate") * 100.0).alias("rate_pct"), "incremental")


def inflection_points(curve: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per cell, the lowest generosity whose response slope (rate points per generosity point,
    central difference inside, one-sided at the ends) is below ``threshold``, and the rate there."""
    sloped = with_gradient(curve, CELL, "generosity", "rate_pct")
    qualifies = F.when(F.col("slope") < threshold, F.col("generosity"))
    return sloped.groupBy(*CELL).agg(F.min(qualifies).cast("int").alias("inflection_generosity"),
                                     F.min_by("rate_pct", qualifies).alias("rate_pct"))


def weekly_projection(offers: DataFrame, scenarios: DataFrame, signals: DataFrame, aliases: DataFrame,
                      model: ResponseModel = DEFAULT_MODEL) -> DataFrame:
    """Per scenario and Monday week of its window: distinct customers, mean stored achievement,
    and projected achievements at that mean (base) and at the scenario's rate. Coverage is
    not applied. Weeks are clipped to the window; weeks without rows are left out.

    The whole window (for the scenario's rate) and its week slices are answered by one pass of
    the windowed statistics, checkpointed (to the session's checkpoint folder) so that both
    uses read the stored result instead of evaluating it twice.
    """
    # An open window end means the cell's first or last send date (weeks beyond hold no rows).
    bounds = (offers.where(F.col("send_ts").isNotNull()).groupBy(*CELL)
              .agg(F.min(F.to_date("send_ts")).alias("_lo"), F.max(F.to_date("send_ts")).alias("_hi")))
    win = scenarios.join(bounds, CELL, "left").select(
        "scenario_id", *CELL,
        F.coalesce(F.col("window_start"), F.col("_lo")).alias("_a"),
        F.coalesce(F.col("window_end"), F.col("_hi")).alias("_b"))
    win = win.where(F.col("_a") <= F.col("_b"))
    weeks = win.select("scenario_id", *CELL, "_a", "_b",
                       F.explode(F.sequence(F.trunc("_a", "week"), F.trunc("_b", "week"), F.expr("interval 1 week")))
                       .alias("week_start"))
    parts = weeks.select(
        "scenario_id", "week_start", *CELL,
        F.greatest(F.col("_a"), F.col("week_start")).alias("window_start"),
        F.least(F.col("_b"), F.date_add("week_start", 6)).alias("window_end"))
    whole = scenarios.select("scenario_id", F.lit(None).cast("date").alias("week_start"), *CELL,
                             "window_start", "window_end")
    measures = ["redeemed", "reward_usd", "incremental_revenue", "achievement_rate"]
    shared_dir(offers.sparkSession)
    stats = window_cell_stats(offers, whole.unionByName(parts), CELL, measures,
                              keys=["scenario_id", "week_start"]).repartition("scenario_id").checkpoint()

    def mean(m: str):
        return F.try_divide(F.col(f"s_{m}"), F.col(f"n_{m}").cast("double"))

    base = stats.where(F.col("week_start").isNull()).select(
        "scenario_id", mean("redeemed").alias("rate0"), mean("reward_usd").alias("reward"), "customers",
        mean("incremental_revenue").alias("incr"))
    matched = match_constraints(scenarios, signals, aliases, ["scenario_id"])
    rated = score(scenarios.select("scenario_id", "generosity", "coverage").join(base, "scenario_id")
                  .join(matched, "scenario_id", "left"), model).select("scenario_id", "rate")
    weekly = stats.where(F.col("week_start").isNotNull() & (F.col("rows") > 0)).select(
        "scenario_id", "week_start", "customers", mean("achievement_rate").alias("mean_achievement"))
    return weekly.join(rated, "scenario_id", "left").select(
        "scenario_id", "week_start", "customers", "mean_achievement",
        (F.col("customers") * F.col("mean_achievement")).alias("base_projection"),
        (F.col("customers") * F.col("rate")).alias("scenario_projection"))
