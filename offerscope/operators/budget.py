"""Dividing a reward budget among cells: which generosity and coverage each cell's campaign gets.

A price on cost turns the shared budget into separate choices: each cell takes the option with the largest
profit less price times cost. The lowest price at which the choices fit the budget comes from a search that
tries several prices in each pass. What the price leaves over is then placed exactly: the cells for which it
hardly decided are solved together, and single changes are made as long as one still fits and pays.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.operators.scenarios import CELL, DEFAULT_MODEL, GENEROSITY_LEVELS, ResponseModel, match_constraints, scenario_grid, score
from offerscope.session import shared_dir

MIN_COVERAGE = 5
# Prices tried in a pass and passes; cells that are solved together, and the budget steps used for that.
PRICES, PASSES = 63, 6
CORE_CELLS, STEPS = 32, 8192
# Share of the budget left unspent, so that rounding never exceeds it.
_ROUNDING = 1e-10


def campaign_options(baselines: DataFrame, signals: DataFrame, aliases: DataFrame, model: ResponseModel = DEFAULT_MODEL) -> DataFrame:
    """Cells that may get a campaign, with ``base_cost`` and ``options``: redemptions, cost and profit of every generosity at full coverage."""
    cells = baselines.where("rate0 is not null and reward >= 0")
    grid = scenario_grid(cells.select(*CELL, "rate0", "reward", "customers", "base_cost"), GENEROSITY_LEVELS, 100)
    matched = match_constraints(grid, signals, aliases, CELL + ["generosity"])
    scored = score(grid.join(matched, CELL + ["generosity"], "left"), model)
    return scored.groupBy(*CELL).agg(F.first("base_cost").alias("base_cost"), F.sort_array(F.collect_list(
        F.struct("generosity", "redemptions", "cost", "profit"))).alias("options"))


def _at_price(price: Column) -> Column:
    """The cell's option with the largest profit less ``price`` times cost, the cheaper one on a tie; NULL if none gains."""
    worth = F.transform("options", lambda o: F.struct((o["profit"] - price * o["cost"]).alias("gain"), (-o["cost"]).alias("saved"), o.alias("option")))
    best = F.array_max(worth)
    return F.when(best["gain"] > 0, best["option"])


def _best_return() -> Column:
    """The cell's largest profit per dollar of cost."""
    return F.array_max(F.transform("options", lambda o: F.try_divide(o["profit"], o["cost"])))


def find_price(options: DataFrame, budget: float) -> float:
    """The lowest price on cost at which the choices of all cells fit ``budget``, to within rounding."""
    low, high = 0.0, options.agg(F.max(_best_return())).first()[0] or 0.0
    for _ in range(PASSES):
        prices = np.linspace(low, high, PRICES + 2)[:-1].tolist()
        asked = options.select("options", F.posexplode(F.lit(prices)).alias("i", "price"))
        spent = {r.i: r.cost or 0.0 for r in asked.groupBy("i").agg(F.sum(_at_price(F.col("price"))["cost"]).alias("cost")).collect()}
        first = next((i for i in range(len(prices)) if spent.get(i, 0.0) <= budget), len(prices))
        if first == 0:
            return low
        low, high = prices[first - 1], [*prices, high][first]
    return high


def _allowed(option, budget: float) -> float:
    """The highest coverage of an option that fits ``budget``; 0 if the lowest does not."""
    most = 100 if option["cost"] <= budget else math.floor(100 * budget / option["cost"])
    return most if most >= MIN_COVERAGE else 0


def solve_together(cells: list[list], budget: float) -> list[tuple[int, int] | None]:
    """The best (option number, coverage) of each cell within ``budget``, costs rounded up to a ``STEPS``-th of it."""
    best, picks = np.zeros(STEPS + 1), []
    for options in cells:
        tried = [(o["cost"] * c / 100, o["profit"] * c / 100, i, c) for i, o in enumerate(options) if o["profit"] > 0
                 for c in range(MIN_COVERAGE, 101) if o["cost"] * c / 100 <= budget]
        by_steps: dict[int, tuple] = {}
        for cost, profit, i, c in tried:
            steps = math.ceil(STEPS * cost / budget) if cost else 0
            if steps <= STEPS and profit > by_steps.get(steps, (0.0,))[0]:
                by_steps[steps] = (profit, i, c)
        new, pick = best.copy(), np.full(STEPS + 1, -1)
        for steps, (profit, _, _) in by_steps.items():
            total = best[: STEPS + 1 - steps] + profit
            better = total > new[steps:]
            new[steps:][better], pick[steps:][better] = total[better], steps
        best = new
        picks.append((pick, by_steps))
    left, out = STEPS, []
    for pick, by_steps in reversed(picks):
        steps = int(pick[left])
        out.append(None if steps < 0 else by_steps[steps][1:])
        left -= max(steps, 0)
    return out[::-1]


def _campaign(option: Column, coverage: Column) -> Column:
    share = coverage / 100.0
    return F.struct(option["generosity"].cast("int").alias("generosity"), coverage.cast("int").alias("coverage"),
                    (option["redemptions"] * share).alias("redemptions"), (option["cost"] * share).alias("cost"), (option["profit"] * share).alias("profit"))


def _replaced(plan: DataFrame, changes: list[tuple]) -> DataFrame:
    """``plan`` with new campaigns for a few cells: (cell, option number or None, coverage)."""
    new = F.col("campaign")
    for cell, option, coverage in changes:
        here = F.lit(True)
        for name, value in zip(CELL, cell):
            here = here & (F.col(name) == value)
        none = F.lit(None).cast(plan.schema["campaign"].dataType)
        new = F.when(here, none if option is None else _campaign(F.col("options")[option], F.lit(coverage))).otherwise(new)
    return plan.withColumn("campaign", new)


def best_change(plan: DataFrame, slack: float) -> tuple | None:
    """The change of a single cell's campaign that gains most and costs at most ``slack`` more, if any gains."""
    now = F.coalesce(F.col("campaign.cost"), F.lit(0.0))
    earned = F.coalesce(F.col("campaign.profit"), F.lit(0.0))

    def tried(o: Column, i: Column) -> Column:
        coverage = F.when(o["cost"] <= now + slack, 100).otherwise(F.floor(100 * (now + slack) / o["cost"]))
        gain = F.when(coverage >= MIN_COVERAGE, o["profit"] * coverage / 100.0 - earned)
        return F.struct(gain.alias("gain"), (-i).alias("i"), coverage.alias("coverage"))

    top = plan.withColumn("best", F.array_max(F.transform("options", tried))).where(F.col("best.gain") > 1e-9 * (1 + F.abs(earned)))
    found = top.select(*CELL, "best").orderBy(F.desc("best.gain"), *CELL).limit(1).collect()
    return ((*found[0][:3],), -found[0]["best"]["i"], found[0]["best"]["coverage"]) if found else None


def allocate(options: DataFrame, budget: float | None = None) -> DataFrame:
    """The chosen ``campaign`` of every cell in ``options``, a stored table of :func:`campaign_options`; NULL for none.

    The budget is the cells' summed ``base_cost`` unless given. Total cost stays within it.
    """
    if budget is None:
        budget = options.agg(F.sum("base_cost")).first()[0] or 0.0
    budget *= 1 - _ROUNDING
    price = find_price(options, budget)
    shared_dir(options.sparkSession)
    chosen = options.withColumn("chosen", _at_price(F.lit(price)))
    plan = chosen.withColumn("campaign", F.when(F.col("chosen").isNotNull(), _campaign(F.col("chosen"), F.lit(100)))).drop("chosen").checkpoint()
    if price:
        core = plan.where(_best_return() > 0).orderBy(F.abs(_best_return() - price), *CELL).limit(CORE_CELLS).collect()
        spent = plan.agg(F.sum("campaign.cost")).first()[0] or 0.0
        free = budget - spent + sum(r["campaign"]["cost"] for r in core if r["campaign"])
        if free > 0:
            solved = solve_together([r["options"] for r in core], free)
            before = sum(r["campaign"]["profit"] for r in core if r["campaign"])
            after = sum(r["options"][s[0]]["profit"] * s[1] / 100 for r, s in zip(core, solved) if s)
            if after > before:
                plan = _replaced(plan, [(tuple(r[c] for c in CELL), *(s or (None, 0))) for r, s in zip(core, solved)]).checkpoint()
    while True:
        slack = budget - (plan.agg(F.sum("campaign.cost")).first()[0] or 0.0)
        change = best_change(plan, slack)
        if change is None:
            return plan.select(*CELL, "campaign")
        plan = _replaced(plan, [change])
