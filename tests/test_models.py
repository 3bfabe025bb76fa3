"""Learning jobs: recovery of known curve parameters, held-out accuracy, recommendation invariants."""

from __future__ import annotations

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from offerscope.functions.text import canonical_name
from offerscope.operators import modeling
from offerscope.operators import scenarios as sc
from offerscope.sources.tables import read_aliases, read_constraints, read_offer_history


def test_curve_fit_recovers_known_parameters(spark):
    # Points invented for the test: an exact saturating curve with elasticity 0.06 and lift 0.25.
    rows = []
    for cell, (base, k, lift) in {"A": (0.10, 0.06, 0.25), "B": (0.30, 0.02, 0.40)}.items():
        for g in range(5, 105, 5):
            rows.append((cell, "S", "T", float(g), 1000, base + lift * (1 - math.exp(-k * g))))
    for cell, k in {"D": 0.9, "E": 5.0}.items():  # steep curves, the second beyond what levels can tell
        rows += [(cell, "S", "T", float(g), 1000, 0.1 + 0.2 * (1 - math.exp(-k * g))) for g in (1, 2, 3, 5, 50)]
    rows.append(("C", "S", "T", 50.0, 10, 0.2))  # a single level cannot be fitted
    pts = spark.createDataFrame(rows, "subcategory string, segment string, offer_type string, g double, n int, rate double")
    got = {r["subcategory"]: r for r in modeling.fit_response_elasticity(pts).collect()}
    assert abs(got["A"]["elasticity"] - 0.06) < 1e-9 and abs(got["A"]["max_lift"] - 0.25) < 1e-6
    assert abs(got["B"]["elasticity"] - 0.02) < 1e-9 and abs(got["B"]["max_lift"] - 0.40) < 1e-6
    assert abs(got["D"]["elasticity"] / 0.9 - 1) < 0.03 and not got["D"]["at_limit"]
    assert got["E"]["elasticity"] == 2.0 and got["E"]["at_limit"]
    assert got["C"]["elasticity"] is None and got["C"]["max_lift"] == 0.0


def test_propensity_beats_chance_on_held_out_rows(spark):
    offers = read_offer_history(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    train, test = modeling.holdout_split(offers)
    model = modeling.fit_propensity(train)
    scored = model.transform(modeling._propensity_frame(test).where(F.col("label").isin(0.0, 1.0)))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.55


def test_next_best_offer_is_the_best_candidate(spark):
    """Every recommendation equals the best of all candidates, worked out one by one."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    offers = read_offer_history(spark, root)
    signals, aliases = sc.constraint_signals(read_constraints(spark, root)), read_aliases(spark, root)
    named = offers.withColumn("offer_type", canonical_name("offer_type"))
    choices = {}
    for c in modeling.offer_candidates(named, signals, aliases).collect():
        choices.setdefault((c.segment, c.subcategory), []).append(c)
    expected = {}
    for p in modeling.customer_profiles(named).collect():
        scored = []
        for c in choices.get((p.segment, p.subcategory), []):
            rate = min(1.0, c.rate * p.lift)
            scored.append((-(6 * (rate - min(1.0, c.rate0 * p.lift)) - rate * c.reward_paid), c.generosity, c.offer_type))
        if scored:
            expected[p.customer_id] = min(scored)
    rows = modeling.next_best_offer(offers, signals, aliases).collect()
    assert {r.customer_id for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        loss, generosity, offer_type = expected[r.customer_id]
        assert (r.generosity, r.offer_type) == (generosity, offer_type) and abs(r.expected_payback + loss) < 1e-9
    assert {r.offer_type for r in rows} <= {"Cash_Back", "Percent_Off", "Bonus_Points", "Free_Item"}


def test_few_lucky_sends_do_not_win(spark):
    """Invented history: one offer type redeemed twice out of two sends, another half of 400 times."""
    day = "timestamp_ntz'2024-01-01'"
    rows = spark.range(402).selectExpr(
        "id as send_id", "concat('c', id % 50) as customer_id", "'Food' as subcategory", "'Gold' as segment",
        "case when id < 2 then 'Cash_Back' else 'Free_Item' end as offer_type", f"{day} as send_ts", "1.0D as reward_usd",
        "int(id < 2 or id % 2 = 0) as redeemed")
    more = rows.where("send_id >= 2").withColumns({"subcategory": F.lit("Fuel"), "offer_type": F.lit("Cash_Back"), "redeemed": F.lit(0)})
    none = spark.createDataFrame([], "constraint_id long, subcategory string, segment string, offer_type string, level double, "
                                     "penalty double, boost double, ideal_low int, ideal_high int, insight string")
    aliases = spark.createDataFrame([], "subcategory string, constraint_subcategory string")
    rates = {c.offer_type: c.rate0 for c in modeling.offer_candidates(rows.union(more), none, aliases).where("subcategory = 'Food'").collect()}
    assert rates["Cash_Back"] < 0.05 and abs(rates["Free_Item"] - 0.5) < 0.01
