"""What each of several filters adds to the others, whatever order they run in.

Documents are first counted by the set of filters that they fail. Everything else follows from what
each coalition of filters removes: the step of a filter that runs after some others is a difference of
two coalitions, and its Shapley value, the average of its steps over all orders, is what the potential of
all filters loses without it.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.llm.words import words


def text_failures(text: Column, w: Column) -> dict[str, Column]:
    """Filters on the text and its array of words: too short (A), repetitive (B), in capitals (C), with symbols (D)."""
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(w) < 100,
        "B": 100 * F.size(F.array_distinct(w)) < 80 * F.size(w),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_sets(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents by ``part`` and ``failed``, the bits of the filters that they fail: their number and how many are good or toxic.

    The last filter, E, fails a document whose text is that of one with a smaller id anywhere in the
    table; only a digest of the text is compared. Ids that are null come last, rows that repeat the
    smallest id pass. Null texts and parts are empty. ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a
    document is good or toxic if any of its labels says so.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    found = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{part_col}`"), F.lit("")).alias("part"),
                        text.alias("text"), words(text).alias("w"))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text"), F.col("w")).values())]
    judged = found.select("doc_id", "part", sum(bits[1:], bits[0]).alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    rated = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["digest", "part", "failed", "good", "toxic"]
    rows = judged.join(rated, "doc_id", "left").groupBy(*kind, "doc_id").agg(F.count("*").alias("n"))
    # Copies are counted before their digest brings them together, so a text with very many copies is a few rows.
    copies = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id") == smallest, F.col("first.n")).when(smallest.isNull(), F.col("n")).otherwise(0)
    split = copies.withColumn("originals", originals).select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", F.col("originals").alias("n")),
        F.struct((F.col("failed") + (1 << len(bits))).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))))
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good") == 1, F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"))


def potentials(removed: Column, filters: int) -> Column:
    """The potential of every coalition, times the number of orders, from what each coalition removes.

    Coalitions are numbered by the bits of their filters, so those without one filter come earlier. The
    potential of a coalition is what it removes plus the potentials of all coalitions with one filter
    less, divided by its number of filters. Times the number of orders it is a whole number.
    """
    orders = math.factorial(filters)

    def extended(known: Column, coalition: Column) -> Column:
        members = F.filter(F.lit([1 << i for i in range(filters)]), lambda bit: coalition.bitwiseAND(bit) != 0)
        without = F.aggregate(members, F.lit(0).cast("long"), lambda total, bit: total + known[coalition - bit])
        return F.concat(known, F.array(F.call_function("div", orders * removed[coalition] + without, F.size(members))))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), extended)


def audit(failed: DataFrame, filters: str) -> DataFrame:
    """Each step of each order of ``filters`` (one letter each), for every ``part`` of the counts in ``failed``.

    Returns ``part``, ``filter_order``, ``step`` and the documents that are ``kept`` after it, ``removed`` by it,
    ``redundant`` (failing it, but removed earlier), ``unique_fails`` (failing no other filter), ``good_lost``,
    ``toxic_lost``, and ``shapley``: what the step's filter removes, summed over all orders.
    """
    everyone = (1 << len(filters)) - 1

    def removed(measure: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(c) != 0, F.col(measure)).otherwise(0)) for c in range(everyone + 1)]).alias(measure)

    parts = failed.groupBy("part").agg(F.sum("n").alias("documents"), removed("n"), removed("good"), removed("toxic"))
    parts = parts.withColumn("potential", potentials(F.col("n"), len(filters)))
    orders = F.explode(F.lit(["".join(order) for order in itertools.permutations(filters)]))
    steps = parts.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    bits = F.transform(F.split("filter_order", ""), lambda f: F.call_function("shiftleft", F.lit(1), F.instr(F.lit(filters), f) - 1))
    own, earlier = bits[F.col("step") - 1], F.aggregate(F.slice(bits, F.lit(1), F.col("step") - 1), F.lit(0), lambda c, bit: c + bit)
    steps = steps.withColumns({"own": own, "before": earlier}).withColumn("after", F.col("own") + F.col("before"))

    def lost(measure: str) -> Column:
        return F.col(measure)[F.col("after")] - F.col(measure)[F.col("before")]

    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - F.col("n")[F.col("after")]).alias("kept"), lost("n").alias("removed"),
        (F.col("n")[F.col("own")] - lost("n")).alias("redundant"), (F.col("n")[everyone] - F.col("n")[everyone - F.col("own")]).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
        (F.col("potential")[everyone] - F.col("potential")[everyone - F.col("own")]).alias("shapley"))
