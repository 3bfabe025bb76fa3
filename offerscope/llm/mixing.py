"""Mixing sources to target weights, with exact quotas split at random over output shards.

Each source is a stream: its documents in a fixed random order, repeated as often as its target
asks. A stream is cut into blocks of words. A tree halves the shards again and again and draws how
many blocks of each source go to either half (a multivariate hypergeometric draw), which fixes each
shard's exact quota; the shards then take disjoint blocks in permuted order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.llm.storage import store
from offerscope.llm.words import count_words

#: Parts of a source's document order; offsets run within a part, so no task sorts a whole source.
PARTS = 1024
_PRIME = 2_147_483_647
#: A mixture has 64 shards at least, so that small ones are written by many tasks too.
_LEAST_LEVELS = 6
#: Halvings after which the tree's nodes are spread over tasks.
_SPREAD_AT = 10


def reach_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size`` and ``weight``.

    Targets share the total size by weight. None exceeds ``max_repeats`` times its source's size;
    what is cut off goes to the others by weight. Sources fill up in the order of limit per
    weight, and the level at which the rest is shared is the highest that occurs on the way.
    """
    every = Window.partitionBy()
    before = Window.orderBy("full_at", "weight", "source_size").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * max_repeats
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = sources.withColumn("full_at", limit / F.col("weight")).withColumn("level", left / weights)
    return shared.withColumn("target", F.least(limit.cast("double"), F.max("level").over(every) * F.col("weight"))).drop("full_at", "level")


def _uniform(*seeds: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) * F.lit(2.0**-53)


def _drawn_of(total: Column, marked: Column, draws: Column, *seeds: Column) -> Column:
    """How many of ``marked`` items are among ``draws`` taken from ``total``: a hypergeometric draw.

    Walks over the outcomes within 12 standard deviations of the most likely one (the others'
    chance is below rounding) and keeps each with its share of the chance seen so far.
    """
    total, marked, draws = (x.cast("double") for x in (total, marked, draws))
    share = marked / F.greatest(total, F.lit(1.0))
    spread = F.ceil(12 * F.sqrt(draws * share * (1 - share)) + 2)
    lowest, highest = F.greatest(F.lit(0.0), draws + marked - total), F.least(marked, draws)
    mode = F.floor((draws + 1) * (marked + 1) / (total + 2))
    first = F.greatest(lowest, mode - spread).cast("long")
    last = F.least(highest, mode + spread).cast("long")

    def step(state: Column, k: Column) -> Column:
        chance, seen = state["chance"], state["seen"] + state["chance"]
        following = chance * (marked - k) * (draws - k) / ((k + 1) * (total - marked - draws + k + 1))
        return F.struct(
            following.alias("chance"), seen.alias("seen"),
            F.when(_uniform(k, *seeds) * seen < chance, k).otherwise(state["taken"]).alias("taken"))

    start = F.struct(F.lit(1.0).alias("chance"), F.lit(0.0).alias("seen"), first.alias("taken"))
    return F.aggregate(F.sequence(first, F.greatest(first, last)), start, step, lambda s: s["taken"])


def split_blocks(quotas: DataFrame, levels: int, seed: int = 0) -> DataFrame:
    """Split each source's blocks over ``2 ** levels`` shards.

    ``quotas`` has one row (``source_no``, ``blocks``) per source; the sources of a mixture are a
    list that people write, so they fit in one row. Returns (``source_no``, ``shard``, ``first``,
    ``n``): the shard takes the places ``first`` to ``first + n - 1`` of the source's permuted
    blocks. Shards differ in size by at most ``levels`` blocks.
    """
    node = quotas.agg(F.array_sort(F.collect_list(F.struct("source_no", "blocks"))).alias("quota")).select(
        F.lit(0).cast("long").alias("shard"), "quota")
    for level in range(levels):
        if level == _SPREAD_AT:
            node = node.repartition("shard")
        all_blocks = F.aggregate("quota", F.lit(0).cast("long"), lambda s, q: s + q["blocks"])
        left = F.floor((all_blocks + F.col("shard") % 2) / 2).cast("long")

        def draw(state: Column, q: Column) -> Column:
            taken = _drawn_of(state["total"], q["blocks"], state["draws"], F.lit(seed), F.lit(level), F.col("shard"), q["source_no"])
            return F.struct(
                (state["total"] - q["blocks"]).alias("total"), (state["draws"] - taken).alias("draws"),
                F.concat(state["out"], F.array(taken)).alias("out"))

        start = F.struct(F.col("all").alias("total"), F.col("left").alias("draws"), F.array().cast("array<bigint>").alias("out"))
        node = node.select("shard", "quota", all_blocks.alias("all"), left.alias("left"))
        node = node.select("shard", "quota", F.aggregate("quota", start, draw, lambda s: s["out"]).alias("taken"))
        halves = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.zip_with(
                "quota", "taken", lambda q, t: F.struct(q["source_no"].alias("source_no"), t.alias("blocks"))).alias("quota")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), F.zip_with(
                "quota", "taken", lambda q, t: F.struct(q["source_no"].alias("source_no"), (q["blocks"] - t).alias("blocks"))).alias("quota")))
        node = node.select(F.explode(halves).alias("half")).select("half.*")
    rows = node.select("shard", F.explode("quota").alias("q")).select("q.source_no", "shard", F.col("q.blocks").alias("n"))
    ends = F.sum("n").over(Window.partitionBy("source_no").orderBy("shard"))
    return rows.withColumn("first", ends - F.col("n")).where("n > 0")


def shard_levels(words: int, shard_words: int) -> int:
    """Halvings until a shard of a mixture of ``words`` words has ``shard_words`` at most."""
    return max(_LEAST_LEVELS, math.ceil(math.log2(max(1, words) / shard_words)))


def mix(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, block_words: int = 4096, levels: int | None = None,
        shard_words: int = 1 << 25, seed: int = 0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Lay out a mixture of ``docs`` in which each source has its share of the words.

    ``weights`` has one row (``source``, ``weight``) per source, null included if it occurs. The
    mixture has as many words as ``docs``. Returns one row per copy of a document: the input row
    as struct ``row``, its ``size`` in words, ``source_size`` and ``target`` of its source,
    ``source_no`` and ``document``, which together tell input rows apart, the number of the ``copy`` from 0, the ``words`` taken (fewer than ``size`` only for the last
    document of a source's stream), the output ``shard`` and the ``place`` that orders a shard. A
    document that the mixture leaves out, or that has no words, has one row with ``words`` 0 and
    a null ``copy``, ``shard`` and ``place``. There are ``2 ** levels`` shards, by default
    so many that each has about ``shard_words`` words at most (some 200 MB of text). Reruns give the same mixture. Documents of a
    source without a weight are left out. Repeated rows are documents of their own.
    """
    text = F.col(f"`{text_col}`")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{source_col}`").alias("source"),
        count_words(text).alias("size"), F.xxhash64(F.lit(seed), text).alias("at"),
        F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("tie"),
    ).withColumn("part", F.shiftrightunsigned(F.xxhash64("at", "tie"), 54))
    parts = store(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "source-parts")
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    weighted = sizes.join(weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sources = store(
        reach_targets(weighted, max_repeats)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / block_words).cast("long"))
        .withColumn("source_no", F.row_number().over(Window.orderBy("source"))), "sources")
    begins = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    plan = parts.withColumn("begin", begins).select(F.col("source").alias("s"), F.col("part").alias("p"), "begin")
    plan = plan.join(sources, F.col("s").eqNullSafe(F.col("source")), "left").drop("source")
    laid = rows.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    within = Window.partitionBy("s", "part").orderBy("at", "tie").rowsBetween(Window.unboundedPreceding, 0)
    laid = laid.withColumn("begin", F.col("begin") + F.sum("size").over(within) - F.col("size")).withColumn(
        "document", F.shiftleft("part", 48) + F.count("*").over(within))

    def copy(e: Column) -> Column:
        at = F.col("begin") + e * F.col("source_size")
        return F.struct(
            e.alias("copy"), F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - at)).alias("words"),
            ((F.floor(at / block_words).cast("decimal(20,0)") * _PRIME + F.col("source_no")) % F.greatest(F.col("blocks"), F.lit(1)))
            .cast("long").alias("block"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), copy), lambda c: c["words"] > 0)
    laid = laid.select("row", "size", "source_size", "target", "source_no", "document", "at", F.explode_outer(copies).alias("c")).select(
        "row", "size", "source_size", "target", "source_no", "document", "c.*", F.xxhash64("at", "document", "c.copy").alias("place"))
    if levels is None:
        levels = shard_levels(sources.agg(F.sum("quota")).first()[0] or 0, shard_words)
    shards = split_blocks(sources.select("source_no", "blocks"), levels, seed)
    blocks = shards.select("source_no", "shard", F.explode(F.sequence(F.col("first"), F.expr("first + n - 1"))).alias("block"))
    return laid.join(blocks, ["source_no", "block"], "left").select(
        "row", "size", "source_size", "target", "source_no", "document", "copy", F.coalesce("words", F.lit(0)).alias("words"), "shard",
        F.when(F.col("copy").isNotNull(), F.col("place")).alias("place"))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """Weights for the sources in code-point order, null last, that repeat ``cycle``."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    names = docs.select(F.col(f"`{source_col}`").alias("source")).distinct()
    return names.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (order % len(cycle) + 1).cast("int")))


def first_words(text: Column, n: Column) -> Column:
    """The start of ``text`` up to the end of its ``n``-th word, blanks as they are."""
    parts = F.split(text, "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])")
    return F.array_join(F.slice(parts, F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents of a mixture with the columns of ``docs``, one row for each copy, by shard and place."""
    taken = mix(docs, weights, text_col=text_col, **options).where("words > 0")
    text = F.col("row").getField(text_col)
    cut = F.when(F.col("words") < F.col("size"), first_words(text, F.col("words"))).otherwise(text)
    ordered = taken.repartition("shard").sortWithinPartitions("shard", "place")
    return ordered.select(*[(cut if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
