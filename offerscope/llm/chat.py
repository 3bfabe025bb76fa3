"""Conversations for training, formatted from trees of replies.

Every message may have several replies. Each path from a first message to a message without
replies is one conversation; the best-scored paths of a tree are written in a template that marks
turns, with a mask over the text that a model should learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.llm.storage import discard, store

START, TEXT, END = "<|start|>", "<|message|>", "<|end|>"
#: What follows < or [ in strings that templates use as control marks: this one's, and the two
#: common ones with <s>, </s>, [INST] and [/INST].
_MARKS = r"\||s>|/s>|INST\]|/INST\]"


def escape(text: Column) -> Column:
    """Take the force out of control strings: a backslash goes behind their first character.

    One that already has backslashes there gets one more, so :func:`unescape` restores any text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)({_MARKS})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_MARKS})", "$1$2$3")


def turn_replies(turns: DataFrame) -> DataFrame:
    """Messages of a reply tree from rows (``conv_id``, ``turn``, ``role``, ``text``).

    Each row answers the one before it, by turn, then role and text; rows without a turn come
    last. Repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_last() for c in ("turn", "role", "text")])
    nodes = turns.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(order).cast("long"))
    return nodes.select(F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                        "role", "text", F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths, as rows (``tree``, ``leaf``, ``node``, ``above``).

    ``above`` counts the steps from the leaf up to the node. Each self-join doubles the length of
    the known paths, so a thread of a thousand replies takes ten joins. A missing parent ends a
    path; messages that answer each other in a circle are on no path.
    """
    links = messages.select("tree", "node", "parent").where("tree is not null and node is not null")
    answered = links.select("tree", F.col("parent").alias("node")).where("node is not null").distinct()
    ends = links.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node").distinct()
    paths = store(ends.withColumn("above", F.lit(0).cast("long")), "paths")
    jumps = store(links.where("parent is not null").select("tree", "node", F.col("parent").alias("to")).distinct(), "jumps")
    step, most = 1, messages.count()
    while step <= most and not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("to").alias("node"), (F.col("above") + step).alias("above"))
        longer = store(paths.union(further), "paths")
        after = jumps.select("tree", F.col("node").alias("to"), F.col("to").alias("end"))
        wider = store(jumps.join(after, ["tree", "to"]).select("tree", "node", F.col("end").alias("to")), "jumps")
        discard(paths)
        discard(jumps)
        paths, jumps, step = longer, wider, 2 * step
    return paths.join(jumps.select("tree", F.col("node").alias("leaf")), ["tree", "leaf"], "left_anti")


def format_replies(messages: DataFrame, branches: int | None = 1, learn: str = "assistant") -> DataFrame:
    """The best ``branches`` paths of each tree (all, if None) as formatted conversations.

    ``messages`` has the columns ``tree``, ``node``, ``parent`` (null for a first message),
    ``role``, ``text`` and ``score``; others are ignored. A path ranks by the mean score of its
    messages, null as 0, then by the smaller leaf. Returns ``tree``, ``leaf``, ``branch`` (the rank from 1),
    ``conversation``, and ``loss_mask``: where the texts of role ``learn`` stand in it (``start``
    from 0, ``length``, in characters). Null roles and texts count as empty. Messages without a
    tree or node, and trees without a leaf, give nothing.
    """
    on_path = reply_paths(messages).join(messages.select("tree", "node", "role", "text", "score"), ["tree", "node"])
    scores = on_path.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    ranked = scores.withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    body = escape(F.coalesce("text", F.lit("")))
    parts = on_path.join(ranked.select("tree", "leaf", "branch"), ["tree", "leaf"]).select(
        "tree", "leaf", "branch", (-F.col("above")).alias("at"), head.alias("head"), body.alias("body"),
        F.coalesce(F.col("role") == learn, F.lit(False)).alias("learn"))
    so_far = Window.partitionBy("tree", "leaf").orderBy("at", "head", "body").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.sum(F.length("head") + F.length("body") + len(END)).over(so_far)
    parts = parts.withColumn("start", ends - len(END) - F.length("body"))
    turns = F.array_sort(F.collect_list(F.struct("start", "head", "body", "learn")))
    return parts.groupBy("tree", "leaf", "branch").agg(turns.alias("turns")).select(
        "tree", "leaf", "branch",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("conversation"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
            t["start"].alias("start"), F.length(t["body"]).cast("long").alias("length"))).alias("loss_mask"))


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation as an array of (``role``, ``text``)."""
    marks = "|".join(m.replace("|", r"\|") for m in (TEXT, END))

    def turn(piece: Column) -> Column:
        fields = F.split(piece, marks)
        return F.struct(unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text"))

    pieces = F.split(conversation, START.replace("|", r"\|"))
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def read_learned(conversation: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, restored, as an array."""
    return F.transform(loss_mask, lambda m: unescape(F.substring(conversation, (m["start"] + 1).cast("int"), m["length"].cast("int"))))
