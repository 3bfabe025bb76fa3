"""Quality rules for documents, run as a cascade that stops at the first rule to reject.

The order of the cascade is measured on a sample: rules that reject much for little time come
first. The order changes only how long the work takes, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.llm.storage import store
from offerscope.llm.words import SEPARATORS, count_words, words

#: Characters that markup and broken extraction leave behind.
SYMBOLS = "#*$%&|<>"


class Rule(NamedTuple):
    name: str
    rejects: Column


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), pattern, "")).cast("long")


def word_chars(text: Column) -> Column:
    """Characters (code points) that are part of words."""
    return _without(text, SEPARATORS)


def symbol_count(text: Column) -> Column:
    """Characters of :data:`SYMBOLS`."""
    return _without(text, f"[^{SYMBOLS}]+")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))


def duplicate_lines(text: Column) -> Column:
    """Lines that have a word and equal an earlier line."""
    return _let(_lines(text), lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def repeated_words(found: Column) -> Column:
    """Words, of the array ``found``, inside runs of three words that occur more than once.

    Each run becomes one number, its hash with its place in the low bits. Sorted, equal runs stand
    side by side, where their words are compared; the places then tell how many words they cover.
    """

    def count(w: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(w))))
        at = F.sequence(F.lit(0), F.size(w) - 3)
        runs = F.transform(at, lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]).bitwiseAND(-low).bitwiseOR(i.cast("long")))
        return _let(F.sort_array(runs), lambda keys: _let(low, lambda step: _covered(w, keys, step)))

    return _let(found, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(count(w)))


def _covered(w: Column, keys: Column, step: Column) -> Column:
    def same(a: Column, b: Column) -> Column:
        i, j = (k.bitwiseAND(step - 1).cast("int") for k in (a, b))
        equal = (w[i] == w[j]) & (w[i + 1] == w[j + 1]) & (w[i + 2] == w[j + 2])
        return (a.bitwiseAND(-step) == b.bitwiseAND(-step)) & equal

    def repeats(k: Column, at: Column) -> Column:
        return F.coalesce(same(k, F.get(keys, at - 1)), F.lit(False)) | F.coalesce(same(k, F.get(keys, at + 1)), F.lit(False))

    places = F.sort_array(F.transform(F.filter(keys, repeats), lambda k: k.bitwiseAND(step - 1)))
    return _let(places, lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - at, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, n: total + n))


def too_short(n_words: Column) -> Column:
    return n_words < 50


def too_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    return 100 * n_repeat_words > 50 * n_words


def text_rules(text: Column) -> list[Rule]:
    """Rules on layout and style, each worked out from the text alone.

    They reject text with a markup symbol for every tenth word, text of which most lines repeat,
    text written mostly in capitals, and words of odd mean length (broken spacing, encoded data).
    """
    letters = _let(_without(text, "[^\\p{Lu}]+"), lambda upper: 2 * upper > _without(text, "[^\\p{L}]+"))
    return [
        Rule("symbols", 10 * symbol_count(text) > count_words(text)),
        Rule("repeated lines", 2 * duplicate_lines(text) > F.size(_lines(text))),
        Rule("capitals", letters),
        Rule("word length", ~(word_chars(text) / F.greatest(count_words(text), F.lit(1))).between(2, 20)),
    ]


def base_rules(text: Column) -> list[Rule]:
    """Rules on length and on repetition within the text."""
    return [
        Rule("short", too_short(count_words(text))),
        Rule("repetitive", _let(words(text), lambda w: too_repetitive(F.size(w), repeated_words(w)))),
    ]


def in_best_order(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000, seed: int = 0) -> list[Rule]:
    """``rules`` by their rejections per second on a random sample of about ``sample_rows`` rows."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = store(docs.sample(fraction=share, seed=seed), "rule-sample")

    def measure(condition: Column) -> tuple[float, int]:
        best, rejected = float("inf"), 0
        for _ in range(2):
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            best = min(best, time.perf_counter() - start)
        return best, rejected

    idle = measure(F.lit(False))[0]
    worth = {}
    for rule in rules:
        seconds, rejected = measure(rule.rejects)
        worth[rule.name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda rule: (-worth[rule.name], rule.name))


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects the row. Later rules are not worked out once one has rejected it."""
    cascade = F.lit(True)
    for rule in reversed(rules):
        cascade = F.when(rule.rejects, False).otherwise(cascade)
    return cascade


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules.

    Null and empty texts have no words and are rejected as short. Repeated rows are judged alike.
    """
    text = F.col(f"`{text_col}`")
    rules = in_best_order(docs.select(text), base_rules(text) + text_rules(text))
    return docs.where(passes(rules))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the measures behind the base rules and the verdict.

    The base measures are worked out for every row; the other rules run as a cascade, only for
    rows that the base rules keep. A null text counts as empty.
    """
    text = F.col(f"`{text_col}`")
    rules = in_best_order(docs.select(text.alias("text")), text_rules(F.col("text")))
    found = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text.alias("text"), words(text).alias("w"))
    measured = found.select(
        "doc_id", "text", F.size("w").cast("long").alias("n_words"), word_chars(F.col("text")).alias("word_chars"),
        symbol_count(F.col("text")).alias("n_symbols"), duplicate_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("w")).alias("n_repeat_words"))
    failed = too_short(F.col("n_words")) | too_repetitive(F.col("n_words"), F.col("n_repeat_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(passes(rules))).drop("text")
