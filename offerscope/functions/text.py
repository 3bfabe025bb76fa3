"""Text expressions: display labels and the planning-insight signals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword groups of the planning insight text, checked in this order; the first group with a
# case-insensitive substring match decides. Values: penalty added, boost added.
PENALTY_STRONG_WORDS = ("not recommended", "avoid", "discouraged")
PENALTY_MILD_WORDS = ("too low", "minimal uplift")
BOOST_WORDS = ("good", "effective", "optimal")
PENALTY_STRONG = 0.2
PENALTY_MILD = 0.1
BOOST = 0.05

EN_DASH = "–"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def display_label(col: str | Column) -> Column:
    """Dimension value for display: every underscore becomes a space."""
    return F.translate(_c(col), "_", " ")


def canonical_name(col: str | Column) -> Column:
    """One spelling for a name written in several ways: ``cash_back``, ``Cash Back `` → ``Cash_Back``."""
    words = F.regexp_replace(F.trim(_c(col)), r"[_\s]+", " ")
    return F.translate(F.initcap(words), " ", "_")


def has_keyword(text: str | Column, words: tuple[str, ...]) -> Column:
    """True when the lower-cased text contains any of ``words`` (NULL text gives NULL)."""
    low = F.lower(_c(text))
    cond = None
    for word in words:
        hit = low.contains(word.lower())
        cond = hit if cond is None else (cond | hit)
    return cond


def insight_penalty_boost(text: str | Column,
                          strong_words: tuple[str, ...] = PENALTY_STRONG_WORDS,
                          mild_words: tuple[str, ...] = PENALTY_MILD_WORDS,
                          boost_words: tuple[str, ...] = BOOST_WORDS) -> tuple[Column, Column]:
    """(penalty, boost) implied by an insight text; 0 and 0 for NULL or no keyword."""
    t = _c(text)
    strong = F.coalesce(has_keyword(t, strong_words), F.lit(False))
    mild = F.coalesce(has_keyword(t, mild_words), F.lit(False))
    boost = F.coalesce(has_keyword(t, boost_words), F.lit(False))
    penalty = (F.when(strong, F.lit(PENALTY_STRONG)).when(mild, F.lit(PENALTY_MILD)).otherwise(F.lit(0.0)))
    boost_value = F.when(~strong & ~mild & boost, F.lit(BOOST)).otherwise(F.lit(0.0))
    return penalty, boost_value


def ideal_range(text: str | Column) -> tuple[Column, Column]:
    """(low, high) read from an insight such as ``'20–30% works'``.

    The text before the first ``%`` is split on the en dash; pieces that are only digits once
    trimmed are kept, and exactly two kept pieces give the range. Otherwise both are NULL.
    """
    head = F.substring_index(_c(text), "%", 1)
    pieces = F.transform(F.split(head, EN_DASH), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    digits = F.filter(pieces, lambda p: p.rlike("^[0-9]+$"))
    ok = F.size(digits) == 2
    low = F.when(ok, F.get(digits, 0).try_cast("int"))
    high = F.when(ok, F.get(digits, 1).try_cast("int"))
    return low, high


def signed_pct(value: str | Column, decimals: int = 1) -> Column:
    """``+12.3%`` / ``-4.0%`` (half-even rounding); NULL stays NULL rather than printing text."""
    v = _c(value)
    rounded = F.bround(v, decimals)
    sign = F.when(rounded >= 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(v.isNotNull(), F.concat(sign, F.format_string(f"%.{decimals}f", rounded), F.lit("%")))


def thousands(value: str | Column, decimals: int = 0) -> Column:
    """Number with thousands separators, e.g. ``12,345``; NULL stays NULL."""
    v = _c(value)
    return F.when(v.isNotNull(), F.format_number(F.bround(v, decimals), decimals))


def compact_count(value: str | Column) -> Column:
    """``12K`` style for values of a thousand or more, plain integers below; NULL stays NULL."""
    v = _c(value).cast("double")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.abs(v) >= 1000, F.concat(F.format_string("%.0f", F.bround(v / 1000.0, 0)), F.lit("K")))
            .otherwise(F.format_string("%.0f", F.bround(v, 0))))


def scenario_label(generosity: str | Column = "generosity", coverage: str | Column = "coverage") -> Column:
    """``Fleet | Bakery | Cash_Back | 30% G | 45% C`` from a scenario's cell, generosity and coverage."""
    return F.concat_ws(" | ", "segment", "subcategory", "offer_type", F.concat(_c(generosity).cast("string"), F.lit("% G")),
                       F.concat(_c(coverage).cast("string"), F.lit("% C")))
