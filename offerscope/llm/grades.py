"""Grades for documents, learned from rated examples by ordinal regression on hashed text.

All grades share one weight per text feature; ordered thresholds cut the weighted sum into grades
(a cumulative-link model). The model gives the chance that a document is rated above each grade.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.llm.words import word_bytes

#: Kinds of bytes whose share of a text shows its style.
_STYLES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "markup": b"#*$%&|<>", "point": b"!?;:_=+~^/\\@", "line": b"\n"}
#: Punctuation that is no part of the word it stands next to.
_OUTER = b".,!?:;\"'()"
#: Lengths of word beginnings in characters, and the shares of a text's words from which one counts.
_BEGINNINGS = (4, 5, 6)
_SHARES = (1 / 256, 1 / 64)


def _beginnings(text: str | None) -> list[bytes]:
    """Beginnings of longer words that reach a share of the text's words, once for each share reached.

    Compounds and inflected forms have their beginning in common, so it tells of them even where
    each single form is too rare to have a weight.
    """
    words = Counter(w.strip(_OUTER) for w in word_bytes((text or "").lower()))
    counts: dict[str, int] = {}
    for word, n in words.items():
        letters = word.decode()
        for length in _BEGINNINGS:
            if len(letters) > length:
                start = letters[:length]
                counts[start] = counts.get(start, 0) + n
    least = [share * words.total() for share in _SHARES]
    return [b"begins %d %s" % (step, start.encode()) for start, n in counts.items() for step, few in enumerate(least) if n >= few]


def features(text: str | None) -> list[int]:
    """64-bit hashes of a text's distinct lower-cased words, its frequent word beginnings and its style.

    Words are without outer punctuation. Style is the share of each kind of character, of distinct words and of distinct lines, and
    the length, each in coarse steps. A null text has the features of an empty one.
    """
    raw = (text or "").encode("utf-8", "replace")
    found = word_bytes(text)
    different = set(found)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    steps = {name: counts[list(kind)].sum() / max(1, len(raw)) for name, kind in _STYLES.items()}
    tokens = [b"%s share %d" % (name.encode(), -99 if share == 0 else round(np.log2(share))) for name, share in steps.items()]
    tokens += [
        b"distinct words %d" % (8 * len(different) // max(1, len(found))),
        b"distinct lines %d" % (8 * len(set(lines)) // max(1, len(lines))),
        b"length %d" % len(found).bit_length(),
    ]
    return [xxhash.xxh64_intdigest(t) for t in (*{w.strip(_OUTER).lower() for w in different}, *_beginnings(text), *tokens)]


@dataclass
class GradeModel:
    """Weights by feature hash and ascending thresholds; a text of grade k lies above k of them."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def chances_above(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the chance to be rated above grade 0, 1 and so on."""
        sums = np.array([sum(self.weights.get(f, 0.0) for f in features(t)) for t in texts])
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - sums[:, None], -50, 50)))


def fit(texts: list[str | None], grades: np.ndarray, n_grades: int, min_texts: int = 5, penalty: float = 1e-3,
        steps: int = 600, rate: float = 0.05) -> GradeModel:
    """Fit by gradient steps (Adam) on the mean log-likelihood with an L2 penalty.

    Features in fewer than ``min_texts`` texts are left out. Without examples the model gives
    every text the same, evenly spread chances.
    """
    rows = [features(t) for t in texts]
    flat = np.array([f for r in rows for f in r], np.uint64)
    names, index, seen = np.unique(flat, return_inverse=True, return_counts=True)
    common = seen >= min_texts
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[common[index]] if rows else np.array([], int)
    column = (np.cumsum(common) - 1)[index][common[index]] if rows else np.array([], int)
    names = names[common]
    counts = np.bincount(grades, minlength=n_grades) + 1.0
    above = 1 - np.cumsum(counts)[:-1] / counts.sum()
    first = -np.log(above / (1 - above))
    values = np.concatenate([np.zeros(len(names)), first[:1], np.log(np.diff(first))])
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    over = (grades[:, None] > np.arange(n_grades - 1)).astype(float)
    for step in range(1, steps + 1 if len(rows) else 1):
        weights, gaps = values[: len(names)], np.exp(values[len(names) + 1 :])
        thresholds = values[len(names)] + np.concatenate([[0.0], np.cumsum(gaps)])
        sums = np.bincount(row, weights[column], len(rows))
        error = 1 / (1 + np.exp(np.clip(thresholds - sums[:, None], -50, 50))) - over
        by_threshold = -error.mean(axis=0)
        slope = np.concatenate([
            np.bincount(column, error.sum(axis=1)[row], len(names)) / len(rows) + penalty * weights,
            [by_threshold.sum()], gaps * np.cumsum(by_threshold[::-1])[::-1][1:]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    thresholds = values[len(names)] + np.concatenate([[0.0], np.cumsum(np.exp(values[len(names) + 1 :]))])
    return GradeModel(dict(zip(names.tolist(), values[: len(names)].tolist())), thresholds)


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, max_examples: int = 8000) -> GradeModel:
    """Fit on at most ``max_examples`` rated documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``ratings`` has ``doc_id`` and ``grade`` (0 to
    ``n_grades`` - 1). Rows without an id or a grade are left out.
    """
    rated = ratings.where(f"doc_id is not null and grade between 0 and {n_grades - 1}").select("doc_id", "grade")
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "grade").limit(max_examples).collect()
    return fit([e.text for e in examples], np.array([e.grade for e in examples], int), n_grades)


def chances(text: Column, model: GradeModel) -> Column:
    """For each text an array with the chance to be rated above grade 0, 1 and so on."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.chances_above(texts.tolist())), dtype=object)

    return of(text)


def grade(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add ``expected_grade`` and ``chances`` (above grade 0, 1, ...) to every row of ``docs`` (``doc_id``, ``text``)."""
    return docs.select("doc_id", chances(F.col("text"), model).alias("chances")).select(
        "doc_id", F.aggregate("chances", F.lit(0.0), lambda total, c: total + c).alias("expected_grade"), "chances")
