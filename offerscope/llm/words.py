"""Words: the longest runs of characters other than the space and the five control blanks.

Only U+0020 and U+0009 to U+000D separate words; other Unicode blanks belong to words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def count_words(text: Column) -> Column:
    """The number of words of ``text`` as a long; 0 for a null text."""
    return F.size(words(text)).cast("long")


def word_bytes(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8. ``bytes.split`` cuts at the same six characters."""
    return text.encode("utf-8", "replace").split() if text else []


def offsets(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each part in ``b" ".join(parts)``."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    return ends - lengths, ends
