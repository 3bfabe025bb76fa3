"""Passages that repeat across documents, found by an exact join of their windows.

Anchors tell which text can match at all. There, every window of ``window`` words is hashed and
joined with the smallest document that has the same window. Windows that follow each other in
both documents are then chained into one factor, so a long repeat has several factors where its
windows first stand in different documents. No repeat of ``window`` words or more is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.llm.storage import discard, store
from offerscope.llm.words import word_bytes

ANCHOR_WORDS = 6
#: Words that a task holds at once; longer documents are read in overlapping pieces.
_AT_ONCE = 1 << 20
_RUNS = "key long, doc_id long, start int, n int, docs int"
_WINDOWS = "key long, check int, doc_id long, start int, n int, ref_doc long, ref_start int"
_FACTORS = "array<struct<start:int,length:int,ref_doc:bigint,ref_start:int>>"


def _multipliers(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1)


def _sequence_hashes(words: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` word hashes."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i, m in enumerate(_multipliers(size, seed)):
        out += words[i : i + n] * m
    out ^= out >> np.uint64(32)
    out *= np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(29))


class _Piece:
    """Consecutive documents, or a part of a long one, as flat arrays over their windows."""

    def __init__(self, parts: list[tuple[int, int, list[bytes], np.ndarray | None]], window: int):
        sizes = np.array([len(p[2]) for p in parts])
        count = np.maximum(sizes - window + 1, 0)
        self.words = np.fromiter((xxhash.xxh64_intdigest(w) for p in parts for w in p[2]), np.uint64, sizes.sum())
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        self.at = np.repeat(np.cumsum(sizes) - sizes, count) + within
        self.doc = np.repeat(np.array([p[0] for p in parts], np.int64), count)
        self.start = np.repeat(np.array([p[1] for p in parts], np.int64), count) + within
        if parts[0][3] is not None:
            wanted = np.concatenate([p[3] for p in parts])
            self.at, self.doc, self.start = self.at[wanted], self.doc[wanted], self.start[wanted]


def _wanted(count: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """True for each of ``count`` windows that lies in one of the runs."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, np.minimum(starts, count), 1)
    np.add.at(change, np.minimum(starts + lengths, count), -1)
    return np.cumsum(change[:-1]) > 0


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[_Piece]:
    parts, held = [], 0
    for batch in batches:
        runs = batch.column("runs") if "runs" in batch.schema.names else None
        for row, (doc, text) in enumerate(zip(batch.column("doc_id"), batch.column("text"))):
            words = word_bytes(text.as_py())
            count = len(words) - window + 1
            if count <= 0:
                continue
            flags = None
            if runs is not None:
                flat = runs[row].values
                flags = _wanted(count, flat.field("start").to_numpy(), flat.field("n").to_numpy())
            for at in range(0, count, _AT_ONCE):
                end = min(count, at + _AT_ONCE)
                parts.append((doc.as_py(), at, words[at : end + window - 1], None if flags is None else flags[at:end]))
                held += end - at
                if held >= _AT_ONCE:
                    yield _Piece(parts, window)
                    parts, held = [], 0
    if parts:
        yield _Piece(parts, window)


def _spread(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Keys for rows that need no partner: they fall on all tasks alike."""
    return (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)


def _anchored_runs(window: int):
    """Runs of windows with a common anchor: the smallest hash of ``ANCHOR_WORDS`` words in them.

    Equal windows have equal anchors, so a window can only repeat where its anchor does. Within
    a piece, an anchor that several documents share is settled at once and reported once.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches, window):
            grams = _sequence_hashes(piece.words, ANCHOR_WORDS)
            low, anchor = grams[piece.at], piece.at.copy()
            for i in range(1, window - ANCHOR_WORDS + 1):
                other = grams[piece.at + i]
                less = other < low
                low[less], anchor[less] = other[less], piece.at[less] + i
            first = np.flatnonzero(np.diff(anchor, prepend=-1))
            key, doc, start = low[first].view(np.int64), piece.doc[first], piece.start[first]
            n = np.diff(first, append=len(anchor))
            order = np.argsort(key, kind="stable")
            heads = np.flatnonzero(np.diff(key[order], prepend=key[order[0]] - 1))
            by_key = doc[order]
            several = np.minimum.reduceat(by_key, heads) != np.maximum.reduceat(by_key, heads)
            shared = np.zeros(len(key), bool)
            shared[order] = np.repeat(several, np.diff(heads, append=len(order)))
            told = key[order[heads[several]]]
            none = np.zeros(len(told), np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([np.where(shared, _spread(doc, start), key), told])),
                pa.array(np.concatenate([doc, none])),
                pa.array(np.concatenate([start, none]).astype(np.int32)),
                pa.array(np.concatenate([n, none]).astype(np.int32)),
                pa.array(np.concatenate([1 + shared, none + 2]).astype(np.int32)),
            ], names=["key", "doc_id", "start", "n", "docs"])

    return of


def _indexed_windows(window: int):
    """Hashes of the windows in shared runs.

    Within a piece, a window that a smaller document of the piece has is settled at once; windows
    that follow each other in both documents become one row.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches, window):
            if not len(piece.at):
                continue
            key = _sequence_hashes(piece.words, window)[piece.at].view(np.int64)
            check = _sequence_hashes(piece.words, window, seed=2)[piece.at].view(np.int64).astype(np.int32)
            doc, start = piece.doc, piece.start
            order = np.lexsort((start, doc, check, key))
            new = np.diff(key[order], prepend=key[order[0]] - 1) != 0
            new |= np.diff(check[order], prepend=check[order[0]]) != 0
            first = np.empty(len(order), np.int64)
            first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            ref_doc, ref_start = doc[first], start[first]
            known = ref_doc < doc
            goes_on = known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (ref_doc[1:] == ref_doc[:-1])
            goes_on &= (start[1:] == start[:-1] + 1) & (ref_start[1:] == ref_start[:-1] + 1)
            at = np.flatnonzero(np.concatenate([[True], ~goes_on]))
            n = np.diff(at, append=len(doc))
            known, unknown = known[at], ~known[at]
            yield pa.RecordBatch.from_arrays([
                pa.array(key[at], mask=known),
                pa.array(check[at], mask=known),
                pa.array(doc[at]),
                pa.array(start[at].astype(np.int32)),
                pa.array(n.astype(np.int32)),
                pa.array(ref_doc[at], mask=unknown),
                pa.array(ref_start[at].astype(np.int32), mask=unknown),
            ], names=["key", "check", "doc_id", "start", "n", "ref_doc", "ref_start"])

    return of


def find_factors(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The repeated windows of every document: (``doc_id``, ``found``), for documents that have any.

    ``found`` lists runs of windows (``start``, ``n``) with the document and word where the same
    words stand (``ref_doc``, ``ref_start``); ``ref_doc`` is always smaller than ``doc_id``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(
        "doc_id is not null and text is not null")
    same = Window.partitionBy("key")
    runs = texts.mapInArrow(_anchored_runs(window), _RUNS).withColumn("docs", F.sum("docs").over(same))
    runs = store(runs.where("docs > 1 and n > 0").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs")),
                 "shared-runs")
    windows = store(texts.join(runs, "doc_id").mapInArrow(_indexed_windows(window), _WINDOWS), "windows")
    same = Window.partitionBy("key", "check")
    open_ = windows.where("ref_doc is null").select("key", "check", "doc_id", "start").withColumn(
        "first", F.min(F.struct("doc_id", "start")).over(same)).where("first.doc_id < doc_id")
    found = windows.where("ref_doc is not null").select("doc_id", "start", "n", "ref_doc", "ref_start").union(
        open_.select("doc_id", "start", F.lit(1), "first.doc_id", "first.start"))
    found = store(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "ref_doc", "ref_start")).alias("found")),
                 "repeated-windows")
    discard(windows)
    return found


def _factored(text: str, found: np.ndarray, window: int) -> tuple[str, int, list[dict]]:
    """The text without its repeated words, their number, and the factors that cover them."""
    raw = text.encode("utf-8", "replace")
    codes = np.frombuffer(raw, np.uint8)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    found = found[np.argsort(found["start"], kind="stable")]
    joins = (found["start"][1:] == found["start"][:-1] + found["n"][:-1]) & (found["ref_doc"][1:] == found["ref_doc"][:-1])
    joins &= found["ref_start"][1:] == found["ref_start"][:-1] + found["n"][:-1]
    at = np.flatnonzero(np.concatenate([[True], ~joins]))
    lengths = np.add.reduceat(found["n"], at) + window - 1
    factors = [dict(zip(("start", "length", "ref_doc", "ref_start"), map(int, f)))
               for f in zip(found["start"][at], lengths, found["ref_doc"][at], found["ref_start"][at])]
    gone = _wanted(len(begins), found["start"][at].astype(np.int64), lengths.astype(np.int64))
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    cuts = [0, *(int(begins[i]) if i < len(begins) else len(raw) for i in edges), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode("utf-8"), int(gone.sum()), factors


_FOUND = np.dtype([("start", np.int32), ("n", np.int32), ("ref_doc", np.int64), ("ref_start", np.int32)])


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with ``kept_text``, ``n_removed`` and ``factors``.

    A word is removed if a window of ``window`` words around it also starts in a document with a
    smaller id. Windows are judged on the texts as given, not on what is left of them, and blanks
    around kept words stay. The first document with a passage keeps it, and so do passages that
    repeat only within one document. Null and short texts, and rows without an id, are left as
    they are; rows that share an id are copies of one document.
    """

    @F.pandas_udf(f"kept_text string, n_removed long, factors {_FACTORS}")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [
            (t, 0, []) if t is None or f is None else _factored(t, np.array([tuple(x.values()) for x in f], _FOUND), window)
            for t, f in zip(texts, found)
        ]
        return pd.DataFrame(rows, columns=["kept_text", "n_removed", "factors"])

    found = find_factors(docs, window, id_col, text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(found, "doc_id", "left").withColumn("cut", cut(F.col("row").getField(text_col), "found")).select("row", "cut.*")


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) with repeated passages cut out of the texts.

    A document of which no word is left is dropped, unless it had none to begin with.
    """
    cut = remove_repeats(docs, window).where("n_removed = 0 or kept_text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return cut.select(*[(F.col("kept_text") if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])
