"""Which tokens of two tokenizers stand for the same text, and in how many documents they do.

A token pair is linked in a document where the bytes of the two tokens overlap. Each pair has a set of
bitmaps over the documents, in blocks of :data:`BLOCK_DOCS`: plane 0 marks the documents that hold the
pair, and planes 1, 2, … hold the binary digits of how many more links than one they have. Tasks build
bitmaps for the documents they read; those of the same pair and block are then joined by OR. Bits set in
plane 0 are the pair's document count, and walking the bitmaps again returns a score to each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.llm.storage import store
from offerscope.llm.vocabularies import ByteVocabulary, PieceVocabulary

_POSITION_BITS = 13
#: Documents of a bitmap.
BLOCK_DOCS = 1 << _POSITION_BITS
#: Bytes of a plain bitmap. Smaller sets are stored as sorted 16-bit positions, which take less.
_PLAIN = BLOCK_DOCS // 8
#: Bytes of text aligned at once, links held before they become bitmaps, and blocks scored at once.
_TEXT_BYTES, _LINKS, _BLOCKS = 1 << 21, 1 << 21, 256
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
_KEYS = {"a": pa.int32(), "b": pa.int32(), "plane": pa.int32(), "block": pa.int64()}


def _packed(positions: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Sets of document positions as binary values; ``starts`` tells where each set begins."""
    sizes = np.diff(starts, append=len(positions))
    plain = 2 * sizes >= _PLAIN
    lengths = np.where(plain, _PLAIN, 2 * sizes)
    in_plain, to_plain = np.repeat(plain, sizes), np.repeat(plain, lengths)
    out = np.empty(lengths.sum(), np.uint8)
    out[~to_plain] = positions[~in_plain].astype("<u2").view(np.uint8)
    bits = np.zeros((plain.sum(), BLOCK_DOCS), bool)
    bits[np.repeat(np.arange(len(bits)), sizes[plain]), positions[in_plain]] = True
    out[to_plain] = np.packbits(bits, axis=1, bitorder="little").ravel()
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(out)])


def _unpacked(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and document position of every bit in an array of binary values."""
    if not len(bitmaps):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.frombuffer(bitmaps.buffers()[1], np.int32)[bitmaps.offset : bitmaps.offset + len(bitmaps) + 1]
    data, lengths = np.frombuffer(bitmaps.buffers()[2], np.uint8)[ends[0] : ends[-1]], np.diff(ends)
    plain = lengths == _PLAIN
    from_plain = np.repeat(plain, lengths)
    rows, at = np.nonzero(np.unpackbits(data[from_plain].reshape(-1, _PLAIN), axis=1, bitorder="little"))
    few = np.repeat(np.flatnonzero(~plain), lengths[~plain] // 2)
    return np.concatenate([few, np.flatnonzero(plain)[rows]]), np.concatenate([data[~from_plain].view("<u2").astype(np.int64), at])


def _starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=-1))


class _Aligner:
    """Aligns texts and gathers the links of the current block of documents."""

    def __init__(self, a: ByteVocabulary, b: PieceVocabulary):
        self.a, self.b, self.pieces = a, b, len(b.spelled)
        self.size_a, self.size_b = (np.fromiter(map(len, v.spelled), np.int64) for v in (a, b))
        numbers = [str(i) for i in range(max(len(self.size_a), len(self.size_b)))]
        self.written = [f"{n}{mark}".encode() for n in numbers for mark in (",", "|", ";", "")]
        self.held: list[np.ndarray] = []
        self.count, self.block = 0, None

    def _tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if text:
            a, b, raw = self.a.encode(" " + text), self.b.encode(text), (" " + text).encode()
            if all(b"".join(map(v.spelled.__getitem__, ids.tolist())) == raw for v, ids in ((self.a, a), (self.b, b))):
                return a, b
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Measures and group digest of each text, then the text and the pair of every link.

        Both tokenizers spell the same bytes, so all texts form one line of bytes. A link is a stretch
        between neighbouring token ends of either, a group one between ends that both share.
        """
        tokens = [self._tokens(t) for t in texts]
        n_a, n_b = (np.array([len(t[side]) for t in tokens], np.int64) for side in (0, 1))
        a, b = (np.concatenate([t[side] for t in tokens]).astype(np.int64) for side in (0, 1))
        text_of = np.repeat(np.arange(len(texts)), n_a)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cuts, shared = np.union1d(end_a, end_b), np.intersect1d(end_a, end_b, assume_unique=True)
        link_a, link_b = np.searchsorted(end_a, cuts), np.searchsorted(end_b, cuts)
        last_a, last_b = np.searchsorted(end_a, shared), np.searchsorted(end_b, shared)
        link_text = text_of[link_a]
        counts = [np.bincount(x, minlength=len(texts)) for x in (text_of[last_a], link_text)]
        # Groups are written as "a1,a2|b1;a3|b2,b3": each token's place in that order, and the mark behind it.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        place_a = np.arange(len(a)) + np.repeat(np.concatenate([[0], last_b + 1])[: len(shared)], sizes_a)
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)
        listed = np.empty(len(a) + len(b), np.int64)
        listed[place_a], listed[place_b] = 4 * a, 4 * b
        listed[place_a[last_a]] += 1
        listed[place_b[last_b]] += 2
        ends = np.cumsum(n_a + n_b)
        listed[ends[n_a > 0] - 1] += 1
        words = list(map(self.written.__getitem__, listed.tolist()))
        digests = [hashlib.sha256(b"".join(words[e - n : e])).hexdigest() if n else "" for e, n in zip(ends.tolist(), (n_a + n_b).tolist())]
        return np.stack([n_a, n_b, *counts]), digests, link_text, a[link_a] * self.pieces + b[link_b]

    def hold(self, numbers: np.ndarray, pairs: np.ndarray) -> Iterator[dict[str, np.ndarray | pa.Array]]:
        """Keep links, given by document number and pair; returns bitmaps once a block is complete or many are held."""
        for start, end in zip(s := _starts(numbers >> _POSITION_BITS), [*s[1:], len(numbers)]):
            block = int(numbers[start]) >> _POSITION_BITS
            if block != self.block or self.count > _LINKS:
                yield from self.bitmaps()
            self.block = block
            self.held.append(pairs[start:end] << _POSITION_BITS | numbers[start:end] & BLOCK_DOCS - 1)
            self.count += int(end - start)

    def bitmaps(self) -> Iterator[dict[str, np.ndarray | pa.Array]]:
        """The bitmaps of the links held so far, one plane at a time."""
        if self.count:
            keys, more = np.unique(np.concatenate(self.held), return_counts=True)
            more -= 1
            for plane in range(1 + int(more.max()).bit_length()):
                mine = keys[more >> plane - 1 & 1 > 0] if plane else keys
                starts = _starts(mine >> _POSITION_BITS)
                pair = mine[starts] >> _POSITION_BITS
                yield {"a": pair // self.pieces, "b": pair % self.pieces, "plane": np.full(len(pair), plane),
                       "block": np.full(len(pair), self.block), "documents": _packed(mine & BLOCK_DOCS - 1, starts)}
        self.held, self.count = [], 0


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``_TEXT_BYTES`` of text, one row at least."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + _TEXT_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def link_tokens(docs: DataFrame, a: ByteVocabulary, b: PieceVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every text and store the result: rows of documents and rows of bitmaps in one table.

    A document has its id, a ``number`` and its measures; a bitmap has ``a``, ``b``, ``plane``, ``block`` and
    ``documents``. Columns of the other kind are null. Repeated rows are documents of their own. Texts
    that are null or empty, or that one of the tokenizers cannot spell, have no tokens.
    """
    kind = dict(docs.select(F.col(f"`{id_col}`").alias("id")).dtypes)["id"]
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = (f"number long, id {kind}, " + ", ".join(f"{m} long" for m in _MEASURES)
              + ", groups_sha256 string, a int, b int, plane int, block long, documents binary")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, types = _Aligner(a, b), None

        def row(columns: dict) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([pa.array(columns[f], t) if f in columns else pa.nulls(n, t) for f, t in types.items()], names=list(types))

        for batch in batches:
            types = types or {"number": pa.int64(), "id": batch.schema.field("id").type, **dict.fromkeys(_MEASURES, pa.int64()),
                              "groups_sha256": pa.string(), **_KEYS, "documents": pa.binary()}
            for part in _slices(batch):
                measures, digests, link_text, pairs = aligner.align(part.column("text").to_pylist())
                numbers = part.column("number").to_numpy()
                yield row({"number": numbers, "id": part.column("id"), **dict(zip(_MEASURES, measures)), "groups_sha256": digests})
                yield from map(row, aligner.hold(numbers[link_text], pairs))
        yield from map(row, aligner.bitmaps())

    return store(numbered.mapInArrow(aligned, schema), "token-links")


def _either(bitmaps: Column) -> Column:
    """The OR of each array of bitmaps."""

    @F.arrow_udf("binary")
    def of(lists: pa.Array) -> pa.Array:
        rows, at = _unpacked(lists.flatten())
        keys = np.unique(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[rows] << _POSITION_BITS | at)
        return _packed(keys & BLOCK_DOCS - 1, _starts(keys >> _POSITION_BITS))

    return of(bitmaps)


def pair_bitmaps(links: DataFrame) -> DataFrame:
    """The stored bitmaps of :func:`link_tokens`, one per pair, plane and block of documents."""
    parts = links.where("documents is not null").groupBy(*_KEYS).agg(F.collect_list("documents").alias("parts"))
    return store(parts.select(*_KEYS, _either(F.col("parts")).alias("documents")), "pair-bitmaps")


def _links_of_plane() -> Column:
    """How many links a bit stands for: one in plane 0, then 1, 2, 4, …"""
    return F.expr("if(plane = 0, 1L, shiftleft(1L, plane - 1))")


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """For every linked pair (``a``, ``b``): the documents that hold it, its links, and whether no pair of ``a`` is in more documents."""
    size = F.octet_length("documents")
    bits = F.when(size == _PLAIN, F.bitmap_count("documents")).otherwise((size / 2).cast("long"))
    counts = bitmaps.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, bits)).alias("n_docs"), F.sum(bits * _links_of_plane()).alias("n_links"))
    best = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(best, "a").select("a", "b", "n_docs", "n_links", (F.col("n_docs") == F.col("most")).alias("is_best"))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up what each bitmap's documents get from it, for the blocks at hand."""
    sums: dict[int, np.ndarray] = {}

    def scored() -> Iterator[pa.RecordBatch]:
        for block, (total, best) in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at + (block << _POSITION_BITS), total[at], best[at])], names=["number", "count_sum", "n_best"])
        sums.clear()

    for batch in batches:
        rows, at = _unpacked(batch.column("documents"))
        block, links, count, best = (batch.column(c).to_numpy() for c in ("block", "links", "n_docs", "best"))
        blocks, which = np.unique(block, return_inverse=True)
        for i, number in enumerate(blocks.tolist()):
            mine = which[rows] == i if len(blocks) > 1 else slice(None)
            total = sums.setdefault(number, np.zeros((2, BLOCK_DOCS), np.int64))
            for line, worth in zip(total, (links * count, links * best)):
                line += np.bincount(at[mine], worth[rows[mine]], BLOCK_DOCS).astype(np.int64)
        if len(sums) > _BLOCKS:
            yield from scored()
    yield from scored()


def align(docs: DataFrame, a: ByteVocabulary, b: PieceVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, tokens, groups and links, and how common its links are in all of ``docs``.

    ``count_sum`` adds up, over the document's links, the number of documents that hold the link's pair.
    ``n_best`` counts links whose pair is in as many documents as any pair of the same ``a`` token. See
    :func:`link_tokens` for texts without tokens; their measures are 0 and their digest is empty.
    """
    links = link_tokens(docs, a, b, id_col, text_col)
    bitmaps = pair_bitmaps(links)
    worth = bitmaps.join(pair_counts(bitmaps), ["a", "b"]).select(
        "block", _links_of_plane().alias("links"), "n_docs", F.col("is_best").cast("long").alias("best"), "documents")
    scores = worth.repartition("block").mapInArrow(_summed, "number long, count_sum long, n_best long").groupBy("number").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return links.where("documents is null").join(scores, "number", "left").select(
        F.col("id").alias(id_col), *_MEASURES, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
