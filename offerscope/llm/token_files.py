"""Token ids of a corpus in compact binary files, in the order of the documents.

A file is a row of segments, each followed by a line feed. A segment holds whole documents:

* a header: ``TOKS``, the number of documents and the number of blocks (32 bits each);
* document ids and their numbers of tokens (64 bits each);
* where each block starts in the segment's body, and where the last one ends (32 bits each);
* the body: blocks of :data:`BLOCK_IDS` ids.

A block stores its smallest id (32 bits), a width (8 bits) and a number of exceptions (16 bits). What each id
exceeds the smallest by is packed into ``width`` bits, which suffice for most; the places (16 bits) and full
excess (32 bits) of the others follow. All numbers are little-endian. The block starts let a reader unpack
any run of tokens without those before it.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerscope.llm.storage import store

#: Ids of a block, and the share of them that must fit its width.
BLOCK_IDS, FITTING = 1024, 0.9
#: Ids after which a segment ends, and segments after which a file ends.
SEGMENT_IDS, FILE_SEGMENTS = 1 << 20, 16
_HEADER, _BLOCK = struct.Struct("<4sII"), struct.Struct("<IBH")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of 32-bit ids."""
    low = ids.min()
    excess = (ids - low).astype("<u4")
    nth = int(FITTING * (len(ids) - 1))
    width = int(np.partition(excess, nth)[nth]).bit_length()
    odd = np.flatnonzero(excess >> width) if width < 32 else np.zeros(0, int)
    bits = np.unpackbits(excess.view(np.uint8), bitorder="little").reshape(-1, 32)[:, :width]
    return b"".join([_BLOCK.pack(low, width, len(odd)), np.packbits(bits, bitorder="little").tobytes(), odd.astype("<u2").tobytes(), excess[odd].tobytes()])


def unpack_block(data: bytes, size: int) -> np.ndarray:
    """The ``size`` ids of a block."""
    low, width, odd = _BLOCK.unpack_from(data)
    end = _BLOCK.size + -(-size * width // 8)
    bits = np.zeros((size, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, end - _BLOCK.size, _BLOCK.size), count=size * width, bitorder="little").reshape(size, width)
    excess = np.packbits(bits, bitorder="little").view("<u4")
    excess[np.frombuffer(data, "<u2", odd, end)] = np.frombuffer(data, "<u4", odd, end + 2 * odd)
    return excess + np.uint32(low)


def pack_segment(doc_ids: list[int], tokens: list[np.ndarray]) -> bytes:
    """Documents and their ids as one segment."""
    ids = np.concatenate([np.zeros(0, "<u4"), *tokens]).astype("<u4")
    blocks = [pack_block(ids[at : at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
    starts = np.cumsum([0, *map(len, blocks)])
    return b"".join([_HEADER.pack(b"TOKS", len(doc_ids), len(blocks)), np.array(doc_ids, "<i8").tobytes(),
                     np.array([len(t) for t in tokens], "<i8").tobytes(), starts.astype("<u4").tobytes(), *blocks])


class Segment:
    """A segment that begins at ``at`` in the bytes of a file."""

    def __init__(self, data: bytes, at: int = 0):
        mark, n_docs, n_blocks = _HEADER.unpack_from(data, at)
        if mark != b"TOKS":
            raise ValueError(f"no segment of token ids at byte {at}")
        at += _HEADER.size
        self.data, self.body = data, at + 16 * n_docs + 4 * (n_blocks + 1)
        self.doc_ids, self.sizes = np.frombuffer(data, "<i8", 2 * n_docs, at).reshape(2, n_docs)
        self.starts = np.frombuffer(data, "<u4", n_blocks + 1, at + 16 * n_docs)
        self.end = self.body + int(self.starts[-1])

    def tokens(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` up to, but without, place ``last``; only their blocks are unpacked."""
        size, found = int(self.sizes.sum()), []
        for k in range(first // BLOCK_IDS, -(-last // BLOCK_IDS)):
            block = self.data[self.body + int(self.starts[k]) : self.body + int(self.starts[k + 1])]
            found.append(unpack_block(block, min(BLOCK_IDS, size - k * BLOCK_IDS)))
        skipped = first // BLOCK_IDS * BLOCK_IDS
        return np.concatenate([np.zeros(0, "<u4"), *found])[first - skipped : last - skipped]


def segments(data: bytes) -> Iterator[Segment]:
    """The segments of a file."""
    at = 0
    while at < len(data):
        segment = Segment(data, at)
        yield segment
        at = segment.end + 1


def write_tokens(docs: DataFrame, encode: Callable[[str], np.ndarray], path: str, end_id: int | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids as files under ``path``, in ascending order of the document ids.

    ``encode`` turns a text into an array of ids; ``end_id`` follows each document. A null text is empty. Rows
    that repeat an id are written one after the other, in the order of a hash of their text. Rows without an
    id are left out, as nothing could refer to them.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    end = np.array([] if end_id is None else [end_id], "<u4")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                held.append(doc_id)
                tokens.append(np.concatenate([encode(text.as_py()), end]))
                size += len(tokens[-1])
                if size >= SEGMENT_IDS:
                    yield pa.record_batch([pa.array([pack_segment(held, tokens)], pa.binary())], names=["segment"])
                    held, tokens, size = [], [], 0
        if held:
            yield pa.record_batch([pa.array([pack_segment(held, tokens)], pa.binary())], names=["segment"])

    ordered = rows.where("doc_id is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(packed, "segment binary").select(F.col("segment").cast("string")).write.option("maxRecordsPerFile", FILE_SEGMENTS).text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """Each file's ``path`` and ``start``, the ids in all files before it. Only headers are looked at."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                part, nth = re.search(r"part-(\d+)-.*?(?:-c(\d+))?(?:\.\w+)*$", name).groups()
                size = sum(int(s.sizes.sum()) for s in segments(data.as_py()))
                yield pa.record_batch({"path": [name], "part": [int(part)], "nth": [int(nth or 0)], "size": [size]})

    found = _files(spark, path).mapInArrow(sizes, "path string, part long, nth long, size long")
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    return store(found.select("path", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")), "token-file-starts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files under ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian 32-bit numbers, as
    ``numpy.frombuffer(ids, "<u4")`` reads them.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column("start").to_pylist(), batch.column("content")):
                for segment in segments(data.as_py()):
                    ends = np.cumsum(segment.sizes)
                    ids = segment.tokens(0, int(ends[-1])).tobytes()
                    cuts = zip((4 * (ends - segment.sizes)).tolist(), (4 * ends).tolist())
                    yield pa.record_batch({"doc_id": segment.doc_ids, "start": start + ends - segment.sizes, "n_tokens": segment.sizes,
                                           "ids": pa.array([ids[a:b] for a, b in cuts], pa.binary())})
                    start += int(ends[-1])

    return _files(spark, path).join(file_starts(spark, path), "path").select("start", "content").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")
