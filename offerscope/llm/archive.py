"""Web archives (WARC): written and read as tables, with large payloads in pieces.

Writing cuts a payload over ``segment_chars`` into the standard's continuation records. Reading
streams an archive and gives rows of record and chunk number; each chunk carries the size and
SHA-1 of the payload so far, so no step holds a whole large record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, chunk_no int, data binary, "
           "payload_bytes long, payload_digest string, is_last boolean")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if ``value`` is null. Line breaks and other controls become %20."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", "%20"), F.lit(LINE)), F.lit(""))


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def page_of(record: Column) -> Column:
    """The page id in a record id."""
    return F.regexp_extract(record, "^<urn:page:(.*)>$", 1).cast("long")


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``digest``, ``bytes`` and ``original`` to rows (``page_id``, ``url``, ``payload``).

    ``original`` is the largest page id with an equal payload, for payloads of at least
    ``min_bytes`` that other pages share; it is null for all others and for the original itself.
    """
    measured = pages.withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload").cast("long")})
    shared = measured.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("latest"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    return measured.join(shared, "digest", "left").withColumn("original", F.expr("if(page_id < latest, latest, null)")).drop("latest")


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 1000,
                  segment_chars: int = 1 << 20) -> None:
    """Write one record per row (``page_id``, ``url``, ``payload``) as gzipped WARC files under ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the largest id is
    a response; the others revisit it and hold only the HTTP header. A null payload is empty, a
    null url is left out. Rows without an id are left out, as nothing could refer to them.
    """
    rows = mark_revisits(pages.where("page_id is not null").select("page_id", "url", F.coalesce("payload", F.lit("")).alias("payload")),
                         min_revisit_bytes)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"), _header("Content-Length", F.col("bytes")), F.lit(LINE))
    again = F.col("original").isNotNull()
    count = F.when(again, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.length("payload") / segment_chars).cast("int")))
    parts = F.transform(F.sequence(F.lit(0), F.col("segments") - 1),
                        lambda i: F.when(again, "").otherwise(F.substring(F.col("payload"), i * segment_chars + 1, F.lit(segment_chars))))
    cut = rows.withColumn("segments", count).select("page_id", "url", "digest", "bytes", "original", "segments", http.alias("http"),
                                                    F.posexplode(parts).alias("segment", "part"))
    first, many, last = F.col("segment") == 0, F.col("segments") > 1, F.col("segment") == F.col("segments") - 1
    block = F.concat(F.when(first, F.col("http")).otherwise(""), F.col("part"))
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _header("WARC-Type", F.when(~first, "continuation").when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.when(first, record_id(F.col("page_id"))).otherwise(
            F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(":segment:"), (F.col("segment") + 1).cast("string"), F.lit(">")))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.when(first, F.col("url"))),
        _header("WARC-Refers-To", F.when(again, record_id(F.col("original")))),
        _header("WARC-Profile", F.when(again, _PROFILE)),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        _header("WARC-Segment-Number", F.when(many, F.col("segment") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, record_id(F.col("page_id")))),
        _header("WARC-Segment-Total-Length", F.when(many & last, F.octet_length("http") + F.col("bytes"))),
        _header("Content-Type", F.when(first, "application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block)),
    )
    cut.select(F.concat(head, F.lit(LINE), block)).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


class _Payload:
    """A payload while it is read: its fields, running size and digest, and the chunk being filled."""

    def __init__(self, fields: dict[str, str]):
        self.fields, self.http = fields, {}
        self.in_http = fields.get("content-type", "").startswith("application/http")
        self.size, self.digest, self.chunks = 0, hashlib.sha1(), 0
        self.held, self.held_size = [], 0

    def add(self, data: bytes) -> None:
        if self.in_http:
            name, colon, value = data.decode("latin-1").partition(":")
            self.in_http = bool(data.strip())
            if colon:
                self.http[name.strip().lower()] = value.strip()
            return
        self.digest.update(data)
        self.size += len(data)
        self.held.append(data)
        self.held_size += len(data)

    def row(self, last: bool) -> tuple:
        kind, size, digest = self.fields.get("warc-type"), self.size, self.digest.hexdigest()
        if kind == "revisit":
            size = int(self.http.get("content-length", 0))
            digest = self.fields.get("warc-payload-digest", "").partition(":")[2]
        out = (self.fields.get("warc-record-id"), kind, self.fields.get("warc-target-uri"), self.fields.get("warc-refers-to"),
               self.chunks, b"".join(self.held), size, digest, last)
        self.held, self.held_size, self.chunks = [], 0, self.chunks + 1
        return out


def _parsed(lines: Iterator[bytes], chunk_bytes: int) -> Iterator[tuple]:
    """Chunks of the records in a stream of lines, each without its line feed."""
    fields, left, payload = None, 0, None
    for line in lines:
        if left:
            data = line + b"\n"
            payload.add(data[:left])
            left -= min(left, len(data))
        elif fields is None:
            fields = {} if line.startswith(b"WARC/") else None
            continue
        elif line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
            continue
        else:
            left = int(fields.get("content-length", 0))
            if fields.get("warc-type") != "continuation":
                payload = _Payload(fields)
        if not left:
            if "warc-segment-number" not in fields or "warc-segment-total-length" in fields:
                yield payload.row(True)
            fields = None
        elif payload.held_size >= chunk_bytes:
            yield payload.row(False)


def read_archive(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """The records of gzipped WARC files as rows of chunks.

    ``data`` holds about ``chunk_bytes`` of the payload (more only if a single line is longer),
    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with this chunk, and
    ``is_last`` marks the row where they are complete. A revisit is one row without data, with
    the size and digest that its record states. Continuation records must follow their first one.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _CHUNKS.split(", ")]
        types = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        lines = (line.as_py() for batch in batches for line in batch.column(0))
        rows, size = [], 0
        for row in _parsed(lines, chunk_bytes):
            rows.append(row)
            size += 500 + len(row[5])
            if size > 8 * chunk_bytes:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary")).mapInArrow(chunks, _CHUNKS)
