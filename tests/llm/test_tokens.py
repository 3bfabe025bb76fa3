"""Aligned tokens, token files and interacting filters against plain restatements."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from offerscope.llm import alignment, filter_audit, queries, token_files
from offerscope.llm.storage import new_path
from offerscope.llm.vocabularies import ByteVocabulary, PieceVocabulary, byte_letters, vocabulary_path

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "line\n\n break\r\n", "Ünï ☃ 漢字 \U0001f600", "a▁mark", "it's they'll 1234.5",
             "nul\x00 \x85\xa0  ", "x" * 3000, "say <|endoftext|> twice <|endoftext|>", "</s><unk><0x41>"]


@pytest.fixture(scope="module")
def vocabularies():
    return ByteVocabulary(vocabulary_path("byte_bpe_50k.json")), PieceVocabulary(vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def libraries():
    return (Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")),
            SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model")))


def rows_of(spark, root, table="documents"):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/{table}.parquet").select("doc_id", "text").collect()]


def plain_alignment(docs, libraries):
    """Every document's measures by comparing all neighbouring tokens, without bitmaps."""
    a_lib, b_lib = libraries
    a_lib.encode_special_tokens = True
    letters = byte_letters()

    def spelled_b(i):
        piece = b_lib.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_lib.is_byte(i) else piece.replace("▁", " ").encode()

    links, digests, sizes = [], [], []
    for _, text in docs:
        a = a_lib.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a_lib.id_to_token(i)) for i in a]
        bytes_b = [spelled_b(i) for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a = b = bytes_a = bytes_b = []
        ends_a, ends_b = list(itertools.accumulate(map(len, bytes_a))), list(itertools.accumulate(map(len, bytes_b)))
        found, groups, i, j = [], [([], [])], 0, 0
        while i < len(a):
            found.append((a[i], b[j]))
            if groups[-1][0][-1:] != [i]:
                groups[-1][0].append(i)
            if groups[-1][1][-1:] != [j]:
                groups[-1][1].append(j)
            end_a, end_b = ends_a[i], ends_b[j]
            if end_a == end_b:
                groups.append(([], []))
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        written = ";".join(",".join(str(a[x]) for x in g) + "|" + ",".join(str(b[x]) for x in h) for g, h in groups[:-1])
        links.append(found)
        digests.append(hashlib.sha256(written.encode()).hexdigest() if a else "")
        sizes.append((len(a), len(b), len(groups) - 1, len(found)))
    a_lib.encode_special_tokens = False
    count = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return sorted((doc[0], *s, sum(count[p] == most[p[0]] for p in f), sum(count[p] for p in f), d)
                  for doc, s, f, d in zip(docs, sizes, links, digests))


def test_alignment_of_odd_texts(spark, vocabularies, libraries, monkeypatch):
    """Also with bitmaps that are built in parts, and with blocks that are scored in parts."""
    monkeypatch.setattr(alignment, "_LINKS", 50)
    monkeypatch.setattr(alignment, "_TEXT_BYTES", 200)
    monkeypatch.setattr(alignment, "_BLOCKS", 1)
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choice(["the", "offer", "Offers", "reward!", "straße", "の"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = [(i * 7, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"a": F.lit("x"), "number": F.lit(None)})
    assert sorted(map(tuple, alignment.align(table, *vocabularies).collect())) == plain_alignment(docs, libraries)
    assert alignment.align(table.limit(0), *vocabularies).count() == 0


def test_pairs_with_their_documents_and_links(spark, vocabularies):
    table = spark.createDataFrame([(1, "no no no"), (2, "no"), (2, "no"), (3, None)], "doc_id long, text string")
    pairs = alignment.pair_counts(alignment.pair_bitmaps(alignment.link_tokens(table, *vocabularies)))
    assert [(r.n_docs, r.n_links, r.is_best) for r in pairs.collect()] == [(3, 5, True)]


def test_bitmaps_of_any_size():
    sets = [[0], list(range(600)), [1, 8191], list(range(0, 8192, 16)), list(range(8192)), list(range(511))]
    packed = alignment._packed(np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1])
    for part in (packed, packed[2:], packed[:0]):
        rows, at = alignment._unpacked(part)
        assert {(r, x) for r, x in zip(rows.tolist(), at.tolist())} == {(r, x) for r, s in enumerate(sets[len(sets) - len(part):] if len(part) else []) for x in s}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_aligned_tokens_of_a_table(spark, scale, libraries):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = queries.aligned_tokens(spark, root)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == plain_alignment(rows_of(spark, root), libraries)


def test_ids_equal_the_tokenizers_library(vocabularies, libraries):
    every = ["".join(f"a{chr(c)}b {chr(c)}{chr(c)} " for c in range(start, start + 512) if not 0xD800 <= c < 0xE000) for start in range(0, 0x30000, 512)]
    for text in [t for t in ODD_TEXTS if t is not None] + every:
        assert vocabularies[0].encode(text, special=True).tolist() == libraries[0].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_token_corpus_reads_back(spark, scale, libraries):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    start, expected = 0, []
    for doc_id, text in sorted(rows_of(spark, root)):
        ids = np.array([*libraries[0].encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_corpus(spark, root).collect())) == expected


def test_token_files_of_many_segments(spark, monkeypatch):
    """Texts are lists of numbers; empty ones, repeated rows and rows without an id are there too."""
    rng = np.random.default_rng(2)
    docs = [(i - 100, " ".join(map(str, rng.integers(0, 1 << int(rng.integers(1, 33)), rng.integers(0, 5000))))) for i in range(200)]
    table = spark.createDataFrame([*docs, docs[0], (None, "1"), (500, None)], "doc_id long, text string").withColumn("path", F.lit("p"))
    path, empty = new_path(spark, "tokens"), new_path(spark, "tokens")
    token_files.write_tokens(table, lambda text: np.array(text.split(), np.int64).astype("<u4"), path)
    found = token_files.read_tokens(spark, path).orderBy("start", "n_tokens").collect()
    expected = sorted([*docs, docs[0], (500, "")])
    assert sorted((r.doc_id, " ".join(map(str, np.frombuffer(r.ids, "<u4")))) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.doc_id for r in found if r.n_tokens] == sorted(r.doc_id for r in found if r.n_tokens)
    token_files.write_tokens(table.limit(0), len, empty)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_part_of_a_segment():
    ids = np.random.default_rng(3).integers(0, 1 << 32, 5000).astype("<u4")
    data = b"before" + token_files.pack_segment([7, 8, 9], [ids[:10], ids[10:10], ids[10:]])
    segment = token_files.Segment(data, 6)
    assert segment.end == len(data) and segment.sizes.tolist() == [10, 0, 4990]
    for first, last in [(0, 5000), (0, 0), (1023, 1025), (4999, 5000), (2048, 3072)]:
        assert segment.tokens(first, last).tolist() == ids[first:last].tolist()
    with pytest.raises(ValueError):
        token_files.Segment(data, 0)


def plain_audit(docs, labels):
    """Runs all 120 orders over the documents one by one."""
    seen = {}
    for doc_id, text, _ in docs:
        seen[text or ""] = min(seen.get(text or "", sys.maxsize), doc_id)
    parts = defaultdict(list)
    for doc_id, text, lang in docs:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": seen[text] < doc_id}
        parts[lang or ""].append(({f for f in fails if fails[f]}, *labels.get(doc_id, (0, 0))))
    out = []
    for part, rows in parts.items():
        steps, total = [], Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for i, f in enumerate(order):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                failing = sum(f in r[0] for r in rows)
                steps.append((part, order, i + 1, len(left), len(gone), failing - len(gone), sum(r[0] == {f} for r in rows),
                              sum(r[1] for r in gone), sum(r[2] for r in gone)))
                total[f] += len(gone)
        out += [(*s, total[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def test_filter_interactions_on_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", "", long, long, long, long + " #", long.upper(), "a " * 150, "a " * 150, "A#", long, "UPPER " + long]
    docs = [(20 - i, t, ["en", None, "", "de"][i % 4]) for i, t in enumerate(texts)]
    labels = {20: (1, 0), 17: (0, 1), 16: (1, 1), 9: (1, 0)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumns({"part": F.lit(1), "digest": F.lit(2)})
    rated = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(3, None, None), (20, 1, 0)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failed_sets(table, rated), "ABCDE")
    assert sorted(map(tuple, got.collect())) == plain_audit(docs, labels)
    assert filter_audit.audit(filter_audit.failed_sets(table.limit(0), rated), "ABCDE").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_filter_interactions_of_a_table(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (int(r.quality == 1), int(r.toxic == 1)) for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    got = queries.filter_interactions(spark, root)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, got.collect())) == plain_audit(docs, labels)
