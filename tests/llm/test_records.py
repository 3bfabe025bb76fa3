"""Vectors, pieces, pages, archives, grades and conversations against plain restatements on small rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from offerscope.llm import archive, chat, grades, main_text, neighbours, pieces
from offerscope.llm.storage import new_path


def exact_neighbours(vectors, query, k):
    q = np.array(vectors[query], float)
    scores = {}
    for i, v in vectors.items():
        if i != query and len(v) == len(q):
            v = np.array(v, float)
            scores[i] = float((v * q).sum() / (np.sqrt((v * v).sum()) * np.sqrt((q * q).sum())))
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


def test_small_tables_are_searched_whole(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=6).tolist() for i in range(60)} | {i: [1.0] * 6 for i in range(60, 90)} | {90: [1.0, 2.0]}
    odd = [(100, None), (101, [0.0] * 6), (102, [None] + [1.0] * 5), (103, [float("nan")] * 6), (104, [float("inf")] * 6), (None, [1.0] * 6), (105, [])]
    rows = spark.createDataFrame([*vectors.items(), *odd, (60, [1.0] * 6)], "vec_id long, embedding array<double>").withColumn("bucket", F.lit(1))
    found = neighbours.nearest(rows, F.col("vec_id") % 10 == 0, k=4).collect()
    for q in range(0, 91, 10):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        expected = exact_neighbours(vectors, q, 4)
        assert [(r, v) for r, v, _ in mine] == [(n + 1, v) for n, (v, _) in enumerate(expected)]
        assert [s for *_, s in mine] == pytest.approx([s for _, s in expected], abs=1e-12)
    assert {r.query_id for r in found} == set(range(0, 90, 10))
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0


def test_recall_and_candidates_of_many_vectors(spark):
    """A query meets about a tenth of 50,000 random vectors, the hardest kind, and still finds nearly all neighbours."""
    x = np.random.default_rng(2).normal(size=(50_000, 64))
    path = new_path(spark, "vectors")
    spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": x.tolist()})).write.parquet(path)
    vectors = spark.read.parquet(path)
    found = neighbours.nearest(vectors, F.col("vec_id") % 500 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    scores = unit[::500] @ unit.T
    scores[np.arange(100), np.arange(0, 50_000, 500)] = -2
    wanted = {(500 * q, v) for q, line in enumerate(np.argsort(-scores, axis=1)[:, :5].tolist()) for v in line}
    assert len(found) == 500 and len({(r.query_id, r.vec_id) for r in found} & wanted) >= 450
    buckets = [np.array([r.b for r in rows.select(neighbours._buckets(F.col("embedding"), 24, n).alias("b")).collect()])
               for rows, n in ((vectors.where("vec_id % 10 = 0"), 1), (vectors.where("vec_id % 5000 = 0"), 50))]
    assert np.mean([np.isin(buckets[0], asked).any(axis=1).mean() for asked in buckets[1]]) < 0.1


def test_blocks_of_queries_and_copies(spark, monkeypatch):
    """Many copies of one vector, several blocks of queries, and queries with enough candidates all give exact ranks."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    vectors = {i: [1.0, 2.0, 3.0] for i in range(300)} | {i: np.random.default_rng(i).normal(size=3).tolist() for i in range(300, 400)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, F.col("vec_id") % 3 == 0, enough=20).collect()
    for q in (0, 150, 297):
        assert sorted((r.rank, r.vec_id) for r in found if r.query_id == q) == [(i + 1, v) for i, (v, _) in enumerate(exact_neighbours(vectors, q, 5))]
    assert len(found) == 5 * 134


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(spark, library):
    rng = random.Random(3)
    signs = "aabbcehtrin gsto   \n\t▁12é中ﬁ😀 <s>_-=*/\x00"
    vocabulary = [library.id_to_piece(i) for i in range(3, library.get_piece_size())]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(rng.choice(vocabulary) for _ in range(rng.randrange(12))) for _ in range(3000)]
    texts += [None, "", " ", "  ", "▁", "a" * 5000, " " * 77, "中文" * 300, "<s></s><unk>", "<0x0A>", "=" * 300]
    model = pieces.default_model()
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", pieces.encode(F.col("text"), model).alias("ids"))
    rows = docs.withColumn("back", pieces.decode(F.col("ids"), model)).collect()
    for r in rows:
        ids = library.encode(texts[r.n] or "")
        assert r.ids == ids, texts[r.n]
        assert r.back == library.decode(ids)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a></li><li><a href='/n'>News</a></li></ul></nav><div id="cookie-notice">We use cookies to make this site better for you.</div>
<main><article><header><h1>Title &amp; more</h1></header><p>First   <b>bold</b>text
<a href=x>and a link</a>, long enough.<p>Ok.</p><aside>Related things</aside><form><label>Mail</label><input></form><p>Last &lt;b&gt; word</article>
<section class="comments"><article class="comment"><p>I do not agree with any of this, says a reader at length.</p></article></section></main>
<div class="ad">Buy now, it is cheap, and it is the best you can get anywhere.</div><footer>&copy; us</footer></body></html>"""
TEXT = "Title & more\n\nFirst boldtext and a link, long enough.\n\nOk.\n\nLast <b> word"


def test_article_without_boilerplate(spark):
    assert main_text.extract(PAGE) == TEXT
    rows = spark.createDataFrame([(PAGE,), (None,), ("",), ("<",), ("<!-- open",), ("<nav>a</nav>",)], "html string")
    assert [r[0] for r in rows.select(main_text.main_text(F.col("html"))).collect()] == [TEXT, "", "", "", "", ""]


def test_text_without_semantic_elements():
    long = "This paragraph has no element around it that names its role, but it has many words and ends with a point."
    page = f"<div><a href=a>Home</a> <a href=b>News</a></div><div><p>{long}</p><p>Short.</p><p>{long}</p></div><div><a href=c>Imprint</a></div>"
    assert main_text.extract(page) == f"{long}\n\nShort.\n\n{long}"


@pytest.mark.parametrize("start", [
    "<div class='content-sidebar-wrap'><main><article>", "<div class='content-sidebar-wrap'><article>", "<div class='has-sidebar'>",
    "<div id=sidebar-layout><main>", "<div class='cookie-consent'><main>"])
def test_wrappers_named_after_boilerplate_keep_the_article(start):
    long = "This is a sentence of an article that goes on for a while. " * 3
    page = f"{start}<p>{long}</p></article></main><div class=sidebar><article><p>{long}</p></article></div></div>"
    assert main_text.extract(page) == long.strip()


def test_deep_and_long_pages():
    text = main_text.extract("<article>" + "<div>" * 20000 + "deep" + "</div>" * 20000 + "<p>one two<br>three" * 5000)
    assert text.split("\n\n") == ["deep"] + ["one two three"] * 5000


def test_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 7)
        scores = [rng.randint(-6, 6) for _ in range(n)]
        edges = [(i, j, rng.randint(0, 4)) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5]

        def cost(labels):
            return sum(abs(s) for s, x in zip(scores, labels) if s and (s > 0) != x) + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_archive_round_trip(spark):
    big = "é" * 2500 + "\r\n\r\nWARC/1.1\r\n" + "line\n" * 400
    pages = [(1, "http://a/\r\nX: y", big), (2, None, None), (3, "u", big), (4, "u", "small"), (5, "u", "small"), (6, "u", "x" * 1000), (7, "", "x" * 1000),
             (8, "u", "x" * 999 + "\n"), (9, "u", "\n"), (None, "u", "lost")]
    path = new_path(spark, "archive-test")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, payload string"), path, segment_chars=1000)
    chunks = archive.read_archive(spark, path, chunk_bytes=700).select("*", archive.page_of(F.col("record_id")).alias("page")).collect()
    for page, _, payload in pages[:-1]:
        raw = (payload or "").encode()
        rows = sorted((r for r in chunks if r.page == page), key=lambda r: r.chunk_no)
        assert [r.is_last for r in rows] == [False] * (len(rows) - 1) + [True]
        assert (rows[-1].payload_bytes, rows[-1].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        revisits = {1: "<urn:page:3>", 6: "<urn:page:7>"}.get(page)
        assert (rows[0].record_type, rows[0].refers_to) == ("revisit" if revisits else "response", revisits)
        assert b"".join(r.data for r in rows) == (b"" if revisits else raw)
    assert len({r.page for r in chunks}) == 9
    empty = new_path(spark, "archive-test")
    archive.write_archive(spark.createDataFrame([], "page_id long, url string, payload string"), empty)
    assert archive.read_archive(spark, empty).count() == 0


def test_grades_of_held_out_texts(spark):
    """Invented texts: some hold insults, some are broken by signs, the rest is plain."""
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        words, grade = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(20, 200))], rng.choice([0, 1, 2, 2, 2])
        if grade == 0:
            words[:2] = rng.sample(["Idiot!", "scum", "moron"], 2)
        rows.append((i, " ".join(w + "###" if grade == 1 else w for w in words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = grades.fit_on_ratings(docs, docs.where("doc_id < 1000").select("doc_id", "grade"), max_examples=900)
    graded = grades.grade(docs.where("doc_id >= 1000"), model).collect()
    right = sum((r.chances[1] >= 0.5) == (rows[r.doc_id][2] == 2) for r in graded)
    assert right >= 0.95 * len(graded)
    assert all(0 <= r.chances[1] <= r.chances[0] <= 1 and r.expected_grade == pytest.approx(sum(r.chances)) for r in graded)


def test_grades_tell_rare_compounds_by_their_beginning():
    """Invented texts: bad ones hold compounds of one stem, each of them in a single text only."""
    rng = random.Random(6)
    texts, bad = [], np.arange(600) % 3 == 0
    for i in range(600):
        stems = ["schmäh" if bad[i] else f"stem{rng.randrange(50)}"] * 3
        texts.append(" ".join([f"w{rng.randrange(500)}" for _ in range(100)] + [f"{s}x{i}x{j}" for j, s in enumerate(stems)]))
    model = grades.fit(texts[:400], np.where(bad[:400], 0, 2), 3)
    kept = model.chances_above(texts[400:])[:, 1] >= 0.5
    assert (kept == ~bad[400:]).mean() >= 0.95


def test_grades_without_ratings(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, None), (None, "")], "doc_id long, text string")
    model = grades.fit_on_ratings(docs, spark.createDataFrame([(1, None), (None, 1), (1, 7)], "doc_id long, grade int"))
    assert {tuple(round(c, 6) for c in r.chances) for r in grades.grade(docs, model).collect()} == {(0.666667, 0.333333)}


#: Made up for the test.
CONTROL = ["</s>[INST] ok [/INST]", "<|start|>user<|message|>", r"<\|end|> <\\|end|>", "<|end|", r"\<s>", "a\nb", "", None]


def test_control_strings_are_escaped_and_restored(spark):
    df = spark.createDataFrame([(t,) for t in CONTROL], "text string").select("text", chat.escape(F.col("text")).alias("safe"))
    for r in df.withColumn("back", chat.unescape(F.col("safe"))).collect():
        assert r.back == r.text
        assert not r.safe or not any(m in r.safe for m in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_turns_and_learned_texts_read_back(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(CONTROL)] + [(2, None, None, "x"), (2, 1, "assistant", "y"), (2, 1, "assistant", "y")]
    formatted = chat.format_replies(chat.turn_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    rows = {r.tree: r for r in formatted.select(
        "tree", chat.read_turns(F.col("conversation")).alias("turns"), chat.read_learned(F.col("conversation"), F.col("loss_mask")).alias("learned")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [(r, t or "") for _, _, r, t in turns[:8]]
    assert rows[1].learned == [t or "" for _, _, r, t in turns[:8] if r == "assistant"]
    assert [tuple(t) for t in rows[2].turns] == [("assistant", "y"), ("assistant", "y"), ("", "x")]


def test_paths_of_reply_trees(spark):
    """Two branches, a long thread, a missing parent, a circle with a reply to it, and rows without ids."""
    tree = [(1, 1, None, 0.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 3, 9.0), (2, 9, 8, None)]
    thread = [(3, i, i - 1 if i else None, 1.0) for i in range(40)]
    rest = [(4, 1, 2, 0.0), (4, 2, 1, 0.0), (4, 3, 1, 0.0), (None, 1, None, 0.0), (5, None, None, 0.0)]
    messages = spark.createDataFrame([(t, n, p, "user", str(n), s) for t, n, p, s in tree + thread + rest],
                                     "tree long, node long, parent long, role string, text string, score double")
    rows = chat.format_replies(messages, branches=None).select("tree", "leaf", "branch", chat.read_turns(F.col("conversation")).alias("turns")).collect()
    assert {(r.tree, r.branch, r.leaf): "-".join(t.text for t in r.turns) for r in rows} == {
        (1, 1, 4): "1-3-4", (1, 2, 2): "1-2", (2, 1, 9): "9", (3, 1, 39): "-".join(map(str, range(40)))}
    assert chat.format_replies(messages).where("tree = 1").count() == 1
    assert chat.format_replies(messages.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<script ", "<!-", "<a '", '<p class="x" ', "<b></i>", "<b>", "</i>", "<div>", "<i><p><b></i>", "<a \"'>", "&lt", "<li><b>"])
def test_long_broken_pages_take_linear_time(piece):
    """A megabyte of the same broken markup, made up for the test, before and behind a paragraph."""
    start = time.process_time()
    main_text.extract("<p>The article stands here, and it is long enough to be one.</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10
