"""Near-duplicates, repeated passages, quality rules and mixtures against plain restatements on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from offerscope.llm import components, mixing, repeats, rules, simhash

SCHEMA = "doc_id long, text string, source string, row string, found string"
WORDS = [f"w{i}" for i in range(400)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, texts, first_id=1):
    """Documents with two columns more, whose names the operators also use inside."""
    return spark.createDataFrame([(first_id + i, t, f"s{i % 3}", "r", "f") for i, t in enumerate(texts)], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_fingerprint(text):
    found = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t", "One", "Ünd ÄB cd", "a b c d a b c d a b c d", "x y \n z\x0bq r S t"])
def test_fingerprint_of_odd_texts(text):
    assert simhash.text_fingerprint(text, 4) % (1 << 64) == plain_fingerprint(text)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = [prose(rng, 300) for _ in range(20)]
    texts = base + [None, "", "short", "short"]
    for t in base[:8]:
        for changes in (1, 1, 2, 6):
            w = t.split()
            for _ in range(changes):
                w[rng.randrange(300)] = "changed"
            texts.append(" ".join(w))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = simhash.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i + 1: g + 1 for i, g in enumerate(group)}
    assert {r.doc_id: r.fp % (1 << 64) for r in rows} == {i + 1: p for i, p in enumerate(prints)}
    kept = simhash.keep_one_of_each(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "source", "row", "found"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g + 1 for g in group})


def test_near_duplicates_of_nothing_and_without_ids(spark):
    assert simhash.near_duplicates(frame(spark, []).limit(0)).collect() == []
    docs = spark.createDataFrame([(None, "a b"), (None, "c d e f g"), (5, "a b"), (5, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect()) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.keep_one_of_each(docs).count() == 4


def test_links_between_blocks_need_no_links_in_order(spark):
    """The join over blocks alone finds every link that sorting could miss."""
    rng = random.Random(3)
    prints = []
    for _ in range(60):
        p = rng.getrandbits(63)
        prints += [p, p ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))]
    points = spark.createDataFrame([(p, i, i) for i, p in enumerate(prints)], "fp long, node long, component long")
    links = {tuple(sorted((r.a, r.b))) for r in simhash._links_between(points, 4).collect()}
    assert links == {(i, j) for j in range(120) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 4}


def test_components_of_a_long_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4), (259, 6)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 100 for i in range(101, 161)} | {i: 6 for i in [7, *range(200, 260)]}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def plain_repeats(texts, window=13):
    first, out = {}, []
    for i, t in enumerate(texts):
        w = split(t)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    for i, t in enumerate(texts):
        w = split(t)
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        out.append([x for x, g in zip(w, gone) if not g])
    return out


def test_repeats_match_all_windows(spark, monkeypatch):
    rng = random.Random(2)
    shared = [prose(rng, n) for n in (13, 14, 20, 60)]
    texts = [None, "", "a b", shared[0], shared[0] + "\n" + shared[0]]
    for i in range(40):
        parts = [prose(rng, rng.randrange(30)) for _ in range(4)]
        texts.append("\n".join(x for p in parts for x in (p, rng.choice(shared), "")) + " " * (i % 3))
    texts += [texts[9], " ".join(["same"] * 100), " ".join(["same"] * 40)]
    rows = {r.row.doc_id: r for r in repeats.remove_repeats(frame(spark, texts)).collect()}
    assert [split(rows[i + 1].kept_text) for i in range(len(texts))] == plain_repeats(texts)
    for i, text in enumerate(texts):
        words, row = split(text), rows[i + 1]
        assert row.n_removed == len(words) - len(split(row.kept_text))
        for f in row.factors:
            reference = split(texts[f.ref_doc - 1])
            assert f.ref_doc < i + 1 and f.length >= 13
            assert words[f.start : f.start + f.length] == reference[f.ref_start : f.ref_start + f.length]
    left = repeats.without_repeats(frame(spark, texts))
    assert left.columns == ["doc_id", "text", "source", "row", "found"]
    assert left.count() == sum(bool(k) or not split(t) for k, t in zip(plain_repeats(texts), texts))


def test_repeats_in_pieces_of_long_documents(monkeypatch):
    """A document cut into pieces gives the same windows as in one piece."""
    import pyarrow as pa

    text = prose(random.Random(5), 500)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text, text[:900]]})

    def runs():
        found = [r for b in repeats._anchored_runs(13)(iter([batch])) for r in b.to_pylist() if r["n"]]
        return Counter((r["doc_id"], r["start"] + i) for r in found for i in range(r["n"]))

    whole = runs()
    monkeypatch.setattr(repeats, "_AT_ONCE", 50)
    assert runs() == whole and set(whole.values()) == {1}


def test_measures_of_odd_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a b c", "a b c a b c", "x x x x x", "a\na\n\n\nb\n a", "# $ <b>|", "é ü 😀 é"]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in range(3, 40)] + [prose(rng, 3000) + " w1 w2 w3 w1 w2 w3"]
    rows = {r.doc_id: r for r in rules.judge(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w, r = split(t), rows[i + 1]
        grams = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if grams[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (t or "").split("\n") if split(line)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, t
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_rules_keep_prose_and_reject_junk(spark):
    rng = random.Random(6)
    good = prose(rng, 200)
    junk = ["too short", " ".join(f"{w}***" for w in good.split()), good.upper(), "\n".join(["w1 w2 w3 w4"] * 50), None]
    docs = frame(spark, [good, *junk, good])
    assert [r.doc_id for r in rules.keep_good(docs).orderBy("doc_id").collect()] == [1, 7]
    assert [r.doc_id for r in rules.judge(docs).where("kept").orderBy("doc_id").collect()] == [1, 7]
    assert rules.keep_good(docs.limit(0)).count() == 0


def test_cascade_prefers_cheap_rules_that_reject_much(spark):
    docs = spark.range(2000).selectExpr("id", "'x' as text")
    often = rules.Rule("often", F.col("id") % 2 == 0)
    never = rules.Rule("never", F.col("id") < 0)
    assert [r.name for r in rules.in_best_order(docs, [never, often])] == ["often", "never"]


def plain_targets(sizes, weights, most=3):
    targets, open_ = {}, set(sizes)
    while open_:
        rest = sum(sizes.values()) - sum(targets.values())
        share = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return targets | share
        targets |= {s: most * sizes[s] for s in over}
        open_ -= over
    return targets


def test_shards_grow_in_number_not_in_size(spark, monkeypatch):
    """A block taken twice or never would change the words; small shards make a deep tree."""
    assert [mixing.shard_levels(w, 1 << 25) for w in (0, 1 << 31, (1 << 31) + 1, 1 << 44)] == [6, 6, 7, 19]
    monkeypatch.setattr(mixing, "_SPREAD_AT", 2)
    df = spark.createDataFrame([(i, "ab"[i % 2], "w " * 100) for i in range(600)], "doc_id long, source string, text string")
    rows = mixing.mix(df, mixing.cycled_weights(df), block_words=100, shard_words=300).where("words > 0").collect()
    assert sum(r.words for r in rows) == 60_000
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 256 and max(sizes.values()) <= 600 / 256 + 8


def test_mixture_reaches_capped_targets(spark):
    rng = random.Random(7)
    counts = {"a": 3, "b": 80, "c": 20, "d": 40, None: 5}
    docs, n = [], 0
    for source, count in counts.items():
        for _ in range(count):
            docs.append((n, source, prose(rng, rng.choice([0, 1, 30, 400])), n))
            n += 1
    docs += [(n, "a", None, 1), (n, "a", None, 1)]
    df = spark.createDataFrame(docs, "doc_id long, source string, text string, size long")
    rows = mixing.mix(df, mixing.cycled_weights(df), block_words=64, levels=3).collect()
    sizes = {s: sum(len(split(d[2])) for d in docs if d[1] == s) for s in counts}
    targets = plain_targets(sizes, dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])))
    taken = Counter()
    for r in rows:
        assert r.target == pytest.approx(targets[r.row.source]) and r.size == len(split(r.row.text))
        assert (r.shard is None) == (r.words == 0) and r.words <= r.size
        taken[r.row.source] += r.words
    for s in counts:
        assert abs(taken[s] - targets[s]) <= 1
    assert max(Counter((r.source_no, r.document) for r in rows).values()) <= 3
    assert len({(r.source_no, r.document) for r in rows}) == len(docs)
    again = mixing.mix(df, mixing.cycled_weights(df), block_words=64, levels=3).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    written = mixing.mixed_documents(df, mixing.cycled_weights(df)).collect()
    assert sum(len(split(r.text)) for r in written) == sum(taken.values())
    assert mixing.mix(df.limit(0), mixing.cycled_weights(df.limit(0))).count() == 0


def test_blocks_are_split_exactly_and_evenly(spark):
    quotas = spark.createDataFrame([(1, 4000), (2, 0), (3, 1), (4, 999)], "source_no int, blocks long")
    rows = mixing.split_blocks(quotas, 3).collect()
    for source, blocks in ((1, 4000), (3, 1), (4, 999)):
        places = [p for r in rows if r.source_no == source for p in range(r.first, r.first + r.n)]
        assert sorted(places) == list(range(blocks))
    per_shard = Counter()
    for r in rows:
        per_shard[r.shard] += r.n
    assert len(per_shard) == 8 and max(per_shard.values()) - min(per_shard.values()) <= 3
    assert all(380 <= r.n <= 620 for r in rows if r.source_no == 1)


def test_draws_follow_the_hypergeometric_distribution(spark):
    drawn = spark.range(4000).select(mixing._drawn_of(F.lit(20), F.lit(8), F.lit(10), F.col("id")).alias("k"))
    counts = Counter(r.k for r in drawn.collect())
    from math import comb
    for k in range(9):
        assert counts[k] / 4000 == pytest.approx(comb(8, k) * comb(12, 10 - k) / comb(20, 10), abs=0.03)
