"""Searches and repeats against plain Python over all rows, on made-up tables with odd rows."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecastry.llm import hard_negatives, lexical_search, repeats

# Made-up texts with nulls, white space of all kinds, repeated rows and a periodic text.
ODD = [None, "", " ", "a", "A b\x1cc\x85d é\tÉ ſ K", "x " * 500, "Zürich, 7x7 don't", "Zürich, 7x7 don't", "z" * 3000]


def plain_search(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    own = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, length = sum(bool(c) for _, c in own), sum(sum(c.values()) for _, c in own)
    held = Counter(t for _, c in own for t in c)
    out = {}
    for item in {i for i, _ in items if i is not None}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        ranked = []
        for doc, c in own:
            m = 10 + 90 * sum(c.values()) * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if c[t])
            if score > 0:
                ranked.append((-score, doc))
        out |= {(item, r): (d, -s) for r, (s, d) in enumerate(sorted(ranked)[:k], 1)}
    return out


@pytest.mark.parametrize("block", [500_000, 40])
def test_search_equals_scoring_every_document(spark, block):
    rng = np.random.default_rng(11)
    words = np.array([f"w{i}" for i in range(400)])
    share = 1 / np.arange(1, 401)
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 80), p=share / share.sum()))) for i in range(3000)]
    docs += [(5000 + i, t) for i, t in enumerate(ODD)] + [docs[7], (None, "w1 w2")]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(30)] + [(40, "w0 W1 w2"), (41, None), (42, "unknown"), (3, "w399"), (43, "ZÜRICH 7X7")]
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                spark.createDataFrame(items, "item_id int, text string"), 10, block).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == plain_search(docs, items, 10) and len(got) > 300


def test_long_lists_are_skipped_without_loss():
    """Slices and shares of every size give the documents of a plain sum."""
    rng = np.random.default_rng(2)
    ids = np.arange(500) * 3
    for _ in range(60):
        lists, total = [], np.zeros(500, np.int64)
        for size in rng.integers(1, 400, rng.integers(1, 8)):
            at, score = np.sort(rng.choice(500, size, replace=False)), rng.integers(0, 1 + 40_000 // size, size)
            lists.append((at, score, int(score.max())))
            total[at] += score
        best = lexical_search.Best(5)
        lexical_search.search_shard(lists, ids, best, short=rng.random(), step=int(rng.integers(1, 600)))
        order = np.lexsort((ids, -total))[:5]
        assert best.ids.tolist() == ids[order[total[order] > 0]].tolist()


def plain_repeats(texts, words):
    own = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + words]) for w in own for i in range(len(w) - words + 1))
    out = []
    for w in own:
        gone = {j for i in range(len(w) - words + 1) if seen[tuple(w[i:i + words])] > 1 for j in range(i, i + words)}
        out.append((len(w), len(gone), hashlib.sha256(" ".join(x for j, x in enumerate(w) if j not in gone).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("words,per_shard", [(35, 2000), (12, 2000), (12, 3), (5, 1)])
def test_repeats_equal_counting_all_windows(spark, words, per_shard):
    rng = np.random.default_rng(words)

    def some(n, of=3000):
        return " ".join(f"w{x}" for x in rng.integers(0, of, n))

    shared = [some(n) for n in (words, words - 1, words + 1, 60, 200)]
    texts = ODD + [f"{some(rng.integers(0, 40))}\n{shared[i % 5]}\t{some(rng.integers(0, 40))}" for i in range(60)]
    texts += [some(300, 2), some(300, 2), "a b c " * 40 + "d", "b c a " * 40]
    texts += [f"{some(20)} {'x y ' * 20}{some(20)}", f"{some(9)} {'z ' * 36}"]  # recur only within themselves
    texts += [t.replace("w1", "v1", 1) for t in texts[-32:-6]]
    rows = [(i if i != 12 else None, t) for i, t in enumerate(texts)] + [(9, texts[9])]
    got = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), words, per_shard).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256)).collect()
    want = plain_repeats([t for _, t in rows], words)
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *w)) for (i, _), w in zip(rows, want, strict=True))
    assert sum(w[1] for w in want) > 1000


def test_automaton_counts_every_run():
    rng = np.random.default_rng(4)
    for _ in range(40):
        texts = [rng.integers(0, 3, rng.integers(0, 25)).tolist() for _ in range(5)]
        copies = rng.integers(1, 4, 5).tolist()
        automaton = repeats.SuffixAutomaton()
        for text, n in zip(texts, copies, strict=True):
            automaton.add(text, n)
        automaton.count()
        other = rng.integers(0, 4, 30).tolist()
        for k in (1, 2, 4, 7):
            held = Counter()
            for text, n in zip(texts, copies, strict=True):
                held.update({x: n * c for x, c in Counter(tuple(text[i:i + k]) for i in range(len(text) - k + 1)).items()})
            assert automaton.matches(other, k) == [held[tuple(other[i:i + k])] for i in range(len(other) - k + 1)]


def plain_negatives(rows, anchor, positives=5, negatives=3):
    q = {i: (label, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for i, label, v in rows
         if None not in (i, label, v) and len(v) and None not in v and np.isfinite(v).all()}
    out = []
    for a, (label, x) in q.items():
        if not anchor(a):
            continue
        scored = sorted((-int(x @ y), i, other) for i, (other, y) in q.items() if i != a and len(y) == len(x))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, positive, r, i, -p, -n) for r, (n, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("dims,sides", [(16, (4096, 16384)), (13, (50, 7))])
def test_hard_negatives_equal_all_scores(spark, dims, sides):
    rng = np.random.default_rng(dims)
    centres = rng.standard_normal((6, dims))
    rows = [(i, int(rng.integers(0, 3)), (centres[i % 6] + rng.standard_normal(dims)).round(1).tolist()) for i in range(300)]
    rows += [(300, 1, None), (301, None, rows[0][2]), (302, 1, []), (303, 1, [float("nan")] * dims), (304, 1, [None] * dims), (305, 2, [0.0] * dims),
             (306, 2, [0.0] * dims), (307, 1, [1.0, 2.0]), (308, 0, [-900.5] * dims), (309, 2, rows[9][2]), (310, 2, rows[9][2]), (312, 8, rows[1][2])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 6 == 0, rows_per_chunk=sides[0], anchors_per_block=sides[1])
    want = plain_negatives(rows, lambda i: i % 6 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300


def test_searches_take_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
    assert repeats.drop_repeats(docs.limit(0)).count() == 0
    assert hard_negatives.mine_negatives(vectors, F.col("vec_id") > 0).count() == 0
