"""Lexical and vector search against plain searches over all rows."""

import math
import random
import re
from collections import Counter

import numpy as np

from strata.llm import exact_search, lexical_search, ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, most):
    held = [(d, Counter(terms(t))) for d, t in docs]
    filled = sum(bool(c) for _, c in held)
    everything = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item in sorted({i for i, _ in items if i is not None}):
        own = {t for i, text in items if i == item for t in terms(text)}
        found = []
        for doc, c in held:
            length = 100 - 50 + 50 * c.total() * filled // max(everything, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in own if c[t])
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:most], 1)]
    return out


def test_search_matches_counting_by_hand(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 3)
    monkeypatch.setattr(ranking, "ROWS_AT_ONCE", 20)
    rng = random.Random(2)
    words = ["Éa", "éa", "b-c", "B", "c3", "x_y", "語", "\U0001f600z", "the", "THE", "tHe", "\x7fq", "ab"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(300)] + [(1000 + r.doc_id if r.doc_id is not None else None, r.text) for r in odd_docs.collect()]
    items = [(i, " ".join(rng.sample(words, 5))) for i in range(8)] + [(3, "one hello"), (20, None), (21, " - "), (None, "the"), (22, "WORLD one one word5")]
    clash = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    got = lexical_search.search(clash, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 7)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def plain_nearest(queries, vectors, most):
    out = []
    for q, a in queries:
        found = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)
        out += [(q, rank, v, int(-s)) for rank, (s, v) in enumerate(found[:most], 1)]
    return sorted(out)


def test_nearest_vectors_with_ties_and_small_tiles(spark, monkeypatch):
    for name, value in {"CANDIDATES_AT_ONCE": 7, "QUERIES_AT_ONCE": 3, "SHARE_VALUES": 120}.items():
        monkeypatch.setattr(exact_search, name, value)
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-2, 3, 5).astype(float).tolist()) for i in range(120)] + [(500 + i, [1.0, 1.0, 0.0, 0.0, 2.0]) for i in range(40)]
    vectors += [(900, []), (901, [3.0])]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<double>").repartition(4)
    queries = [v for v in vectors if v[0] % 10 == 0]
    got = exact_search.nearest(df.filter("vec_id % 10 = 0"), df, 6)
    assert sorted(map(tuple, got.collect())) == plain_nearest(queries, vectors, 6)


def test_best_keys_over_several_tiles(monkeypatch):
    monkeypatch.setattr(exact_search, "CANDIDATES_AT_ONCE", 7)
    rng = np.random.default_rng(4)
    candidates, ids = rng.integers(-2, 3, (50, 4)).astype(float), np.sort(rng.integers(0, 60, 50))
    queries, own = candidates[::5], ids[::5]
    keys = np.sort(exact_search._best_keys(queries, own, candidates, ids, 5), axis=1)[:, ::-1]
    for q in range(len(queries)):
        found = sorted((-int(queries[q] @ candidates[c]), c) for c in range(50) if ids[c] != own[q])[:5]
        assert [(-(k // exact_search._PLACE), exact_search._PLACE - 1 - k % exact_search._PLACE) for k in keys[q]] == found


def test_best_rows_while_scores_arrive(monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_AT_ONCE", 30)
    rng = np.random.default_rng(5)
    scores, ids = rng.integers(0, 6, (200, 3)), rng.permutation(200)
    best = ranking.BestRows(3, 4)
    for at in range(0, 200, 9):
        best.add(scores[at:at + 9], ids[at:at + 9])
    expected = [(i, s, d) for i in range(3) for s, d in sorted(((int(s), int(d)) for s, d in zip(scores[:, i], ids) if s), key=lambda x: (-x[0], x[1]))[:4]]
    assert list(map(tuple, best.settle().T.tolist())) == expected


def test_embeddings_in_whole_steps(spark):
    rows = [([0.5, -0.01],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(exact_search.whole_steps("v", 64).alias("v")).collect()
    assert [r.v for r in got] == [[32.0, -1.0], None, None, None, None, []]
