"""Searches and spelling groups against brute-force versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from topicweave.llm import lexical_search, spelling, vector_search
from topicweave.llm.topk import first_k

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
RUN = re.compile("[A-Za-zÀ-ÿ]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def null_first(x):
    return (x is not None, x or 0)


def ranked_by_hand(docs, items, k=10):
    def terms(t):
        return [w.translate(UPPER) for w in TERM.findall(t or "")]

    counts = [(d, Counter(terms(t))) for d, t in docs]
    counts = [(d, c, sum(c.values())) for d, c in counts if c]
    n_docs, all_terms = len(counts), sum(n for *_, n in counts)
    df = Counter(w for _, c, _ in counts for w in c)
    asked = {}
    for item, t in items:
        asked.setdefault(item, set()).update(terms(t))
    found = []
    for item, words in asked.items():
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) for w in words}
        scores = []
        for d, c, n in counts:
            m = 10 + 90 * n * n_docs // all_terms
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words if c[w])
            if score > 0:
                scores.append((-score, null_first(d), d))
        found += [(item, i, d, -s) for i, (s, _, d) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("pass_terms, tile", [(lexical_search.PASS_TERMS, 4096), (40, 7)])
def test_made_up_queries(spark, odd_docs, no_docs, monkeypatch, pass_terms, tile):
    monkeypatch.setattr(lexical_search, "TILE_TERMS", tile)
    monkeypatch.setattr(lexical_search, "TILE_DOCS", 2 * tile)
    monkeypatch.setattr(lexical_search, "TILE_QUERIES", tile)
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    items = [(i, t) for i, (_, t) in enumerate(docs[:6])] + [(7, "ONE two"), (7, "x"), (8, "nowhere"), (9, None), (None, "école w1"), (10, ""), (7, "x")]
    queries = spark.createDataFrame([(*i, "t") for i in items], "item_id long, text string, terms string")
    got = [tuple(r) for r in lexical_search.best_documents(odd_docs, queries, pass_terms=pass_terms).collect()]
    assert sorted(got, key=str) == sorted(ranked_by_hand(docs, items), key=str)
    assert lexical_search.best_documents(no_docs, queries).count() == 0
    assert lexical_search.best_documents(odd_docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_queries(spark, data_root, folder):
    docs, items = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    want = ranked_by_hand([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()])
    assert sorted(map(tuple, lexical_search.best_documents(docs, items).collect())) == sorted(want)


def test_text_ids_and_ties(spark):
    docs = spark.createDataFrame([(f"d{i:03}", "same words here") for i in range(300)], "doc_id string, text string").repartition(7)
    items = spark.createDataFrame([("q", "words")], "item_id string, text string")
    assert [r["doc_id"] for r in lexical_search.best_documents(docs, items).orderBy("rank").collect()] == [f"d{i:03}" for i in range(10)]


def products_by_hand(vectors, queries, k=10):
    def whole(v):
        fine = v is not None and all(x is not None and math.isfinite(x) for x in v)
        return [math.floor(1024 * x) for x in v] if fine else None

    vectors = [(i, w) for i, v in vectors if (w := whole(v)) is not None]
    found = []
    for q, v in queries:
        if (w := whole(v)) is not None:
            scores = sorted((-sum(a * b for a, b in zip(w, u)), null_first(i), i) for i, u in vectors if i != q)
            found += [(q, rank, i, -s) for rank, (s, _, i) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("part_rows", [vector_search.PART_ROWS, 30])
def test_made_up_vectors(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    r = np.random.default_rng(5)
    rows = [(int(i), [float(x) for x in r.normal(size=6) * r.choice([0.1, 1, 9])]) for i in range(200)]
    rows += [(i, rows[3][1]) for i in range(300, 330)] + [(3, rows[3][1]), (3, rows[4][1]), (None, rows[5][1])]
    rows += [(400, None), (401, []), (402, [1.0]), (403, [1.0, None]), (404, [float("nan")]), (405, [float("-inf"), 1.0]), (406, [0.0] * 6), (407, [-3e8] * 6)]
    table = spark.createDataFrame([(*row, 1.0, True) for row in rows], "vec_id long, embedding array<double>, length double, asks boolean")
    queries = table.filter("vec_id % 3 = 0 OR vec_id >= 400")
    got = vector_search.largest_products(table, queries, part_rows=part_rows).collect()
    want = products_by_hand(rows, [(r["vec_id"], r["embedding"]) for r in queries.collect()])
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert vector_search.largest_products(table.limit(0), queries).count() == 0
    assert vector_search.largest_products(table, queries.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_vectors(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    got = vector_search.largest_products(table, table.filter("vec_id % 100 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(products_by_hand(rows, [r for r in rows if r[0] % 100 == 0]))


def test_rotation_keeps_inner_products():
    sample = np.random.default_rng(1).normal(size=(5, 9))
    turn = vector_search.rotation(sample)
    assert np.allclose(turn @ turn.T, np.eye(9)) and np.allclose((sample @ turn) @ (sample @ turn).T, sample @ sample.T)


def test_first_k_of_groups():
    groups, scores, places = np.array([1, 0, 1, 1, 0]), np.array([5, 2, 7, 5, 2]), np.array([9, 4, 1, 3, 2])
    assert sorted(first_k(groups, scores, places, 2)) == [1, 2, 3, 4]
    assert sorted(first_k(groups, scores, places, 1)) == [2, 4]
    assert len(first_k(groups[:0], scores[:0], places[:0], 3)) == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def forms_by_hand(counts, times=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= times * counts[w]}
    found = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        found.append((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return found


def test_forms_of_made_up_words(spark):
    base = ["letter", "lettér", "lette", "leter", "letters", "better", "bettors", "aaaaaa", "aaaaaaa", "aaaaa", "abaaaa", "x" * 3000, "x" * 2999, "ab", "b", "\U0001d41aetter"]
    counts = {w: 5 ** (i % 7) * (1 + i // 7) for i, w in enumerate(base)}
    table = spark.createDataFrame([(*c, "t", 1) for c in counts.items()], "word string, n long, size string, near long")
    assert sorted(map(tuple, spelling.usual_forms(table).collect()), key=str) == sorted(forms_by_hand(counts), key=str)
    assert spelling.usual_forms(table.limit(0)).count() == 0


def test_forms_of_given_words(spark, corpus, odd_docs, no_docs):
    counts = Counter(w.translate(UPPER) for r in corpus.collect() for w in RUN.findall(r["text"] or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 40}
    found = spelling.word_counts(corpus, min_count=40)
    assert {r["word"]: r["n"] for r in found.collect()} == counts
    assert sorted(map(tuple, spelling.usual_forms(found).collect()), key=str) == sorted(forms_by_hand(counts), key=str)
    assert spelling.word_counts(odd_docs, min_length=3, min_count=1).filter("word = 'École'").first()["n"] == 2
    assert spelling.word_counts(no_docs).count() == 0
