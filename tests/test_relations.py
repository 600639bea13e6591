"""Tags, names, words and news that belong together, against brute-force versions."""

import math
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from topicweave.plans import corpus, crawls, documents, evaluation, news
from topicweave.session import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vocabulary_is_close_to_exact_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {(s, m): n for s, m, *n in duck(data_dir).execute(crawls.VOCABULARY_BY_SOURCE_SQL).fetchall()}
    got = {(r["source"], r["month"]): [r["n_words"], r["n_words_so_far"]] for r in crawls.vocabulary_by_source(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    errors = [(abs(g - w), w) for k in want for g, w in zip(got[k], want[k])]
    assert all(e <= max(2, 0.15 * w) for e, w in errors) and sum(e <= max(1, 0.05 * w) for e, w in errors) >= 0.95 * len(errors)


def test_vocabulary_of_some_months(spark):
    rows = [("a", "2026-01-05", "One two"), ("a", "2026-02-05", "two three ，"), ("a", "2026-03-01", "four"), ("b", "2026-02-01", None), ("b", None, "x")]
    items = spark.createDataFrame(rows, "source string, published_at string, text string").selectExpr("source", "cast(published_at AS timestamp_ntz) AS published_at", "text")
    sketches = crawls.vocabulary_sketches(items)
    assert sorted(map(tuple, crawls.vocabulary_between(sketches, "2026-01-01", "2026-02-01").collect())) == [("a", 3), ("b", 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_rules(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs = [{t.strip(" ").lower() for t in r["tag"] or [] if t} - {""} for r in read_table(spark, data_dir, "article_docs").collect()]
    docs = [d for d in docs if d]
    sets = Counter(s for d in docs for size in range(1, len(d) + 1) for s in combinations(sorted(d), size))
    want = {}
    for s, n in sets.items():
        if len(s) > 1 and n >= 2 and 200 * n >= len(docs):
            for tag in s:
                given = tuple(t for t in s if t != tag)
                confidence = n / sets[given]
                want[given, tag] = (n, n / len(docs), confidence, confidence / (sets[tag,] / len(docs)))
    rows = documents.tag_rules(spark, data_dir).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        assert tuple(r)[2:] == pytest.approx(want[tuple(r["given"]), r["tag"]])


def test_tag_rules_without_tags(spark, tmp_path):
    spark.createDataFrame([(None,), ([],), ([" "],)], "tag array<string>").write.parquet(f"{tmp_path}/article_docs.parquet")
    assert documents.tag_rules(spark, str(tmp_path)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def pairs_by_hand(names):
    def folded(name):
        return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")

    n, found = Counter(x for x in names if x is not None), set()
    forms = {x: folded(x) for x in n}
    for a, b in combinations(sorted(n), 2):
        if forms[a] == forms[b] or one_edit(forms[a], forms[b]):
            found.add((a, b, int(forms[a] != forms[b]), n[a], n[b]))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_author_names(spark, data_root, folder):
    names = [r["name"] for r in read_table(spark, f"{data_root}/{folder}", "article_docs").collect()]
    rows = documents.match_author_names(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == pairs_by_hand(names)


def test_made_up_author_names(spark, tmp_path):
    names = ["Zé Ka", "ze ka", "Ze Kal", "ZÉ KA", "", "a", "b", "aa", "aaa", "aba", "ab", "ba", "王小明", "王晓明", "王明", "\U0001d41aa", None, "a", "́"]
    spark.createDataFrame([(n,) for n in names], "name string").write.parquet(f"{tmp_path}/article_docs.parquet")
    rows = documents.match_author_names(spark, str(tmp_path)).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == pairs_by_hand(names)


def test_names_are_not_sent_to_every_task(spark, tmp_path):
    spark.createDataFrame([("Ana",), ("Anna",)], "name string").write.parquet(f"{tmp_path}/article_docs.parquet")
    found = documents.match_author_names(spark, str(tmp_path))
    assert found.count() == 1 and "BroadcastHashJoin" not in found._jdf.queryExecution().toString()


def term_counts(spark, data_dir):
    tf = {}
    for r in news.hashing_tf(spark, data_dir).collect():
        tf.setdefault((r["doc_id"], r["crawled_at"]), np.zeros(4096))[r["bucket"]] = r["tf"]
    return tf


def idf_of(vectors):
    return np.log((len(vectors) + 1) / (sum((v > 0).astype(int) for v in vectors) + 1)) if len(vectors) else 0


def test_mislabeled_news(spark, sf001, tmp_path):
    """Some news get another tag, made up for the test; these are found, with the margins of a classifier by hand."""
    from hashlib import md5

    read_table(spark, sf001, "tag_names").write.parquet(f"{tmp_path}/tag_names.parquet")
    changed = F.when(F.col("doc_id") % 29 == 0, F.when(F.trim("tag") == "3", "5").otherwise("3")).otherwise(F.col("tag"))
    read_table(spark, sf001, "news_docs").withColumn("tag", changed).write.parquet(f"{tmp_path}/news_docs.parquet")
    sf001 = str(tmp_path)
    named = {r["_id"] for r in read_table(spark, sf001, "tag_names").collect()}
    tf = term_counts(spark, sf001)
    docs = {(r["doc_id"], r["crawled_at"]): r["code"] for r in corpus.cast_labels(spark, sf001).collect() if r["code"] in named}
    part = {k: int(md5(str(k[0]).encode()).hexdigest()[:8], 16) % 5 for k in docs}
    want = {}
    for p in range(5):
        seen = [k for k in docs if part[k] != p]
        idf, codes = idf_of([tf.get(k, np.zeros(4096)) for k in seen]), sorted({docs[k] for k in seen})
        sums = np.array([sum((tf[k] * idf for k in seen if docs[k] == c and k in tf), np.zeros(4096)) + 1 for c in codes])
        prior = np.log([sum(docs[k] == c for k in seen) + 1 for c in codes])
        weights = np.log(sums / sums.sum(axis=1, keepdims=True))
        for k in docs:
            if part[k] == p and k in tf:
                scores = prior + weights @ (tf[k] * idf)
                found = codes[int(np.argmax(scores))]
                if found != docs[k]:
                    margin = scores.max() - scores[codes.index(docs[k])] if docs[k] in codes else None
                    want[k] = (docs[k], found, margin and pytest.approx(margin, rel=1e-6))
    got = {(r["doc_id"], r["crawled_at"]): tuple(r)[2:] for r in evaluation.find_mislabeled_news(spark, sf001).collect()}
    assert got == want and sum(k[0] % 29 == 0 for k in got) > 5
    assert not any(math.isnan(m[2]) or m[2] < 0 for m in got.values() if m[2] is not None)
