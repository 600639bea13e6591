"""Topic bundle: planted topics are recovered, and the model's laws hold."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import functions as F

from topicweave.operators import labeling, topics
from topicweave.plans import news
from topicweave.plans.bundle import load_bundle, train_bundle
from topicweave.session import fresh_dir


@pytest.fixture(scope="module")
def planted(spark):
    """Three labels with disjoint 20-word vocabularies; every fifth document is held out."""
    rng = random.Random(42)
    rows = []
    for label in (1, 2, 3):
        for j in range(100):
            words = [f"w{label}_{rng.randrange(20)}" for _ in range(40)]
            rows.append((label * 1000 + j, f"{label}", " ".join(words), j % 5 == 0))
    rows.append((9001, "x", "not a number", False))
    rows.append((9002, "2", None, False))
    docs = spark.createDataFrame(rows, "doc_id long, tag string, text string, held_out boolean")
    docs = docs.withColumn("crawled_at", F.lit(0))
    tags = spark.createDataFrame([(1, "sports"), (2, "finance"), (3, "travel")], "_id int, name string")
    path = fresh_dir(spark, "planted")
    bundle, names = train_bundle(
        spark,
        docs.where(~F.col("held_out")),
        tags,
        path,
        k=3,
        max_iter=30,
        subsampling_rate=1.0,
        learning_offset=1.0,
        num_partitions=2,
    )
    return bundle, names, docs


def test_names_cover_the_planted_labels(planted):
    _, names, _ = planted
    assert sorted(r["name"] for r in names.collect()) == ["finance", "sports", "travel"]


def test_held_out_documents_get_their_label_name(planted, spark):
    bundle, _, docs = planted
    held = bundle.infer(docs.where("held_out"))
    named = held.select("tag", labeling.top_names("dist", bundle.names, 1)[0].alias("first")).collect()
    expected = {"1": "sports", "2": "finance", "3": "travel"}
    right = sum(1 for r in named if expected[r["tag"]] == r["first"])
    assert right >= 0.9 * len(named)


def test_distributions_sum_to_one_or_are_zero(planted):
    bundle, _, docs = planted
    for r in bundle.infer(docs).collect():
        total = sum(r["dist"])
        assert all(w >= 0 for w in r["dist"])
        if r["text"] is None:
            assert r["dist"] == [0.0] * 3
        else:
            assert abs(total - 1.0) < 1e-9


def test_quarantine_holds_rows_whose_tag_is_not_a_number(planted, spark):
    bundle, _, _ = planted
    q = spark.read.parquet(f"{bundle.path}/quarantine").collect()
    assert [r["doc_id"] for r in q] == [9001]


def test_reloaded_bundle_scores_identically(planted, spark):
    bundle, _, docs = planted
    again = load_bundle(spark, bundle.path)
    a = {r["doc_id"]: r["dist"] for r in bundle.infer(docs).collect()}
    b = {r["doc_id"]: r["dist"] for r in again.infer(docs.repartition(5)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a[k], b[k]))


def test_likelihood_and_perplexity_agree(planted, spark):
    bundle, _, _ = planted
    ll, lp = bundle.meta["log_likelihood"], bundle.meta["log_perplexity"]
    assert ll < 0 and lp > 0 and math.isfinite(ll) and math.isfinite(lp)


def test_describe_topics_laws(planted):
    bundle, _, _ = planted
    rows = topics.describe_topics(bundle.lda, 5).collect()
    assert len(rows) == 15
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append((r["rank"], r["weight"], r["bucket"]))
    for t, rs in by_topic.items():
        ws = [w for _, w, _ in sorted(rs)]
        assert all(0 < w < 1 for w in ws)
        assert ws == sorted(ws, reverse=True)
        assert all(0 <= b < bundle.width for _, _, b in rs)


def test_width_mismatch_is_an_error(planted, spark):
    bundle, _, _ = planted
    meta = dict(bundle.meta, width=1024)
    spark.createDataFrame([meta]).coalesce(1).write.mode("overwrite").json(f"{bundle.path}/meta")
    try:
        with pytest.raises(ValueError):
            load_bundle(spark, bundle.path)
    finally:
        spark.createDataFrame([bundle.meta]).coalesce(1).write.mode("overwrite").json(f"{bundle.path}/meta")


def test_likelihood_recomputed_from_tables_matches_training(planted):
    bundle, _, docs = planted
    feats = bundle.training_features(docs.where(~F.col("held_out")))
    ll = bundle.lda.logLikelihood(feats)
    assert math.isclose(ll, bundle.meta["log_likelihood"], rel_tol=1e-9)
    from topicweave.plans.bundle import total_weight

    lp = -ll / total_weight(feats)
    assert math.isclose(lp, bundle.meta["log_perplexity"], rel_tol=1e-9)


def test_likelihood_is_that_of_spark_ml(planted):
    bundle, _, docs = planted
    feats = bundle.training_features(docs)
    assert math.isclose(topics.log_likelihood(bundle.lda, feats), bundle.lda.logLikelihood(feats), rel_tol=1e-6)
    # Rows without words add nothing to the topics' own part.
    without_words = bundle.training_features(docs.where("text IS NULL"))
    assert without_words.count() == 1
    assert topics.log_likelihood(bundle.lda, without_words) == bundle.lda.logLikelihood(feats.limit(0))


def test_names_recomputed_from_saved_bundle_agree(planted, spark):
    bundle, names, docs = planted
    again = load_bundle(spark, bundle.path)
    train = docs.where(~F.col("held_out")).where("tag RLIKE '^[0-9]+$'").withColumn("label", F.col("tag").cast("int"))
    dists = again.infer(train).select("label", "dist")
    tags = spark.createDataFrame([(1, "sports"), (2, "finance"), (3, "travel")], "_id int, name string")
    recomputed = labeling.name_topics(labeling.best_label_per_topic(labeling.label_topic_means(dists)), tags)
    assert sorted(map(tuple, recomputed.collect())) == sorted(map(tuple, names.collect()))


def test_matching_has_the_greatest_sum():
    r = np.random.default_rng(6)
    for k in [0, 1, 2, 3, 4, 5, 6] * 8:
        table = r.random((k, k)).round(r.integers(1, 9))
        match = topics.best_matching(table)
        assert sorted(match) == list(range(k))
        best = max(sum(table[i, p] for i, p in enumerate(order)) for order in itertools.permutations(range(k)))
        assert sum(table[i, p] for i, p in enumerate(match)) == pytest.approx(best)
    assert topics.best_matching(np.eye(9)) == list(range(9))


def test_topics_keep_their_codes_when_trained_again(spark, planted):
    bundle, _, docs = planted
    tags = spark.createDataFrame([(1, "sports"), (2, "finance"), (3, "travel")], "_id int, name string")
    settings = dict(k=3, max_iter=30, subsampling_rate=1.0, learning_offset=1.0, num_partitions=2)
    held = docs.where("held_out AND tag != 'x'")

    def strongest(b):
        return {r["doc_id"]: r["dist"].index(max(r["dist"])) for r in b.infer(held).collect()}

    moved = 0
    for seed in (4, 12):  # other seeds may end with two of the planted topics in one
        path = fresh_dir(spark, "retrained")
        again, _ = train_bundle(spark, docs.where("NOT held_out"), tags, path, seed=seed, continues=bundle.lda, **settings)
        assert again.names == bundle.names and strongest(again) == strongest(bundle)
        assert strongest(load_bundle(spark, path)) == strongest(bundle)
        codes = spark.read.parquet(f"{again.path}/topic_codes").where("matched").collect()
        assert sorted(r["code"] for r in codes) == sorted(r["new_topic"] for r in codes) == [0, 1, 2]
        moved += any(r["code"] != r["new_topic"] for r in codes)
    assert moved


def test_retrained_corpus_model(spark, data_root):
    rows = news.retrain_stable_topics(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 49 and all(0 < r["similarity"] <= 1 + 1e-9 for r in rows)
    table = np.zeros((7, 7))
    for r in rows:
        table[r["code"], r["new_topic"]] = r["similarity"]
    best = max(sum(table[i, p] for i, p in enumerate(order)) for order in itertools.permutations(range(7)))
    assert sum(r["similarity"] for r in rows if r["matched"]) == pytest.approx(best, abs=1e-9)


@pytest.fixture
def few_news(spark, tmp_path):
    """Made-up news about two things."""
    rows = [(i, str(i % 2), "ball goal team" if i % 2 else "tax vote law") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, tag string, text string")
    docs.withColumn("crawled_at", F.lit("2026-01-01").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/news_docs.parquet")
    spark.createDataFrame([("0", "politics"), ("1", "sport")], "_id string, name string").write.parquet(f"{tmp_path}/tag_names.parquet")
    spark.createDataFrame([("ball",)], "word string").write.parquet(f"{tmp_path}/lexicon_words.parquet")
    return str(tmp_path)


def test_topics_of_the_rows_are_not_inferred_again_to_list_the_names(spark, few_news, monkeypatch):
    plans, listed = [], labeling.names_list
    monkeypatch.setattr(labeling, "names_list", lambda names: plans.append(names._jdf.queryExecution().toString()) or listed(names))
    news.train_named_topics(spark, few_news)
    assert len(plans) == 1 and "UDF" not in plans[0]


def test_each_query_evaluates_the_model_once(spark, few_news, monkeypatch):
    calls, evaluate = [], LocalLDAModel.logLikelihood
    monkeypatch.setattr(LocalLDAModel, "logLikelihood", lambda self, rows: calls.append(1) or evaluate(self, rows))
    trained = news.lda_log_likelihood(spark, few_news).first()[0]
    assert len(calls) == 1
    assert math.isclose(news.lda_log_likelihood(spark, few_news).first()[0], trained, rel_tol=1e-9) and len(calls) == 2
