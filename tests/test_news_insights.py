"""Keywords, trends, new words, similar news, tag reports and held-out models."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from topicweave.plans import documents, evaluation, keywords, news
from topicweave.plans.corpus import latest_crawls
from topicweave.session import read_table

CASES = [
    (keywords.extract_keywords, keywords.KEYWORDS_SQL),
    (keywords.trending_words, keywords.TRENDING_WORDS_SQL),
    (keywords.discover_new_words, keywords.NEW_WORDS_SQL),
    (documents.tag_score_report, documents.TAG_SCORES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_words_are_counted_within_their_row(spark):
    """Texts made up for the test: repeated ids and texts, no text, and no words."""
    texts = [(1, "b A ， a b a"), (1, "a"), (2, "a"), (2, "a"), (None, "x"), (3, None), (4, ""), (5, " ，\u3000 ")]
    found = keywords._counted_words(spark.createDataFrame(texts, "doc_id long, text string"))
    want = [(1, "a", 3), (1, "b", 2), (1, "a", 1), (2, "a", 1), (2, "a", 1), (None, "x", 1)]
    assert Counter(tuple(r) for r in found.collect()) == Counter(want)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("common_in", [1, 20, 10**9])
def test_common_and_rare_words_weigh_alike(spark, odd_dir, monkeypatch, common_in):
    """No word is common, some are, or all are; rare words alone are shuffled to meet their frequencies."""
    monkeypatch.setattr(keywords, "COMMON_IN", common_in)
    found = keywords.extract_keywords(spark, odd_dir)
    assert_same(found, duck(odd_dir), keywords.KEYWORDS_SQL)
    joins = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]
    assert sum("BroadcastHashJoin" in line for line in joins) >= 2 and sum("LeftAnti" in line for line in joins) == 1


def test_new_words_are_found_in_small_texts(spark, tmp_path):
    # Made-up texts: 天地 always stands together, between changing neighbours.
    around = "甲乙丙丁戊己庚辛"
    texts = [(i, f"{a}天地{b}") for i, (a, b) in enumerate(zip(around, reversed(around)))] + [(90, None), (91, "")]
    spark.createDataFrame(texts, "req_id long, content string").write.parquet(f"{tmp_path}/news_requests.parquet")
    spark.createDataFrame([("甲乙",)], "word string").write.parquet(f"{tmp_path}/lexicon_words.parquet")
    rows = keywords.discover_new_words(spark, str(tmp_path), min_cohesion=1.0).collect()
    assert [(r["word"], r["n"]) for r in rows] == [("天地", 8)]
    assert math.isclose(rows[0]["cohesion"], math.log(8 * 32 / 64)) and math.isclose(rows[0]["freedom"], math.log(8))


def test_tag_classifier_follows_bayes_rule(spark):
    # Made-up texts. Codes have a gap; 5 and 9 have equally many documents.
    train = [(5, "a a b"), (5, "a c"), (9, "b b"), (9, "c c b"), (2, "d")]
    width = 64
    model = evaluation.fit_tag_classifier(spark.createDataFrame(train, "code int, text string"), width)
    asked = ["a", "b c", "d d d", "", None, "unknown a b"]
    got = [int(r["predicted"]) for r in model.transform(spark.createDataFrame([(t,) for t in asked], "text string")).collect()]

    stages = model.stages[:2]
    def counts(texts):
        df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
        for stage in stages:
            df = stage.transform(df)
        return np.array([r["tf"].toArray() for r in df.select("tf").collect()])

    tf = counts([t for _, t in train])
    idf = np.log((len(train) + 1) / ((tf > 0).sum(axis=0) + 1))
    labels = np.array([c for c, _ in train])
    codes = sorted(set(labels.tolist()))
    scores = []
    for c in codes:
        weights = (tf[labels == c] * idf).sum(axis=0) + 1
        scores.append(np.log((labels == c).sum() + 1) + counts(asked) * idf @ np.log(weights / weights.sum()))
    assert got == [codes[i] for i in np.argmax(np.round(scores, 9), axis=0)]


def test_classifier_report_counts_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = evaluation.train_tag_classifier(spark, data_dir).collect()
    assert len(rows) == read_table(spark, data_dir, "tag_names").count()
    want = dict(
        duck(data_dir)
        .execute(
            """SELECT t._id, count(*) FROM (SELECT DISTINCT doc_id, crawled_at, try_cast(trim(tag) AS DOUBLE)::INTEGER AS code FROM news_docs
               WHERE ('0x' || substr(md5(doc_id::VARCHAR), 1, 8))::BIGINT < 1288490189) d JOIN tag_names t ON t._id = d.code GROUP BY 1"""
        )
        .fetchall()
    )
    assert {r["code"]: r["n"] for r in rows if r["n"]} == want
    assert sum(r["n_predicted"] for r in rows) == sum(want.values())
    assert sum(r["n_correct"] for r in rows) > sum(want.values()) / 4  # one in twelve by chance


def test_topic_counts_are_compared_on_equal_terms(spark, data_root):
    rows = evaluation.compare_topic_counts(spark, f"{data_root}/sf0.01", counts=(3, 5)).collect()
    assert [r["k"] for r in rows] == [3, 5]
    weights = [-r["log_likelihood"] / r["log_perplexity"] for r in rows]
    assert math.isclose(*weights) and weights[0] > 0
    assert [r["best"] for r in rows] == [r["log_perplexity"] == min(q["log_perplexity"] for q in rows) for r in rows]


def test_topic_counts_prepare_the_topics_once_per_model(spark, data_root, monkeypatch):
    # Spark ML's method prepares all topics again for each row that it gets.
    rows, evaluate = [], LocalLDAModel.logLikelihood
    monkeypatch.setattr(LocalLDAModel, "logLikelihood", lambda self, docs: rows.append(docs.count()) or evaluate(self, docs))
    assert evaluation.compare_topic_counts(spark, f"{data_root}/sf0.01", counts=(3, 5)).count() == 2
    assert sum(rows) == 0
