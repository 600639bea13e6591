"""Inputs that change, repeat or break: each has a defined result."""

import os
import shutil

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from topicweave.functions.jsondocs import is_json_object
from topicweave.functions.text import lines
from topicweave.operators.ranking import global_rank
from topicweave.plans import documents, news, points
from topicweave.session import fresh_dir, in_new_session


def test_ranks_of_a_million_rows_are_whole(spark):
    path = fresh_dir(spark, "rank-test")
    rows = spark.range(0, 1_000_000, 1, 12).selectExpr("id", "id * 7919 % 1000003 AS x", "repeat('t', id % 40) AS other")
    rows.write.parquet(path)
    got = global_rank(spark.read.parquet(path), [F.col("x").desc()])
    # x takes distinct values, so a row's rank is right if it follows all rows with a larger x.
    got = got.select("rank", "x", "other").persist()
    assert got.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()[:] == (1, 1_000_000, 1_000_000)
    by_part = got.withColumn("part", F.floor((F.col("rank") - 1) / 1000)).groupBy("part").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).orderBy("part").collect()
    assert all(a["lo"] > b["hi"] for a, b in zip(by_part, by_part[1:]))
    got.unpersist()


def test_only_a_single_json_object_is_a_document(spark):
    cases = {
        '{"name":"a"}': True,
        ' {"name":"a"}\t': True,
        "{}": True,
        '{"name":"a"} xyz': False,
        '{"name":"a"}{"name":"b"}': False,
        '{"name":"a"},{"name":"b"}': False,
        '{"name":"a"},"x":1': False,
        '{"name":': False,
        "[1]": False,
        "5": False,
        "": False,
        None: False,
    }
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    assert {r["line"]: r["ok"] for r in df.select("line", is_json_object(F.col("line")).alias("ok")).collect()} == cases


@pytest.mark.parametrize("end", ["\u0085", " ", " "])
def test_a_last_line_of_an_unusual_separator_is_kept(spark, end):
    df = spark.createDataFrame([("a\n" + end,), ("a\r\n",), ("a\n\n",)], "t string")
    assert [r["x"] for r in df.select(lines("t").alias("x")).collect()] == [["a", end], ["a"], ["a", ""]]


def test_a_changed_corpus_is_trained_on_again(spark, data_root, tmp_path):
    for name in ("news_docs", "tag_names", "lexicon_words", "news_requests"):
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    before = news.ensure_bundle(spark, folder)
    assert news.ensure_bundle(spark, folder).path == before.path
    names = spark.read.parquet(f"{folder}/tag_names.parquet").selectExpr("_id", "concat('new ', name) AS name").toPandas()
    names.astype({"_id": "int32"}).to_parquet(f"{folder}/tag_names.parquet")
    after = news.ensure_bundle(spark, folder)
    assert after.path != before.path
    assert {n for n in after.names if n} and all(n.startswith("new ") for n in after.names if n)
    assert {r["name"] for r in news.classify_texts(spark, folder).collect()} <= {*after.names}


def test_models_are_loaded_by_the_new_session(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    other, seen = in_new_session(spark, lambda: SparkSession.getActiveSession()._jsparkSession.hashCode())
    assert seen == other._jsparkSession.hashCode() != spark._jsparkSession.hashCode()
    assert SparkSession.getActiveSession()._jsparkSession.hashCode() == spark._jsparkSession.hashCode()


def test_document_queries_read_any_source(spark, data_root):
    folder, path = f"{data_root}/sf0.001", fresh_dir(spark, "json-collection")
    documents.articles(spark, folder).write.option("compression", "gzip").json(path)
    schema = documents.articles(spark, folder).schema
    source = {"fmt": "json", "path": path, "options": {"mode": "FAILFAST"}, "schema": schema}
    for query in (documents.collection_scan, documents.tag_coverage, documents.sort_by_array_element, documents.top_row, documents.join_strings):
        want = sorted(map(str, query(spark, folder).drop("updated_at").collect()))
        assert sorted(map(str, query(spark, "nowhere", source=source).drop("updated_at").collect())) == want
    added = documents.collection_append(spark, "nowhere", fmt="json", options={"compression": "gzip"}, source=source)
    assert added.count() == 2 * documents.articles(spark, folder).count()


def test_vectors_hold_the_given_numbers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scores = {r["_id"]["oid"]: r["score"] for r in documents.articles(spark, folder).collect()}
    got = {r["oid"]: r["features"] for r in documents.dense_vectors(spark, folder).collect()}
    assert {k: None if v is None else v.toArray().tolist() for k, v in got.items()} == scores
    cells = spark.createDataFrame([(1, 5, 4, 2.5), (1, 5, 0, 1.0), (2, 3, None, None)], "point_id long, width int, index int, value double")
    made = {r["point_id"]: r["features"] for r in points.assemble_sparse_vectors(cells).collect()}
    assert made == {1: SparseVector(5, {0: 1.0, 4: 2.5}), 2: SparseVector(3, {})}
