"""Unit cases for column functions, operators and file round trips."""

import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from topicweave.functions.jsondocs import is_json_object, parse_document
from topicweave.functions.labels import label_code, label_value
from topicweave.functions.text import lines, tokens
from topicweave.operators import features
from topicweave.operators.ranking import global_rank
from topicweave.plans import documents
from topicweave.session import fresh_dir
from topicweave.sources import files


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_tokens(spark):
    df = one_col(spark, [" A  b ", "", "  ", "a\tb\nc", "a　b", None, "X\x0bY\fZ\r"])
    got = [r[0] for r in df.select(tokens("v")).collect()]
    assert got == [["a", "b"], [], [], ["a", "b", "c"], ["a　b"], [], ["x", "y", "z"]]


def test_lines(spark):
    df = one_col(spark, ["a\r\nb\rc\n", "", "\n", "x", None, "a\n\nb"])
    got = [r[0] for r in df.select(lines("v")).collect()]
    assert got == [["a", "b", "c"], [""], [""], ["x"], None, ["a", "", "b"]]


def test_label_values(spark):
    df = one_col(spark, [" 7 ", "4.0", "99", "N/A", "", None, "-2.5", "1d", "1e3", "\t3\n", "0x10", ".5"])
    got = [(r[0], r[1]) for r in df.select(label_value("v"), label_code("v")).collect()]
    assert got == [
        (7.0, 7), (4.0, 4), (99.0, 99), (None, None), (None, None), (None, None),
        (-2.5, -2), (None, None), (1000.0, 1000), (3.0, 3), (None, None), (0.5, 0),
    ]


def test_hashed_tfidf_small_corpus(spark):
    df = spark.createDataFrame([(0, "word hello word"), (1, "word apple"), (2, "word bear bear")], "id int, text string")
    tf = features.hashed_tf(df)
    model = features.fit_idf(tf)
    rows = features.long_form(model.transform(tf), ["id"], "tf", "tfidf").collect()
    got = {(r["id"], r["bucket"]): round(r["tfidf"], 6) for r in rows}
    assert got == {
        (0, 737): 0.693147, (0, 3551): 0.0, (1, 2973): 0.693147, (1, 3551): 0.0,
        (2, 3551): 0.0, (2, 4091): 1.386294,
    }


def test_document_arrays(spark):
    df = spark.createDataFrame(
        [(1, ["x", "y"], [5, 100]), (2, [], [9, 0]), (3, None, [9]), (4, [""], [])],
        "id int, tag array<string>, score array<int>",
    )
    got = df.select("id", documents.has_tags(), documents.first_score().alias("first_score")).collect()
    assert [(r[0], r[1], r[2]) for r in got] == [(1, True, 5), (2, False, 9), (3, False, 9), (4, True, None)]
    ranked = df.select(F.col("id").cast("string").alias("oid"), documents.first_score().alias("first_score"))
    order = [r["oid"] for r in global_rank(ranked, documents.score_order()).orderBy("rank").collect()]
    assert order == ["2", "3", "1", "4"]


def test_global_rank_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 20) if i % 7 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, s int").repartition(13)
    order = [F.col("s").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["rank"] for r in global_rank(df, order).collect()}
    want = {r["id"]: r["rn"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_json_lines(spark):
    # Made-up upload lines, including broken and mistyped ones.
    lines_ = [
        '{"name": "a", "age": "36", "tag": ["x"], "score": [1, 2]}',
        '{"name": "b", "age": 82.0}',
        '{"name": "c", "age": 19, ',
        '[{"name": "d"}]',
        '{"name": "\\u7a54", "score": [1, "2"], "age": 5}',
        "{}",
    ]
    df = one_col(spark, lines_)
    got = df.select(is_json_object(F.col("v")).alias("ok"), parse_document(F.col("v")).alias("d")).collect()
    assert [r["ok"] for r in got] == [True, True, False, False, True, True]
    assert tuple(got[0]["d"]) == ("a", None, ["x"], [1, 2])
    assert tuple(got[1]["d"]) == ("b", None, None, None)
    assert tuple(got[4]["d"]) == ("穔", 5, None, None)
    assert tuple(got[5]["d"]) == (None, None, None, None)


@pytest.mark.parametrize("schema", [None, "id long, text string"])
def test_csv_round_trip_keeps_awkward_text(spark, schema):
    # Made-up texts with the characters that break naive CSV.
    texts = [None, "", " lead", "trail ", 'say "hi", then', "two\nlines", "crlf\r\nend", "　ideographic", "\\N", "\t"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    out = fresh_dir(spark, "csv-test")
    files.write_csv(df.repartition(3), out)
    back = files.read_csv(spark, out, schema)
    got = {int(r["id"]): r["text"] for r in back.collect()}
    assert got == dict(enumerate(texts))


def test_tokens_keeping_empty_pieces(spark):
    df = one_col(spark, [" A  b ", "", "  ", "a\tb\nc", "a　b", None])
    got = [r[0] for r in df.select(tokens("v", keep_empty=True)).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a", "b", "c"], ["a　b"], []]
