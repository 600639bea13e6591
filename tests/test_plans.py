"""Physical plans: Python runs only where it must, and texts are shuffled once."""

import pytest

from topicweave.plans import corpus, documents, news


def executed_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "query",
    [news.tokenize, news.hashing_tf, news.tfidf, news.infer_topics, news.tag_corpus_topics, corpus.word_count, documents.sort_by_array_element],
    ids=lambda q: q.__name__,
)
def test_no_python_in_plan(spark, data_dir, query):
    plan = executed_plan(query(spark, data_dir))
    assert "EvalPython" not in plan


def test_classification_runs_one_python_step_over_one_text_shuffle(spark, data_dir):
    plan = executed_plan(news.classify_texts(spark, data_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
    # The text shuffle is written once and read again by the candidate branch.
    assert "ReusedExchange" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = news.tokenize(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "title" not in scan and "source" not in scan


def test_tokens_are_shuffled_as_texts(spark, tmp_path):
    """Rows made up for the test: copies, repeated ids, missing ids and texts, and texts that differ only in space and case."""
    rows = [(1, "A  b\tc"), (1, "A  b\tc"), (1, " a b C\n"), (1, "a b"), (None, "x"), (None, "x"), (2, None), (2, ""), (2, " \r\n"), (3, "a\u3000b \u00a0 c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "CAST(NULL AS timestamp_ntz) AS crawled_at")
    docs.write.parquet(f"{tmp_path}/news_docs.parquet")
    found = news.tokenize(spark, str(tmp_path))
    want = [(1, ["a", "b", "c"]), (1, ["a", "b"]), (None, ["x"]), (2, []), (3, ["a\u3000b", "\u00a0", "c"])]
    assert sorted(map(str, found.select("doc_id", "tokens").collect())) == sorted(f"Row(doc_id={i}, tokens={t})" for i, t in want)
    grouped = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    # The first list of an aggregate is what it groups by.
    assert len(grouped) == 1 and "joined" in grouped[0].split("]")[0] and "tokens" not in grouped[0].split("]")[0]


def test_job_count_does_not_grow_with_the_number_of_texts(spark, data_dir):
    from topicweave.session import read_table

    bundle = news.ensure_bundle(spark, data_dir)
    reqs = read_table(spark, data_dir, "news_requests").select("req_id", "id", "content")
    tracker = spark.sparkContext.statusTracker()
    counts = []
    for n in (2, 60):
        group = f"classify-{n}"
        spark.sparkContext.setJobGroup(group, group)
        news.classify(spark, bundle, reqs.orderBy("req_id").limit(n)).collect()
        counts.append(len(tracker.getJobIdsForGroup(group)))
    spark.sparkContext.setJobGroup("", "")
    assert counts[0] == counts[1]


def test_a_tag_that_ends_in_a_line_break_is_no_code(spark, tmp_path):
    """Only outer spaces are trimmed. Tags made up for the test."""
    tags = ["7", " 7 ", "7\n", "7\u2028", "", None, "8"]
    spark.createDataFrame([(t,) for t in tags], "tag string").write.parquet(f"{tmp_path}/news_docs.parquet")
    spark.createDataFrame([(7, "seven")], "_id int, name string").write.parquet(f"{tmp_path}/tag_names.parquet")
    assert {r["name"]: r["n"] for r in corpus.sql_over_views(spark, str(tmp_path)).collect()} == {"seven": 2, None: 5}
