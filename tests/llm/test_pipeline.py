"""The corpus pipeline: every stage on odd rows, and all of them on a whole folder of tables."""

from collections import defaultdict

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import prose


def tables(spark, path, docs):
    """A folder with ``docs`` and small tables beside them, made up for the tests."""
    benchmark = [(1, prose(80, 40)), (2, None), (None, "two words")]
    labels = [(1, 0), (4, 1), (9, 0), (None, 1), (12, None)]
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_stages_take_odd_rows_and_keep_the_columns(request, spark, tmp_path, table):
    docs = request.getfixturevalue(table)
    folder = tables(spark, tmp_path, docs)
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    got = pipeline.run(spark, folder)
    assert {*docs.columns, "slot"} == set(got.columns)
    assert got.count() <= docs.count()


def test_other_texts_under_a_dropped_id_stay(spark, tmp_path):
    copied, alone, leaked = prose(81, 60), prose(82, 60), prose(80, 40)
    rows = [(1, copied), (2, copied), (2, alone), (2, alone), (3, leaked), (3, prose(83, 50)), (None, prose(84, 50)), (None, leaked + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = tables(spark, tmp_path, docs)

    def kept(stage):
        return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, folder).collect()), key=str)

    clean = [(1, copied), (2, alone), (3, prose(83, 50)), (None, prose(84, 50))]
    assert set(clean) <= set(kept(pipeline.drop_near_duplicates))
    assert (2, copied) not in kept(pipeline.drop_near_duplicates)
    assert kept(pipeline.drop_contaminated) == sorted([*clean, (2, copied), (2, alone)], key=str)


def test_slots_keep_the_order_of_the_mix(spark, tmp_path):
    # Later files are larger, and Spark reads large files first.
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat(id, repeat(' x', cast(id / 20 AS int))) AS text")
    docs.repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mix")
    by_shard = defaultdict(list)
    for r in pipeline.shard(spark, spark.read.parquet(f"{tmp_path}/mix"), "").collect():
        by_shard[r["shard"]].append((r["slot"], r["doc_id"]))
    assert sum(map(len, by_shard.values())) == 6000
    for found in by_shard.values():
        slots, ids = zip(*sorted(found))
        assert slots == tuple(range(len(found))) and list(ids) == sorted(ids)


def test_whole_pipeline_gives_each_kept_document_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = pipeline.run(spark, folder).select("doc_id", "text", "shard").collect()
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    assert len({r["doc_id"] for r in rows}) == len(rows) > 0.7 * len(texts)
    assert all(texts[r["doc_id"]] == r["text"] for r in rows)
    assert len({r["shard"] for r in rows}) == 40
