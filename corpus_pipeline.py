"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, mix and shard.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes
each stage's result as Parquet to the shared work folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm import decontaminate, mixing, sharding, simhash, toxicity
from topicweave.llm.tables import stored
from topicweave.session import read_table


def _told_apart(docs: DataFrame) -> DataFrame:
    """The texts with their id and a hash of the text as ``doc_id``: other texts under the same id are other documents."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those that ``dropped`` names as :func:`_told_apart` does."""
    names = dropped.select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(names["_id"]) & (F.xxhash64(docs["text"]) == names["_hash"])
    return docs.join(names, same, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones calls toxic."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity.toxicity(model, "text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; a null id comes first.

    Rows that repeat both id and text become one.
    """
    found = simhash.near_duplicates(_told_apart(docs), shingle=4, max_bits=4)
    return _without(docs, found.filter("doc_id <> component_id")).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which one word in twenty or more repeats passages of the benchmark."""
    found = decontaminate.benchmark_matches(_told_apart(docs), read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents in an order that keeps to the sources' target weights."""
    return mixing.in_order(mixing.mixed(docs, into="_place"), "_place")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document a ``shard`` and its place there as ``slot``; the shards have nearly equal bytes.

    ``docs`` are read from files, whose order of rows is the mix. Spark may read
    files in any order, so a row's place comes from its file's number and its
    number in the file.
    """
    name = F.col("_metadata.file_name")
    number = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    placed = docs.withColumns({"_file": F.struct(number.alias("number"), name.alias("name")), "_row": F.col("_metadata.row_index")})
    return sharding.in_shards(sharding.balanced_shards(placed), "_file", "_row").drop("_file", "_row")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
