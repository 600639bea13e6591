"""The corpus operators applied to whole tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm import (
    chat_format,
    decontaminate,
    lexical_search,
    license_scan,
    line_dedup,
    mixing,
    sharding,
    simhash,
    spelling,
    substring_dedup,
    toxicity,
    vector_search,
    winnowing,
)
from topicweave.llm.tables import numbered, stored
from topicweave.session import read_table


def _sha(text: Column | str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without runs of two or more lines, long lines and one-line texts that an earlier place has already."""
    return line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words that repeat 13-word passages of benchmark items, and a digest of those items' ids."""
    found = decontaminate.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _sha(F.array_join(ids, ",")).alias("items_sha256"), "contaminated", "hits", "near_items")


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, with their likeness to a template."""
    return license_scan.licences(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a mix that keeps to the sources' target weights."""
    return mixing.mixed(read_table(spark, data_dir, "documents").select("doc_id", "source"))


def edit_likeness(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited forms, and their likeness.

    ``texts`` has ``doc_id``, ``text``, ``edited`` and ``next_text``.
    """
    found = texts.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        _sha("edited").alias("edited_sha256"),
        *[winnowing.winnowed(c).alias(f"{c}_print") for c in ("text", "edited", "next_text")],
    )
    own, edited, following = F.col("text_print"), F.col("edited_print"), F.col("next_text_print")
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        winnowing.as_text(own).alias("fingerprint"),
        winnowing.as_text(edited).alias("edited_fingerprint"),
        winnowing.likeness(own, edited).alias("near_edited"),
        winnowing.likeness(own, following).alias("near_next"),
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard among 40 of nearly equal bytes, and its place in the shard."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = sharding.balanced_shards(docs).select(
        "doc_id", sharding.text_size(F.col("text")).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard"
    )
    return numbered(stored(placed, "shards"), ["shard"], ["doc_id"], "slot").withColumn("grown_shard", F.lit(None).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic; a fifth of the ids is never learned from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = toxicity.train(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash of 4-word shingles, and the smallest id among those linked within 4 bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words in 35-word passages that occur again anywhere, and a digest of the others."""
    found = substring_dedup.without_repeated_passages(read_table(spark, data_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", _sha("text").alias("kept_sha256"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back, and give digests of all turns and of what is learned from."""
    read = chat_format.read_back(chat_format.chat_windows(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        _sha("learned").alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each frequent word of the texts with its usual spelling."""
    return spelling.usual_forms(spelling.word_counts(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product with every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.largest_products(vectors, vectors.filter("vec_id % 100 = 0"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, weighted by how rare the words are."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
