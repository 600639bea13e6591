"""Queries over the article store: tagged, scored documents with nested fields.

Documents have ``_id struct<oid>``, ``name``, ``age``, ``tag array<string>``
and ``score array<int>``; fields may be null or missing. The store is read
through :mod:`topicweave.sources.collection`, so the same queries run on the
file export or on a live collection connector.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from topicweave.functions.vectors import dense_vector
from topicweave.operators.ranking import global_rank
from topicweave.sources.collection import append_collection, read_collection
from topicweave.session import cut_lineage, fresh_dir


def articles(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """The article collection: the Parquet export in ``data_dir``, or another ``source``.

    ``source`` holds the arguments of :func:`read_collection`: ``fmt``, ``path``,
    ``options`` and ``schema``. Every query over documents takes it.
    """
    if source is None:
        source = {"path": f"{data_dir.rstrip('/')}/article_docs.parquet"}
    return read_collection(spark, **source)


def oid() -> Column:
    """The object id as its 24-hex-digit text."""
    return F.col("_id").getField("oid")


def has_tags(tag: str = "tag") -> Column:
    """True when the tag list is non-null and has at least one element ([""] counts)."""
    return F.coalesce(F.size(F.col(tag)) > 0, F.lit(False))


def first_score() -> Column:
    """First element of ``score``; null when the list is null or empty (never an error)."""
    return F.get(F.col("score"), 0)


def score_order() -> list[Column]:
    """First score descending with nulls last, then object id ascending (a total order)."""
    return [F.col("first_score").desc_nulls_last(), F.col("oid").asc()]


def collection_scan(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """Every document once with its nested fields unchanged."""
    return articles(spark, data_dir, source).select("_id", "name", "age", "tag", "score", "updated_at")


def tag_coverage(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """One row ``n_rows, n_tagged``: all documents and those with at least one tag."""
    return articles(spark, data_dir, source).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(has_tags()).alias("n_tagged")
    )


def sampled_tag_coverage(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int | None = None, source: dict | None = None) -> DataFrame:
    """``n_sampled, n_tagged`` over a Bernoulli sample of the documents (no replacement)."""
    sample = articles(spark, data_dir, source).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.agg(F.count(F.lit(1)).alias("n_sampled"), F.count_if(has_tags()).alias("n_tagged"))


def filter_nonempty_array(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """``oid, tag`` of the documents with at least one tag."""
    return articles(spark, data_dir, source).where(has_tags()).select(oid().alias("oid"), "tag")


def _scored(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    return articles(spark, data_dir, source).select(oid().alias("oid"), "name", first_score().alias("first_score"))


def sort_by_array_element(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """Every document ranked by its first score (highest first, nulls last, then oid)."""
    return global_rank(_scored(spark, data_dir, source), score_order()).select("rank", "oid", "name", "first_score")


def top_row(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """The document with the highest first score (ties to the smaller oid)."""
    return _scored(spark, data_dir, source).orderBy(*score_order()).limit(1)


def write_back_best(spark: SparkSession, data_dir: str, fmt: str = "parquet", target: str | None = None, options: dict | None = None, source: dict | None = None) -> DataFrame:
    """Append the top-scoring document, flattened, to a separate target collection and read it back.

    The source collection is only read. The top row is found with a top-1
    sort (no full ordering) and written straight from the executors.
    """
    path = target or fresh_dir(spark, "best_documents")
    append_collection(top_row(spark, data_dir, source), fmt, path, options)
    return read_collection(spark, fmt, path, options)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 20, source: dict | None = None) -> DataFrame:
    """The first ``n`` documents in object-id order: ``oid, name, tag``."""
    return articles(spark, data_dir, source).select(oid().alias("oid"), "name", "tag").orderBy("oid").limit(n)


def array_element(spark: SparkSession, data_dir: str, positions: tuple = (0, 3), source: dict | None = None) -> DataFrame:
    """``oid, first_score, fourth_score``: score elements 0 and 3, null when absent."""
    a, b = positions
    return articles(spark, data_dir, source).select(
        oid().alias("oid"), F.get("score", a).alias("first_score"), F.get("score", b).alias("fourth_score")
    )


def flatten_object_ids(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """``id, name``: the object id as a plain string key."""
    return articles(spark, data_dir, source).select(oid().alias("id"), "name")


def encode_documents(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """``oid, json``: name, age, tag and score as one JSON object, null fields omitted."""
    body = F.struct("name", "age", "tag", "score")
    return articles(spark, data_dir, source).select(oid().alias("oid"), F.to_json(body, {"ignoreNullFields": "true"}).alias("json"))


def join_strings(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """``oid, tags``: tags joined with "," and the whole string trimmed of spaces; null gives ""."""
    joined = F.coalesce(F.array_join("tag", ","), F.lit(""))
    return articles(spark, data_dir, source).select(oid().alias("oid"), F.trim(joined).alias("tags"))


def distinct_tags() -> Column:
    """A document's tags, each once, without regard to case and outer spaces."""
    return F.array_distinct(F.filter(F.transform("tag", lambda t: F.lower(F.trim(t))), lambda t: t != ""))


def tag_score_report(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """``tag, n_docs, n_scored, mean_score, best_oid``: per tag its documents, their average score and the best one.

    Tags count once per document, without regard to case and outer spaces. A
    document's average leaves out missing scores; ties for the best go to the smaller oid.
    """
    tags = distinct_tags()
    scores = F.filter("score", lambda s: s.isNotNull())
    mean = F.try_divide(F.aggregate(scores, F.lit(0.0), lambda a, s: a + s), F.size(scores))
    docs = articles(spark, data_dir, source).select(F.explode(tags).alias("tag"), mean.alias("mean"), oid().alias("oid"))
    best = F.min(F.when(F.col("mean").isNotNull(), F.struct((-F.col("mean")).alias("m"), "oid")))
    return docs.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count("mean").alias("n_scored"),
        F.avg("mean").alias("mean_score"),
        best.getField("oid").alias("best_oid"),
    )


def tag_rules(spark: SparkSession, data_dir: str, one_in: int = 200, min_docs: int = 2, source: dict | None = None) -> DataFrame:
    """``given, tag, n, support, confidence, lift``: tags that go together, and how strongly some suggest another.

    Sets of tags count if at least ``min_docs`` documents, and one in ``one_in`` of
    those with tags, carry all of them; each gives one row per tag in it. Frequent
    sets are grown from a shared prefix tree, so no other combinations are tried.
    """
    docs = articles(spark, data_dir, source).select(distinct_tags().alias("tags")).where(F.size("tags") > 0).persist()
    try:
        n_docs = docs.count()
        least = max(min_docs, -(-n_docs // one_in))
        # Half a document below the limit, so that rounding can't move it.
        model = FPGrowth(itemsCol="tags", minSupport=min(1.0, (least - 0.5) / max(n_docs, 1)), minConfidence=0.0).fit(docs)
        rules = cut_lineage(model.associationRules)
    finally:
        docs.unpersist()
    return rules.select(
        F.array_sort("antecedent").alias("given"),
        F.col("consequent")[0].alias("tag"),
        F.round(F.col("support") * n_docs).cast("bigint").alias("n"),
        "support",
        "confidence",
        "lift",
    )


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    """Names in lower case and without accents."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn"))


def match_author_names(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """``name_a, name_b, distance, n_a, n_b``: author names that are probably spellings of the same name.

    Their distance is 0 if they differ in case and accents only, and 1 if one
    further character is replaced, missing or added. Names are not compared with
    all others: two that differ in one character are equal once the character at
    that place is taken out of both, or out of the longer one.
    """
    names = articles(spark, data_dir, source).where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    folded = cut_lineage(names.withColumn("folded", _folded("name")))
    forms = folded.select("folded").distinct()
    without = F.transform(
        F.sequence(F.lit(1), F.length("folded")),
        lambda i: F.struct(i.alias("place"), F.concat(F.substring("folded", F.lit(1), i - 1), F.substring("folded", i + 1, F.length("folded"))).alias("rest")),
    )
    shorter = cut_lineage(forms.where("folded != ''").select("folded", F.inline(without)))
    # All sides grow with the names, so none is sent whole to every task.
    one, other = shorter.select(F.col("folded").alias("a"), "place", "rest"), shorter.select(F.col("folded").alias("b"), "place", "rest")
    replaced = one.join(other.hint("merge"), ["place", "rest"]).where("a < b").select("a", "b")
    added = shorter.select(F.col("folded").alias("b"), F.col("rest").alias("a")).distinct().join(forms.select(F.col("folded").alias("a")).hint("merge"), "a").select("a", "b")
    pairs = replaced.unionByName(added).withColumn("distance", F.lit(1)).unionByName(forms.select(F.col("folded").alias("a"), F.col("folded").alias("b"), F.lit(0).alias("distance")))

    first, second = (folded.select(F.col("folded").alias(k), F.struct("name", "n").alias(f"name_{k}")) for k in "ab")
    both = pairs.join(first.hint("merge"), "a").join(second.hint("merge"), "b").where((F.col("distance") == 1) | (F.col("name_a.name") < F.col("name_b.name")))
    low, high = F.least("name_a", "name_b"), F.greatest("name_a", "name_b")
    return both.select(low["name"].alias("name_a"), high["name"].alias("name_b"), "distance", low["n"].alias("n_a"), high["n"].alias("n_b"))


def flat_documents(df: DataFrame) -> DataFrame:
    """``oid, name, age, tag, score``: documents with the object id flattened to text."""
    return df.select(oid().alias("oid"), "name", "age", "tag", "score")


def collection_append(spark: SparkSession, data_dir: str, fmt: str = "parquet", target: str | None = None, options: dict | None = None, source: dict | None = None) -> DataFrame:
    """Append every document twice to an empty target collection and read the target back."""
    path = target or fresh_dir(spark, "appended_documents")
    docs = flat_documents(articles(spark, data_dir, source))
    append_collection(docs, fmt, path, options)
    append_collection(docs, fmt, path, options)
    return read_collection(spark, fmt, path, options)


def dense_vectors(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """``oid, features``: the score list as a dense vector ([] gives size 0, null stays null)."""
    return articles(spark, data_dir, source).select(oid().alias("oid"), dense_vector(F.col("score")).alias("features"))


def flat_json_documents(df: DataFrame) -> DataFrame:
    """``oid, name, age, tag, score`` of documents read from JSON lines with an inferred schema."""
    cols = set(df.columns)

    def field(name: str, dtype: str):
        return (F.col(name) if name in cols else F.lit(None).cast(dtype)).alias(name)

    return df.select(
        F.col("_id").getField("oid").alias("oid"),
        field("name", "string"),
        field("age", "bigint"),
        field("tag", "array<string>"),
        field("score", "array<bigint>"),
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the queries above return; the tests compare both.

TAG_COVERAGE_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE len(tag) > 0)::BIGINT AS n_tagged FROM article_docs
"""

TAGGED_DOCUMENTS_SQL = "SELECT _id.oid AS oid, tag FROM article_docs WHERE len(tag) > 0"

_SCORED = "SELECT _id.oid AS oid, name, score[1] AS first_score FROM article_docs"

DOCUMENTS_BY_FIRST_SCORE_SQL = f"""
SELECT (row_number() OVER (ORDER BY first_score DESC NULLS LAST, oid))::BIGINT AS rank, oid, name, first_score
FROM ({_SCORED}) s
"""

TOP_DOCUMENT_SQL = f"SELECT oid, name, first_score FROM ({_SCORED}) s ORDER BY first_score DESC NULLS LAST, oid LIMIT 1"

FIRST_20_BY_OID_SQL = "SELECT _id.oid AS oid, name, tag FROM article_docs ORDER BY oid LIMIT 20"

SCORE_ELEMENTS_SQL = "SELECT _id.oid AS oid, score[1] AS first_score, score[4] AS fourth_score FROM article_docs"

OBJECT_ID_KEYS_SQL = "SELECT _id.oid AS id, name FROM article_docs"

JOINED_TAGS_SQL = "SELECT _id.oid AS oid, trim(coalesce(array_to_string(tag, ','), '')) AS tags FROM article_docs"

COLLECTION_SQL = "SELECT _id, name, age, tag, score, updated_at FROM article_docs"

DOUBLED_COLLECTION_SQL = """
SELECT _id.oid AS oid, name, age, tag, score FROM article_docs
UNION ALL
SELECT _id.oid AS oid, name, age, tag, score FROM article_docs
"""

ENCODED_DOCUMENTS_SQL = """
SELECT _id.oid AS oid,
       '{' || array_to_string(list_filter([
           CASE WHEN name IS NOT NULL THEN '"name":' || to_json(name) END,
           CASE WHEN age IS NOT NULL THEN '"age":' || to_json(age) END,
           CASE WHEN tag IS NOT NULL THEN '"tag":' || to_json(tag) END,
           CASE WHEN score IS NOT NULL THEN '"score":' || to_json(score) END
       ], lambda x: x IS NOT NULL), ',') || '}' AS json
FROM article_docs
"""

TAG_SCORES_SQL = """
WITH docs AS (
  SELECT _id.oid AS oid, list_avg(score) AS mean,
         unnest(list_distinct(list_filter(list_transform(tag, lambda t: lower(trim(t))), lambda t: t <> ''))) AS tag
  FROM article_docs
)
SELECT tag, count(*) AS n_docs, count(mean) AS n_scored, avg(mean) AS mean_score,
       first(oid ORDER BY mean DESC, oid) FILTER (WHERE mean IS NOT NULL) AS best_oid
FROM docs GROUP BY tag
"""
