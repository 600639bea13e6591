"""Everyday queries over the segmented news corpus (``news_docs``).

Counting, filtering on label codes, sampling, projections, SQL over views,
word counts and CSV round trips. Each function takes the SparkSession and the
folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicweave.functions.labels import label_code, label_value
from topicweave.functions.text import text_words
from topicweave.operators.counting import top_words, word_counts
from topicweave.session import output_dir, read_table
from topicweave.sources import files

DOC_KEY = ["doc_id", "crawled_at"]


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_docs")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n``: corpus rows as read, repeats included."""
    return corpus(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, n``: rows per source site (partial counts before the shuffle absorb the big sites)."""
    return corpus(spark, data_dir).groupBy("source").agg(F.count(F.lit(1)).alias("n"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, label, source, n_chars``: picked, renamed and derived columns."""
    return corpus(spark, data_dir).select(
        "doc_id", F.col("tag").alias("label"), "source", F.char_length("text").cast("int").alias("n_chars")
    )


def cast_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, crawled_at, tag, label, code``: text labels read as numbers (null when not a number)."""
    # Rows with equal keys are copies, so the narrow (key, tag) rows are
    # de-duplicated whole, by hash aggregation.
    docs = corpus(spark, data_dir).select(*DOC_KEY, "tag").distinct()
    out = docs.select(*DOC_KEY, "tag", label_value("tag").alias("label"), label_code("tag").alias("code"))
    # Spark reports this count with the result's own run.
    return out.observe("cast_labels", F.count_if(F.col("label").isNull()).alias("non_numeric"))


def filter_equals(spark: SparkSession, data_dir: str, code: float = 3.0) -> DataFrame:
    """Corpus rows whose numeric tag equals ``code``: ``doc_id, tag, text``."""
    return corpus(spark, data_dir).where(label_value("tag") == F.lit(float(code))).select("doc_id", "tag", "text")


def filter_any_of(spark: SparkSession, data_dir: str, codes: tuple = (1.0, 2.0)) -> DataFrame:
    """Corpus rows whose numeric tag is one of ``codes``: ``doc_id, tag, text``."""
    return corpus(spark, data_dir).where(label_value("tag").isin([float(c) for c in codes])).select(
        "doc_id", "tag", "text"
    )


def union_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows as ``(id, tag, text)`` followed by every request as ``(id, id, content)``."""
    docs = corpus(spark, data_dir).select(F.col("doc_id").cast("string").alias("id"), "tag", "text")
    reqs = read_table(spark, data_dir, "news_requests").select(
        "id", F.col("id").alias("tag"), F.col("content").alias("text")
    )
    return docs.unionByName(reqs)


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int | None = None) -> DataFrame:
    """A Bernoulli sample of the corpus rows, without replacement."""
    return corpus(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "doc_id", "tag", "text", "title", "source", "published_at", "crawled_at"
    )


def keyed_sample_threshold(fraction: float) -> int:
    """Threshold on the first 32 bits of the MD5 digest for a sample of ``fraction`` (rounded up)."""
    import math

    return int(math.ceil(fraction * 2**32))


def key_hash(key: str) -> Column:
    """The first 32 bits of the MD5 digest of a key written in decimal."""
    return F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("bigint")


def in_keyed_sample(key: str, fraction: float) -> Column:
    """True for the keys of a repeatable sample: those whose :func:`key_hash` falls below ``fraction * 2^32``."""
    return F.coalesce(key_hash(key) < F.lit(keyed_sample_threshold(fraction)), F.lit(False))


def sample_rows_keyed(spark: SparkSession, data_dir: str, fraction: float = 0.3) -> DataFrame:
    """A repeatable sample keyed on ``doc_id``: all rows of a document are kept or dropped together.

    The result does not depend on partitioning or on the run.
    """
    return corpus(spark, data_dir).where(in_keyed_sample("doc_id", fraction)).select(
        "doc_id", "tag", "text", "source", "crawled_at"
    )


# Corpus rows per label name. A tag counts as a code when, trimmed of ASCII
# spaces, it is one or more ASCII digits; rows without a code or without a
# tag name fall into the null-name group.
ROWS_PER_LABEL_NAME_SQL = """
SELECT t.name AS name, count(*) AS n
FROM (
  SELECT CASE WHEN trim(tag) RLIKE '^[0-9]+\\\\z' THEN try_cast(trim(tag) AS INT) END AS code
  FROM news_docs
) d
LEFT JOIN tag_names t ON d.code = t._id
GROUP BY t.name
HAVING count(*) >= :min_n
"""


def sql_over_views(spark: SparkSession, data_dir: str, min_n: int = 1) -> DataFrame:
    """``name, n``: corpus rows per label name, answered by one parameterised SQL statement."""
    corpus(spark, data_dir).createOrReplaceTempView("news_docs")
    read_table(spark, data_dir, "tag_names").createOrReplaceTempView("tag_names")
    return spark.sql(ROWS_PER_LABEL_NAME_SQL, args={"min_n": min_n})


def latest_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest crawl of every news item: one row per ``doc_id`` (its greatest ``crawled_at``).

    The newest row of each item is chosen among ids, times and row numbers
    alone, with partial aggregation. Whole texts are shuffled at most once, by a
    key that no two rows share, so neither a very frequent item nor a row with
    very many copies ends up in one task.
    """
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    docs = corpus(spark, data_dir).select(
        "doc_id", "crawled_at", "tag", "text", "title", "source", "published_at", row.alias("row")
    )
    newest = docs.groupBy("doc_id").agg(F.max_by("row", "crawled_at").alias("row"))
    return docs.join(newest, ["doc_id", "row"], "left_semi").drop("row")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, crawled_at, pos, word``: words of every row (lines split at breaks, words at spaces)."""
    return corpus(spark, data_dir).select(*DOC_KEY, F.posexplode(text_words("text")).alias("pos", "word")).select(
        *DOC_KEY, F.col("pos").cast("int").alias("pos"), "word"
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n``: occurrences of every distinct word, case preserved."""
    return word_counts(corpus(spark, data_dir), "text")


def sort_by_frequency(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """``rank, word, n``: the ``n`` most frequent words (ties by word)."""
    return top_words(word_counts(corpus(spark, data_dir), "text"), n)


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save word counts as ``(word,count)`` text lines and read the files back as ``line``."""
    from topicweave.operators.counting import count_lines

    path = output_dir(spark, data_dir, "word_counts_text")
    files.write_lines(count_lines(word_counts(corpus(spark, data_dir), "text")), path)
    return files.read_lines(spark, path).select(F.col("value").alias("line"))


def count_words_in_files(spark: SparkSession, path: str, literal: str = "") -> DataFrame:
    """``value``: a ``(word,count)`` line per word in those lines of the text files at ``path`` that contain ``literal``."""
    from topicweave.operators.counting import count_lines, filtered_word_count

    return count_lines(filtered_word_count(files.read_lines(spark, path), literal))


def _corpus_csv(spark: SparkSession, data_dir: str) -> str:
    path = output_dir(spark, data_dir, "corpus_csv")
    files.write_csv(corpus(spark, data_dir).select(F.col("doc_id").cast("string"), "tag", "text"), path)
    return path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as CSV with a header, then read it back with every column a string."""
    return files.read_csv(spark, _corpus_csv(spark, data_dir))


CORPUS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as CSV, then read it back under a declared schema (header skipped)."""
    return files.read_csv(spark, _corpus_csv(spark, data_dir), CORPUS_CSV_SCHEMA)


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the queries above return; the tests compare both.

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM news_docs"

ROWS_PER_SOURCE_SQL = "SELECT source, count(*)::BIGINT AS n FROM news_docs GROUP BY source"

PROJECTED_COLUMNS_SQL = """
SELECT doc_id, tag AS label, source, length(text)::INTEGER AS n_chars FROM news_docs
"""

NUMERIC_LABELS_SQL = """
WITH d AS (SELECT DISTINCT doc_id, crawled_at, tag FROM news_docs),
t AS (SELECT *, regexp_replace(tag, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS s FROM d),
v AS (
  SELECT doc_id, crawled_at, tag,
         CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(s AS DOUBLE) END AS label
  FROM t
)
SELECT doc_id, crawled_at, tag, label,
       CASE WHEN label IS NOT NULL AND abs(label) < 2147483648 THEN trunc(label)::INTEGER END AS code
FROM v
"""

_NUMERIC_TAG = """CASE WHEN regexp_full_match(regexp_replace(tag, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
  '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  THEN TRY_CAST(regexp_replace(tag, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS DOUBLE) END"""

LABEL_THREE_ROWS_SQL = f"SELECT doc_id, tag, text FROM news_docs WHERE {_NUMERIC_TAG} = 3.0"

LABEL_ONE_OR_TWO_ROWS_SQL = f"SELECT doc_id, tag, text FROM news_docs WHERE {_NUMERIC_TAG} IN (1.0, 2.0)"

CORPUS_WITH_REQUESTS_SQL = """
SELECT CAST(doc_id AS VARCHAR) AS id, tag, text FROM news_docs
UNION ALL
SELECT id, id AS tag, content AS text FROM news_requests
"""

KEYED_SAMPLE_SQL = """
SELECT doc_id, tag, text, source, crawled_at FROM news_docs
WHERE ('0x' || substr(md5(CAST(doc_id AS VARCHAR)), 1, 8))::UBIGINT < 1288490189
"""

ROWS_PER_LABEL_NAME_ORACLE_SQL = """
SELECT t.name AS name, count(*)::BIGINT AS n
FROM (SELECT CASE WHEN regexp_full_match(trim(tag), '[0-9]+') THEN TRY_CAST(trim(tag) AS INTEGER) END AS code
      FROM news_docs) d
LEFT JOIN tag_names t ON d.code = t._id
GROUP BY t.name
"""

_WORDS = """list_filter(string_split_regex(text, '\\r\\n|\\r|\\n| '), lambda w: w <> '')"""

CORPUS_WORDS_SQL = f"""
SELECT doc_id, crawled_at, (pos - 1)::INTEGER AS pos, words[pos] AS word
FROM (SELECT doc_id, crawled_at, {_WORDS} AS words FROM news_docs) d,
     LATERAL (SELECT unnest(generate_series(1, len(words))) AS pos) p
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_WORDS}) AS word FROM news_docs)
GROUP BY word
"""

TOP_100_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM ({WORD_COUNTS_SQL}) c
ORDER BY n DESC, word
LIMIT 100
"""

WORD_COUNT_LINES_SQL = f"SELECT '(' || word || ',' || n || ')' AS line FROM ({WORD_COUNTS_SQL}) c"

LATEST_CRAWLS_SQL = """
SELECT DISTINCT d.doc_id, d.crawled_at, d.tag, d.text, d.title, d.source, d.published_at
FROM news_docs d
JOIN (SELECT doc_id, max(crawled_at) AS newest FROM news_docs GROUP BY doc_id) l
  ON d.doc_id = l.doc_id AND d.crawled_at = l.newest
"""

CORPUS_AS_TEXT_SQL = "SELECT CAST(doc_id AS VARCHAR) AS doc_id, tag, text FROM news_docs"

CORPUS_TYPED_SQL = "SELECT doc_id, tag, text FROM news_docs"
