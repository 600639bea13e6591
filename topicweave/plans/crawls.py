"""How news items change from crawl to crawl, and what the crawler has delivered when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicweave.operators.asof import with_current_version
from topicweave.plans.corpus import latest_crawls
from topicweave.plans.keywords import spoken_words
from topicweave.session import output_dir, read_table
from topicweave.streaming.messages import MESSAGE_ID


def message_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, offset, key, ts, crawled_at, tag, title``: the crawl that was current when each message was sent.

    A message names its news item by ``key``. Without an item, or before its
    first crawl, the last three columns are null.
    """
    messages = read_table(spark, data_dir, "message_log").select(*MESSAGE_ID, "key", "ts")
    crawls = read_table(spark, data_dir, "news_docs").select(F.col("doc_id").cast("string").alias("key"), "crawled_at", "tag", "title")
    found = with_current_version(messages, crawls, "key", "ts", "crawled_at", MESSAGE_ID)
    return found.select(*messages.columns, "version.*")


def vocabulary_sketches(items: DataFrame, precision: int = 13) -> DataFrame:
    """``source, month, words``: a sketch of the distinct words of each site's news per month, at most ``2^precision`` bytes.

    ``items`` has ``source``, ``published_at`` and ``text``. Sketches can be merged,
    so they answer for any months together without the texts.
    """
    month = F.trunc(F.to_date("published_at"), "month").alias("month")
    words = items.where("published_at IS NOT NULL").select("source", month, F.explode_outer(spoken_words("text")).alias("word"))
    return words.groupBy("source", "month").agg(F.hll_sketch_agg("word", F.lit(precision)).alias("words"))


def vocabulary_between(sketches: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """``source, n_words``: about how many different words each site used from one month to another, both included."""
    months = sketches.where(F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    return months.groupBy("source").agg(F.hll_sketch_estimate(F.hll_union_agg("words")).alias("n_words"))


def vocabulary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, month, n_words, n_words_so_far``: about how many different words each site used in a month, and up to its end.

    The sketches are kept as table ``vocabulary`` of this input's outputs, for
    :func:`vocabulary_between`.
    """
    path = output_dir(spark, data_dir, "vocabulary")
    vocabulary_sketches(latest_crawls(spark, data_dir)).write.mode("overwrite").parquet(path)
    so_far = Window.partitionBy("source").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spark.read.parquet(path).select(
        "source", "month", F.hll_sketch_estimate("words").alias("n_words"), F.hll_sketch_estimate(F.hll_union_agg("words").over(so_far)).alias("n_words_so_far")
    )


# DuckDB SQL that returns the same rows; the tests compare both.
MESSAGE_ITEM_VERSIONS_SQL = """
WITH messages AS (SELECT DISTINCT topic, partition, "offset", key, ts FROM message_log),
crawls AS (SELECT DISTINCT doc_id::VARCHAR AS key, crawled_at, tag, title FROM news_docs)
SELECT m.*, c.crawled_at, c.tag, c.title
FROM messages m LEFT JOIN crawls c
  ON c.key = m.key AND c.crawled_at = (SELECT max(crawled_at) FROM crawls l WHERE l.key = m.key AND l.crawled_at <= m.ts)
"""

# Exact counts; the sketches come close to them.
VOCABULARY_BY_SOURCE_SQL = """
WITH items AS (
  SELECT doc_id, any_value(text) AS text, any_value(source) AS source, any_value(published_at) AS published_at
  FROM (SELECT *, max(crawled_at) OVER (PARTITION BY doc_id) AS newest FROM news_docs)
  WHERE crawled_at = newest GROUP BY doc_id
),
months AS (SELECT DISTINCT source, date_trunc('month', published_at)::DATE AS month FROM items WHERE published_at IS NOT NULL),
words AS (
  SELECT source, date_trunc('month', published_at)::DATE AS month,
         unnest(list_distinct(regexp_split_to_array(lower(text), '[ \\t\\n\\x0B\\f\\r\\x{3000}]+'))) AS word
  FROM items WHERE published_at IS NOT NULL
)
SELECT m.source, m.month, count(DISTINCT word) FILTER (WHERE w.month = m.month) AS n_words, count(DISTINCT word) AS n_words_so_far
FROM months m LEFT JOIN words w ON w.source = m.source AND w.month <= m.month AND regexp_matches(word, '[\\p{L}\\p{Nd}]')
GROUP BY m.source, m.month
"""
