"""Word and value counts.

Counts are grouped aggregates: each task counts its own rows first (partial
aggregation), so a very frequent word or value costs one row per task in the
shuffle, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicweave.functions.text import space_words, text_words


def word_counts(df: DataFrame, text_col: str = "text", split_lines: bool = True) -> DataFrame:
    """``word, n``: occurrences of every distinct word (exact code points, case kept)."""
    words = text_words(text_col) if split_lines else space_words(text_col)
    return df.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """``rank, word, n``: the ``n`` most frequent words, ties by word; a top-n sort, not a full one."""
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(n)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "word", "n"
    )


def _rank_window():
    from pyspark.sql import Window

    # Applied to at most n rows after the limit.
    return Window.orderBy(F.col("n").desc(), F.col("word").asc())


def count_lines(counts: DataFrame) -> DataFrame:
    """``value``: one ``(word,count)`` text line per counted word."""
    return counts.select(F.concat(F.lit("("), "word", F.lit(","), F.col("n").cast("string"), F.lit(")")).alias("value"))


def filtered_word_count(lines_df: DataFrame, literal: str, line_col: str = "value") -> DataFrame:
    """``word, n`` over the lines containing ``literal`` (case-sensitive), words split at single spaces."""
    kept = lines_df.where(F.col(line_col).contains(literal))
    return kept.select(F.explode(space_words(line_col)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
