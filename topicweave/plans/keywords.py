"""Words that stand out: per news item, per week, and words the dictionary lacks.

Jobs take ``(spark, data_dir)`` like those in :mod:`topicweave.plans.news`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicweave.plans.corpus import latest_crawls
from topicweave.session import cut_lineage, read_table, spread

# White space between the words of a news text: ASCII white space and the ideographic space.
WORD_SPACE = "[ \\t\\n\\x0B\\f\\r\\x{3000}]+"
# A word has a letter (Han characters are letters) or a decimal digit; other tokens are punctuation.
WORDLIKE = "[\\p{L}\\p{Nd}]"
# A word is common if at least one in so many items has it. However many items
# there are, they have at most this many times the words of an average item.
COMMON_IN = 1000


def spoken_words(text: Column | str) -> Column:
    """Lower-cased words of a news text in order, without tokens that are only punctuation."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), WORD_SPACE), lambda w: w.rlike(WORDLIKE))


def _first(ranked_by: list[Column], group: str, n: int) -> Column:
    """1-based rank within ``group``; Spark cuts each task's rows to ``n`` before the shuffle."""
    return F.row_number().over(Window.partitionBy(group).orderBy(*ranked_by)).cast("int")


def _counted_words(items: DataFrame) -> DataFrame:
    """``doc_id, word, tf``: how often each row of ``items`` has each word, counted within the row."""
    listed = items.select("doc_id", F.sort_array(spoken_words("text")).alias("words"))
    # Where the next word begins in the sorted list.
    begins = F.array_compact(F.transform("words", lambda w, i: F.when((i == 0) | (w != F.get("words", i - 1)), i)))
    places = listed.withColumn("begins", begins)

    def counted(begin: Column, k: Column) -> Column:
        end = F.coalesce(F.get("begins", k + 1), F.size("words"))
        return F.struct(F.get("words", begin).alias("word"), (end - begin).cast("bigint").alias("tf"))

    return places.select("doc_id", F.inline(F.transform("begins", counted)))


def extract_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """``doc_id, rank, word, tf, weight``: the ``n`` most characteristic words of every news item.

    An item is the latest crawl of its ``doc_id``. A word weighs ``tf`` times
    ln((N+1)/(df+1)) over all N items; ties go to the smaller word.
    """
    items = latest_crawls(spark, data_dir)
    n_items = read_table(spark, data_dir, "news_docs").agg(F.count_distinct("doc_id")).first()[0]
    # Both the weights and the document frequencies need these counts; texts are read for them once.
    counts = cut_lineage(_counted_words(items))
    df = cut_lineage(counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")))
    # Most counts are of the few common words; only those of rare words are shuffled to meet their frequencies.
    common = F.broadcast(df.where(F.col("df") * COMMON_IN >= n_items))
    rare = df.where(F.col("df") * COMMON_IN < n_items)
    both = counts.join(common, "word").unionByName(counts.join(common, "word", "left_anti").join(rare, "word"))
    idf = F.log(F.lit(n_items + 1.0) / (F.col("df") + 1.0))
    weighted = both.select("doc_id", "word", "tf", F.round(F.col("tf") * idf, 9).alias("weight"))
    rank = _first([F.col("weight").desc(), F.col("word").asc()], "doc_id", n)
    return weighted.withColumn("rank", rank).where(F.col("rank") <= n).select("doc_id", "rank", "word", "tf", "weight")


def trending_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """``week, rank, word, n_items, n_before, score``: words whose share of the news rose most against the week before.

    Weeks start on Monday. The score is the two-proportion z statistic of the
    items with the word, so a rise from one item to two does not beat a rise
    that many items carry. Weeks without news in the week before are left out.
    """
    items = latest_crawls(spark, data_dir).where(F.col("published_at").isNotNull())
    weekly = items.select(F.trunc(F.to_date("published_at"), "week").alias("week"), "text")
    words = weekly.select("week", F.explode(F.array_distinct(spoken_words("text"))).alias("word"))

    def with_week_before(counts: DataFrame, keys: list[str], now: str, before: str) -> DataFrame:
        """Every count twice: for its own week and as the past of the week after."""
        roles = F.array(
            F.struct(F.col("week"), F.col("n").alias(now), F.lit(0).cast("bigint").alias(before)),
            F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("bigint").alias(now), F.col("n").alias(before)),
        )
        both = counts.select(*[k for k in keys if k != "week"], F.inline(roles))
        return both.groupBy(*keys).agg(F.sum(now).alias(now), F.sum(before).alias(before))

    count = F.count(F.lit(1)).alias("n")
    per_word = with_week_before(words.groupBy("week", "word").agg(count), ["week", "word"], "n_items", "n_before")
    per_week = with_week_before(weekly.groupBy("week").agg(count), ["week"], "all_items", "all_before")
    both_weeks = per_week.where("all_items > 0 AND all_before > 0")

    now, before = F.col("n_items") / F.col("all_items"), F.col("n_before") / F.col("all_before")
    share = (F.col("n_items") + F.col("n_before")) / (F.col("all_items") + F.col("all_before"))
    spread = F.sqrt(share * (1 - share) * (1 / F.col("all_items") + 1 / F.col("all_before")))
    risen = per_word.join(both_weeks, "week").where(now > before).withColumn("score", F.round((now - before) / spread, 9))
    rank = _first([F.col("score").desc(), F.col("word").asc()], "week", n)
    ranked = risen.withColumn("rank", rank).where(F.col("rank") <= n)
    return ranked.select("week", "rank", "word", "n_items", "n_before", "score")


def _strings_in_context(chars: Column, longest: int) -> Column:
    """Every string of 1 to ``longest`` characters with the characters beside it ("" at either end)."""

    def at(i: Column) -> Column:
        return F.coalesce(F.get(chars, i), F.lit(""))

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size(chars) - 1),
            lambda p: F.transform(
                F.sequence(F.lit(1), F.least(F.lit(longest), F.size(chars) - p)),
                lambda size: F.struct(
                    F.array_join(F.slice(chars, p + 1, size), "").alias("word"),
                    at(p - 1).alias("before"),
                    at(p + size).alias("after"),
                ),
            ),
        )
    )


def discover_new_words(
    spark: SparkSession, data_dir: str, longest: int = 4, min_count: int = 5, min_cohesion: float = 4.0, min_freedom: float = 1.0
) -> DataFrame:
    """``word, n, cohesion, freedom``: strings in request texts that behave like words but are not in the lexicon.

    A word's characters keep together: it is far more frequent than its parts
    would make it by chance (``cohesion``, the least pointwise mutual
    information over its splits). And it stands in many places: the characters
    before and after it vary (``freedom``, the smaller of their entropies).
    """
    texts = spread(read_table(spark, data_dir, "news_requests").select("content")).select(
        F.explode(F.regexp_extract_all("content", F.lit("[\\x{4e00}-\\x{9fff}]+"), 0)).alias("run")
    )
    # The characters are a column of their own, so that a long run is split once and not at each of its places.
    split = texts.select(F.filter(F.split("run", ""), lambda c: c != "").alias("chars"))
    strings = split.select(F.inline(_strings_in_context(F.col("chars"), longest)))
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("before").alias("beside")),
        F.struct(F.lit(1).alias("side"), F.col("after").alias("beside")),
    )
    beside = strings.select("word", F.inline(sides)).groupBy("word", "side", "beside").agg(F.count(F.lit(1)).alias("c"))
    # The entropy of counts c with sum n is ln n - sum(c ln c) / n.
    first, c_ln_c = F.col("side") == 0, F.col("c") * F.log("c")
    counted = beside.groupBy("word").agg(
        F.sum(F.when(first, F.col("c"))).alias("n"),
        F.greatest(F.sum(F.when(first, c_ln_c)), F.sum(F.when(~first, c_ln_c))).alias("least_varied"),
    )
    known = cut_lineage(counted.select("word", "n", (F.log("n") - F.col("least_varied") / F.col("n")).alias("freedom")))
    total = known.where(F.length("word") == 1).agg(F.sum("n")).first()[0] or 0

    lexicon = read_table(spark, data_dir, "lexicon_words").select("word")
    free = known.where((F.length("word") > 1) & (F.col("n") >= min_count) & (F.col("freedom") >= min_freedom))
    splits = free.join(lexicon, "word", "left_anti").select(
        "*", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("cut")
    )
    parts = splits.select(
        "word", "n", "freedom", F.expr("left(word, cut)").alias("a"), F.expr("substring(word, cut + 1)").alias("b")
    )
    n_a, n_b = known.select(F.col("word").alias("a"), F.col("n").alias("n_a")), known.select(F.col("word").alias("b"), F.col("n").alias("n_b"))
    bound = F.log(F.col("n") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b").cast("double")))
    found = parts.join(n_a, "a").join(n_b, "b").groupBy("word", "n", "freedom").agg(F.min(bound).alias("cohesion"))
    return found.where(F.col("cohesion") >= min_cohesion).select("word", "n", "cohesion", "freedom")


# ---------------------------------------------------------------- result SQL
# DuckDB statements that return the same rows; the tests compare both.

_ITEM_WORDS = """
items AS (
  SELECT doc_id, any_value(text) AS text, any_value(published_at) AS published_at
  FROM (SELECT *, max(crawled_at) OVER (PARTITION BY doc_id) AS newest FROM news_docs)
  WHERE crawled_at = newest GROUP BY doc_id
),
words AS (
  SELECT doc_id, published_at, word
  FROM (SELECT doc_id, published_at,
               unnest(regexp_split_to_array(lower(coalesce(text, '')), '[ \\t\\n\\x0B\\f\\r\\x{3000}]+')) AS word FROM items)
  WHERE regexp_matches(word, '[\\p{L}\\p{Nd}]')
)
"""

KEYWORDS_SQL = f"""
WITH {_ITEM_WORDS},
tf AS (SELECT doc_id, word, count(*) AS tf FROM words GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
weighted AS (
  SELECT doc_id, word, tf, round(tf * ln(((SELECT count(*) FROM items) + 1.0) / (df + 1.0)), 9) AS weight
  FROM tf JOIN df USING (word)
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, word))::INTEGER AS rank, word, tf, weight
FROM weighted QUALIFY rank <= 10
"""

TRENDING_WORDS_SQL = f"""
WITH {_ITEM_WORDS},
totals AS (SELECT date_trunc('week', published_at)::DATE AS week, count(*) AS n FROM items WHERE published_at IS NOT NULL GROUP BY 1),
counts AS (
  SELECT date_trunc('week', published_at)::DATE AS week, word, count(DISTINCT doc_id) AS n
  FROM words WHERE published_at IS NOT NULL GROUP BY 1, 2
),
pairs AS (
  SELECT c.week, c.word, c.n AS d, coalesce(b.n, 0) AS p, t.n::DOUBLE AS dd, u.n::DOUBLE AS pp, (d + p) / (dd + pp) AS q
  FROM counts c JOIN totals t ON t.week = c.week JOIN totals u ON u.week = c.week - 7
  LEFT JOIN counts b ON b.week = c.week - 7 AND b.word = c.word
),
scored AS (
  SELECT week, word, d, p, round((d / dd - p / pp) / sqrt(q * (1 - q) * (1 / dd + 1 / pp)), 9) AS score
  FROM pairs WHERE d / dd > p / pp
)
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY score DESC, word))::INTEGER AS rank, word,
       d AS n_items, p AS n_before, score
FROM scored QUALIFY rank <= 20
"""

NEW_WORDS_SQL = """
WITH runs AS (
  SELECT row_number() OVER () AS id, run
  FROM (SELECT unnest(regexp_extract_all(content, '[\\x{4e00}-\\x{9fff}]+')) AS run FROM news_requests)
),
starts AS (SELECT id, run, unnest(range(1, length(run) + 1)) AS p FROM runs),
strings AS (
  SELECT substr(run, p, size) AS word,
         CASE WHEN p > 1 THEN substr(run, p - 1, 1) ELSE '' END AS before, substr(run, p + size, 1) AS after
  FROM starts, (SELECT unnest([1, 2, 3, 4]) AS size) WHERE p + size - 1 <= length(run)
),
counts AS (SELECT word, count(*) AS n, ln(2) * least(entropy(before), entropy(after)) AS freedom FROM strings GROUP BY word),
splits AS (
  SELECT w.word, w.n, w.freedom,
         ln(w.n::DOUBLE * (SELECT sum(n) FROM counts WHERE length(word) = 1) / (a.n::DOUBLE * b.n)) AS bound
  FROM counts w, (SELECT unnest([1, 2, 3]) AS cut) k, counts a, counts b
  WHERE w.n >= 5 AND cut < length(w.word) AND a.word = substr(w.word, 1, cut) AND b.word = substr(w.word, cut + 1)
    AND w.word NOT IN (SELECT word FROM lexicon_words)
)
SELECT word, n, min(bound) AS cohesion, freedom FROM splits GROUP BY word, n, freedom HAVING cohesion >= 4 AND freedom >= 1
"""
