"""Group the spellings of a word: find words that differ by one letter, and which of them is the usual form.

Words are compared by asymmetric chunks. One word gives its first and its last half
as two chunks that don't overlap. The other gives its positional grams of the same
size. One edit can't touch both chunks, so one of them stands in the other word too,
shifted by at most one place: at its start, or as far from its end as before. Only
grams at these places are made. Pairs that share a chunk are then checked by their
edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicweave.llm.tables import stored

# In Latin-1 a character is a byte. Lower-cases A-Z, keeps a-z and U+00C0 to U+00FF, and blanks all others.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
# A task passes its counts on when it holds so many different words.
HELD_WORDS = 200_000


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of Latin letters of a text in Latin-1, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counts = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(letter_runs(text.as_py()))
            if len(counts) > HELD_WORDS:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: how often each word of at least ``min_length`` letters occurs in the texts, if ``min_count`` times or more.

    Null and empty texts have no words. Repeated documents count each; columns other than ``text`` are ignored.
    """
    counts = docs.select("text").mapInArrow(_counted, "word string, n long").filter(F.length("word") >= min_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def near_words(counts: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words that differ by one inserted, deleted or replaced letter, both ways round."""
    size = F.length("word")

    def halves(of: Column) -> Column:
        """The first and the last ``of div 2`` letters of a word, for comparison with words of ``of`` letters."""
        half = F.floor(of / 2).cast("int")
        first, last = F.substring("word", F.lit(1), half), F.substring("word", size - half + 1, half)
        return F.array(*[F.struct(of.alias("size"), F.lit(i).alias("end"), part.alias("chunk")) for i, part in enumerate((first, last))])

    chunks = counts.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.inline(halves(size)))
    # Pairs are found from their shorter word, or the lesser of two of the same length.
    grams = counts.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.inline(F.concat(halves(size), halves(size - 1))))
    grams = grams.select("b", "b_n", *[F.col(c).alias(f"b_{c}") for c in ("size", "end", "chunk")])
    half = F.floor(F.col("size") / 2).cast("int")
    # A pair that shares both chunks is taken by the first.
    once = (F.col("end") == 0) | (F.substring("a", F.lit(1), half) != F.substring("b", F.lit(1), half))
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    on = [F.col(c) == F.col(f"b_{c}") for c in ("size", "end", "chunk")]
    pairs = chunks.join(grams, [*on, ordered, once, F.levenshtein("a", "b", 1) == 1])
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following the forms from each word ends. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(roots.join(further, "root", "left"), "spelling_roots")
        roots = step.select("word", F.coalesce("further", "root").alias("root"))
        if step.filter("further IS NOT NULL").isEmpty():
            return roots


def usual_forms(counts: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: each word's usual form.

    ``counts`` has distinct words (``word``) and how often they occur (``n``). ``form``
    is the most frequent word that differs by one letter, if it occurs at least ``times``
    as often; equal counts go to the first in code-point order. ``root`` is where following
    the forms ends: the word itself if it has none. ``n_near`` is the number of words that
    differ by one letter. An empty table gives no rows.
    """
    counts = stored(counts.select("word", "n"), "word_counts")
    near = stored(near_words(counts), "near_words")
    # The least pair of (-count, word) is the most frequent word, and the first of several.
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    found = counts.join(best, "word", "left")
    usual = F.col("form_n") >= times * F.col("n")
    found = stored(found.withColumns({"form": F.when(usual, F.col("form")), "form_n": F.when(usual, F.col("form_n"))}), "spelling_forms")
    found = found.join(_roots(found.filter("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
