"""Delete repeated runs of lines with a suffix array over line ids.

Each text is a sequence of line ids. The suffixes that start at its lines are
ranked by prefix doubling: ranks by the first line come from the sorted ids, and
ranks by twice as many lines from the sorted pairs of two ranks. Suffixes of
equal rank stand together in the suffix array and have at least that many lines
in common, so each such stretch is an interval of common prefixes.

Suffixes whose rank is their own have no copy. They leave after each doubling,
and only lines that occur again are ever ranked. Doubling ends at ``min_lines``:
a longer repeated run is a chain of intervals of that length, and ordering its
suffixes any further would not change which lines go.

A short line alone, such as a bracket or a heading, may well stand in many
texts. A long line that occurs again is a copied paragraph, and a text of one
line that occurs again is a copied text: these go without a second line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicweave.llm.tables import ordered_id, stored
from topicweave.operators.ranking import global_rank

# Bytes from which a line is long: some 17 English words, or 33 Chinese characters.
LONG_LINE = 100
# A document is named by its id, a hash of its text, and a number if it has no id.
_DOC = ["doc", "fp", "copy"]


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that name a document."""
    has_id = F.col("doc_id").isNotNull()
    unnamed = stored(docs.filter(~has_id).withColumn("copy", F.monotonically_increasing_id() + 1), "documents_without_id")
    named = docs.filter(has_id).withColumn("copy", F.lit(0).cast("long")).unionByName(unnamed)
    return named.withColumns({"doc": ordered_id(docs), "fp": F.xxhash64(F.coalesce("text", F.lit("")))})


def _ranked(suffixes: DataFrame, *names: str) -> DataFrame:
    """Replace the columns ``names`` by ``rank``, their place in sorted order. Suffixes without a copy leave."""
    names = list(names)
    shared = suffixes.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    ranks = global_rank(shared, [F.col(n) for n in names])
    return stored(suffixes.join(ranks, names).drop(*names), "suffix_ranks")


def line_ranks(docs: DataFrame, long_line: int) -> DataFrame:
    """(doc, fp, copy, line, single, rank): the lines that occur more than once. ``single`` ones are long or a whole text."""
    filled = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    lines = docs.select(*_DOC, "text").distinct().select(*_DOC, (F.size(filled) == 1).alias("whole"), F.posexplode(filled).alias("line", "text"))
    single = F.col("whole") | (F.octet_length("text") >= long_line)
    # Two independent 64-bit hashes are a line's id.
    return _ranked(lines.select(*_DOC, "line", single.alias("single"), F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")), "a", "b")


def run_ranks(lines: DataFrame, min_lines: int) -> DataFrame:
    """(doc, fp, copy, line, rank): the lines where a run of ``min_lines`` lines starts that starts elsewhere too.

    ``lines`` has the ranks of single lines. Equal runs have equal ranks, and
    ranks follow the order of the suffix array.
    """
    ranks, length = lines.select(*_DOC, "line", "rank"), 1
    while length < min_lines:
        step = min(length, min_lines - length)
        after = ranks.select(*_DOC, (F.col("line") - step).alias("line"), F.col("rank").alias("next"))
        ranks = _ranked(ranks.withColumnRenamed("rank", "first").join(after, [*_DOC, "line"]), "first", "next")
        length += step
    return ranks


def _last(found: Column) -> Column:
    return F.try_element_at(found, F.lit(-1))


def _later(ranks: DataFrame, length: int, goes: Column | None = None) -> DataFrame:
    """(doc, fp, copy, span): the places of runs of ``length`` lines that an earlier place has, if ``goes`` holds for them."""
    goes = F.lit(True) if goes is None else goes
    # Stored, so that Spark can split the rows of a very frequent run between tasks when it joins them.
    first = ranks.groupBy("rank").agg(F.min(F.struct(*_DOC, "line")).alias("first"), F.max(goes).alias("any")).filter("any")
    first = stored(first, "first_places")
    later = ranks.filter(goes).join(first, "rank").filter(F.struct(*_DOC, "line") != F.col("first"))
    return later.select(*_DOC, F.struct(F.col("line").alias("start"), (F.col("line") + length).alias("end")).alias("span"))


def without_repeated_lines(docs: DataFrame, min_lines: int = 2, long_line: int = LONG_LINE) -> DataFrame:
    """Each document without the runs of lines that an earlier place has already.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A run is at
    least ``min_lines`` lines in a row, not counting blank ones, which always
    stay; one line is enough if it has ``long_line`` bytes or is all of its text.
    Earlier means a smaller ``doc_id``, or further up in the same text.
    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed`` (lines
    that are not blank), ``runs`` (the removed runs as spans of such lines) and
    ``text``, the kept lines.

    A null text has no lines and stays null; a null ``doc_id`` comes before all
    others, which may be of any type. Rows with the same id and text are one
    document given twice, and get the same result; rows without an id are
    documents of their own. An empty table gives an empty result.
    """
    docs = _named(docs.select("doc_id", "text"))
    lines = line_ranks(docs, long_line)
    later = _later(run_ranks(lines, min_lines), min_lines).unionByName(_later(lines, 1, F.col("single")))
    spans = later.groupBy(*_DOC).agg(F.array_sort(F.collect_set("span")).alias("spans"))
    span = "struct<start:int,end:int>"
    # Runs that touch or overlap become one.
    runs = F.aggregate(
        "spans",
        F.expr(f"CAST(array() AS array<{span}>)"),
        lambda found, s: F.when(
            (F.size(found) > 0) & (_last(found)["end"] >= s["start"]),
            F.concat(
                F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))),
                F.array(F.struct(_last(found)["start"].alias("start"), F.greatest(_last(found)["end"], s["end"]).alias("end")).cast(span)),
            ),
        ).otherwise(F.concat(found, F.array(s.cast(span)))),
    )
    runs = spans.select(*_DOC, runs.alias("runs"))
    rows = docs.join(runs, _DOC, "left")
    rows = rows.withColumn("runs", F.coalesce("runs", F.expr(f"CAST(array() AS array<{span}>)")))
    filled = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.trim(x) != "")
    # Each line with the number of lines before it that are not blank.
    numbered = F.aggregate(
        F.split("text", "\n"),
        F.struct(F.lit(0).alias("n"), F.expr("CAST(array() AS array<string>)").alias("kept")),
        lambda s, x: F.when(F.trim(x) == "", F.struct(s["n"].alias("n"), F.concat(s["kept"], F.array(x)).alias("kept"))).otherwise(
            F.struct(
                (s["n"] + 1).alias("n"),
                F.when(F.exists("runs", lambda r: (r["start"] <= s["n"]) & (s["n"] < r["end"])), s["kept"])
                .otherwise(F.concat(s["kept"], F.array(x)))
                .alias("kept"),
            )
        ),
        lambda s: F.array_join(s["kept"], "\n"),
    )
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    return rows.select(
        "doc_id",
        F.size(filled).cast("long").alias("n_lines"),
        removed.cast("long").alias("n_removed"),
        "runs",
        F.when(F.size("runs") == 0, F.col("text")).otherwise(numbered).alias("text"),
    )
