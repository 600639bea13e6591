"""Remove word passages that occur more than once, by level-wise doubling.

A passage counts when ``window`` consecutive words of one text also start
anywhere else. Most windows are unique, and most of those already differ in a
few words. So short windows are compared first; only where a short window is
repeated, windows of twice its length are compared, up to the full length.

At a length L below the full one, not every window is compared: of the
``window - L + 1`` windows of that length inside a full window, the one with the
smallest hash stands for it. Equal full windows choose equal ones, so no repeat
is lost, and few rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from topicweave.llm.spans import Words, mixed
from topicweave.llm.tables import stored_by_key

FIRST_LENGTH = 9
# Window hashes gathered before they are handed back to Spark.
FLUSH = 400_000


def lengths(window: int, first: int = FIRST_LENGTH) -> list[int]:
    """The compared lengths: ``first``, doubled until ``window`` is reached."""
    found = [min(first, window)]
    while found[-1] < window:
        found.append(min(2 * found[-1], window))
    return found


def chosen(words: Words, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every full window the start of the ``length``-word window that stands for it; and all hashes."""
    h = words.hashes(length)
    span = window - length + 1
    if words.n < window:
        return np.empty(0, np.int64), h
    if span == 1:
        return np.arange(len(h)), h
    return np.lib.stride_tricks.sliding_window_view(h, span).argmin(axis=1) + np.arange(len(h) - span + 1), h


def _compared(length: int, before: int | None, window: int) -> Callable:
    """Arrow function: the hashes to compare at ``length`` where the length ``before`` found repeats.

    A hash that a batch holds more than once is known to be repeated. Its rows
    are marked ``known`` and spread out, and a single row without ``doc``
    speaks for them to other batches, so a passage that very many texts share
    stays small where hashes meet.
    """

    def rows(keys: list, docs: list, ats: list) -> pa.RecordBatch:
        key, doc, at = np.concatenate(keys), np.concatenate(docs), np.concatenate(ats)
        order = np.argsort(key, kind="stable")
        s = key[order]
        again = np.zeros(len(s), bool)
        again[1:] = s[1:] == s[:-1]
        first = ~again
        again[:-1] |= again[1:]
        known = np.zeros(len(s), bool)
        known[order] = again
        speakers = s[first & again]
        key = np.where(known, mixed(doc.view(np.uint64) ^ mixed(at.view(np.uint64))), key)
        n, m = len(key), len(speakers)
        return pa.record_batch(
            {
                "key": np.concatenate((key, speakers)).view(np.int64),
                "doc": pa.array(np.concatenate((doc, np.zeros(m, np.int64))), mask=np.arange(n + m) >= n),
                "at": np.concatenate((at, np.zeros(m, np.int64))),
                "known": np.concatenate((known, np.zeros(m, bool))),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, ats, held = [], [], [], 0
        for batch in batches:
            repeats = batch.column("repeats") if before else None
            texts = batch.column("text").cast(pa.binary())
            for i, (doc, fp) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("fp").to_pylist())):
                found = texts[i].as_py().split()
                if len(found) < window:
                    continue
                words = Words(found)
                at, h = chosen(words, length, window)
                if before:
                    alive = np.zeros(words.n, bool)
                    alive[np.asarray(repeats[i].as_py())] = True
                    at = at[alive[chosen(words, before, window)[0]]]
                at = np.unique(at)
                keys.append(h[at])
                docs.append(np.full(len(at), doc, np.int64))
                ats.append((np.int64(fp) << np.int64(32)) | at)
                held += len(at)
                if held >= FLUSH:
                    yield rows(keys, docs, ats)
                    keys, docs, ats, held = [], [], [], 0
        if held:
            yield rows(keys, docs, ats)

    return run


def _repeats(texts: DataFrame, length: int, before: int | None, window: int) -> DataFrame:
    """(doc, fp, repeats): the starts of the compared windows that occur more than once."""
    compared = texts.mapInArrow(_compared(length, before, window), "key long, doc long, at long, known boolean")
    seen = F.count(F.lit(1)).over(Window.partitionBy("key", "known"))
    return (
        compared.withColumn("seen", seen)
        .filter("doc IS NOT NULL AND (known OR seen > 1)")
        .select("doc", F.shiftright("at", 32).cast("int").alias("fp"), F.col("at").bitwiseAND(0xFFFFFFFF).cast("int").alias("start"))
        .groupBy("doc", "fp")
        .agg(F.collect_set("start").alias("repeats"))
    )


def _cut(window: int) -> Callable:
    """Arrow function: each text's words without those that a repeated window covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, repeats = batch.column("text").cast(pa.binary()), batch.column("repeats")
            total, removed, kept = [], [], []
            for i in range(batch.num_rows):
                words = texts[i].as_py().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if repeats[i].is_valid:
                    starts = np.asarray(repeats[i].as_py())
                    gone[starts] += 1
                    np.subtract.at(gone, starts + window, 1)
                    covered = np.cumsum(gone[:-1]) > 0
                    words = [w for w, c in zip(words, covered.tolist()) if not c]
                total.append(len(gone) - 1)
                removed.append(len(gone) - 1 - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": pa.array(total, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    return run


def without_repeated_passages(docs: DataFrame, window: int = 35, first_length: int = FIRST_LENGTH) -> DataFrame:
    """Each document with the words removed that lie in a repeated passage.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    Every copy of a passage is removed, the first one too, also inside one
    text. Windows are judged on the input. A null text has no words. Rows may
    repeat, and ``doc_id`` may be null, repeated or of any type: each row counts as a text of
    its own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    number = F.col("doc_id").cast("long") if whole else F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id"))
    texts = stored_by_key(
        docs.select("doc_id", text.alias("text"), F.coalesce(number, F.xxhash64(text)).alias("doc"), F.hash(text).alias("fp")),
        "texts", "doc", "fp",
    )
    active, before = texts.select("doc", "fp", "text"), None
    for length in lengths(window, first_length):
        repeats = _repeats(active, length, before, window)
        if length < window:
            active, before = texts.select("doc", "fp", "text").join(repeats, ["doc", "fp"]), length
    return (
        texts.join(repeats, ["doc", "fp"], "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(_cut(window), "doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", n_words long, n_removed long, text string")
    )
