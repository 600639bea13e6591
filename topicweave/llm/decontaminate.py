"""Find benchmark passages in training texts with a positional inverted index.

The index is split by document: each document keeps, for every word that the
benchmark uses, the list of positions where it stands. A benchmark window is
looked up from its rarest word, if the document has all its words: the rarest
word's positions, less its place in the window, are the possible starts, and the
other words' lists, shortest first, thin them out until all words agree.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicweave.llm.tables import stored

# Lower-cases A-Z and blanks every ASCII byte that is no digit or letter.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Benchmark text that is looked for in one pass over the documents; more takes more passes.
# Preparing a block takes some 40 times its size in memory, or 650 MB.
BLOCK_BYTES = 16_000_000
# The rarest words of a window that must stand close together for a proximity match.
NEAR_WORDS = 3
# Windows that are handled at a time.
STRETCH = 65_536


def words(text: bytes) -> list[bytes]:
    """The lower-cased words of a text: runs of digits, letters and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


@dataclass
class Passages:
    """Benchmark items that are looked for together: some 25 bytes a word, in arrays."""

    ids: list
    terms: dict[bytes, int]
    # The items' words one item after another; short items are filled up to a window with -1.
    words: np.ndarray
    # Where each item's words begin.
    begins: np.ndarray
    length: int


@dataclass
class Windows:
    """The distinct windows of some passages, sorted by their rarest word."""

    words: np.ndarray
    length: int
    # Where each window begins in ``words``, and its rarest different words (-1 for none), rarest first.
    starts: np.ndarray
    rarest: np.ndarray
    # The windows of rarest word ``w`` are ``of_word[w]`` to ``of_word[w + 1]``.
    of_word: np.ndarray
    # The items of window ``i`` are ``items[of_window[i] : of_window[i + 1]]``, as places in ``ids``.
    of_window: np.ndarray
    items: np.ndarray
    ids: list


def _passages(benchmark: DataFrame, k: int, of: int, length: int) -> Passages:
    """One of ``of`` parts of the benchmark, which are dealt by a hash of their items."""
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(of))
    rows = benchmark.select("item_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")).filter(part == k).toArrow()
    terms: dict[bytes, int] = {}
    ids, found = [], []
    for item_id, text in zip(rows["item_id"], rows["text"]):
        numbers = np.array([terms.setdefault(w, len(terms)) for w in words(text.as_py())], np.int32)
        if len(numbers):
            ids.append(item_id.as_py())
            found.append(np.pad(numbers, (0, max(0, length - len(numbers))), constant_values=-1))
    begins = np.cumsum([0, *map(len, found)])
    return Passages(ids, terms, np.concatenate([np.zeros(0, np.int32), *found]), begins, length)


def _rarest(windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``NEAR_WORDS`` rarest different words of each window, rarest first; -1 where it has fewer."""
    rank = np.empty(len(counts) + 1, np.int32)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    rank[-1] = len(counts)  # Filling comes last.
    word = np.append(np.argsort(counts, kind="stable"), -1).astype(np.int32)
    ranks = np.sort(rank[windows], axis=1)
    found = np.full((len(windows), NEAR_WORDS), len(counts), np.int32)
    found[:, 0] = ranks[:, 0]
    for i in range(1, NEAR_WORDS):
        found[:, i] = np.where(ranks > found[:, i - 1 : i], ranks, len(counts)).min(axis=1)
    return word[found]


def _windows(passages: Passages, counts: np.ndarray) -> Windows:
    """Every window of which all words stand in documents; ``counts`` has the documents of each word."""
    begins, length = passages.begins, passages.length
    per_item = np.diff(begins) - length + 1
    item = np.repeat(np.arange(len(per_item), dtype=np.int32), per_item)
    starts = np.arange(len(item)) + np.repeat(begins[:-1] - np.cumsum(per_item) + per_item, per_item)
    if len(starts):
        every = np.lib.stride_tricks.sliding_window_view(passages.words, length)[starts]
        distinct, first, same = np.unique(every, axis=0, return_index=True, return_inverse=True)
        rarest = np.concatenate([_rarest(distinct[i : i + STRETCH], counts) for i in range(0, len(distinct), STRETCH)])
        starts, same = starts[first], same.reshape(-1)
    else:
        rarest, same = np.zeros((0, NEAR_WORDS), np.int32), starts
    order = np.argsort(rarest[:, 0], kind="stable")
    order = order[counts[rarest[order, 0]] > 0]
    place = np.full(len(rarest), -1)
    place[order] = np.arange(len(order))
    window = place[same]
    item, window = item[window >= 0], window[window >= 0]
    by_window = np.argsort(window, kind="stable")
    return Windows(
        passages.words,
        length,
        starts[order].astype(np.int32),
        rarest[order],
        np.searchsorted(rarest[order, 0], np.arange(len(counts) + 1)),
        np.searchsorted(window[by_window], np.arange(len(order) + 1)).astype(np.int32),
        item[by_window],
        passages.ids,
    )


def _indexed(terms: dict[bytes, int], keep_text: bool) -> Callable:
    """Arrow function: each document's postings. Those of ``words[i]`` end at ``ends[i]`` in ``positions``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = terms.get
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            n_words, found, ends, positions = [], [], [], []
            for text in texts:
                ids = np.array([of(w, -1) for w in words(text.as_py() or b"")], np.int32)
                n_words.append(len(ids))
                at = np.flatnonzero(ids >= 0).astype(np.int32)
                at = at[np.argsort(ids[at], kind="stable")]
                last = np.flatnonzero(np.append(np.diff(ids[at]), 1)) if len(at) else at
                found.append(ids[at[last]])
                ends.append((last + 1).astype(np.int32))
                positions.append(at)
            ints = pa.list_(pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text": texts.cast(pa.string()) if keep_text else pa.nulls(batch.num_rows, pa.string()),
                    "n_words": pa.array(n_words, pa.int64()),
                    "words": pa.array(found, ints),
                    "ends": pa.array(ends, ints),
                    "positions": pa.array(positions, ints),
                    **{c: batch.column(c) for c in ("hits", "items", "near_items")},
                }
            )

    return run


def _document_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each benchmark word stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(batch.column("words").flatten().to_numpy(zero_copy_only=False))
            counts, more = sorted((counts, more), key=len, reverse=True)
            counts = counts.astype(np.int64)
            counts[: len(more)] += more
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"word": seen.astype(np.int32), "n": counts[seen]})

    rows = index.select("words").mapInArrow(run, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_terms, np.int64)
    counts[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _close(lists: list[list[int]], span: int) -> bool:
    """Does a position of the first list have one of every other list within ``span`` words?"""
    for p in lists[0]:
        if all((i := bisect_left(other, p - span)) < len(other) and other[i] <= p + span for other in lists[1:]):
            return True
    return False


def _matched(windows: Windows, near_span: int) -> Callable:
    """Arrow function: the hit spans and items of each indexed document."""
    places = np.arange(windows.length)

    def names(found: list[int]) -> set:
        return {windows.ids[i] for w in found for i in windows.items[windows.of_window[w] : windows.of_window[w + 1]]}

    def of(found: np.ndarray, ends: np.ndarray, positions: np.ndarray, stands: np.ndarray) -> tuple[list[tuple[int, int]], set, set]:
        """``stands`` tells for each word whether the document has it; filling always counts as there."""
        lists: dict[int, list[int]] = {}
        sets: dict[int, set[int]] = {}
        close: dict[tuple[int, ...], bool] = {}
        spans, whole, near = [], [], []

        def at(word: int) -> list[int]:
            if word not in lists:
                i = np.searchsorted(found, word)
                lists[word] = positions[ends[i - 1] if i else 0 : ends[i]].tolist()
            return lists[word]

        first, n = windows.of_word[found], windows.of_word[found + 1] - windows.of_word[found]
        tried = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        for i in range(0, len(tried), STRETCH):
            some = tried[i : i + STRETCH]
            rarest = windows.rarest[some]
            # All rarest words first: few windows get further.
            some, rarest = (x[stands[rarest].all(axis=1)] for x in (some, rarest))
            complete = stands[windows.words[windows.starts[some][:, None] + places]].all(axis=1)
            for window, rare, is_complete in zip(some.tolist(), rarest.tolist(), complete.tolist()):
                starts: list[int] = []
                if is_complete:
                    begin = windows.starts[window]
                    text = [w for w in windows.words[begin : begin + windows.length].tolist() if w >= 0]
                    starts = [p - text.index(rare[0]) for p in at(rare[0])]
                    for place in sorted(range(len(text)), key=lambda i: len(at(text[i]))):
                        if text[place] not in sets:
                            sets[text[place]] = set(at(text[place]))
                        starts = [s for s in starts if s + place in sets[text[place]]]
                        if not starts:
                            break
                if starts:
                    spans += [(s, s + len(text)) for s in starts]
                    whole.append(window)
                elif rare[-1] >= 0:
                    # Windows next to each other mostly have the same rarest words.
                    if (key := tuple(rare)) not in close:
                        close[key] = _close([at(w) for w in rare], near_span)
                    if close[key]:
                        near.append(window)
        items = names(whole)
        return spans, items, names(near) - items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stands = np.zeros(len(windows.of_word), bool)
        stands[-1] = True
        for batch in batches:
            hits, items, near = (batch.column(c).to_pylist() for c in ("hits", "items", "near_items"))
            found, ends, positions = (batch.column(c) for c in ("words", "ends", "positions"))
            for i in range(batch.num_rows):
                own = found[i].values.to_numpy(zero_copy_only=False)
                if not (windows.of_word[own + 1] > windows.of_word[own]).any():
                    continue
                stands[own] = True
                spans, new, close = of(own, *(x[i].values.to_numpy(zero_copy_only=False) for x in (ends, positions)), stands)
                stands[own] = False
                merged: list[list[int]] = []
                for a, b in sorted([*((x["start"], x["end"]) for x in hits[i]), *spans]):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                hits[i] = [{"start": a, "end": b} for a, b in merged]
                items[i] = list({*items[i], *new} - {None})
                near[i] = list({*near[i], *close} - {None} - {*items[i]})
            columns = {"hits": hits, "items": items, "near_items": near}
            yield pa.record_batch(
                {c: batch.column(c) for c in ("doc_id", "text", "n_words")}
                | {c: pa.array(v, batch.schema.field(c).type) for c, v in columns.items()}
            )

    return run


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, near_span: int = 26, one_in: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Where each document repeats passages of a benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. A match is a run of ``window`` words of
    an item, or the whole item if it is shorter. Returns one row per input row:

    * ``doc_id``, ``n_words``
    * ``hits``: spans (start, end) of matched words, not overlapping; ``n_hit``: the words in them
    * ``items``: ids of the items found word for word
    * ``near_items``: ids of other items of which the rarest words of a window stand within ``near_span`` words
    * ``contaminated``: whether at least one word in ``one_in`` is hit

    Null texts have no words. Rows and ids may repeat or be null; an item
    without an id marks words but is not listed. Either table may be empty.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    ids = docs.schema["doc_id"].dataType.simpleString()
    found = f"hits array<struct<start:int,end:int>>, items array<{kind}>, near_items array<{kind}>"
    none = [F.expr(f"CAST(array() AS {c.split(' ', 1)[1]})").alias(c.split(" ", 1)[0]) for c in found.split(", ")]
    state = docs.select("doc_id", "text", *none)
    blocks = max(1, math.ceil((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    for k in range(blocks):
        passages = _passages(benchmark, k, blocks, window)
        index = state.mapInArrow(
            _indexed(passages.terms, k + 1 < blocks),
            f"doc_id {ids}, text string, n_words long, words array<int>, ends array<int>, positions array<int>, {found}",
        )
        index = stored(index, "postings")
        state = index.mapInArrow(
            _matched(_windows(passages, _document_counts(index, len(passages.terms))), near_span), f"doc_id {ids}, text string, n_words long, {found}"
        )
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    state = state.drop("text").withColumn("n_hit", n_hit)
    return state.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
