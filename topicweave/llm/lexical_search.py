"""Rank texts for a set of queries by the words that they share, as dense matrix products.

Only words of the queries can score, so a tile of queries has a small vocabulary
of its own. A tile of documents becomes a dense matrix of what each of these
words is worth there, and one matrix product scores all documents of the tile for
all queries of the tile.

All scores are whole numbers. Each product stays below 2**53, where doubles are
exact, so equal scores are truly equal and ties have one order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicweave.llm.decontaminate import words
from topicweave.llm.tables import stored
from topicweave.llm.topk import leading, ranked

# Distinct words of queries that are looked for in one pass over the documents; more take more passes.
PASS_TERMS = 500_000
# Size of the dense tiles.
TILE_DOCS, TILE_QUERIES, TILE_TERMS = 512, 256, 4096
# A word's worth in a document is below this, before its weight.
MOST_IMPACT = 1_000_000


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query's distinct words."""
    for batch in batches:
        found = [sorted(set(words(t.as_py() or b""))) for t in batch.column("text").cast(pa.binary())]
        row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        term = pa.array([w for f in found for w in f], pa.binary())
        yield pa.record_batch({"item_id": batch.column("item_id").take(pa.array(row)), "term": term})


def _counted(terms: dict[bytes, int]) -> Callable:
    """Arrow function: each document's length in words, and how often it has each query word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                every = words(text.as_py() or b"")
                n_words.append(len(every))
                of = Counter(map(terms.get, every))
                of.pop(None, None)
                found.append(np.fromiter(of.keys(), np.int32, len(of)))
                counts.append(np.fromiter(of.values(), np.int64, len(of)))
            columns = {"n": pa.array(n_words, pa.int64()), "terms": pa.array(found, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int64()))}
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | columns)

    return run


@dataclass
class Queries:
    """Queries of one pass: their ids, and (query, term) pairs sorted by query, with every term's weight."""

    ids: pa.Array
    query: np.ndarray
    term: np.ndarray
    weights: np.ndarray

    def tiles(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first query, terms, matrix of the terms' weights): all queries, in tiles that scores stay exact in."""
        most = max(1, int(self.weights.max(initial=0)) * MOST_IMPACT)
        width = max(1, min(TILE_TERMS, (2**53 - 1) // most))
        for first in range(0, len(self.ids), TILE_QUERIES):
            a, b = np.searchsorted(self.query, [first, first + TILE_QUERIES])
            queries, (terms, at) = self.query[a:b] - first, np.unique(self.term[a:b], return_inverse=True)
            for begin in range(0, len(terms), width):
                here = (at >= begin) & (at < begin + width)
                part = terms[begin : begin + width]
                matrix = np.zeros((len(part), min(TILE_QUERIES, len(self.ids) - first)))
                matrix[at[here] - begin, queries[here]] = self.weights[part[at[here] - begin]]
                yield first, part, matrix


def _scored(queries: Queries, n_docs: int, all_words: int, k: int) -> Callable:
    """Arrow function: the documents that may be among the ``k`` best of a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The k-th best score so far: what stays below can't be among the best.
        floor = np.ones(len(queries.ids), np.int64)
        column = np.full(len(queries.weights), -1)
        for whole in batches:
            whole = whole.take(pc.sort_indices(whole.column("doc_id"), null_placement="at_start"))
            for start in range(0, whole.num_rows, TILE_DOCS):
                batch = whole.slice(start, TILE_DOCS)
                lists = batch.column("terms")
                doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                term = lists.flatten().to_numpy(zero_copy_only=False)
                count = batch.column("counts").flatten().to_numpy(zero_copy_only=False)
                length = np.array([10 + 90 * n * n_docs // all_words for n in batch.column("n").to_pylist()], np.int64)
                impact = 1_000_000_000 * count // (1000 * count + 8 * length[doc])
                scores = np.zeros((len(queries.ids), batch.num_rows), np.int64)
                for first, terms, weights in queries.tiles():
                    column[terms] = np.arange(len(terms))
                    here = np.flatnonzero(column[term] >= 0)
                    tile = np.zeros((batch.num_rows, len(terms)))
                    tile[doc[here], column[term[here]]] = impact[here]
                    column[terms] = -1
                    scores[first : first + weights.shape[1]] += (tile @ weights).T.astype(np.int64)
                query, row = leading(scores, floor, k)
                best = scores[query, row]
                full = np.flatnonzero(np.bincount(query, minlength=len(floor)) == k)
                least = np.full(len(floor), np.iinfo(np.int64).max)
                np.minimum.at(least, query, best)
                floor[full] = least[full]
                yield pa.record_batch(
                    {"item_id": queries.ids.take(pa.array(query)), "doc_id": batch.column("doc_id").take(pa.array(row)), "score": best}
                )

    return run


def _weights(index: DataFrame, terms: int, n_docs: int) -> np.ndarray:
    """Every query word's weight: the fewer documents have it, the more it counts."""
    rows = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(terms, np.int64)
    for term, having in zip(rows["term"].to_pylist(), rows["count"].to_pylist()):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having + 1)))
    return weights


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, pass_terms: int = PASS_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``;
    other columns are ignored. A word counts once per query. It is worth more the
    rarer it is among the documents, and the more often it stands in a document for
    that document's length. Documents without any word of a query are not listed for
    it; equal scores come by ascending ``doc_id``.

    Null texts have no words. Query rows that share an id (null is an id too) are one
    query with the words of all of them. Repeated documents are listed each. Either
    table may be empty. Ids may be of any type that sorts, but not structs.

    Queries pass through in blocks of ``pass_terms`` words: the driver holds one block.
    """
    ids, items = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (queries, "item_id")))
    pairs = stored(queries.select("item_id", "text").mapInArrow(_terms, f"item_id {items}, term binary").distinct(), "query_words")
    passes = max(1, math.ceil(pairs.count() / pass_terms))
    found = []
    for i in range(passes):
        block = pairs.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).orderBy("item_id", "term").toArrow()
        names, terms = (block[c].combine_chunks().dictionary_encode(null_encoding="encode") for c in ("item_id", "term"))
        numbers = {term: i for i, term in enumerate(terms.dictionary.to_pylist())}
        index = docs.select("doc_id", "text").mapInArrow(_counted(numbers), f"doc_id {ids}, n long, terms array<int>, counts array<long>")
        index = stored(index, "query_word_counts")
        n_docs, all_words = index.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        asked = Queries(names.dictionary, names.indices.to_numpy(), terms.indices.to_numpy(), _weights(index, len(numbers), n_docs))
        scored = index.filter(F.size("terms") > 0).mapInArrow(_scored(asked, n_docs, all_words or 1, k), f"item_id {items}, doc_id {ids}, score long")
        found.append(stored(ranked(scored, ["item_id"], "score", "doc_id", k), "query_results"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("item_id", "rank", "doc_id", "score")
