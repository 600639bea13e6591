"""Exact search for the vectors with the largest inner products.

Every task keeps a part of the vectors in memory, sorted by descending length, and
all queries stream past it. An orthogonal rotation (from a singular value
decomposition) gathers most of the vectors' length in the leading components. The
inner product of these alone, plus the product of the lengths of what remains, is an
upper bound by Cauchy-Schwarz. Only pairs whose bound reaches the query's k-th best
score so far are multiplied in full, as whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicweave.llm.tables import stored
from topicweave.llm.topk import first_k, leading, ranked

# Vectors that a task keeps in memory.
PART_ROWS = 100_000
# The rotation is fitted on so many vectors; it affects the speed, not the results.
SAMPLE_ROWS = 4096
# Vectors and queries that are multiplied at once, and pairs that are checked at once.
BLOCK_ROWS, BLOCK_QUERIES, BLOCK_PAIRS = 2048, 512, 1 << 16
# Doubles hold whole numbers exactly below this.
EXACT = 2.0**53
LOWEST = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v, length): components times ``scale``, rounded down; without vectors that have missing or non-finite ones."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("vec_id", number.alias("v")).filter(F.col("v").isNotNull() & ~bad)
    kept = kept.withColumn("v", F.transform("v", lambda x: F.floor(x * scale)))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return kept.withColumn("length", F.sqrt(squares))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def rotation(sample: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose leading columns are the directions in which the sample is longest."""
    width = sample.shape[1]
    rows = np.vstack([sample, np.zeros((max(0, width - len(sample)), width))])
    return np.linalg.svd(rows, full_matrices=False)[2].T


class Part:
    """Some of the vectors, by descending length."""

    def __init__(self, ids: pa.Array, vectors: np.ndarray, turn: np.ndarray, head: int):
        self.ids, self.vectors, self.turn, self.head = ids, vectors, turn, head
        turned = vectors.astype(np.float64) @ turn
        self.leads, self.lengths = turned[:, :head], np.linalg.norm(turned, axis=1)
        self.rests = np.linalg.norm(turned[:, head:], axis=1)
        self.names = pc.unique(ids)
        self.codes = pc.index_in(ids, value_set=self.names).to_numpy(zero_copy_only=False)
        # Ties go by id, so each vector's place is that of its id.
        self.places = np.empty(len(ids), np.int64)
        self.places[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))

    def _products(self, q: np.ndarray, at: slice, most: float) -> np.ndarray:
        if most < EXACT:
            return (q.astype(np.float64) @ self.vectors[at].T.astype(np.float64)).astype(np.int64)
        return q @ self.vectors[at].T

    def best(self, ids: pa.Array, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, score) of the ``k`` best vectors of each query, leaving out those with the query's own id."""
        own = pc.fill_null(pc.index_in(ids, value_set=self.names), -1).to_numpy(zero_copy_only=False)
        turned = q.astype(np.float64) @ self.turn
        lead, length = turned[:, : self.head], np.linalg.norm(turned, axis=1)
        rest = np.linalg.norm(turned[:, self.head :], axis=1)
        floor = np.full(len(q), LOWEST)
        query, vector, score = (np.empty(0, np.int64) for _ in range(3))
        for start in range(0, len(self.vectors), BLOCK_ROWS):
            at = slice(start, start + BLOCK_ROWS)
            # Rounding errors of the bound are far below this.
            slack = 1 + 1e-9 * length * self.lengths[start]
            open_ = np.flatnonzero(length * self.lengths[start] + slack >= floor)
            if not len(open_):
                break
            bound = lead[open_] @ self.leads[at].T + np.outer(rest[open_], self.rests[at]) + slack[open_, None]
            row, column = np.nonzero((bound >= floor[open_, None]) & (own[open_, None] != self.codes[at]))
            row = open_[row]
            if 8 * len(row) > bound.size:
                scores = self._products(q[open_], at, float(length.max() * self.lengths[start]))
                scores[own[open_, None] == self.codes[at]] = LOWEST
                # Columns in order of ids, so that ties are cut in that order.
                by_id = np.argsort(self.places[at])
                row, column = leading(scores[:, by_id], np.maximum(floor[open_], LOWEST + 1), k)
                row, column = open_[row], by_id[column]
                new = scores[np.searchsorted(open_, row), column]
            else:
                new = np.empty(len(row), np.int64)
                for i in range(0, len(row), BLOCK_PAIRS):
                    some = slice(i, i + BLOCK_PAIRS)
                    new[some] = np.einsum("ij,ij->i", q[row[some]], self.vectors[start + column[some]])
            query, vector, score = (np.concatenate(x) for x in ((query, row), (vector, start + column), (score, new)))
            kept = first_k(query, score, self.places[vector], k)
            query, vector, score = query[kept], vector[kept], score[kept]
            full = np.bincount(query, minlength=len(q)) == k
            least = np.full(len(q), np.iinfo(np.int64).max)
            np.minimum.at(least, query, score)
            floor[full] = least[full]
        return query, vector, score


def _searched(turn: np.ndarray, k: int) -> Callable:
    """Arrow function: first come a part's vectors by descending length, then the queries, which are answered as they come."""
    width = len(turn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, part = [], None
        for batch in batches:
            asks = batch.column("asks")
            kept.append(batch.filter(pc.invert(asks)).select(["vec_id", "v"]))
            batch = batch.filter(asks)
            if not batch.num_rows:
                continue
            if part is None:
                ids = pa.concat_arrays([b.column("vec_id") for b in kept])
                part, kept = Part(ids, np.concatenate([_matrix(b.column("v"), width) for b in kept]), turn, max(1, width // 4)), []
            for i in range(0, batch.num_rows, BLOCK_QUERIES):
                asked = batch.slice(i, BLOCK_QUERIES)
                query, vector, score = part.best(asked.column("vec_id"), _matrix(asked.column("v"), width), k)
                rows = {c: asked.column(c).take(pa.array(query)) for c in ("row", "vec_id")}
                yield pa.record_batch({"row": rows["row"], "query_id": rows["vec_id"], "vec_id": part.ids.take(pa.array(vector)), "score": score})

    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, part_rows: int = PART_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Components are multiplied by ``scale`` and rounded down, so scores are whole
    numbers and ties are real; they come by ascending ``vec_id``. A query isn't
    compared with vectors of its own id.

    Vectors that are null or hold null or non-finite components take no part.
    Shorter vectors count as ending in zeros. Repeated vectors are listed each, and
    every query row is answered, repeated ones too. Either table may be empty.
    Scores are exact while they and the components fit in 64 bits. Ids may be of any
    type that sorts, but not structs.

    The vectors are divided into parts of about ``part_rows``, and each part gets all
    queries; of each part, ``k`` vectors per query go on.
    """
    spark = vectors.sparkSession
    kept, asked = stored(whole_vectors(vectors, scale), "vectors"), stored(whole_vectors(queries, scale), "vector_queries")
    sizes = kept.select(F.size("v").alias("n")).unionByName(asked.select(F.size("v").alias("n")))
    n, width = kept.count(), max(1, sizes.agg(F.max("n")).first()[0] or 0)
    sample = kept.orderBy(F.xxhash64("vec_id", "v")).select("v").limit(SAMPLE_ROWS).toArrow()["v"].combine_chunks()
    turn = rotation(_matrix(sample, width).astype(np.float64))
    parts = max(spark.sparkContext.defaultParallelism, -(-n // part_rows))
    number = F.monotonically_increasing_id()
    each = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = kept.select(F.pmod(number, F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"), F.lit(0).cast("long").alias("row"), "vec_id", "v", "length")
    asking = asked.withColumn("row", number).select(each.alias("part"), F.lit(True).alias("asks"), "row", "vec_id", "v", "length")
    together = dealt.unionByName(asking).repartitionById(parts, F.col("part")).sortWithinPartitions("asks", F.desc("length"))
    ids = vectors.schema["vec_id"].dataType.simpleString()
    found = together.select("asks", "row", "vec_id", "v").mapInArrow(_searched(turn, k), f"row long, query_id {ids}, vec_id {ids}, score long")
    return ranked(found, ["row", "query_id"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")
