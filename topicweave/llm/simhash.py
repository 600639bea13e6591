"""Near-duplicate texts by SimHash fingerprints, compared with a binary trie self-join.

Fingerprints within ``max_bits`` differing bits agree in full on at least one
of ``max_bits + 1`` blocks of bits. Each fingerprint is therefore sent to one
bucket per block. Inside a bucket the fingerprints form a binary trie; the join
walks pairs of its nodes together, adds up the bits in which they differ and
leaves a pair as soon as it has more than ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topicweave.llm.components import components
from topicweave.llm.tables import stored

SHINGLE_SEED = 42
# Buckets over this many fingerprints are dealt to several tasks by pairs of trie nodes.
BUCKET_ROWS = 100_000
# Trie levels that such a bucket is split by.
SPLIT_BITS = 4
# Node pairs walked at once; more are put aside, so memory stays bounded.
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text: each bit is set if it is set in over half the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(joined, SHINGLE_SEED)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: len(words) - shingle]]
    h = np.array([xxh64_intdigest(joined[a : b - 1], SHINGLE_SEED) for a, b in zip(starts, ends[shingle - 1 :])], np.uint64)
    ones = np.unpackbits(h.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(h)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp): every text's SimHash, as a signed long. A null text has no words, and its fingerprint is 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fp": found.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def _forest(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``root`` that the pairs (a, b) link; every node then points to its tree's first node."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def trie_links(keys: np.ndarray, roots: np.ndarray, skip: int, max_bits: int) -> np.ndarray:
    """For each key the first key that it is linked with, straight or through others.

    ``roots`` has a row (a0, a1, b0, b1) for each pair of trie nodes to start
    with: the ranges of ``keys`` below them, each sorted. All four are alike in
    their first ``skip`` bits.
    """
    root, levels = np.arange(len(keys)), {}

    def ones_before(level: int) -> np.ndarray:
        if level not in levels:
            bit = (keys >> np.uint64(63 - level)) & np.uint64(1)
            levels[level] = np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))
        return levels[level]

    waiting = [(skip, np.column_stack((roots, np.zeros(len(roots), np.int64))))]
    while waiting:
        level, pairs = waiting.pop()
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        a, b = pairs[single, 0], pairs[single, 2]
        near = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_bits)
        _forest(root, a[near], b[near])
        pairs = pairs[~single]
        if not len(pairs) or level == 64:
            continue
        if len(pairs) > PAIRS_AT_ONCE:
            half = len(pairs) // 2
            waiting += [(level, pairs[:half]), (level, pairs[half:])]
            continue
        a0, a1, b0, b1, bits = pairs.T
        ones = ones_before(level)
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        below = np.concatenate(
            (
                np.column_stack((a0, am, b0, bm, bits)),
                np.column_stack((am, a1, bm, b1, bits)),
                np.column_stack((a0, am, bm, b1, bits + 1)),
                np.column_stack((am, a1, b0, bm, bits + 1))[~same],
            )
        )
        alive = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= max_bits)
        waiting.append((level + 1, below[alive]))
    return root


def _bucket_links(max_bits: int, width: int):
    """Arrow function over rows sorted by bucket: (u, v) for each key and the first key it is linked with."""

    def links(bucket: np.ndarray, pair: np.ndarray, turned: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        turned = turned.view(np.uint64)
        edge = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
        lo, hi = edge[:-1], edge[1:]
        roots = np.column_stack((lo, hi, lo, hi))
        split = np.flatnonzero(pair[lo] >= 0)
        if len(split):
            node = ((turned >> np.uint64(64 - width - SPLIT_BITS)) & np.uint64((1 << SPLIT_BITS) - 1)).astype(np.int64)
            for k in split:
                first, second = divmod(int(pair[lo[k]]), 1 << SPLIT_BITS)
                if first != second:
                    mid = lo[k] + np.searchsorted(node[lo[k] : hi[k]], second)
                    roots[k] = (lo[k], mid, mid, hi[k])
            roots = roots[(roots[:, 0] < roots[:, 1]) & (roots[:, 2] < roots[:, 3])]
        root = trie_links(turned, roots, width, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch({"u": fp[linked], "v": fp[root[linked]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        rows = 0
        for batch in batches:
            columns = tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "pair", "turned", "fp"))
            last = int(np.searchsorted(columns[0], columns[0][-1]))  # the last bucket may go on in the next batch
            whole = last or (held and held[-1][0][-1] != columns[0][0])
            if whole and rows + last >= BUCKET_ROWS:
                yield links(*(np.concatenate(x) for x in zip(*held, tuple(c[:last] for c in columns))))
                held, rows = [], 0
                columns = tuple(c[last:] for c in columns)
            held.append(columns)
            rows += len(columns[0])
        if rows:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return run


def near_links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """(u, v): links between distinct fingerprints of ``fps`` (column ``fp``) that connect all within ``max_bits``.

    Only enough links are returned to connect what belongs together, never all pairs of a group.
    """
    blocks = max_bits + 1
    width = 64 // blocks
    # Turned left so that its block leads; the last block takes the bits that are left over.
    turned = F.array(*[F.shiftleft("fp", width * b).bitwiseOR(F.shiftrightunsigned("fp", 64 - width * b)) if b else F.col("fp") for b in range(blocks)])
    rows = fps.select("fp", F.posexplode(turned).alias("block", "turned"))
    rows = rows.withColumn("head", F.shiftrightunsigned("turned", 64 - width) * blocks + F.col("block"))
    large = rows.groupBy("head").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BUCKET_ROWS).select("head", F.lit(True).alias("large"))
    node = F.shiftrightunsigned("turned", 64 - width - SPLIT_BITS).bitwiseAND((1 << SPLIT_BITS) - 1)
    others = F.filter(F.sequence(F.lit(0), F.lit((1 << SPLIT_BITS) - 1)), lambda o: F.bit_count(o.bitwiseXOR(node.cast("int"))) <= max_bits)
    pairs = F.transform(others, lambda o: F.least(o, node.cast("int")) * (1 << SPLIT_BITS) + F.greatest(o, node.cast("int")))
    dealt = rows.join(large, "head", "left").withColumn("pair", F.explode(F.when(F.col("large"), pairs).otherwise(F.array(F.lit(-1)))))
    dealt = dealt.select("fp", "turned", "pair", (F.col("head") * (1 << 2 * SPLIT_BITS + 1) + F.col("pair") + 1).alias("bucket"))
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "turned").mapInArrow(_bucket_links(max_bits, width), "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document with its fingerprint and the smallest document id that it is linked with.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    lower-cased (A-Z) and separated by ASCII white space. Texts whose
    fingerprints differ in at most ``max_bits`` bits are linked, and links
    chain. Returns one row per input row: ``doc_id``, ``fp`` (signed long),
    ``component_id``.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows are linked with each other. A null ``doc_id`` never names a
    component: ``component_id`` is null if the whole component has none. An
    empty table gives an empty result.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    fps = found.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    linked = components(near_links(fps, max_bits))
    labelled = fps.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    labelled = stored(labelled, "fingerprint_components")
    names = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return found.join(labelled.join(names, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
