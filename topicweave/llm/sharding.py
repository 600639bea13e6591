"""Deal documents to shards of nearly equal bytes; equal texts stay together.

The groups of equal texts are placed by Karmarkar-Karp differencing: every item
starts as a partition of its own with one filled part. The two partitions with
the largest spread are combined again and again, the fullest part of one with
the emptiest of the other, until a single partition is left.

Only a bounded list is differenced. A group as large as ``1 / (shards * 64)`` of
all bytes is an item of its own, and there can be no more than ``shards * 64``
of these. All smaller groups travel in packs, chosen by a hash of their text.
"""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicweave.llm.tables import stored

# Bytes that a document takes up besides its text.
ROW_BYTES = 16
PACKS = 4096
LARGE_PER_SHARD = 64
SLOT_ROWS = 65_536


def differenced(sizes: list[int], parts: int) -> list[int]:
    """The part (0 to ``parts`` - 1) of each item, by repeated differencing."""
    if not sizes:
        return []
    order = count()
    heap = [(-s, next(order), [(s, i)] + [(0, None)] * (parts - 1)) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # Members are kept as a tree of pairs, so that combining two parts takes no copying.
        both = [(x[0] + y[0], (x[1], y[1]) if x[1] is not None and y[1] is not None else x[1] if y[1] is None else y[1]) for x, y in zip(a, reversed(b))]
        both.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (both[-1][0] - both[0][0], next(order), both))
    found = [0] * len(sizes)
    for part, (_, members) in enumerate(heap[0][2]):
        stack = [members] if members is not None else []
        while stack:
            x = stack.pop()
            if isinstance(x, tuple):
                stack += x
            else:
                found[x] = part
    return found


def text_size(text: Column) -> Column:
    """The bytes that a document counts for."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def in_shards(docs: DataFrame, file: str, row: str) -> DataFrame:
    """``docs`` with column ``slot``: 0, 1, 2 ... within each ``shard``, in the order of ``file`` and then ``row``.

    ``row`` is a row's number in its file. Rows are sorted in stretches of
    ``SLOT_ROWS`` rows of a file, and each starts where those before it end.
    """
    docs = docs.withColumn("_stretch", F.floor(F.col(row) / SLOT_ROWS))
    keys = ["shard", file, "_stretch"]
    before = Window.partitionBy("shard").orderBy(file, "_stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).select(*keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_begin"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(row)) - 1
    slots = docs.withColumn("_within", within).join(begins, keys)
    return slots.withColumn("slot", (F.col("_begin") + F.col("_within")).cast("long")).drop("_stretch", "_within", "_begin")


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``docs`` with column ``shard`` (0 to ``shards`` - 1), replacing one of that name.

    ``docs`` has ``text``; all other columns are passed on. Equal texts get the
    same shard, and a null text counts as an empty one. Repeated rows are kept.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Two independent 64-bit hashes name a group.
    first, second = F.xxhash64(text), F.xxhash64(F.lit(1), text)
    groups = docs.select(first.alias("a"), second.alias("b"), text_size(text).alias("size")).groupBy("a", "b").agg(F.sum("size").alias("size"))
    groups = stored(groups, "text_groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") * (shards * LARGE_PER_SHARD) >= total
    large = groups.filter(is_large).orderBy("a", "b").collect()
    pack = F.pmod(F.col("b"), F.lit(PACKS))
    packs = groups.filter(~is_large).groupBy(pack.alias("pack")).agg(F.sum("size").alias("size")).orderBy("pack").collect()
    part = differenced([r["size"] for r in [*large, *packs]], shards)
    spark = docs.sparkSession
    own = spark.createDataFrame([(r["a"], r["b"], s) for r, s in zip(large, part)], "_a long, _b long, _own int")
    shared = spark.createDataFrame([(r["pack"], s) for r, s in zip(packs, part[len(large) :])], "_pack long, _shared int")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), first.alias("_a"), second.alias("_b"))
    rows = rows.join(F.broadcast(own), ["_a", "_b"], "left").withColumn("_pack", F.pmod(F.col("_b"), F.lit(PACKS)))
    rows = rows.join(F.broadcast(shared), "_pack", "left")
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "shard"], F.coalesce("_own", "_shared").alias("shard"))
