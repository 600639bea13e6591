"""Put documents of several sources in an order that keeps to target weights.

Turns are dealt out down a binary tree, whose leaves are the sources: of the
first n turns of a node, its lighter child with share p gets p * n, rounded, and
the other child the rest. So a block finds its turn from its number within its
source alone, by one step for each node above it, and no list of turns is needed.

Each node rounds by half a turn at most, and what the nodes above are off by
reaches a source only in proportion to its share. In a Huffman tree weights grow
at least like Fibonacci numbers on the way up, which keeps every source within
less than two turns of its exact target, however many sources there are.

Sources of equal weight share a leaf and take its turns one after the other. The
tree grows with the number of different weights only; n rows have fewer than
the square root of 2 n different row counts.
"""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicweave.llm.tables import numbered, stored


def tree_paths(weights: list[float]) -> list[list[tuple[float, bool]]]:
    """For each weight the steps from its leaf up to the root: the lighter child's share, and whether the step comes from it."""
    order = count()
    heap = [(w, next(order), i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    above: dict = {}
    while len(heap) > 1:
        (light, _, a), (heavy, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        node = len(weights) + len(above) // 2
        share = light / (light + heavy)
        above[a], above[b] = (node, share, True), (node, share, False)
        heapq.heappush(heap, (light + heavy, next(order), node))
    paths = []
    for node in range(len(weights)):
        path = []
        while node in above:
            node, share, lighter = above[node]
            path.append((share, lighter))
        paths.append(path)
    return paths


def _turn_above(turn: Column, step: Column) -> Column:
    """The parent's turn that is the child's turn number ``turn``, both from 0."""
    share, lighter, nth = step["share"], step["lighter"], turn + 1

    def had(n: Column) -> Column:
        """The child's turns among the parent's first ``n``."""
        light = F.floor(share * n + 0.5)
        return F.when(lighter, light).otherwise(n - light)

    # The first n with had(n) = nth. Division may be one off, as its result is rounded.
    near = F.when(lighter, F.ceil((turn + 0.5) / share)).otherwise(F.floor((turn + 0.5) / (1 - share)) + 1)
    return near - 2 + (had(near - 1) < nth).cast("long") + (had(near) < nth).cast("long")


def source_weights(docs: DataFrame, power: float = 0.7, source: str = "source") -> DataFrame:
    """(name, weight) of every source: its row count raised to ``power``. Under 1, small sources get more than their share.

    Rows without a source are one source, named null.
    """
    return docs.groupBy(F.col(source).cast("string").alias("name")).agg(F.pow(F.count(F.lit(1)).cast("double"), F.lit(power)).alias("weight"))


def mixed(docs: DataFrame, weights: dict | None = None, block_rows: int = 2, source: str = "source", key: str = "doc_id", into: str = "position") -> DataFrame:
    """``docs`` with the place of each row in the mix as column ``into``, replacing one of that name.

    ``weights`` maps sources to target weights; without it they follow from
    :func:`source_weights`. Sources that are null or not in it share the weight
    of key ``None``, or the least weight if there is no such key.

    Every row is kept, once. While all sources last, after any number of rows
    each has had less than ``block_rows`` rows (two at least) more or less than
    its target. A source that has run out leaves its turns empty, so positions
    may have gaps; the others keep their proportions. Within a source, rows are
    in a fixed order given by a hash of ``key``; repeated rows get places of
    their own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    if weights is None:
        sources = source_weights(docs, source=source)
    else:
        weights = {k: float(w) for k, w in weights.items() if w > 0} or {None: 1.0}
        shared = weights.pop(None, None) or min(weights.values())
        given = spark.createDataFrame([(str(k), w) for k, w in weights.items()], "name string, weight double")
        # Sources without rows get no turns.
        present = docs.select(F.col(source).cast("string").alias("name")).distinct().join(F.broadcast(given), "name", "left")
        sources = present.select(F.when(F.col("weight").isNotNull(), F.col("name")).alias("name"), F.coalesce("weight", F.lit(shared)).alias("weight")).distinct()
    # Each source's number among those of equal weight.
    sources = stored(numbered(sources, ["weight"], ["name"], "member"), "source_weights")
    leaves = sources.groupBy("weight").count().orderBy("weight").collect()
    paths = tree_paths([r["weight"] * r["count"] for r in leaves])
    tree = spark.createDataFrame([(r["weight"], r["count"], p) for r, p in zip(leaves, paths)], "_weight double, _members long, _path array<struct<share:double,lighter:boolean>>")

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(source).cast("string").alias("_name"), F.col(key).alias("_key"))
    named = sources.filter("name IS NOT NULL").select(F.col("name").alias("_name"), F.col("weight").alias("_weight"), F.col("member").alias("_member"))
    rows = rows.join(named, "_name", "left")
    shared = sources.filter("name IS NULL").first()
    if shared:
        rows = rows.withColumns({"_weight": F.coalesce("_weight", F.lit(shared["weight"])), "_member": F.coalesce("_member", F.lit(shared["member"]))})
    rows = numbered(rows, ["_weight", "_member"], [F.xxhash64("_key"), F.col("_key")], "_n")
    rows = rows.join(F.broadcast(tree), "_weight")
    # Sources are less than two turns off, so a turn has half a block.
    size = max(1, block_rows // 2)
    own = F.floor(F.col("_n") / size) * F.col("_members") + F.col("_member")
    position: Column = F.aggregate("_path", own, _turn_above) * size + F.pmod(F.col("_n"), F.lit(size))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != into], position.cast("long").alias(into))


def in_order(docs: DataFrame, place: str = "position") -> DataFrame:
    """Rows sorted by ``place`` over all partitions, so that written files hold the mix in order. The column goes."""
    return docs.repartitionByRange(place).sortWithinPartitions(place).drop(place)
