"""Connected components of a link table, as a few rounds of grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicweave.llm.tables import stored


def _towards_least(links: DataFrame, large: bool) -> DataFrame:
    """One half round: each node's neighbours on one side are linked with its least neighbour instead."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    side = F.col("v") > F.col("u") if large else F.col("v") < F.col("u")
    moved = both.filter(side).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not large:
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return moved.filter("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): every linked node with the least node that it can reach.

    ``links`` has columns ``u`` and ``v``. Both half rounds (larger neighbours,
    then smaller ones) keep what is connected and shorten the paths, until each
    node is linked with its component's least node alone. A node with very many
    links is only ever counted and joined, never gathered.
    """
    links = stored(links.select("u", "v").filter("u <> v").distinct(), "links")
    state = None
    while True:
        links = stored(_towards_least(_towards_least(links, True), False), "links")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
