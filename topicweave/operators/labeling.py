"""From topic distributions to topic names.

A topic is named after the label whose documents give it the highest mean
weight; a document is tagged with the names of its strongest topics. All
steps accept any ``array<double>`` distribution column, so they work the same
on model output and on stored distributions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_topic_means(dists: DataFrame, label_col: str = "label", dist_col: str = "dist") -> DataFrame:
    """Unweighted mean of each topic's weight within each label: ``topic, label, mean, n``.

    One pass: each distribution is exploded by position and the (topic, label)
    groups are aggregated partially before the shuffle, so the shuffle carries
    at most topics x labels rows per task whatever the skew of the labels.
    """
    exploded = dists.select(F.col(label_col).alias("label"), F.posexplode(dist_col).alias("topic", "w"))
    return exploded.groupBy("topic", "label").agg(
        F.avg("w").alias("mean"), F.count(F.lit(1)).alias("n")
    ).select(F.col("topic").cast("int"), F.col("label").cast("int"), "mean", "n")


def best_label_per_topic(means: DataFrame) -> DataFrame:
    """For every topic, the label with the largest mean (exact ties to the lowest label)."""
    best = means.groupBy("topic").agg(F.max(F.struct(F.col("mean"), -F.col("label"))).alias("b"))
    return best.select("topic", (-F.col("b.col2")).cast("int").alias("label"), F.col("b.mean").alias("mean"))


def name_topics(winners: DataFrame, tag_names: DataFrame) -> DataFrame:
    """``code, name``: each topic named after its winning label's tag name (null when unnamed).

    Both sides hold one row per topic or label, so the join is small.
    """
    names = tag_names.select(F.col("_id").cast("int").alias("label"), "name").dropDuplicates(["label"])
    return (
        winners.join(names, "label", "left")
        .select(F.col("topic").cast("int").alias("code"), "name")
    )


def top_k(dist: Column | str, k: int = 2) -> Column:
    """The ``k`` largest weights of a distribution as ``struct(neg, topic)``; ties to the lower position.

    Evaluated inside the row: no shuffle, no explode.
    """
    c = F.col(dist) if isinstance(dist, str) else dist
    keyed = F.transform(c, lambda w, i: F.struct((-w).alias("neg"), i.alias("topic")))
    return F.slice(F.array_sort(keyed), 1, k)


def is_all_zero(dist: Column | str) -> Column:
    """True when no weight of the distribution is positive (an empty document)."""
    c = F.col(dist) if isinstance(dist, str) else dist
    return ~F.exists(c, lambda w: w != 0.0)


def top_k_rows(df: DataFrame, keys: list[str], dist_col: str = "dist", k: int = 2) -> DataFrame:
    """One row per key and rank 1..k: ``rank, topic, weight``; all-zero distributions give none."""
    ranked = df.where(~is_all_zero(dist_col)).select(*keys, F.posexplode(top_k(dist_col, k)).alias("pos", "t"))
    return ranked.select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.topic").cast("int").alias("topic"),
        (-F.col("t.neg")).alias("weight"),
    )


def names_lookup(names_by_code: list[str | None]) -> Column:
    """A literal array of topic names indexed by topic code (the model has one entry per topic)."""
    return F.array(*[F.lit(n).cast("string") for n in names_by_code])


def top_names(dist: Column | str, names_by_code: list[str | None], k: int = 2) -> Column:
    """Names of the ``k`` strongest topics in weight order, null names left out; [] for all-zero."""
    lookup = names_lookup(names_by_code)
    c = F.col(dist) if isinstance(dist, str) else dist
    names = F.transform(top_k(c, k), lambda t: F.get(lookup, t.getField("topic")))
    return F.when(is_all_zero(c), F.array().cast("array<string>")).otherwise(
        F.filter(names, lambda n: n.isNotNull())
    )


def names_list(names: DataFrame, max_topics: int = 100_000) -> list:
    """The ``(code, name)`` table of a model as a list indexed by code.

    The table has one row per topic of the model, so it is as small as the
    model itself; its size is checked before it is brought to the driver.
    """
    rows = names.select("code", "name").limit(max_topics + 1).collect()
    if len(rows) > max_topics:
        raise ValueError(f"more than {max_topics} topic names")
    size = max((int(r["code"]) for r in rows), default=-1) + 1
    out = [None] * size
    for r in rows:
        out[int(r["code"])] = r["name"]
    return out


def names_by_rank(df: DataFrame, keys: list[str], names: DataFrame, dist_col: str = "dist", k: int = 2) -> DataFrame:
    """``keys..., names``: the names of each distribution's ``k`` strongest topics in rank order."""
    return df.select(*keys, top_names(dist_col, names_list(names), k).alias("names"))
