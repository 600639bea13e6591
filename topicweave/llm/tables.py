"""Intermediate tables in the cluster's shared folder, and ranks inside keys of any size."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from topicweave.session import fresh_dir

# Rows of one key are numbered in this many independent parts.
RANK_PARTS = 64


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder that all executors share, and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_key(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Like :func:`stored`, but bucketed by ``keys``: joins on all of them do not shuffle this side again."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (
        df.repartition(parts, *keys)
        .write.format("parquet")
        .bucketBy(parts, *keys)
        .option("path", fresh_dir(spark, name))
        .saveAsTable(table)
    )
    found = spark.table(table)
    # The files stay, and so does what this DataFrame knows of them.
    spark.sql(f"DROP TABLE {table}")
    return found


def ordered_id(docs: DataFrame, column: str = "doc_id") -> Column:
    """An id that is never null and sorts like ``column``, which may be of any type; null comes first."""
    whole = isinstance(docs.schema[column].dataType, IntegralType)
    return F.coalesce(F.col(column).cast("long"), F.lit(-(2**63))) if whole else F.coalesce(F.col(column).cast("string"), F.lit(""))


def numbered(df: DataFrame, keys: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Add column ``name``: 0, 1, 2 ... without gaps among the rows with equal ``keys``.

    A key may hold most rows: its rows are dealt by a hash of ``order`` into parts
    that are sorted apart, and each part starts where the parts before it end.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(RANK_PARTS)).cast("int"))
    sizes = df.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_part").alias("_p"),
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_begin"))
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)) - 1
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    ranked = df.withColumn("_within", within).join(begins, same)
    return ranked.withColumn(name, (F.col("_begin") + F.col("_within")).cast("long")).drop(
        "_part", "_within", "_p", "_begin", *[f"_k{i}" for i in range(len(keys))]
    )
