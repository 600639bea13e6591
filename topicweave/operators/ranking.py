"""Global ranks without pulling all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicweave.session import cut_lineage


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of every row in ``order`` (which must be a total order).

    A ``row_number()`` over an unpartitioned window moves every row into a
    single task. Here the rows are range partitioned and sorted, each row gets
    its position inside its partition from ``monotonically_increasing_id``
    (which holds the partition index in its upper bits), and a small table of
    per-partition row counts gives every partition its starting offset. The
    sorted rows are written once before they are counted: two sorts could
    choose different partition bounds.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = cut_lineage(sorted_df.withColumn("_part", F.shiftright("_mid", 33)))
    starts = sorted_df.groupBy("_part").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = starts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # One row per partition: bounded by the partition count, so it is broadcast.
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(
        rank_col, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    ).drop("_mid", "_part", "_first", "_before")
