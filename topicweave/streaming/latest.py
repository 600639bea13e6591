"""A table of the latest row of every key, kept up to date by the batches of a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LatestRows:
    """The table in folder ``path``, with columns ``schema``; rows with equal ``keys`` replace each other.

    A batch writes its rows to the next of ``2 * compact_every`` slots, and every
    ``compact_every`` batches the latest rows of all keys go to one of two more. So a
    slot is replaced only when its rows are held elsewhere, the table stays as
    small as the number of keys, and a batch that is replayed replaces its own slot.
    Rows that fulfil ``gone`` (a SQL condition) end their key: they are not returned,
    and not kept for long.
    """

    path: str
    schema: str
    keys: tuple
    compact_every: int = 20
    gone: str = "false"

    def _rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{self.schema}, batch_id bigint, slot string").parquet(self.path)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [F.max_by(c, "batch_id").alias(c) for c in rows.columns if c not in (*self.keys, "batch_id", "slot")]
        return rows.groupBy(*self.keys).agg(*values, F.max("batch_id").alias("batch_id")).where(f"NOT ({self.gone})")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the rows of a batch, at most one of each key."""
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").parquet(f"{self.path}/slot=batch{batch_id % (2 * self.compact_every)}")
        turn, left = divmod(batch_id + 1, self.compact_every)
        if left == 0:
            slot = f"all{turn % 2}"
            others = self._rows(batch.sparkSession).where(F.col("slot") != slot)
            self._latest(others).write.mode("overwrite").parquet(f"{self.path}/slot={slot}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest row of every key; with ``before``, as it was before that batch."""
        rows = self._rows(spark)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        return self._latest(rows).drop("batch_id")
