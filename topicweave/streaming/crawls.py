"""Messages about news items that the crawler has not delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicweave.streaming.latest import LatestRows
from topicweave.streaming.messages import MESSAGE_ID

# Messages about one item are matched in so many tasks.
SPLITS = 8


def _waiting(table_path: str) -> LatestRows:
    schema = "topic string, partition int, offset bigint, key string, ts timestamp_ntz, crawled boolean"
    return LatestRows(table_path, schema, tuple(MESSAGE_ID), gone="crawled")


def uncrawled_messages(
    messages: DataFrame, crawls: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None, splits: int = SPLITS
) -> StreamingQuery:
    """Keep a list of the messages whose news item isn't crawled; read it with :func:`read_uncrawled`.

    ``crawls`` is a stream of crawled items with a ``doc_id``. A message names its
    item by a ``key`` of digits; others are left out. It goes on the list when it
    comes, and off the list when its item has come too, whichever is first. There is
    no time limit, so the state holds each item and each message; use the RocksDB
    state store for large topics.

    Items are known to all ``splits`` parts that messages are dealt to, so one item
    that most messages are about doesn't end up in one task.
    """
    named = messages.where(F.col("key").rlike("^[0-9]+\\z")).select(*MESSAGE_ID, "key", "ts")
    split = F.pmod(F.xxhash64(*MESSAGE_ID), F.lit(splits)).cast("int")
    items = crawls.select(F.col("doc_id").cast("string").alias("key")).dropDuplicates(["key"])
    items = items.select("key", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("split"))
    crawled = named.withColumn("split", split).join(items, ["key", "split"]).select(*named.columns, F.lit(True).alias("crawled"))
    table = _waiting(table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Copies of a message are alike.
        once = batch.groupBy(*MESSAGE_ID).agg(*[F.max(c).alias(c) for c in ("key", "ts", "crawled")])
        table.write(once, batch_id)

    return (
        named.withColumn("crawled", F.lit(False))
        .unionByName(crawled)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_uncrawled(spark: SparkSession, table_path: str) -> DataFrame:
    """``topic, partition, offset, key, ts`` as kept by :func:`uncrawled_messages`."""
    return _waiting(table_path).read(spark).select(*MESSAGE_ID, "key", "ts")
