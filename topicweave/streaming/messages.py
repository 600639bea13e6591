"""Structured Streaming jobs over a partitioned message topic.

Messages carry ``topic, partition, offset, key, value, ts``; a message is
identified by ``(topic, partition, offset)`` and a redelivered copy is
identical to the first delivery. The source is any streaming format with a
declared schema: a folder of files here, ``kafka`` where it is installed (its
``key``/``value`` bytes are cast to text by :func:`normalise`).

Every job keeps its progress in a checkpoint folder, so stopping it at any
point and starting it again with the same checkpoint neither loses nor
repeats a message. Sinks are either Spark's file sink (exactly once through
its own commit log) or ``foreachBatch`` writers that replace a batch's output
by batch id, so a replayed batch overwrites itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topicweave.functions.text import text_words
from topicweave.streaming.latest import LatestRows

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)
MESSAGE_ID = ["topic", "partition", "offset"]


def read_messages(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    schema: T.StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """A streaming DataFrame of messages, read with a declared schema."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(schema)
    df = reader.load(path) if path is not None else reader.load()
    return normalise(df) if fmt == "kafka" else df


def normalise(df: DataFrame) -> DataFrame:
    """Kafka rows as ``topic, partition, offset, key, value, ts`` with text key and value."""
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
    )


def unique_messages(messages: DataFrame) -> DataFrame:
    """Each message once: redelivered copies are dropped by their id.

    There is no event-time cut-off (late messages are kept), so the state
    holds one small key per message seen; use the RocksDB state store for
    large topics.
    """
    return messages.dropDuplicates(MESSAGE_ID)


def _run(query: StreamingQuery, timeout: float | None = None) -> None:
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()


def copy_messages(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every delivered message (redeliveries included) to a Parquet table."""
    return (
        messages.select(*MESSAGE_ID, "key", "value")
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingest_unique(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct message once to a Parquet table (deduplicated across restarts)."""
    return (
        unique_messages(messages)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def batch_counts(messages: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write one ``n`` row per micro-batch under ``batch_id=<id>``; a replayed batch replaces its row."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.count(F.lit(1)).alias("n")).coalesce(1).write.mode("overwrite").parquet(
            f"{out_path}/batch_id={batch_id}"
        )

    return (
        messages.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_batch_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """``batch_id, n`` as written by :func:`batch_counts`."""
    return spark.read.parquet(out_path).select(F.col("batch_id").cast("bigint"), "n")


def word_count_updates(
    messages: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 20
) -> StreamingQuery:
    """Running word counts over unique messages; every batch publishes the counts that it changed.

    Read them with :func:`current_word_counts`.
    """
    words = unique_messages(messages).select(F.explode(text_words("value")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return start_updates(counts, _word_counts(out_path, compact_every).write, checkpoint, trigger)


def start_updates(updates: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a streaming aggregate whose changed rows go to ``write`` batch by batch."""
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _word_counts(out_path: str, compact_every: int = 20) -> LatestRows:
    return LatestRows(out_path, "word string, n bigint", ("word",), compact_every)


def current_word_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """``word, n``: the latest published count of every word."""
    return _word_counts(out_path).read(spark)


def classify_messages(
    messages: DataFrame, bundle, table_path: str, checkpoint: str, k: int = 2, trigger: dict | None = None
) -> StreamingQuery:
    """Tag each unique message's (already segmented) value with its ``k`` strongest topic names.

    The bundle is loaded once by the caller; its pipeline and topic names are
    applied to every micro-batch, and results are appended to a Parquet table.
    """
    from topicweave.operators.labeling import top_names

    scored = bundle.infer(unique_messages(messages).select(*MESSAGE_ID, "key", F.col("value").alias("text")))
    out = scored.select(*MESSAGE_ID, "key", top_names("dist", bundle.names, k).alias("names"))
    return (
        out.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def strongest_topics(messages: DataFrame, bundle, period: Column) -> DataFrame:
    """``period, counts``: unique messages per period and strongest topic, as one number for each topic of the model.

    Messages without words have no topic and are not counted.
    """
    from topicweave.operators.labeling import is_all_zero, top_k

    scored = bundle.infer(unique_messages(messages).select(period.alias("period"), F.col("value").alias("text")))
    code = top_k("dist", 1)[0].getField("topic")
    strongest = scored.where(~is_all_zero("dist")).select("period", code.alias("code"))
    per_topic = [F.count_if(F.col("code") == c).alias(str(c)) for c in range(len(bundle.names))]
    return strongest.groupBy("period").agg(F.array(*per_topic).alias("counts"))


def _trend(table_path: str) -> LatestRows:
    return LatestRows(table_path, "hour timestamp_ntz, counts array<bigint>, names array<string>", ("hour",))


def topic_trend(messages: DataFrame, bundle, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of unique messages per hour and strongest topic; read it with :func:`read_topic_trend`.

    The table has one row per hour, and an hour that changes comes whole.
    """
    # Hours are written as text: truncating a time without zone would bring in the session's zone.
    hour = F.to_timestamp_ntz(F.date_format("ts", "yyyy-MM-dd'T'HH"), F.lit("yyyy-MM-dd'T'HH"))
    counts = strongest_topics(messages, bundle, hour).withColumnRenamed("period", "hour")
    named = counts.withColumn("names", F.array(*[F.lit(n).cast("string") for n in bundle.names]))
    return start_updates(named, _trend(table_path).write, checkpoint, trigger)


def read_topic_trend(spark: SparkSession, table_path: str) -> DataFrame:
    """``hour, code, name, n`` as kept by :func:`topic_trend`."""
    counts = _trend(table_path).read(spark).select("hour", "names", F.posexplode("counts").alias("code", "n")).where("n > 0")
    return counts.select("hour", "code", F.get("names", F.col("code")).alias("name"), "n")


def run_to_end(query: StreamingQuery, timeout: float | None = None) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its failure."""
    _run(query, timeout)
