"""Alerts when live messages about a topic become far more frequent than in the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicweave.operators.labeling import names_lookup
from topicweave.streaming.latest import LatestRows
from topicweave.streaming.messages import start_updates, strongest_topics


def surges(daily: DataFrame) -> DataFrame:
    """``code, day, n, usual``: the first day of each surge, from messages per ``day`` and ``code`` (``n``).

    A code surges on a day with more than ``usual + 3 * sqrt(usual + 1)`` messages, where
    ``usual`` is its mean over the seven days before. Days that follow each other
    are one surge. The first seven days have no full week before them.
    """
    first = daily.where("n > 0").agg(F.min("day")).first()[0]
    number = F.unix_date("day")
    by_day = Window.partitionBy("code").orderBy(number)
    usual = F.coalesce(F.sum("n").over(by_day.rangeBetween(-7, -1)), F.lit(0)) / 7
    judged = daily.withColumn("usual", usual).where(F.date_diff("day", F.lit(first)) >= 7)
    high = judged.where(F.col("n") > F.col("usual") + 3 * F.sqrt(F.col("usual") + 1))
    day_before = F.lag("day").over(by_day)
    return high.withColumn("_before", day_before).where(F.col("_before").isNull() | (F.date_diff("day", "_before") > 1)).select("code", "day", "n", "usual")


def _daily(table_path: str) -> LatestRows:
    return LatestRows(f"{table_path}/days", "day date, counts array<bigint>", ("day",))


def _alerts(table_path: str) -> LatestRows:
    return LatestRows(f"{table_path}/alerts", "code int, day date, name string, n bigint, usual double, change string", ("code", "day"), gone="change = 'withdrawn'")


def topic_surges(messages: DataFrame, bundle, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of alerts on topics that surge; read it with :func:`read_surges`.

    Every batch writes what it changes: an alert is ``raised`` once. Late messages
    may also have one ``changed`` or ``withdrawn``.
    """
    daily, alerts = _daily(table_path), _alerts(table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # There is one row per day.
        daily.write(batch.withColumnRenamed("period", "day").repartition(1), batch_id)
        spark = batch.sparkSession
        counts = daily.read(spark).select("day", F.posexplode("counts").alias("code", "n"))
        now = surges(counts).withColumn("name", F.get(names_lookup(bundle.names), F.col("code")))
        if batch_id == 0:
            changes = now.withColumn("change", F.lit("raised"))
        else:
            old = alerts.read(spark, before=batch_id).select("code", "day", *[F.col(c).alias(f"old_{c}") for c in ("name", "n", "usual")])
            change = (
                F.when(F.col("old_n").isNull(), "raised")
                .when(F.col("n").isNull(), "withdrawn")
                .when((F.col("n") != F.col("old_n")) | (F.col("usual") != F.col("old_usual")), "changed")
            )
            both = now.join(old, ["code", "day"], "full").withColumn("change", change).where("change IS NOT NULL")
            changes = both.select("code", "day", "change", *[F.coalesce(c, f"old_{c}").alias(c) for c in ("name", "n", "usual")])
        alerts.write(changes.select("code", "day", "name", "n", "usual", "change").repartition(1), batch_id)

    return start_updates(strongest_topics(messages, bundle, F.to_date("ts")), write, checkpoint, trigger)


def read_surges(spark: SparkSession, table_path: str) -> DataFrame:
    """``code, day, name, n, usual`` as kept by :func:`topic_surges`."""
    return _alerts(table_path).read(spark).drop("change")
