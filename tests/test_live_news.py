"""Streams that keep a list or alerts up to date: equal to a batch result, whatever the order, and across restarts."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topicweave.plans.news import ensure_bundle
from topicweave.session import read_table
from topicweave.streaming import crawls, messages as msg, surges
from topicweave.streaming.latest import LatestRows


def test_latest_rows(spark, tmp_path):
    """Random updates: every key has its last value, also before the current batch, and ended keys stay away."""
    r, want = random.Random(4), {}
    table = LatestRows(f"{tmp_path}/t", "a int, b int", ("a",), compact_every=2, gone="b < 0")
    for i in range(11):
        before = dict(want)
        rows = {r.randrange(6): r.choice([-1, i]) for _ in range(3)}
        for _ in range(1 + i % 2):  # some batches are replayed
            table.write(spark.createDataFrame([*rows.items()], "a int, b int").coalesce(1), i)
            if i:
                assert dict(map(tuple, table.read(spark, before=i).collect())) == {a: b for a, b in before.items() if b >= 0}
        want |= rows
        assert dict(map(tuple, table.read(spark).collect())) == {a: b for a, b in want.items() if b >= 0}


@pytest.mark.parametrize("crawls_first", [True, False])
def test_uncrawled_messages(spark, data_root, tmp_path, crawls_first):
    data_dir = f"{data_root}/odd"
    log, news = read_table(spark, data_dir, "message_log"), read_table(spark, data_dir, "news_docs").select("doc_id", "crawled_at")
    steps = [(news, "news", half) for half in (0, 1)], [(log, "log", half) for half in (0, 1)]
    news.limit(0).write.parquet(f"{tmp_path}/news")
    log.limit(0).write.parquet(f"{tmp_path}/log")
    known = set()
    for table, name, half in sum(steps if crawls_first else steps[::-1], []):
        key = "doc_id" if name == "news" else "offset"
        table.where(f"{key} % 2 = {half}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        # Each start is a restart from the checkpoint.
        crawled = spark.readStream.schema(news.schema).parquet(f"{tmp_path}/news")
        msg.run_to_end(crawls.uncrawled_messages(msg.read_messages(spark, f"{tmp_path}/log"), crawled, f"{tmp_path}/list", f"{tmp_path}/checkpoint"))
        got = crawls.read_uncrawled(spark, f"{tmp_path}/list").collect()
        so_far = spark.read.parquet(f"{tmp_path}/log")
        known = {str(r["doc_id"]) for r in spark.read.parquet(f"{tmp_path}/news").collect()}
        want = {tuple(r) for r in so_far.select(*msg.MESSAGE_ID, "key", "ts").collect() if r["key"] and r["key"].isascii() and r["key"].isdigit() and r["key"] not in known}
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert want


def surges_by_hand(counts):
    """(code, day): (n, usual) from {(code, day): n}."""
    first, found, high = min(d for _, d in counts), {}, set()
    day = dt.timedelta(days=1)
    for (code, d), n in sorted(counts.items()):
        usual = sum(counts.get((code, d - i * day), 0) for i in range(1, 8)) / 7
        if d >= first + 7 * day and n > usual + 3 * (usual + 1) ** 0.5:
            high.add((code, d))
            if (code, d - day) not in high:
                found[code, d] = (n, usual)
    return found


def test_surges_of_random_counts(spark):
    r, start = random.Random(8), dt.date(2026, 2, 20)
    counts = {(c, start + dt.timedelta(days=d)): int(r.choice([1, 2, 3, 9, 40]) * (1 + c)) for c in range(3) for d in range(60) if r.random() < 0.8}
    rows = spark.createDataFrame([(*k, n) for k, n in counts.items()], "code int, day date, n bigint")
    want = surges_by_hand(counts)
    assert {(r["code"], r["day"]): (r["n"], r["usual"]) for r in surges.surges(rows).collect()} == want and len(want) > 5
    assert surges.surges(rows.limit(0)).count() == 0


def test_alerts_are_raised_once_and_follow_late_messages(spark, data_root, tmp_path):
    """A planted surge of one topic, read in parts with a restart between them."""
    data_dir = f"{data_root}/sf0.01"
    bundle, log = ensure_bundle(spark, data_dir), read_table(spark, data_dir, "message_log")
    text = bundle.infer(log.where("length(value) > 20").limit(1).withColumnRenamed("value", "text")).first()
    code = text["dist"].index(max(text["dist"]))
    busy = spark.range(40).select(
        F.lit("planted").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(None).cast("string").alias("key"),
        F.lit(text["text"]).alias("value"), F.lit(dt.datetime(2026, 4, 2, 9)).cast("timestamp_ntz").alias("ts"),
    )
    # Late messages of the days before make the surge of another planted day an ordinary one.
    late = busy.select("topic", F.lit(1).alias("partition"), "offset", "key", "value", (F.col("ts") - F.expr("INTERVAL 2 DAYS")).alias("ts"))
    parts = [log.where("offset % 2 = 0").unionByName(busy), log.where("offset % 2 = 1"), busy, late]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        msg.run_to_end(surges.topic_surges(msg.read_messages(spark, f"{tmp_path}/log"), bundle, f"{tmp_path}/t", f"{tmp_path}/checkpoint"))
        scored = bundle.infer(spark.read.parquet(f"{tmp_path}/log").dropDuplicates(msg.MESSAGE_ID).withColumnRenamed("value", "text"))
        counts = Counter((r["dist"].index(max(r["dist"])), r["ts"].date()) for r in scored.select("ts", "dist").collect() if any(r["dist"]))
        got = surges.read_surges(spark, f"{tmp_path}/t").collect()
        assert {(r["code"], r["day"]): (r["n"], r["usual"]) for r in got} == surges_by_hand(counts)
        assert all(r["name"] == bundle.names[r["code"]] for r in got)
    changes = spark.read.parquet(f"{tmp_path}/t/alerts").where(f"code = {code} AND day = '2026-04-02'")
    assert [r["change"] for r in changes.orderBy("batch_id").collect()].count("raised") == 1
