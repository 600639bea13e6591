"""News items over time: versions current at a message, vocabularies."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from topicweave.operators.asof import with_current_version
from topicweave.plans import crawls


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(crawls.message_item_versions(spark, data_dir), duck(data_dir), crawls.MESSAGE_ITEM_VERSIONS_SQL)


START = dt.datetime(2026, 3, 28, 22)


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def one_busy_item():
    """Made-up events, most of them of one item, over some hours with a change to summer time in many places."""
    r = random.Random(3)
    versions = [("busy", r.randrange(0, 600, 7), None) for _ in range(60)] + [("busy", 70, None), ("calm", 300, None), (None, 5, None), ("calm", None, None)]
    versions = [(k, m, f"{k} {m}") for k, m, _ in versions]
    events = [(i, r.choice(["busy"] * 9 + ["calm", None, "unknown"]), r.randrange(0, 660)) for i in range(600)]
    return events + [(600, "busy", None), (601, "busy", 70), (602, "calm", 300)] + events[:9], versions


@pytest.mark.parametrize("seconds, zone", [(60, "UTC"), (3600, "America/New_York"), (3600, "Europe/Berlin"), (10**9, "UTC")])
def test_versions_of_a_busy_item(spark, one_busy_item, seconds, zone):
    events, versions = one_busy_item
    left = spark.createDataFrame([(i, k, at(m), 0) for i, k, m in events], "id int, name string, time timestamp_ntz, version int")
    right = spark.createDataFrame([(k, at(m), v) for k, m, v in versions], "name string, since timestamp_ntz, text string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        left = left.withColumnRenamed("version", "n")
        got = {r["id"]: r["version"] and r["version"]["text"] for r in with_current_version(left, right, "name", "time", "since", ["id"], seconds).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = {}
    for i, k, m in events:
        known = [(s, v) for n, s, v in versions if n == k and None not in (n, s, m) and s <= m]
        want[i] = max(known)[1] if known else None
    assert got == want


def test_a_busy_item_is_spread_over_tasks(spark, one_busy_item):
    events, versions = one_busy_item
    left = spark.createDataFrame([(i, "busy", at(m or 0)) for i, _, m in events], "id int, name string, time timestamp_ntz")
    right = spark.createDataFrame([(k, at(m), v) for k, m, v in versions], "name string, since timestamp_ntz, text string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = with_current_version(left, right, "name", "time", "since", ["id"], 1800)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        # Events are sorted, matched and freed of copies after one shuffle.
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(sizes) > 4 and max(sizes) < sum(sizes) / 2
    assert plan.split("Union")[0].count("Exchange") == 1
