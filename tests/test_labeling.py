"""Naming topics and tagging distributions, on small hand-made distributions."""

from topicweave.operators import labeling


def dists(spark):
    rows = [
        ("a", 1, [0.5, 0.25, 0.25]),
        ("b", 1, [0.75, 0.125, 0.125]),
        ("c", 2, [0.125, 0.75, 0.125]),
        ("d", 2, [0.25, 0.5, 0.25]),
        ("e", None, [0.375, 0.125, 0.5]),
        ("z", None, [0.0, 0.0, 0.0]),
    ]
    return spark.createDataFrame(rows, "id string, label int, dist array<double>")


def test_means_winners_and_names(spark):
    d = dists(spark).where("label IS NOT NULL")
    means = labeling.label_topic_means(d)
    got = {(r["topic"], r["label"]): (r["mean"], r["n"]) for r in means.collect()}
    assert got[(0, 1)] == (0.625, 2) and got[(1, 2)] == (0.625, 2) and got[(2, 1)] == (0.1875, 2)
    winners = labeling.best_label_per_topic(means)
    assert {r["topic"]: r["label"] for r in winners.collect()} == {0: 1, 1: 2, 2: 1}
    tags = spark.createDataFrame([(1, "sports"), (2, "finance")], "_id int, name string")
    names = labeling.name_topics(winners, tags)
    assert {r["code"]: r["name"] for r in names.collect()} == {0: "sports", 1: "finance", 2: "sports"}


def test_top_two_and_names(spark):
    d = dists(spark)
    rows = labeling.top_k_rows(d, ["id"], "dist", 2).collect()
    got = {(r["id"], r["rank"]): (r["topic"], r["weight"]) for r in rows}
    assert got[("a", 1)] == (0, 0.5) and got[("a", 2)] == (1, 0.25)
    assert got[("e", 1)] == (2, 0.5) and got[("e", 2)] == (0, 0.375)
    assert ("z", 1) not in got
    names = ["sports", "finance", "sports"]
    tagged = {r["id"]: r["n"] for r in d.select("id", labeling.top_names("dist", names).alias("n")).collect()}
    assert tagged["c"] == ["finance", "sports"] and tagged["e"] == ["sports", "sports"] and tagged["z"] == []


def test_null_names_are_left_out(spark):
    d = dists(spark)
    tagged = {r["id"]: r["n"] for r in d.select("id", labeling.top_names("dist", [None, "finance", None]).alias("n")).collect()}
    assert tagged["a"] == ["finance"] and tagged["e"] == []
