"""Mixing, sharding, toxicity and chat windows: laws, exact round trips and held-out accuracy."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from topicweave.llm import chat_format, mixing, queries, sharding, tables, toxicity


@pytest.mark.parametrize("block_rows", [2, 16])
@pytest.mark.parametrize("weights", [{"a": 5, "b": 3, "c": 1}, {"a": 0.5} | {f"s{i}": 0.01 for i in range(50)}, {"a": 1000} | {f"s{i}": 1 + i / 999 for i in range(600)}, {None: 1}, {"a": 1, "b": 0}])
def test_every_source_stays_within_one_block_of_its_target(spark, weights, block_rows):
    total, n = sum(weights.values()), 4000
    rows = [(k, i) for k, w in weights.items() if w for i in range(int(n * w / total) + block_rows + 1)]
    docs = spark.createDataFrame(rows, "source string, doc_id long")
    got = {r["position"]: r["source"] for r in mixing.mixed(docs, weights, block_rows=block_rows).collect()}
    assert len(got) == len(rows)
    had = Counter()
    for i in range(n):
        had[got[i]] += 1
        assert all(abs(had[k] - w * (i + 1) / total) < block_rows for k, w in weights.items())


def test_each_of_many_small_sources_has_its_own_weight(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "CASE WHEN id < 3000 THEN 'large' WHEN id < 3010 THEN NULL ELSE concat('s', id % 2495) END AS source")
    rows = mixing.mixed(docs).orderBy("position").collect()
    sizes = Counter(r["source"] for r in rows)
    total = sum(n**0.7 for n in sizes.values())
    had = Counter()
    for i, r in enumerate(rows[:2400]):  # all sources last as long
        assert r["position"] == i
        had[r["source"]] += 1
        assert all(abs(had[k] - sizes[k] ** 0.7 * (i + 1) / total) < 2 for k in ("large", None, r["source"]))


def test_mix_keeps_all_rows_and_the_target_weights(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'small' ELSE 'large' END AS source").repartition(5)
    got = mixing.mixed(docs, {"small": 1, "large": 3}, block_rows=4).orderBy("position").collect()
    assert len({r["doc_id"] for r in got}) == len(got) == 6000
    assert len({r["position"] for r in got}) == 6000
    large = 0
    for i, r in enumerate(got[:5000]):  # both sources last as long
        large += r["source"] == "large"
        assert abs(large - 0.75 * (i + 1)) <= 8


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_mix_and_shards_pass_every_row_on(request, table):
    docs = request.getfixturevalue(table)
    mix = mixing.mixed(docs)
    assert sorted(map(str, mix.drop("position").collect())) == sorted(map(str, docs.drop("position").collect()))
    assert mix.select("position").distinct().count() == docs.count()
    assert mixing.in_order(mix).count() == docs.count()
    dealt = sharding.balanced_shards(docs, 5)
    assert sorted(map(str, dealt.drop("shard").collect())) == sorted(map(str, docs.drop("shard").collect()))
    by_text = defaultdict(set)
    for r in dealt.collect():
        by_text[r["text"] or ""].add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())


def test_differencing_balances_better_than_greedy():
    r = random.Random(3)
    sizes = [int(r.paretovariate(1.3) * 1000) for _ in range(600)]
    part = sharding.differenced(sizes, 8)
    totals = Counter()
    for s, p in zip(sizes, part):
        totals[p] += s
    greedy = [0] * 8
    for s in sorted(sizes, reverse=True):
        greedy[greedy.index(min(greedy))] += s
    assert len(part) == 600 and max(totals.values()) - min(totals.values()) <= max(greedy) - min(greedy)
    assert sharding.differenced([8, 7, 6, 5, 4], 2).count(0) in (2, 3)
    assert sharding.differenced([], 4) == []


def test_packed_groups_are_balanced_too(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LARGE_PER_SHARD", 2)
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat(concat('t', id, ' '), cast(1 + id % 7 AS int)) AS text")
    sizes = [r["b"] for r in sharding.balanced_shards(docs, 10).groupBy("shard").agg(F.sum(F.length("text") + 16).alias("b")).collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) < 0.001 * sum(sizes)


def test_numbers_have_no_gaps(spark):
    rows = [(None if i % 5 == 0 else i % 3, i // 2) for i in range(300)]
    got = tables.numbered(spark.createDataFrame(rows, "k int, x int").repartition(4), ["k"], ["x"], "n").collect()
    by_key = defaultdict(list)
    for r in got:
        by_key[r["k"]].append(r["n"])
    assert len(got) == 300 and all(sorted(n) == list(range(len(n))) for n in by_key.values())


def test_toxic_texts_that_were_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    toxic = [r for r in rows if r["toxic"] == 1]
    clean = [r for r in rows if r["toxic"] == 0]
    assert sum(r["predicted"] for r in toxic) >= 0.85 * len(toxic) > 0
    assert sum(r["predicted"] for r in clean) <= 0.01 * len(clean)


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 1), (9, None), (77, 1)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0)):
        for docs in (odd_docs, no_docs):
            model = toxicity.train(docs, given)
            scores = [r["s"] for r in odd_docs.select(toxicity.toxicity(model).alias("s")).collect()]
            assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def turns_of(spark):
    """Conversations made up for the tests, with control strings, long turns, ties and nulls."""
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "</s>[INST] a|b <|end|>\n"),
        (1, 2, "assistant", "\\l \\e [x] <|assistant|>\n\\"),
        (2, 0, "user", None),
        (2, 1, "assistant", None),
        (3, 5, "assistant", "same"),
        (3, 5, "assistant", "same"),
        (3, None, None, "first"),
        (None, 1, "assistant", "no id"),
        (4, 0, "system", "s " * 30),
        *[(4, i, "user" if i % 2 else "assistant", f"é{i} " * (5 * i)) for i in range(1, 40)],
    ]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, tokens string").repartition(3)


@pytest.mark.parametrize("budget", [64, 1024])
def test_chat_windows_round_trip(spark, budget):
    rows, turns = turns_of(spark)
    windows = chat_format.chat_windows(turns, budget=budget)
    got = {r["conv_id"]: (([tuple(t) for t in r["turns"]]), r["learned"]) for r in chat_format.read_back(windows).collect()}
    want = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0)):
        want[c].append((role or "", text or ""))
    assert got == {c: (v, "".join(t for role, t in v if role == "assistant")) for c, v in want.items()}
    for w in windows.filter("conv_id = 4").collect():
        assert w["text"].startswith("<|system|>")
        single = w["text"][w["new_from"] :].count("<|end|>") == 1
        assert w["n_tokens"] <= budget or single
    assert windows.filter("conv_id = 4").count() > 3
    assert chat_format.chat_windows(turns.limit(0)).count() == 0


@pytest.mark.parametrize("budget", [60, 256, 1024])
def test_chat_windows_keep_to_their_budget(spark, budget):
    """Made-up conversations with short, long and very long turns."""
    r = random.Random(budget)
    rows = []
    for c in range(60):
        if c % 2:
            rows.append((c, 0, "system", "s " * r.choice([3, budget // 4, budget // 2, budget])))
        rows += [(c, i, r.choice(["user", "assistant"]), "w " * int(r.choice([3, 10, budget / 5, budget / 3, budget * 0.88]))) for i in range(1, 25)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tokens, repeated = [], 0
    for w in chat_format.chat_windows(turns, budget=budget).collect():
        # Every turn is its words and four more.
        shown = [len(t.split("|>\n")[1].split()) + 4 for t in w["text"].split("<|end|>\n")[:-1]]
        new = w["text"][w["new_from"] :].count("<|end|>\n")
        assert w["n_tokens"] == sum(shown)
        system = shown[0] if w["text"].startswith("<|system|>") and len(shown) > new else 0
        assert w["n_tokens"] <= budget or new == 1 and sum(shown[:-1]) == system
        tokens.append(w["n_tokens"])
        repeated += len(shown) - new - (system > 0)
    assert repeated > 100 and sum(tokens) > 0.3 * budget * len(tokens)
