"""Benchmark passages, licences and fingerprints against brute-force versions."""

import random
import re

import numpy as np
import pytest

from tests.llm.conftest import prose
from topicweave.llm import decontaminate, license_scan, winnowing

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def matches_by_hand(docs, items, size=13):
    def words(t):
        return WORD.findall((t or "").translate(UPPER))

    found = []
    for d, t in docs:
        w, hit, ids = words(t), set(), set()
        places = {}
        for n in {min(size, len(words(x))) for _, x in items} - {0}:
            for i in range(len(w) - n + 1):
                places.setdefault(tuple(w[i : i + n]), []).append(i)
        for name, x in items:
            v = words(x)
            for i in range(max(1, len(v) - size + 1) if v else 0):
                part = tuple(v[i : i + size])
                for s in places.get(part, []):
                    hit.update(range(s, s + len(part)))
                    ids.add(name)
        found.append((d, len(w), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(w)))
    return found


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 400])
def test_made_up_benchmark(spark, odd_docs, no_docs, block_bytes):
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    items = [(1, " ".join(texts[1].split()[5:30]).upper()), (2, "one"), (3, "nowhere at all"), (4, ""), (5, None), (6, "two, WORDS!"), (6, texts[4]), (7, "x x x")]
    benchmark = spark.createDataFrame([(*i, "t") for i in items], "item_id long, text string, words string")
    want = matches_by_hand([(r["doc_id"], r["text"]) for r in odd_docs.collect()], items)
    found = decontaminate.benchmark_matches(odd_docs, benchmark, block_bytes=block_bytes)
    got = [(r["doc_id"], r["n_words"], r["n_hit"], sorted(r["items"]), r["contaminated"]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert decontaminate.benchmark_matches(no_docs, benchmark).count() == 0
    assert {r["n_hit"] for r in decontaminate.benchmark_matches(odd_docs, benchmark.limit(0)).collect()} == {0}


def test_given_benchmark(corpus, spark, data_root):
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    want = matches_by_hand([(r["doc_id"], r["text"]) for r in corpus.collect()], [tuple(r) for r in benchmark.collect()])
    found = decontaminate.benchmark_matches(corpus, benchmark)
    got = [(r["doc_id"], r["n_words"], r["n_hit"], sorted(r["items"]), r["contaminated"]) for r in found.collect()]
    assert sorted(got) == sorted(want)
    assert any(r[4] for r in got)


def test_proximity_finds_a_reordered_passage(spark):
    passage = [f"rare{i}" for i in range(13)]
    docs = spark.createDataFrame([(1, " ".join(reversed(passage))), (2, prose(1, 50)), (3, " ".join(passage))], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(passage))], "item_id long, text string")
    got = {r["doc_id"]: (r["items"], r["near_items"]) for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert got == {1: ([], [9]), 2: ([], []), 3: ([9], [])}


def test_licences(spark, odd_docs, no_docs):
    mit = dict(license_scan.TEMPLATES[::-1])["MIT"]
    long_mit = max((t for n, t in license_scan.TEMPLATES if n == "MIT"), key=len)
    docs = [
        (1, prose(1, 30) + "\nreleased under  the MIT license\n" + prose(2, 20)),
        (2, long_mit.replace("free of charge", "without any charge")),
        (3, prose(3, 10) + "\n\n" + long_mit.replace(", ", ",\n") + "\n\n" + prose(4, 10)),
        (4, "The licence of the work is unknown."),
        (5, None),
        (6, ""),
        (None, "Licensed under CC BY-NC 4.0."),
    ]
    got = {r["doc_id"]: [x["licence"] for x in r["licences"]] for r in license_scan.licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert mit and got == {1: ["MIT"], 2: ["MIT"], 3: ["MIT"], 4: [], 5: [], 6: [], None: ["CC-BY-NC-4.0"]}
    assert license_scan.licences(odd_docs).count() == odd_docs.count()
    assert license_scan.licences(no_docs).count() == 0


def test_licences_that_share_their_line(spark):
    by_name = {}
    for name, text in license_scan.TEMPLATES:
        by_name.setdefault(name, []).append(text)
    conditions = re.split("(?= [12][.] )", by_name["BSD-2-Clause"][0])
    docs = [
        (1, "This project is released under the MIT License.", ["MIT"]),
        (2, "Copyright 2024 Jane Doe. Released under the MIT License.", ["MIT"]),
        (3, "Copyright 2020 Jane Doe\n\n" + "\n\n".join(conditions), ["BSD-2-Clause"]),
        (4, "MIT License. " + by_name["MIT"][-1] + " THE SOFTWARE IS PROVIDED AS IS. " + prose(8, 300), ["MIT"]),
        *[(10 + i, f"{prose(i, 9)} {text} {prose(i + 50, 20)}", [name]) for i, (name, text) in enumerate(license_scan.TEMPLATES)],
        (5, "He was released under the terms of his parole, with a driving license from MIT.", []),
    ]
    found = license_scan.licences(spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string"))
    assert {r["doc_id"]: [x["licence"] for x in r["licences"]] for r in found.collect()} == {i: names for i, _, names in docs}


def test_licence_likeness_is_the_dice_coefficient(spark, corpus):
    """Lines, paragraphs, whole texts, and all stretches of a template's length."""

    def words(t):
        return "".join(c if c.isalnum() else " " for c in t.lower()).split()

    def pairs(w):
        return {*zip(w, w[1:])}

    known = [(n, words(t), tuple(license_scan.NAMED_BY.get(n, "").split())) for n, t in license_scan.TEMPLATES]
    known = [(n, len(w), pairs(w), by) for n, w, by in known]
    # Notices made up for the test: words left out, added and changed, within and across lines.
    r, planted = random.Random(9), []
    for i in range(120):
        w = re.split("( )", r.choice(license_scan.TEMPLATES)[1])
        for _ in range(r.randrange(4)):
            w[r.randrange(0, len(w), 2)] = r.choice(["", "new words", "x", "\n", "\n\n"])
        planted.append((-i, prose(i, 5) + r.choice([" ", "\n", "\n\n"]) + "".join(w) + r.choice([" ", "\n"]) + prose(i + 1, 6)))
    docs = corpus.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id long, text string"))
    exact, least = {}, {}
    for d, text in docs.collect():
        text = text or ""
        parts = [pairs(words(p)) for p in [*text.split("\n"), *re.split(r"\n\s*\n", text), text]]
        every, best, stretched = words(text), {}, {}
        shared = pairs(every)
        for name, size, t, by in known:
            if 3 * len(shared & t) < 2 * len(t) - 1e-9:
                continue
            likeness = [2 * len(p & t) / (len(p) + len(t)) for p in parts if not by or by in p]
            stretches = [pairs(every[i : i + size]) for i in range(max(1, len(every) - size + 1))]
            stretches = [2 * len(p & t) / (len(p) + len(t)) for p in stretches if not by or by in p]
            for found, values in ((best, likeness), (stretched, likeness + stretches)):
                if max(values, default=0) >= 0.8:
                    found[name] = max(max(values), found.get(name, 0))
        least[d], exact[d] = best, stretched
    got = {r["doc_id"]: {x["licence"]: x["likeness"] for x in r["licences"]} for r in license_scan.licences(docs).collect()}
    assert got.keys() == exact.keys()
    for d, found in got.items():
        # A stretch is compared where a telling pair stands at its place; a better one may begin a word beside it.
        assert least[d].keys() <= found.keys() <= exact[d].keys()
        assert all(least[d].get(n, 0) <= x <= exact[d][n] for n, x in found.items())
    missed = sum(len(exact[d].keys() - got[d].keys()) for d in got)
    assert missed <= 0.02 * sum(map(len, exact.values())) and sum(map(len, exact.values())) > 100


@pytest.mark.parametrize("gram,window", [(12, 40), (3, 4), (1, 1), (5, 2)])
def test_winnowing_keeps_the_rightmost_least_hash_of_each_window(gram, window):
    for text in [b"", b"a", b"abab" * 30, prose(1, 90).encode(), "é".encode() * 50]:
        hashes, positions = winnowing.prints(text, gram, window)
        every, _ = winnowing.prints(text, gram, 1)
        want = set()
        for end in range(len(every) + window - 1 if len(every) else 0):
            part = range(max(0, end - window + 1), min(len(every), end + 1))
            want.add(min(part, key=lambda i: (every[i], -i)))
        assert positions.tolist() == sorted(want)
        assert hashes.tolist() == [every[i] for i in sorted(want)]


def test_likeness_of_fingerprints(spark):
    shared = prose(5, 60)
    pairs = [("", ""), (None, ""), ("", "a"), (shared, shared), (prose(1, 80) + shared, shared + prose(2, 80)), (prose(1, 80), prose(2, 80))]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    df = df.select("i", winnowing.winnowed("a").alias("a"), winnowing.winnowed("b").alias("b"))
    got = [r["x"] for r in df.select("i", winnowing.likeness(df["a"], df["b"]).alias("x")).orderBy("i").collect()]
    assert got[:4] == [1.0, 1.0, 0.0, 1.0] and 0.15 < got[4] < 0.6 and got[5] < 0.05


def test_each_benchmark_window_is_held_once_with_all_its_items(spark):
    benchmark = spark.createDataFrame([("a", "x y z x y"), ("b", "y z x"), ("c", "Z!"), ("d", ""), ("e", None)], "item_id string, text string")
    passages = decontaminate._passages(benchmark, 0, 1, 3)
    word = {number: name.decode() for name, number in passages.terms.items()}
    documents = {"x": 5, "y": 2, "z": 1}
    windows = decontaminate._windows(passages, np.array([documents[word[i]] for i in range(len(word))]))
    found = {}
    for i, start in enumerate(windows.starts):
        text = " ".join(word[w] for w in windows.words[start : start + 3] if w >= 0)
        items = windows.items[windows.of_window[i] : windows.of_window[i + 1]]
        found[text] = ("".join(word[w] for w in windows.rarest[i] if w >= 0), sorted(windows.ids[j] for j in items))
    assert found == {"x y z": ("zyx", ["a"]), "y z x": ("zyx", ["a", "b"]), "z x y": ("zyx", ["a"]), "z": ("z", ["c"])}
    assert len(windows.starts) == 4
    # Windows with a word that no document has can't be found.
    assert len(decontaminate._windows(passages, np.array([documents[word[i]] - 1 for i in range(len(word))])).starts) == 0
