"""SimHash groups, repeated passages and repeated lines against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.conftest import prose
from topicweave.llm import components, line_dedup, simhash, substring_dedup

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def simhash_by_hand(text):
    words = SPACE.findall((text or "").translate(UPPER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups_by_hand(docs, bits):
    fps = [simhash_by_hand(t) for _, t in docs]
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    a = np.array(fps, np.uint64)
    for i in range(len(docs)):
        for j in np.flatnonzero(np.bitwise_count(a[i] ^ a[:i]) <= bits):
            root[top(i)] = top(int(j))
    least = {}
    for i, (d, _) in enumerate(docs):
        if d is not None:
            least[top(i)] = min(d, least.get(top(i), d))
    return [(d, f - (f >> 63 << 64), least.get(top(i))) for i, ((d, _), f) in enumerate(zip(docs, fps))]


@pytest.mark.parametrize("table", ["odd_docs", "corpus", "no_docs"])
def test_near_duplicates_match_all_pairs(request, table):
    docs = request.getfixturevalue(table)
    want = groups_by_hand([(r["doc_id"], r["text"]) for r in docs.collect()], 4)
    assert rows(simhash.near_duplicates(docs), "doc_id", "fp", "component_id") == sorted(want, key=str)


def near_keys(n, seed=5):
    """Made-up fingerprints, many of them few bits apart."""
    r = random.Random(seed)
    found = [r.getrandbits(64) for _ in range(n)]
    for _ in range(n):
        k = r.choice(found)
        for _ in range(r.randint(1, 6)):
            k ^= 1 << r.randrange(64)
        found.append(k)
    return sorted(set(found))


@pytest.mark.parametrize("bucket_rows,pairs", [(100_000, 1_000_000), (3, 50)])
def test_trie_join_connects_what_is_near(spark, monkeypatch, bucket_rows, pairs):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", pairs)
    keys = near_keys(300)
    fps = spark.createDataFrame([(k - (k >> 63 << 64),) for k in keys], "fp long")
    found = {r["node"]: r["component"] for r in components.components(simhash.near_links(fps, 4)).collect()}
    group = {k: k for k in keys}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (a ^ b).bit_count() <= 4:
                group[top(a)] = top(b)
    want, got = defaultdict(set), defaultdict(set)
    for k in keys:
        signed = k - (k >> 63 << 64)
        want[top(k)].add(signed)
        got[found.get(signed, signed)].add(signed)
    assert sorted(map(sorted, want.values())) == sorted(map(sorted, got.values()))


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*path, *star, (200, 200)], "u long, v long")
    want = [(i, 0) for i in range(1, 41)] + [(i, 100) for i in range(101, 160)]
    assert rows(components.components(links), "node", "component") == sorted(want, key=str)


def passages_by_hand(texts, window):
    words = [SPACE.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    found = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        found.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return found


@pytest.mark.parametrize("table,window", [("odd_docs", 35), ("odd_docs", 12), ("odd_docs", 2), ("corpus", 35), ("no_docs", 35)])
def test_repeated_passages_match_counted_windows(request, table, window):
    docs = request.getfixturevalue(table)
    given = docs.select("doc_id", "text").collect()
    want = [(r["doc_id"], *x) for r, x in zip(given, passages_by_hand([r["text"] for r in given], window))]
    got = substring_dedup.without_repeated_passages(docs, window=window)
    assert rows(got, "doc_id", "n_words", "n_removed", "text") == sorted(want, key=str)


def test_a_passage_shared_by_most_texts(spark):
    shared = prose(50, 60)
    texts = [prose(60 + i, 30) + " " + shared + " " + prose(500 + i, 20) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    want = [(i, *x) for i, x in enumerate(passages_by_hand(texts, 35))]
    got = substring_dedup.without_repeated_passages(docs)
    assert rows(got, "doc_id", "n_words", "n_removed", "text") == sorted(want, key=str)
    assert all(removed >= 60 for _, _, removed, _ in want)


def lines_by_hand(docs, size):
    order = sorted({(-1 if d is None else d, t or "") for d, t in docs}, key=lambda x: x[0])
    filled = {x: [line for line in x[1].split("\n") if line.strip(" ")] for x in order}
    return order, filled


@pytest.mark.parametrize("size", [1, 2, 3])
def test_repeated_lines_go_but_their_first_place_stays(spark, size):
    a, b, c = (prose(i, 60) for i in (11, 12, 13))
    docs = [(1, a), (2, b + "\n\n" + a), (3, a.split("\n")[0] + "\n" + c), (4, c + "\n" + c), (5, None), (6, ""), (None, "alone"), (7, "\n \n")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    order, filled = lines_by_hand(docs, size)
    places = {}
    for key in order:
        for i in range(len(filled[key]) - size + 1):
            places.setdefault(tuple(filled[key][i : i + size]), (key, i))
    want = []
    for d, t in docs:
        key = (-1 if d is None else d, t or "")
        lines = filled[key]
        gone = {j for i in range(len(lines) - size + 1) if places[tuple(lines[i : i + size])] != (key, i) for j in range(i, i + size)}
        n, kept = 0, []
        for line in (t or "").split("\n"):
            if line.strip(" "):
                if n not in gone:
                    kept.append(line)
                n += 1
            else:
                kept.append(line)
        want.append((d, len(lines), len(gone), t if not gone else "\n".join(kept)))
    got = line_dedup.without_repeated_lines(df, min_lines=size)
    assert rows(got, "doc_id", "n_lines", "n_removed", "text") == sorted(want, key=str)


def test_single_lines_go_if_they_are_long_or_a_whole_text(spark):
    long, head = prose(14, 40).replace("\n", " "), "Contents"
    docs = [(1, long), (2, long), (3, f"{head}\nthree\n{long}\nend"), (4, f"{head}\nfour"), (5, "short text"), (6, "\nshort text"), (7, f"{long}\n{head}\nfour")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    want = [(1, long), (2, ""), (3, f"{head}\nthree\nend"), (4, f"{head}\nfour"), (5, "short text"), (6, ""), (7, "")]
    assert rows(got, "doc_id", "text") == want


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_line_dedup_keeps_every_row(request, table):
    docs = request.getfixturevalue(table)
    got = line_dedup.without_repeated_lines(docs)
    assert got.count() == docs.count()
    assert all(sum(s["end"] - s["start"] for s in r["runs"]) == r["n_removed"] <= r["n_lines"] for r in got.collect())


def test_ids_of_any_type_or_none(spark):
    """Made-up web addresses as ids sort as text; of copies without an id one stays."""
    text, other = prose(21, 80), prose(22, 80)
    docs = [("https://b.example/2", text), ("https://a.example/1", text), (None, other), (None, other), (None, other), ("9", "own words"), ("10", None)]
    df = spark.createDataFrame(docs, "doc_id string, text string").repartition(3)
    before = spark.sql("SHOW TABLES").count()
    got = rows(line_dedup.without_repeated_lines(df), "doc_id", "text")
    assert got == sorted([("https://b.example/2", ""), ("https://a.example/1", text), (None, other), (None, ""), (None, ""), ("9", "own words"), ("10", None)], key=str)
    want = [(d, *x) for (d, _), x in zip(docs, passages_by_hand([t for _, t in docs], 35))]
    assert rows(substring_dedup.without_repeated_passages(df), "doc_id", "n_words", "n_removed", "text") == sorted(want, key=str)
    assert spark.sql("SHOW TABLES").count() == before


def test_a_very_frequent_run_is_split_between_tasks(spark):
    """The join that finds later places reads its smaller side from files, so Spark may split the larger one."""
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('one\ntwo\n', id) AS text")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ranks = line_dedup.line_ranks(line_dedup._named(docs), 100).repartition(8)
        later = line_dedup._later(ranks, 1)
        assert later.count() == 2 * 399
        later.collect()
        assert "skew=true" in later._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
