import random

import pytest

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words in lines of twelve."""
    r = random.Random(seed)
    found = [r.choice(WORDS) for _ in range(n)]
    return "\n".join(" ".join(found[i : i + 12]) for i in range(0, n, 12))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: copies, near copies, null and empty texts, null and repeated ids."""
    base, other = prose(1, 120), prose(2, 90)
    rows = [
        (1, base, "a"),
        (2, base, "a"),
        (3, base.replace("w", "W", 1), None),
        (4, other, "b"),
        (5, prose(3, 40) + "\n" + other, "b"),
        (6, None, "a"),
        (7, "", None),
        (8, " \n\t ", "c"),
        (9, "one", "c"),
        (9, "one", "c"),
        (9, "Two words", "c"),
        (None, prose(4, 50), "a"),
        (None, None, None),
        (10, "x " * 80, "a"),
        (11, "École été ÉCOLE\u0085   naïve\x7fword " + prose(5, 30), "a"),
        (12, prose(6, 4000), "a"),
        (13, prose(7, 30) + " " + prose(1, 120)[:300], "d"),
    ]
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame([(*r, i, "x", i) for i, r in enumerate(rows)], "doc_id long, text string, source string, size int, shard string, position int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
