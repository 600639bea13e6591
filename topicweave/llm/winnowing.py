"""Document fingerprints by winnowing.

Every run of ``gram`` bytes has a rolling hash. Of each ``window`` consecutive
hashes the smallest is kept with its position, the rightmost one among equals.
Two texts that share at least ``gram + window - 1`` bytes in a row therefore
share a kept hash, while about two in ``window + 1`` hashes are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from topicweave.llm.spans import rolling

_LOW = np.uint64(0xFFFFFFFF)


def prints(text: bytes, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes (32 bits) and their byte positions, in text order.

    Windows also reach over both ends of the text, so short texts keep hashes
    too. A text shorter than ``gram`` is one gram; an empty one keeps nothing.
    """
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    h = rolling(np.frombuffer(text, np.uint8), min(gram, len(text)))
    # Later positions make smaller keys, so the minimum is the rightmost of equal hashes.
    key = np.full(len(h) + 2 * (window - 1), np.iinfo(np.uint64).max)
    key[window - 1 : window - 1 + len(h)] = (h & ~_LOW) | (_LOW - np.arange(len(h), dtype=np.uint64))
    width = 1
    while width < window:
        step = min(width, window - width)
        key = np.minimum(key[:-step], key[step:])
        width += step
    kept = key[np.append(True, key[1:] != key[:-1])]
    return (kept >> np.uint64(32)).astype(np.int64), (_LOW - (kept & _LOW)).astype(np.int64)


def winnowed(text: str | Column = "text", gram: int = 12, window: int = 40) -> Column:
    """A text's fingerprint as a struct of two arrays, ``hashes`` and ``positions``. Null counts as empty."""

    @arrow_udf("struct<hashes: array<long>, positions: array<long>>")
    def run(texts: pa.Array) -> pa.Array:
        # Texts are taken out of the batch one by one, so that no second copy of all of them is held.
        found = [prints((t.as_py() or "").encode("utf-8"), gram, window) for t in texts]
        ends = pa.array(np.cumsum([0, *(len(h) for h, _ in found)]), pa.int32())
        columns = [pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *(f[side] for f in found)])) for side in (0, 1)]
        return pa.StructArray.from_arrays(columns, ["hashes", "positions"])

    return run(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct hashes that two fingerprints have in common; two empty ones are alike."""
    either = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a["hashes"], b["hashes"])) / either)


def as_text(a: Column) -> Column:
    """A fingerprint as one string: its hashes in hexadecimal, in text order."""
    return F.concat_ws(" ", F.transform(a["hashes"], lambda h: F.lower(F.hex(h))))
