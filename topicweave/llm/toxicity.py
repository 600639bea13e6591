"""Toxic text detection from confirmed toxic examples and unlabelled text.

Only positive labels are used to tell the classes apart. The other training
texts count as unlabelled: a share of them (the class prior) is toxic too. The
risk of a linear classifier is estimated without negative labels, and its
negative part is kept from falling below zero, where it would only reward
remembering the positive examples (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh32_intdigest

# Words are also compared by their first letters, so that inflected forms share evidence.
STEMS = (4, 5, 6, 7)
# Every ASCII byte that is neither letter nor digit parts words.
_APART = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes) -> set[bytes]:
    """The distinct lower-cased words of a text and their first letters, marked as such."""
    words = set(text.translate(_APART).split())
    found = set(words)
    for n in STEMS:
        found.update(w[:n] + b"*" for w in words if len(w) > n)
    return found


@dataclass(frozen=True)
class Settings:
    """What training may use.

    ``positives`` and ``unlabelled`` bound the training sample in documents.
    ``buckets`` is the number of hashed terms, ``features`` of these are kept.
    """

    positives: int = 2_000
    unlabelled: int = 6_000
    buckets: int = 1 << 18
    features: int = 1_200
    steps: int = 600
    rate: float = 0.05
    decay: float = 1e-4
    seed: int = 7


@dataclass(frozen=True)
class Model:
    """A linear classifier over the presence of hashed terms."""

    buckets: int
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[bytes], float]:
        """The function that gives one text's probability of being toxic."""
        weight = dict(zip(self.features.tolist(), self.weights.tolist()))
        known: dict[bytes, float] = {}

        def of(term: bytes) -> float:
            if len(known) > 500_000:
                known.clear()
            known[term] = found = weight.get(xxh32_intdigest(term) % self.buckets, 0.0)
            return found

        def score(text: bytes) -> float:
            total = self.bias
            for term in terms(text):
                w = known.get(term)
                total += of(term) if w is None else w
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def _hashed(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [sorted({xxh32_intdigest(t) % buckets for t in terms(x.as_py() or b"")}) for x in texts]
            yield pa.record_batch({"toxic": batch.column("toxic"), "terms": pa.array(found, pa.list_(pa.int32()))})

    return run


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, settings: Settings) -> tuple[np.ndarray, float]:
    """Weights and bias that lower the non-negative risk with the logistic loss, by Adam over all rows."""
    w = np.zeros(positive.shape[1] + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    p = np.hstack((positive, np.ones((len(positive), 1), np.float32)))
    u = np.hstack((unlabelled, np.ones((len(unlabelled), 1), np.float32)))
    for step in range(1, settings.steps + 1):
        gp, gu = p @ w.astype(np.float32), u @ w.astype(np.float32)
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        # Losses: log(1 + exp(-g)) as positive, log(1 + exp(g)) as negative.
        as_negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        grad_negative = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        grad = -prior * (p.T @ (1 - sp)) / len(p) + grad_negative if as_negative >= 0 else -grad_negative
        grad = grad + settings.decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w - settings.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit a classifier on texts whose label says toxic, and on other labelled texts taken as unlabelled.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (1 or 0). The class prior is the share of toxic among all
    ``labels``. The sample is bounded by ``settings`` and chosen by a hash of
    ``doc_id``. Rows with a null id or label are left out. Without toxic and
    other texts to learn from, the model calls nothing toxic.
    """
    labels = labels.select("doc_id", "toxic").filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    nothing = Model(settings.buckets, np.empty(0, np.int64), np.empty(0), -30.0)
    n, toxic = labels.agg(F.count(F.lit(1)), F.sum(F.expr("IF(toxic = 1, 1, 0)"))).first()
    if not toxic:
        return nothing
    mixed = F.xxhash64("doc_id", F.lit(settings.seed))
    sample = labels.filter("toxic = 1").orderBy(mixed, "doc_id").limit(settings.positives).withColumn("toxic", F.lit(1)).unionByName(
        labels.withColumn("toxic", F.lit(0)).orderBy(mixed.bitwiseXOR(F.lit(0x5555)), "doc_id").limit(settings.unlabelled)
    )
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "text")
    rows = rows.mapInArrow(_hashed(settings.buckets), "toxic int, terms array<int>").toArrow()
    is_toxic = rows["toxic"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return nothing
    found = rows["terms"].combine_chunks()
    ends, flat = found.offsets.to_numpy(), found.flatten().to_numpy()

    def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The sample's terms and their rows, a few rows at a time."""
        for i in range(0, len(is_toxic), 256):
            j = min(i + 256, len(is_toxic))
            yield flat[ends[i] : ends[j]], np.repeat(np.arange(i, j), np.diff(ends[i : j + 1]))

    # Terms that toxic texts have much oftener than all texts.
    in_toxic, in_all = np.zeros(settings.buckets), np.zeros(settings.buckets)
    for found, row in parts():
        in_toxic += np.bincount(found[is_toxic[row]], minlength=settings.buckets) / is_toxic.sum()
        in_all += np.bincount(found[~is_toxic[row]], minlength=settings.buckets) / (~is_toxic).sum()
    gain = in_toxic * np.log((in_toxic + 1e-9) / (in_all + 1e-3))
    kept = np.argsort(-gain, kind="stable")[: settings.features]
    kept = np.sort(kept[gain[kept] > 0])
    at = np.full(settings.buckets, -1)
    at[kept] = np.arange(len(kept))
    x = np.zeros((len(is_toxic), len(kept)), np.float32)
    for found, row in parts():
        use = at[found] >= 0
        x[row[use], at[found[use]]] = 1
    weights, bias = _fit(x[is_toxic], x[~is_toxic], toxic / n, settings)
    return Model(settings.buckets, kept, weights, bias)


def toxicity(model: Model, text: str | Column = "text") -> Column:
    """The probability that a text is toxic, as a column. Null counts as an empty text."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        of = model.scorer()
        return pd.Series([of(t.encode("utf-8") if t else b"") for t in texts], dtype="float64")

    return score(text)
