"""Online LDA topic models on hashed TF-IDF features.

Fitting uses Spark ML's online variational Bayes optimizer (Hoffman, Blei and
Bach, 2010): every iteration samples a mini-batch of the distributed corpus
and only the k x width topic matrix lives on the driver, so the corpus size is
not bounded by driver memory.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.functions.vectors import vector_parts

# Settings of the production topic model: topics, iterations, mini-batch
# fraction, learning offset and decay, and the fixed seed.
DEFAULT_K = 7
DEFAULT_MAX_ITER = 12
DEFAULT_SUBSAMPLING_RATE = 0.05
DEFAULT_LEARNING_OFFSET = 1024.0
DEFAULT_LEARNING_DECAY = 0.51
DEFAULT_SEED = 1435876747


def lda_estimator(
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    subsampling_rate: float = DEFAULT_SUBSAMPLING_RATE,
    learning_offset: float = DEFAULT_LEARNING_OFFSET,
    learning_decay: float = DEFAULT_LEARNING_DECAY,
    seed: int = DEFAULT_SEED,
    features_col: str = "tfidf",
    dist_col: str = "dist_vec",
) -> LDA:
    """An online LDA estimator with the document concentration optimised."""
    return LDA(
        k=k,
        maxIter=max_iter,
        optimizer="online",
        subsamplingRate=subsampling_rate,
        learningOffset=learning_offset,
        learningDecay=learning_decay,
        optimizeDocConcentration=True,
        seed=seed,
        featuresCol=features_col,
        topicDistributionCol=dist_col,
    )


def topic_term_weights(spark: SparkSession, model: LocalLDAModel) -> DataFrame:
    """``topic, bucket, weight``: the fitted (unnormalised) topic-term matrix in long form.

    The matrix has k x width cells and is already held by the driver as part
    of the model.
    """
    values = model.topicsMatrix().toArray()  # width x k
    width, k = values.shape
    frame = pd.DataFrame(
        {
            "topic": np.repeat(np.arange(k, dtype=np.int32), width),
            "bucket": np.tile(np.arange(width, dtype=np.int32), k),
            "weight": values.T.reshape(-1).astype(np.float64),
        }
    )
    return spark.createDataFrame(frame, "topic int, bucket int, weight double")


def describe_topics(model: LocalLDAModel, n_terms: int = 5) -> DataFrame:
    """``topic, rank, bucket, weight``: each topic's heaviest buckets by normalised weight."""
    d = model.describeTopics(n_terms)
    return d.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip(F.col("termIndices").alias("b"), F.col("termWeights").alias("w"))).alias("pos", "z"),
    ).select(
        "topic",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("z.b").cast("int").alias("bucket"),
        F.col("z.w").alias("weight"),
    )


def dist_array(dist_vec_col: str = "dist_vec") -> "F.Column":
    """The topic distribution vector as ``array<double>``."""
    return vector_to_array(F.col(dist_vec_col))


def _digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the log gamma function for numbers above 0, by its series from ``x + 8`` on."""
    far = x + 8
    r = far**-2.0
    series = np.log(far) - 0.5 / far - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))
    return series - sum(1 / (x + i) for i in range(8))


_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def log_likelihood(model: LocalLDAModel, docs: DataFrame) -> float:
    """The variational lower bound on the log likelihood of all rows, whose features are sparse vectors.

    It is the bound of Spark ML's ``logLikelihood``, which prepares the whole topic
    matrix again for every row. Here the matrix is prepared once, and a row costs its
    inference and its own buckets. Inference starts from other random
    values, so the two results differ by as much as its tolerance allows.
    """
    prior, weights = model.estimatedDocConcentration().toArray(), model.topicsMatrix().toArray()
    log_weights = _digamma(weights) - _digamma(weights.sum(axis=0))  # expected, width x k

    @F.pandas_udf("double")
    def bound(dist: pd.Series, buckets: pd.Series, counts: pd.Series) -> pd.Series:
        if dist.empty:
            return pd.Series(dtype="float64")
        row = np.repeat(np.arange(len(dist)), buckets.map(len))
        bucket, count = np.concatenate(buckets.to_numpy()), np.concatenate(counts.to_numpy())
        total = np.bincount(row, count, len(dist))[:, None]
        # The Dirichlet parameters add up to those of the prior and the counts. Rows without counts keep the prior and add 0.
        found = np.where(total > 0, np.stack(dist.to_numpy()) * (prior.sum() + total), prior)
        log_dist = _digamma(found) - _digamma(found.sum(axis=1, keepdims=True))
        log_count = np.full(len(row), -np.inf)
        for of_row, of_bucket in zip(log_dist.T, log_weights.T):
            log_count = np.logaddexp(log_count, of_row[row] + of_bucket[bucket])
        return pd.Series(
            np.bincount(row, count * log_count, len(dist))
            + ((prior - found) * log_dist + _log_gamma(found) - _log_gamma(prior)).sum(axis=1)
            + math.lgamma(prior.sum())
            - _log_gamma(found.sum(axis=1))
        )

    features = model.getFeaturesCol()
    inferred = model.transform(docs.select(features)).select(
        dist_array(model.getTopicDistributionCol()).alias("dist"), vector_parts(features).alias("v")
    )
    of_docs = inferred.agg(F.sum(bound("dist", "v.indices", "v.values"))).first()[0] or 0.0
    # Without any row, the bound is that of the topics themselves.
    return of_docs + model.logLikelihood(docs.limit(0))


def topic_similarity(old: LocalLDAModel, new: LocalLDAModel) -> np.ndarray:
    """Cosine of the bucket weights of every old topic (row) and new topic (column)."""
    sides = [model.topicsMatrix().toArray() for model in (old, new)]
    first, second = (side / np.linalg.norm(side, axis=0) for side in sides)
    return first.T @ second


def best_matching(similarity: np.ndarray) -> list[int]:
    """The column for each row, no column twice, so that the matched values have the greatest possible sum.

    Rows are placed one by one. A new row takes the column that costs the total
    least, counting what it costs to move the rows that have to make way.
    """
    k = len(similarity)
    cost = similarity.max(initial=0.0) - similarity
    row_price, column_price = np.zeros(k), np.zeros(k)
    owner = [-1] * k
    for newcomer in range(k):
        distance, came_from, settled = np.full(k, np.inf), [-1] * k, np.zeros(k, bool)
        row, column, reached = newcomer, -1, 0.0
        visited = []
        while row >= 0:
            visited.append((row, reached))
            way = reached + cost[row] - row_price[row] - column_price
            for c in np.flatnonzero(~settled & (way < distance)):
                distance[c], came_from[c] = way[c], column
            column = int(np.argmin(np.where(settled, np.inf, distance)))
            reached, settled[column] = distance[column], True
            row = owner[column]
        for r, at in visited:
            row_price[r] += reached - at
        column_price[settled] -= reached - distance[settled]
        while column >= 0:
            before = came_from[column]
            owner[column] = owner[before] if before >= 0 else newcomer
            column = before
    return [owner.index(row) for row in range(k)]


def reordered(spark: SparkSession, model: LocalLDAModel, order: list[int], path: str) -> LocalLDAModel:
    """The model with its topics in another order, saved in ``path``: topic ``order[i]`` comes to place ``i``."""
    model.write().overwrite().save(path)
    saved = spark.read.parquet(f"{path}/data")
    row = saved.first().asDict()
    weights, concentration = row["topicsMatrix"].toArray()[:, order], row["docConcentration"].toArray()[order]
    row |= {"topicsMatrix": DenseMatrix(*weights.shape, weights.ravel("F")), "docConcentration": DenseVector(concentration)}
    spark.createDataFrame([tuple(row.values())], saved.schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/data")
    return LocalLDAModel.load(path)
