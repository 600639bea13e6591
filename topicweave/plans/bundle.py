"""The topic-classification model bundle: train it, save it, load it, apply it.

Each training run writes a folder of its own with everything scoring needs, and
is published only when all of it is there. Readers therefore never see parts of
two models, and a run that fails leaves the bundle before it in use:

* ``pipeline/``   Spark ML ``PipelineModel``: tokenizer, hashing (its width),
                  fitted idf weights and the LDA model.
* ``topic_names/`` one ``(code, name)`` row per topic.
* ``lexicon/``    the segmenter dictionary used for unspaced text (optional).
* ``meta/``       width, topic count, training counts and evaluation figures.
* ``topic_codes/`` how topics were matched with those of an older model, if they were.
* ``quarantine/`` training rows whose label is not a number.

``published/`` beside these folders lists the finished runs; the last one counts.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.feature import HashingTF, IDFModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicweave.functions.labels import label_code, label_value
from topicweave.operators import labeling, topics
from topicweave.operators.features import DEFAULT_WIDTH, fit_idf, hashing_stage, tokenizer_stage


log = logging.getLogger(__name__)


class _Steps:
    """Logs the elapsed time of each training step."""

    def __init__(self) -> None:
        self.last = time.time()

    def done(self, step: str) -> None:
        now = time.time()
        log.info("train_bundle: %s took %.2f s", step, now - self.last)
        self.last = now


@dataclass
class TopicBundle:
    """A loaded bundle; ``names`` lists the topic names by topic code."""

    path: str
    pipeline: PipelineModel
    names: list
    width: int
    meta: dict

    @property
    def lda(self) -> LocalLDAModel:
        return self.pipeline.stages[-1]

    @property
    def idf(self) -> IDFModel:
        return self.pipeline.stages[2]

    def features(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``tokens``, ``tf`` and ``tfidf`` with the bundle's tokenizer, width and idf."""
        staged = df if text_col == "text" else df.withColumn("text", F.col(text_col))
        return PipelineModel(stages=self.pipeline.stages[:3]).transform(staged)

    def training_features(self, corpus: DataFrame) -> DataFrame:
        """``keys, label, tf, tfidf`` of the corpus's training rows, laid out as during training."""
        keys = str(self.meta.get("key_cols") or "doc_id,crawled_at").split(",")
        n_parts = int(self.meta.get("num_partitions") or 0) or int(
            corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        stages = self.pipeline.stages
        return stages[2].transform(training_counts(corpus, stages[0], stages[1], n_parts, keys))

    def infer(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the inferred topic distribution ``dist`` (array<double>) of each row's text."""
        staged = df if text_col == "text" else df.withColumn("text", F.col(text_col))
        out = self.pipeline.transform(staged)
        return out.withColumn("dist", topics.dist_array("dist_vec")).drop("tokens", "tf", "tfidf", "dist_vec")

    def lexicon(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/lexicon")


def training_rows(corpus: DataFrame) -> DataFrame:
    """Corpus rows whose tag is a decimal number, with ``label`` = its integer part."""
    return corpus.where(label_value("tag").isNotNull()).withColumn("label", label_code("tag"))


def training_counts(corpus: DataFrame, tokenizer, hashing, n_parts: int, keys: list) -> DataFrame:
    """``keys, label, tf`` of the training rows, hash partitioned on the keys and sorted.

    Tokens are hashed before the shuffle, so the sparse count vectors, not the
    texts, are repartitioned. The fixed layout makes the fit, and the
    evaluation figures (whose inference seeds follow row positions), the
    same for the same data and settings.
    """
    rows = training_rows(corpus).select(*keys, "label", "text")
    return (
        hashing.transform(tokenizer.transform(rows))
        .select(*keys, "label", "tf")
        .repartition(n_parts, *keys)
        .sortWithinPartitions(*keys)
    )


def train_bundle(
    spark: SparkSession,
    corpus: DataFrame,
    tag_names: DataFrame,
    path: str,
    lexicon: DataFrame | None = None,
    width: int = DEFAULT_WIDTH,
    k: int = topics.DEFAULT_K,
    max_iter: int = topics.DEFAULT_MAX_ITER,
    subsampling_rate: float = topics.DEFAULT_SUBSAMPLING_RATE,
    learning_offset: float = topics.DEFAULT_LEARNING_OFFSET,
    learning_decay: float = topics.DEFAULT_LEARNING_DECAY,
    seed: int = topics.DEFAULT_SEED,
    num_partitions: int | None = None,
    key_cols: tuple = ("doc_id", "crawled_at"),
    trained_on: str = "",
    continues: LocalLDAModel | None = None,
) -> tuple[TopicBundle, DataFrame]:
    """Fit tokenizer, idf and LDA on the labeled rows of ``corpus`` and name the topics.

    ``corpus`` needs ``tag`` and ``text`` (already segmented, space separated)
    plus ``key_cols``. Rows whose tag is not a number are written to the
    bundle's quarantine table and take no part. The training rows are hash
    partitioned on ``key_cols`` into ``num_partitions`` (default: the session's
    shuffle partitions) and sorted within partitions, so the same data and
    settings give the same model however the input files are laid out.

    With ``continues``, a model trained before, each topic takes the code of the
    old topic that it is most like, so codes that are stored elsewhere keep their
    meaning. The table ``topic_codes`` of the bundle says how they were matched.

    ``trained_on`` names the state of the input, for callers that retrain when
    it changes. Returns the bundle and its ``(code, name)`` table.
    """
    root, run = path, uuid.uuid4().hex
    path = f"{root}/{run}"
    steps = _Steps()
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(key_cols)
    quarantine = corpus.where(label_value("tag").isNull())
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    steps.done("quarantine")

    tokenizer = tokenizer_stage("text")
    hashing = hashing_stage(width)
    tf = training_counts(corpus, tokenizer, hashing, n_parts, keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        idf_model = fit_idf(tf)
        feats = idf_model.transform(tf)
        steps.done("term counts and idf")
        lda_model = topics.lda_estimator(
            k=k,
            max_iter=max_iter,
            subsampling_rate=subsampling_rate,
            learning_offset=learning_offset,
            learning_decay=learning_decay,
            seed=seed,
        ).fit(feats)
        steps.done("topic model fit")
        if continues is not None:
            lda_model = _continued(spark, continues, lda_model, path)
            steps.done("topic codes")
        pipeline = PipelineModel(stages=[tokenizer, hashing, idf_model, lda_model])
        pipeline.write().overwrite().save(f"{path}/pipeline")
        steps.done("pipeline save")

        dists = lda_model.transform(feats).select("label", topics.dist_array("dist_vec").alias("dist"))
        means = labeling.label_topic_means(dists)
        names = labeling.name_topics(labeling.best_label_per_topic(means), tag_names)
        names.coalesce(1).write.mode("overwrite").parquet(f"{path}/topic_names")
        # Read back, as the topics of all rows would be inferred again.
        names = spark.read.parquet(f"{path}/topic_names")
        steps.done("topic names")

        log_likelihood = float(lda_model.logLikelihood(feats))
        log_perplexity = -log_likelihood / total_weight(feats)
        n_train = int(idf_model.numDocs)
        names_by_code = labeling.names_list(names)
        log.info(
            "train_bundle: %d training rows, log likelihood %.6g, log perplexity %.6g",
            n_train,
            log_likelihood,
            log_perplexity,
        )
        steps.done("evaluation")
    finally:
        tf.unpersist()

    if lexicon is not None:
        lexicon.select("word").distinct().write.mode("overwrite").parquet(f"{path}/lexicon")
    meta = {
        "width": int(width),
        "k": int(k),
        "n_train": int(n_train),
        "log_likelihood": log_likelihood,
        "log_perplexity": log_perplexity,
        "has_lexicon": lexicon is not None,
        "num_partitions": int(n_parts),
        "key_cols": ",".join(keys),
        "run": run,
        "trained_on": trained_on,
    }
    spark.createDataFrame([meta]).coalesce(1).write.mode("overwrite").json(f"{path}/meta")
    publish(spark, root, run, trained_on)
    steps.done("lexicon and metadata")
    names_by_code = (names_by_code + [None] * k)[:k]
    bundle = TopicBundle(path=path, pipeline=pipeline, names=names_by_code, width=int(width), meta=meta)
    return bundle, spark.read.parquet(f"{path}/topic_names")


def _continued(spark: SparkSession, old: LocalLDAModel, new: LocalLDAModel, path: str) -> LocalLDAModel:
    """The new model with its topics in the order of the old ones that they continue."""
    similarity = topics.topic_similarity(old, new)
    order = topics.best_matching(similarity)
    rows = [(code, topic, float(s), order[code] == topic) for (code, topic), s in np.ndenumerate(similarity)]
    spark.createDataFrame(rows, "code int, new_topic int, similarity double, matched boolean").coalesce(1).write.parquet(f"{path}/topic_codes")
    return topics.reordered(spark, new, order, f"{path}/topic_model")


def total_weight(feats: DataFrame, col: str = "tfidf") -> float:
    """Sum of all feature values of a corpus (the denominator of log perplexity).

    Spark ML's vector summarizer adds the vectors bucket by bucket inside the
    JVM (partial sums per task, then merged); the bucket sums are added up.
    """
    from pyspark.ml.stat import Summarizer

    row = feats.select(Summarizer.sum(F.col(col)).alias("s")).first()
    return float(row["s"].toArray().sum()) if row and row["s"] is not None else 0.0


_PUBLISHED = "at double, run string, trained_on string"

# Bundles already loaded by this application, by the folder of their run. An
# entry is reused only while the saved metadata is unchanged.
_loaded: dict = {}


def load_bundle(spark: SparkSession, path: str) -> TopicBundle:
    """Load the bundle last published in ``path``, or the single run in that folder.

    Its parts have to agree on the hashing width.
    """
    if last := last_published(spark, path):
        path = f"{path}/{last['run']}"
    meta_row = spark.read.json(f"{path}/meta").first()
    meta = meta_row.asDict()
    key = (spark.sparkContext.applicationId, path)
    cached = _loaded.get(key)
    if cached is not None and cached.meta == meta:
        return cached
    pipeline = PipelineModel.load(f"{path}/pipeline")
    width = int(meta["width"])
    hashing = pipeline.stages[1]
    idf = pipeline.stages[2]
    lda = pipeline.stages[3]
    if not isinstance(hashing, HashingTF) or hashing.getNumFeatures() != width:
        raise ValueError(f"bundle {path}: hashing width differs from the trained width {width}")
    if idf.idf.size != width or lda.vocabSize() != width:
        raise ValueError(f"bundle {path}: idf or topic model width differs from the trained width {width}")
    rows = spark.read.parquet(f"{path}/topic_names").orderBy("code").collect()
    k = int(meta["k"])
    names = [None] * k
    for r in rows:
        names[int(r["code"])] = r["name"]
    bundle = TopicBundle(path=path, pipeline=pipeline, names=names, width=width, meta=meta)
    _loaded[key] = bundle
    return bundle


def publish(spark: SparkSession, path: str, run: str, trained_on: str = "") -> None:
    """Make a finished run the one that counts in its folder."""
    finished = spark.createDataFrame([(time.time(), run, trained_on)], _PUBLISHED)
    finished.coalesce(1).write.mode("append").json(f"{path}/published")


def last_published(spark: SparkSession, path: str) -> Row | None:
    """The last finished run in a bundle folder (``at``, ``run``, ``trained_on``); None if there is none.

    Only a missing folder means that there is no bundle. Any other fault is
    raised, so that a storage that fails for a moment causes no retraining.
    """
    try:
        return spark.read.schema(_PUBLISHED).json(f"{path}/published").orderBy(F.desc("at")).first()
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
