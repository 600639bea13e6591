"""Models judged on held-out news: the number of topics, and a classifier of the tags.

Documents are held out by a hash of ``doc_id``, as in
:func:`topicweave.plans.corpus.sample_rows_keyed`, so all crawls of an item
fall on the same side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.operators import features, topics
from topicweave.plans.bundle import total_weight, training_counts, training_rows
from topicweave.plans.corpus import in_keyed_sample, key_hash
from topicweave.plans.news import DOC_KEY, distinct_documents, read_corpus
from topicweave.session import cut_lineage, output_dir, read_table


def compare_topic_counts(spark: SparkSession, data_dir: str, counts: tuple = (5, 7, 10, 12, 15), held_out: float = 0.3) -> DataFrame:
    """``k, log_likelihood, log_perplexity, best``: topic models of several sizes on documents none of them saw.

    ``best`` marks the lowest perplexity (ties: the fewest topics). Term counts
    and idf are computed once for all models.
    """
    corpus = read_corpus(spark, data_dir)
    held = in_keyed_sample("doc_id", held_out)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenizer, hashing = features.tokenizer_stage("text"), features.hashing_stage()

    def term_counts(rows: DataFrame) -> DataFrame:
        return training_counts(rows, tokenizer, hashing, n_parts, DOC_KEY).persist(StorageLevel.MEMORY_AND_DISK)

    train, test = term_counts(corpus.where(~held)), term_counts(corpus.where(held))
    try:
        idf = features.fit_idf(train)
        seen, unseen = idf.transform(train), idf.transform(test)
        weight = total_weight(unseen)
        found = []
        for k in counts:
            likelihood = topics.log_likelihood(topics.lda_estimator(k=k).fit(seen), unseen)
            found.append((k, likelihood, -likelihood / weight))
    finally:
        train.unpersist()
        test.unpersist()
    best = min(found, key=lambda row: (row[2], row[0]))[0]
    return spark.createDataFrame(
        [(*row, row[0] == best) for row in found], "k int, log_likelihood double, log_perplexity double, best boolean"
    )


def fit_tag_classifier(labeled: DataFrame, width: int = features.DEFAULT_WIDTH) -> PipelineModel:
    """A multinomial naive Bayes classifier from ``text`` to ``code``, as one pipeline with its tokenizer and idf.

    It adds ``predicted``, the most probable code as text. Counts of labels and
    words are smoothed by one. Ties go to the lower code, and codes without
    a training document are never predicted.
    """
    # Classes are numbered without gaps; there are no more than tag names.
    codes = sorted(row["code"] for row in labeled.select("code").distinct().collect())
    tokenizer, hashing = features.tokenizer_stage("text"), features.hashing_stage(width)
    tf = hashing.transform(tokenizer.transform(labeled)).select("code", "tf").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        idf = features.fit_idf(tf)
        number = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("code")) - 1
        bayes = NaiveBayes(featuresCol="tfidf", labelCol="class", predictionCol="class_found", smoothing=1.0, modelType="multinomial")
        model = bayes.fit(idf.transform(tf).withColumn("class", number.cast("double")))
    finally:
        tf.unpersist()
    to_code = IndexToString(inputCol="class_found", outputCol="predicted", labels=[str(c) for c in codes])
    return PipelineModel(stages=[tokenizer, hashing, idf, model, to_code])


def _labeled(spark: SparkSession, data_dir: str, tags: DataFrame) -> DataFrame:
    """News with a code that has a tag name."""
    rows = training_rows(read_corpus(spark, data_dir)).withColumnRenamed("label", "code")
    return rows.join(tags.select("code"), "code", "left_semi").select(*DOC_KEY, "code", "text")


def find_mislabeled_news(spark: SparkSession, data_dir: str, parts: int = 5) -> DataFrame:
    """``doc_id, crawled_at, code, predicted, margin``: news whose tag is probably wrong.

    The news is cut into ``parts`` by a hash of ``doc_id``, and each is judged by a
    classifier trained on the others, which saw no crawl of the same items. ``margin``
    is how much more probable the predicted code is, as the logarithm of their
    ratio; null if no training document has the code.
    """
    tags = read_table(spark, data_dir, "tag_names").select(F.col("_id").cast("int").alias("code"))
    docs = cut_lineage(distinct_documents(_labeled(spark, data_dir, tags)).withColumn("part", key_hash("doc_id") % parts))
    found = spark.createDataFrame([], "doc_id bigint, crawled_at timestamp_ntz, code int, predicted int, margin double")
    for part in range(parts):
        seen, judged = docs.where(F.col("part") != part), docs.where(F.col("part") == part)
        if seen.isEmpty():
            continue
        model = fit_tag_classifier(seen)
        codes = F.array(*[F.lit(int(c)) for c in model.stages[-1].getLabels()])
        scored = model.transform(judged).where(F.size("tokens") > 0).withColumn("scores", vector_to_array("rawPrediction"))
        own = F.get("scores", F.nullif(F.array_position(codes, F.col("code")), F.lit(0)).cast("int") - 1)
        predicted = F.col("predicted").cast("int").alias("predicted")
        wrong = scored.select(*DOC_KEY, "code", predicted, (F.array_max("scores") - own).alias("margin")).where("code != predicted")
        found = found.unionByName(wrong)
    return found


def train_tag_classifier(spark: SparkSession, data_dir: str, held_out: float = 0.3) -> DataFrame:
    """``code, name, n, n_predicted, n_correct, precision, recall``: how well a saved classifier tags held-out news.

    The classifier is a Spark ML pipeline in the folder ``tag_classifier`` of
    this input's outputs; a new run replaces it.
    """
    tags = read_table(spark, data_dir, "tag_names").select(F.col("_id").cast("int").alias("code"), "name")
    named = _labeled(spark, data_dir, tags)
    held = in_keyed_sample("doc_id", held_out)

    path = output_dir(spark, data_dir, "tag_classifier")
    fit_tag_classifier(distinct_documents(named.where(~held))).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(named.where(held))
    judged = distinct_documents(scored.select(*DOC_KEY, "code", F.col("predicted").cast("int").alias("predicted")))

    # From here on there is one row per pair of codes.
    pairs = judged.groupBy("code", "predicted").agg(F.count(F.lit(1)).alias("c"))
    roles = F.array(
        F.struct(F.col("code").alias("code"), F.col("c").alias("n"), F.lit(0).cast("bigint").alias("n_predicted")),
        F.struct(F.col("predicted").alias("code"), F.lit(0).cast("bigint").alias("n"), F.col("c").alias("n_predicted")),
    )
    totals = pairs.select(F.inline(roles)).groupBy("code").agg(F.sum("n").alias("n"), F.sum("n_predicted").alias("n_predicted"))
    correct = pairs.where("code = predicted").select("code", F.col("c").alias("n_correct"))
    report = tags.join(totals, "code", "left").join(correct, "code", "left").fillna(0, ["n", "n_predicted", "n_correct"])
    return report.select(
        "code", "name", "n", "n_predicted", "n_correct",
        F.try_divide("n_correct", "n_predicted").alias("precision"),
        F.try_divide("n_correct", "n").alias("recall"),
    )
