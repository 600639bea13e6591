"""Jobs of the news topic-classification service over its tables.

Each public function takes a SparkSession and the folder holding the tables
(``news_docs``, ``news_requests``, ``lexicon_words``, ``tag_names``) and
returns a DataFrame. Models and written tables go under the session's shared
work folder (see :func:`topicweave.session.work_root`).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.functions.text import space_words, tokens
from topicweave.operators import features, labeling, segment as seg, topics
from topicweave.operators.characters import CharacterModel, character_counts
from topicweave.plans.bundle import TopicBundle, last_published, load_bundle, publish, train_bundle, training_rows
from topicweave.session import cut_lineage, in_new_session, output_dir, read_table, spread

DOC_KEY = ["doc_id", "crawled_at"]


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news corpus as read, spread over the task slots for text-heavy work."""
    return spread(read_table(spark, data_dir, "news_docs"))


def distinct_documents(df: DataFrame) -> DataFrame:
    """One row per (doc_id, crawled_at) of a per-row result.

    Rows with equal keys are copies, so their results are equal too. Scoring
    every row and then dropping repeated rows shuffles only the small results
    instead of the texts; copies are few, so the repeated work is small.
    Whole rows are compared (they are equal exactly when their keys are),
    which lets Spark use hash aggregation with a map-side pass instead of a
    sort-based ``first()`` over array and vector columns.
    """
    return df.distinct()


# ---------------------------------------------------------------- bundle


def bundle_path(spark: SparkSession, data_dir: str) -> str:
    return output_dir(spark, data_dir, "bundle")


def train_named_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 7-topic model on the labeled corpus, name its topics and save the bundle.

    Returns ``code, name``. The new bundle takes the old one's place once it is
    complete.
    """
    corpus = read_corpus(spark, data_dir)
    _, names = train_bundle(
        spark,
        corpus,
        read_table(spark, data_dir, "tag_names"),
        bundle_path(spark, data_dir),
        lexicon=read_table(spark, data_dir, "lexicon_words"),
        trained_on=training_state(spark, data_dir),
    )
    return names


def retrain_stable_topics(spark: SparkSession, data_dir: str, seed: int = 1, path: str | None = None) -> DataFrame:
    """Train the topic model again, with each topic under the code of the old topic that it continues.

    Returns ``code, new_topic, similarity, matched`` for every pair of an old code and a
    topic of the new model. The new bundle goes to ``path`` (by default a folder of its own);
    with :func:`bundle_path` it takes the place of the old one once it is complete.
    """
    old = ensure_bundle(spark, data_dir)
    new, _ = train_bundle(
        spark,
        read_corpus(spark, data_dir),
        read_table(spark, data_dir, "tag_names"),
        path or output_dir(spark, data_dir, "retrained_bundle"),
        lexicon=read_table(spark, data_dir, "lexicon_words"),
        seed=seed,
        trained_on=training_state(spark, data_dir),
        continues=old.lda,
    )
    return spark.read.parquet(f"{new.path}/topic_codes")


def training_state(spark: SparkSession, data_dir: str, tables: tuple = ("news_docs", "tag_names", "lexicon_words")) -> str:
    """A digest of the files that a model is trained on: their names, sizes and times of change."""
    file = ["_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"]
    files = reduce(DataFrame.union, [read_table(spark, data_dir, t).select(*file) for t in tables]).distinct()
    n, digest = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{n}:{digest}"


def ensure_bundle(spark: SparkSession, data_dir: str) -> TopicBundle:
    """The bundle trained on the tables that ``data_dir`` holds now; trained and saved first if there is none."""
    return _current_bundle(spark, data_dir)[0]


def _current_bundle(spark: SparkSession, data_dir: str) -> tuple[TopicBundle, bool]:
    """The bundle of :func:`ensure_bundle`, and whether this call trained it."""
    path = bundle_path(spark, data_dir)
    last = last_published(spark, path)
    if train := last is None or last["trained_on"] != training_state(spark, data_dir):
        train_named_topics(spark, data_dir)
    return load_bundle(spark, path), train


# ---------------------------------------------------------------- features


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, crawled_at, tokens``: lower-cased tokens split at ASCII white-space runs."""
    docs = read_corpus(spark, data_dir).select(*DOC_KEY, "text")
    tokenized = features.tokenizer_stage("text").transform(docs)
    # Tokens hold no spaces. Joined to one text they take half the room of a list in the shuffle.
    joined = distinct_documents(tokenized.select(*DOC_KEY, F.array_join("tokens", " ").alias("joined")))
    return joined.select(*DOC_KEY, space_words("joined").alias("tokens"))


def hashing_tf(spark: SparkSession, data_dir: str, width: int = features.DEFAULT_WIDTH) -> DataFrame:
    """``doc_id, crawled_at, bucket, tf``: token counts per hash bucket, one row per used bucket."""
    corpus = read_corpus(spark, data_dir).select(*DOC_KEY, "text")
    tf = distinct_documents(features.hashed_tf(corpus, "text", width).select(*DOC_KEY, "tf"))
    return features.long_form(tf, DOC_KEY)


def idf_fit(spark: SparkSession, data_dir: str, width: int = features.DEFAULT_WIDTH) -> DataFrame:
    """``bucket, df, idf`` for every bucket, over all corpus rows as read."""
    tf = features.hashed_tf(read_corpus(spark, data_dir).select("text"), "text", width)
    return features.idf_table(spark, features.fit_idf(tf))


def tfidf(spark: SparkSession, data_dir: str, width: int = features.DEFAULT_WIDTH) -> DataFrame:
    """``doc_id, crawled_at, bucket, tf, tfidf``: bucket counts times corpus idf, not normalised."""
    corpus = read_corpus(spark, data_dir).select(*DOC_KEY, "text")
    tf = features.hashed_tf(corpus, "text", width).select(*DOC_KEY, "tf")
    model = features.fit_idf(tf)
    weighted = model.transform(distinct_documents(tf))
    return features.long_form(weighted, DOC_KEY, "tf", "tfidf")


def idf_save_load(spark: SparkSession, data_dir: str, width: int = features.DEFAULT_WIDTH) -> DataFrame:
    """Fit idf, save it with its tokenizer and width, reload it in a new session and apply it."""
    from pyspark.ml import PipelineModel

    corpus = read_corpus(spark, data_dir)
    tokenizer, hashing = features.tokenizer_stage("text"), features.hashing_stage(width)
    model = features.fit_idf(hashing.transform(tokenizer.transform(corpus.select("text"))))
    path = output_dir(spark, data_dir, "idf_model")
    PipelineModel(stages=[tokenizer, hashing, model]).write().overwrite().save(path)

    other, loaded = in_new_session(spark, lambda: PipelineModel.load(path))
    check_width(loaded, width)
    tf = PipelineModel(stages=loaded.stages[:2]).transform(read_corpus(other, data_dir).select(*DOC_KEY, "text"))
    weighted = loaded.stages[2].transform(distinct_documents(tf.select(*DOC_KEY, "tf")))
    return features.long_form(weighted, DOC_KEY, "tf", "tfidf").select(*DOC_KEY, "bucket", "tfidf")


def check_width(pipeline, width: int) -> None:
    """Raise when a saved hashing/idf pipeline was fitted for another width."""
    hashing, idf = pipeline.stages[1], pipeline.stages[2]
    if hashing.getNumFeatures() != width or idf.idf.size != width:
        raise ValueError(f"saved idf weights have width {idf.idf.size}, features have width {width}")


# ---------------------------------------------------------------- topic model


def _training_features(spark: SparkSession, data_dir: str, bundle: TopicBundle) -> DataFrame:
    """The features of the bundle's training rows, in the layout used when it was fitted."""
    return bundle.training_features(read_corpus(spark, data_dir)).select("tfidf")


def lda_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the topic model anew; ``topic, bucket, weight``: its topic-term weights, saved with the model."""
    train_named_topics(spark, data_dir)
    bundle = load_bundle(spark, bundle_path(spark, data_dir))
    bundle.lda.write().overwrite().save(output_dir(spark, data_dir, "lda_model"))
    return topics.topic_term_weights(spark, bundle.lda)


def lda_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the variational lower bound on the training rows' log likelihood.

    Training ends with this evaluation, so it isn't repeated if the model had to be trained first.
    """
    bundle, trained = _current_bundle(spark, data_dir)
    ll = bundle.meta["log_likelihood"] if trained else bundle.lda.logLikelihood(_training_features(spark, data_dir, bundle))
    return spark.createDataFrame([(float(ll),)], "log_likelihood double")


def lda_log_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the upper bound on the training rows' log perplexity; see :func:`lda_log_likelihood`."""
    from topicweave.plans.bundle import total_weight

    bundle, trained = _current_bundle(spark, data_dir)
    if trained:
        lp = bundle.meta["log_perplexity"]
    else:
        feats = _training_features(spark, data_dir, bundle).persist()
        try:
            lp = -bundle.lda.logLikelihood(feats) / total_weight(feats)
        finally:
            feats.unpersist()
    return spark.createDataFrame([(float(lp),)], "log_perplexity double")


def describe_topics(spark: SparkSession, data_dir: str, n_terms: int = 5) -> DataFrame:
    """``topic, rank, bucket, weight``: each topic's heaviest buckets by normalised weight."""
    return topics.describe_topics(ensure_bundle(spark, data_dir).lda, n_terms)


def infer_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, crawled_at, dist``: inferred topic proportions of every distinct document."""
    bundle = ensure_bundle(spark, data_dir)
    corpus = read_corpus(spark, data_dir).select(*DOC_KEY, "text")
    return distinct_documents(bundle.infer(corpus).select(*DOC_KEY, "dist"))


def lda_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the topic model, reload it in a new session and score every distinct document."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.clustering import LocalLDAModel

    bundle = ensure_bundle(spark, data_dir)
    path = output_dir(spark, data_dir, "lda_model")
    bundle.lda.write().overwrite().save(path)
    other, reloaded = in_new_session(spark, lambda: LocalLDAModel.load(path))
    pipeline = PipelineModel(stages=bundle.pipeline.stages[:3] + [reloaded])
    out = pipeline.transform(read_corpus(other, data_dir).select(*DOC_KEY, "text"))
    return distinct_documents(out.select(*DOC_KEY, topics.dist_array("dist_vec").alias("dist")))


def topic_top_words(spark: SparkSession, data_dir: str, n_terms: int = 5) -> DataFrame:
    """``topic, rank, bucket, weight, words``: the corpus words hashing into each top bucket.

    The distinct tokens are found with a partial-then-final aggregate and
    checkpointed, so each distinct word (not each occurrence) is hashed with
    the bundle's own hashing stage; then they are matched to the topics' top
    buckets.
    """
    from topicweave.functions.vectors import vector_parts

    bundle = ensure_bundle(spark, data_dir)
    top = topics.describe_topics(bundle.lda, n_terms)
    corpus = read_corpus(spark, data_dir).select("text")
    vocab = cut_lineage(corpus.select(F.explode(tokens("text")).alias("word")).distinct())
    hashed = bundle.pipeline.stages[1].transform(vocab.select("word", F.array("word").alias("tokens")))
    buckets = hashed.select("word", F.get(vector_parts("tf").getField("indices"), 0).alias("bucket"))
    wanted = F.broadcast(top.select("bucket").distinct())
    words = (
        buckets.join(wanted, "bucket", "left_semi")
        .groupBy("bucket")
        .agg(F.array_sort(F.collect_list("word")).alias("words"))
    )
    return top.join(words, "bucket", "left").select(
        "topic", "rank", "bucket", "weight", F.coalesce("words", F.array().cast("array<string>")).alias("words")
    )


def name_accuracy(bundle: TopicBundle, labeled_docs: DataFrame, tag_names: DataFrame) -> DataFrame:
    """One row ``n, n_match, accuracy``: documents whose strongest topic's name is their label's name.

    ``labeled_docs`` has the document key, an int ``label`` and ``text``.
    Documents count when their label has a tag name and their distribution
    is not all zeros; repeated documents count once.
    """
    tags = tag_names.select(F.col("_id").cast("int").alias("label"), F.col("name").alias("label_name"))
    scored = distinct_documents(bundle.infer(labeled_docs).select(*DOC_KEY, "label", "dist"))
    first = F.get(labeling.names_lookup(bundle.names), labeling.top_k("dist", 1)[0].getField("topic"))
    labeled = scored.join(tags, "label", "inner")
    evaluated = labeled.where(~labeling.is_all_zero("dist")).select((first == F.col("label_name")).alias("hit"))
    return evaluated.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("hit", F.lit(False))).alias("n_match")
    ).select("n", "n_match", (F.col("n_match") / F.col("n")).alias("accuracy"))


def topic_name_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n, n_match, accuracy``: labeled documents whose strongest topic's name is their label's name."""
    bundle = ensure_bundle(spark, data_dir)
    docs = training_rows(read_corpus(spark, data_dir)).select(*DOC_KEY, "label", "text")
    return name_accuracy(bundle, docs, read_table(spark, data_dir, "tag_names"))


def held_out_topic_accuracy(spark: SparkSession, data_dir: str, held_out_fraction: float = 0.3) -> DataFrame:
    """One row ``n, n_match, accuracy`` measured on documents the topic model never saw.

    The corpus is split by a hash of ``doc_id`` (all crawls of an item fall on
    the same side, as in :func:`topicweave.plans.corpus.sample_rows_keyed`);
    a bundle is trained on the rest and the held-out labeled documents are
    scored like :func:`topic_name_accuracy`.
    """
    from topicweave.plans.corpus import in_keyed_sample

    corpus = read_corpus(spark, data_dir)
    held = in_keyed_sample("doc_id", held_out_fraction)
    bundle, _ = train_bundle(
        spark,
        corpus.where(~held),
        read_table(spark, data_dir, "tag_names"),
        output_dir(spark, data_dir, "held_out_bundle"),
        lexicon=read_table(spark, data_dir, "lexicon_words"),
    )
    docs = training_rows(corpus.where(held)).select(*DOC_KEY, "label", "text")
    return name_accuracy(bundle, docs, read_table(spark, data_dir, "tag_names"))


def tag_corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, crawled_at, names``: each distinct document's two strongest topic names, stored as a table."""
    bundle = ensure_bundle(spark, data_dir)
    scored = bundle.infer(read_corpus(spark, data_dir).select(*DOC_KEY, "text"))
    out = distinct_documents(scored.select(*DOC_KEY, labeling.top_names("dist", bundle.names, 2).alias("names")))
    path = f"{bundle.path}/tagged_corpus"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _strongest_topics(spark: SparkSession, data_dir: str, extra: tuple = ()) -> tuple:
    """Distinct documents with the code of their strongest topic (null for documents without tokens)."""
    bundle = ensure_bundle(spark, data_dir)
    scored = bundle.infer(read_corpus(spark, data_dir).select(*DOC_KEY, *extra, "text"))
    first = labeling.top_k("dist", 1)[0].getField("topic")
    top = scored.select(*DOC_KEY, *extra, F.when(~labeling.is_all_zero("dist"), first).alias("code"))
    return bundle, distinct_documents(top)


def _with_names(df: DataFrame, names_by_code: list) -> DataFrame:
    return df.withColumn("name", F.get(labeling.names_lookup(names_by_code), F.col("code")))


def topic_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month, code, name, n, share``: how the topic mix of published news moves month by month.

    Every distinct document with a publishing time and at least one token
    counts once, under its strongest topic; ``share`` is its topic's part of
    that month's documents. The per-month totals come from the same grouped
    counts (a window over at most months x topics rows), not a second pass.
    """
    from pyspark.sql import Window

    bundle, top = _strongest_topics(spark, data_dir, ("published_at",))
    counted = (
        top.where(F.col("published_at").isNotNull() & F.col("code").isNotNull())
        .groupBy(F.date_trunc("month", "published_at").cast("timestamp_ntz").alias("month"), "code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("month"))
    return _with_names(counted, bundle.names).select(
        "month", F.col("code").cast("int"), "name", "n", share.alias("share")
    )


def source_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, code, name, n, share``: what each source site writes about.

    Every distinct document with at least one token counts once, under its
    strongest topic; ``share`` is that topic's part of the site's documents.
    Counts are aggregated per task before the shuffle, so a site holding a
    large part of the corpus costs one row per task and topic.
    """
    from pyspark.sql import Window

    bundle, top = _strongest_topics(spark, data_dir, ("source",))
    counted = top.where(F.col("code").isNotNull()).groupBy("source", "code").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("source"))
    return _with_names(counted, bundle.names).select(
        "source", F.col("code").cast("int"), "name", "n", share.alias("share")
    )


# ---------------------------------------------------------------- requests


def segmented_requests(spark: SparkSession, data_dir: str, lexicon: DataFrame | None = None, index_mode: bool = False) -> DataFrame:
    """``req_id, words`` of every request, segmented against the lexicon."""
    reqs = read_table(spark, data_dir, "news_requests")
    lex = lexicon if lexicon is not None else read_table(spark, data_dir, "lexicon_words")
    return seg.segment(reqs, lex, key="req_id", text_col="content", index_mode=index_mode)


def segment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``req_id, words``: longest-match segmentation of every request, written as a table."""
    path = output_dir(spark, data_dir, "segmented_requests")
    segmented_requests(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def segment_index_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``req_id, words``: segmentation for search indexing (inner 2- and 3-character words too)."""
    return segmented_requests(spark, data_dir, index_mode=True)


def segment_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``req_id, words``: frequency-based segmentation for search indexing.

    Each Han run is split along its most probable path through the
    dictionary (word scores ln(freq / total)), the way frequency-based
    Chinese segmenters do, and, as in index mode, longer words are preceded
    by the dictionary words of two and three characters inside them.
    Characters of words missing from the dictionary stay single; see
    :func:`segment_unknown_words`.
    """
    reqs = read_table(spark, data_dir, "news_requests")
    lex = read_table(spark, data_dir, "lexicon_words")
    return seg.segment(reqs, lex, key="req_id", text_col="content", index_mode=True, method="probable")


def ensure_character_model(spark: SparkSession, data_dir: str) -> CharacterModel:
    """The model of how characters form words, learned from the segmented news; saved, and learned again when those change."""
    path, state = output_dir(spark, data_dir, "character_model"), training_state(spark, data_dir, ("news_docs",))
    last = last_published(spark, path)
    if last is None or last["trained_on"] != state:
        run = uuid.uuid4().hex
        character_counts(tokenize(spark, data_dir)).coalesce(1).write.parquet(f"{path}/{run}")
        publish(spark, path, run, state)
        last = last_published(spark, path)
    return CharacterModel.from_counts(spark.read.parquet(f"{path}/{last['run']}"))


def segment_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``req_id, words``: segmentation for search indexing that also finds words the dictionary lacks.

    Texts are split by word frequency as in :func:`segment_by_frequency`. Characters
    that are left single side by side are put together to words the way the
    segmented news uses them.
    """
    reqs, lex = (read_table(spark, data_dir, t) for t in ("news_requests", "lexicon_words"))
    model = ensure_character_model(spark, data_dir)
    return seg.segment(reqs, lex, key="req_id", text_col="content", index_mode=True, method="guessed", model=model)


def bundle_texts(
    spark: SparkSession,
    bundle: TopicBundle,
    texts: DataFrame,
    key: str = "req_id",
    text_col: str = "content",
    carry: tuple = ("id",),
    segmented: bool = False,
) -> DataFrame:
    """``key, *carry, text``: texts ready for the bundle's tokenizer.

    Unspaced texts are segmented with the bundle's own lexicon and their
    words joined by single spaces; already segmented texts pass through.
    """
    if segmented:
        return texts.select(key, *carry, F.col(text_col).alias("text"))
    words = seg.segment(texts, bundle.lexicon(spark), key=key, text_col=text_col, carry=tuple(carry))
    return words.select(key, *carry, F.array_join("words", " ").alias("text"))


def classify(
    spark: SparkSession,
    bundle: TopicBundle,
    texts: DataFrame,
    key: str = "req_id",
    text_col: str = "content",
    carry: tuple = ("id",),
    k: int = 2,
    segmented: bool = False,
) -> DataFrame:
    """``key, *carry, rank, code, name, weight``: each text's ``k`` strongest named topics by weight.

    Texts whose distribution is all zeros (no words) and topics without a
    name give no rows. One plan, whatever the number of texts.
    """
    scored = bundle.infer(bundle_texts(spark, bundle, texts, key, text_col, carry, segmented))
    ranked = labeling.top_k_rows(scored, [key, *carry], "dist", k)
    lookup = labeling.names_lookup(bundle.names)
    return (
        ranked.select(
            key, *carry, "rank", F.col("topic").alias("code"), F.get(lookup, F.col("topic")).alias("name"), "weight"
        )
        .where(F.col("name").isNotNull())
    )


def _request_texts(spark: SparkSession, data_dir: str, bundle: TopicBundle) -> DataFrame:
    """Requests with ``text``: their words joined by single spaces, segmented with the bundle's lexicon."""
    reqs = read_table(spark, data_dir, "news_requests").select("req_id", "id", "content")
    return bundle_texts(spark, bundle, reqs)


def featurize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``req_id, bucket, tf, tfidf``: request texts weighted with the training corpus's idf."""
    bundle = ensure_bundle(spark, data_dir)
    feats = bundle.features(_request_texts(spark, data_dir, bundle))
    return features.long_form(feats, ["req_id"], "tf", "tfidf")


def join_request_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``req_id, id, dist``: every request with its inferred distribution, the caller's id unchanged."""
    bundle = ensure_bundle(spark, data_dir)
    return bundle.infer(_request_texts(spark, data_dir, bundle)).select("req_id", "id", "dist")


def classify_texts(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """``req_id, id, rank, code, name, weight``: each request's two strongest named topics, by weight."""
    bundle = ensure_bundle(spark, data_dir)
    reqs = read_table(spark, data_dir, "news_requests").select("req_id", "id", "content")
    return classify(spark, bundle, reqs, k=k)


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the feature queries return; the tests compare both.

_DOC_TOKENS = """
SELECT doc_id, crawled_at,
       list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[ \\t\\n\\x0B\\f\\r]+'), lambda t: t <> '') AS tokens
FROM (SELECT DISTINCT doc_id, crawled_at, text FROM news_docs) d
"""

DOCUMENT_TOKENS_SQL = _DOC_TOKENS

# MurmurHash3 x86 32-bit with seed 42 of each word's UTF-8 bytes, taken
# modulo the width 4096 (a power of two, so the unsigned value suffices).
# Arithmetic is on UBIGINT, reduced modulo 2^32 after each product or shift.
_WORD_BUCKETS = """
v AS (SELECT w, strlen(w)::UBIGINT AS n, hex(encode(w)) AS h FROM vocab),
b AS (
  SELECT w, n,
    list_transform(range(0, (n // 4)::BIGINT), lambda i:
        ('0x' || substr(h, (8*i+1)::BIGINT, 2))::UBIGINT
      | (('0x' || substr(h, (8*i+3)::BIGINT, 2))::UBIGINT << 8)
      | (('0x' || substr(h, (8*i+5)::BIGINT, 2))::UBIGINT << 16)
      | (('0x' || substr(h, (8*i+7)::BIGINT, 2))::UBIGINT << 24)) AS ks,
    list_reduce(list_transform(range(0, (n % 4)::BIGINT), lambda j:
        ('0x' || substr(h, (8*(n // 4) + 2*j + 1)::BIGINT, 2))::UBIGINT << (8*j)), lambda a, x: a | x, 0::UBIGINT) AS tail
  FROM v
),
m AS (
  SELECT w, n,
    list_transform(ks, lambda k: (((((k * 3432918353) % 4294967296) << 15) % 4294967296
                              | (((k * 3432918353) % 4294967296) >> 17)) * 461845907) % 4294967296) AS mk,
    (((((tail * 3432918353) % 4294967296) << 15) % 4294967296
      | (((tail * 3432918353) % 4294967296) >> 17)) * 461845907) % 4294967296 AS mt
  FROM b
),
r AS (
  SELECT w, n, mt,
    list_reduce(mk, lambda hh, k: ((((xor(hh, k) << 13) % 4294967296) | (xor(hh, k) >> 19)) * 5 + 3864292196) % 4294967296,
                42::UBIGINT) AS h1
  FROM m
),
f AS (SELECT w, xor(xor(h1, mt), n) AS h2 FROM r),
g1 AS (SELECT w, (xor(h2, h2 >> 16) * 2246822507) % 4294967296 AS h3 FROM f),
g2 AS (SELECT w, (xor(h3, h3 >> 13) * 3266489909) % 4294967296 AS h4 FROM g1),
buckets AS (SELECT w, (xor(h4, h4 >> 16) % 4096)::INTEGER AS bucket FROM g2)
"""

DOCUMENT_BUCKET_COUNTS_SQL = f"""
WITH t AS (SELECT doc_id, crawled_at, unnest(tokens) AS w FROM ({_DOC_TOKENS}) d),
vocab AS (SELECT DISTINCT w FROM t),
{_WORD_BUCKETS}
SELECT doc_id, crawled_at, bucket, count(*)::DOUBLE AS tf
FROM t JOIN buckets USING (w)
GROUP BY doc_id, crawled_at, bucket
"""

_ROW_BUCKETS = f"""
rt AS (
  SELECT row_number() OVER () AS rid,
         list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[ \\t\\n\\x0B\\f\\r]+'), lambda t: t <> '') AS tokens
  FROM news_docs
),
t AS (SELECT rid, unnest(tokens) AS w FROM rt),
vocab AS (SELECT DISTINCT w FROM t),
{_WORD_BUCKETS},
dfs AS (SELECT bucket, count(DISTINCT rid) AS df FROM t JOIN buckets USING (w) GROUP BY bucket),
idf AS (
  SELECT g.bucket::INTEGER AS bucket, coalesce(dfs.df, 0)::BIGINT AS df,
         ln(((SELECT count(*) FROM news_docs) + 1.0) / (coalesce(dfs.df, 0) + 1.0)) AS idf
  FROM range(0, 4096) g(bucket) LEFT JOIN dfs ON dfs.bucket = g.bucket
)
"""

BUCKET_IDF_SQL = f"WITH {_ROW_BUCKETS} SELECT bucket, df, idf FROM idf"

DOCUMENT_TFIDF_SQL = f"""
WITH {_ROW_BUCKETS},
dt AS (SELECT doc_id, crawled_at, unnest(tokens) AS w FROM ({_DOC_TOKENS}) d),
tf AS (
  SELECT doc_id, crawled_at, bucket, count(*)::DOUBLE AS tf
  FROM dt JOIN buckets USING (w)
  GROUP BY doc_id, crawled_at, bucket
)
SELECT doc_id, crawled_at, tf.bucket, tf, tf * idf.idf AS tfidf
FROM tf JOIN idf ON tf.bucket = idf.bucket
"""

_FULLWIDTH_FROM = "".join(chr(c) for c in range(0xFF10, 0xFF1A)) + "".join(chr(c) for c in range(0xFF21, 0xFF3B)) + "".join(
    chr(c) for c in range(0xFF41, 0xFF5B)
)
_FULLWIDTH_TO = "0123456789" + "abcdefghijklmnopqrstuvwxyz" * 2

# Forward longest matching written as a recursive walk over each Han run:
# at every stop take the longest lexicon word starting there, else one
# character; ASCII letter-digit runs are whole words.
_LONGEST_MATCH_WALK = f"""
WITH RECURSIVE
lex AS (SELECT DISTINCT word FROM lexicon_words WHERE length(word) >= 2),
req AS (
  SELECT req_id,
         regexp_extract_all(translate(lower(coalesce(content, '')), '{_FULLWIDTH_FROM}', '{_FULLWIDTH_TO}'),
                            '[一-鿿]+|[a-z0-9]+') AS runs
  FROM news_requests
),
runs AS (
  SELECT req_id, r, runs[r] AS run
  FROM req, LATERAL (SELECT unnest(generate_series(1, len(runs))) AS r) g
),
han AS (SELECT * FROM runs WHERE regexp_matches(run, '^[一-鿿]')),
cand AS (
  SELECT h.req_id, h.r, ps.p, ls.l
  FROM han h,
       LATERAL (SELECT unnest(generate_series(1, length(h.run))) AS p) ps,
       LATERAL (SELECT unnest(generate_series(2, (SELECT max(length(word)) FROM lex))) AS l) ls
  WHERE ps.p + ls.l - 1 <= length(h.run) AND substr(h.run, ps.p, ls.l) IN (SELECT word FROM lex)
),
best AS (SELECT req_id, r, p, max(l) AS l FROM cand GROUP BY req_id, r, p),
walk(req_id, r, p, l, n) AS (
  SELECT h.req_id, h.r, 1, coalesce(b.l, 1), length(h.run)
  FROM han h LEFT JOIN best b ON b.req_id = h.req_id AND b.r = h.r AND b.p = 1
  UNION ALL
  SELECT w.req_id, w.r, w.p + w.l, coalesce(b.l, 1), w.n
  FROM walk w LEFT JOIN best b ON b.req_id = w.req_id AND b.r = w.r AND b.p = w.p + w.l
  WHERE w.p + w.l <= w.n
),
words AS (
  SELECT w.req_id, w.r, w.p, substr(h.run, w.p, w.l) AS word FROM walk w JOIN han h USING (req_id, r)
  UNION ALL
  SELECT req_id, r, 1, run FROM runs WHERE NOT regexp_matches(run, '^[一-鿿]')
)
"""

LONGEST_MATCH_WORDS_SQL = _LONGEST_MATCH_WALK + """
SELECT q.req_id, coalesce(list(w.word ORDER BY w.r, w.p) FILTER (WHERE w.word IS NOT NULL), []) AS words
FROM news_requests q LEFT JOIN words w ON w.req_id = q.req_id
GROUP BY q.req_id
"""

# Index mode: before each longest-match word longer than two (three)
# characters come its two- (three-) character substrings that are lexicon
# words, left to right.
INDEX_MODE_WORDS_SQL = _LONGEST_MATCH_WALK + """,
parts AS (
  SELECT req_id, r, p, 2 AS phase, 0 AS j, word FROM words
  UNION ALL
  SELECT w.req_id, w.r, w.p, k.k - 2 AS phase, g.j, substr(w.word, g.j, k.k) AS word
  FROM words w,
       (SELECT unnest([2, 3]) AS k) k,
       LATERAL (SELECT unnest(generate_series(1, length(w.word) - k.k + 1)) AS j) g
  WHERE length(w.word) > k.k AND substr(w.word, g.j, k.k) IN (SELECT word FROM lex)
)
SELECT q.req_id,
       coalesce(list(w.word ORDER BY w.r, w.p, w.phase, w.j) FILTER (WHERE w.word IS NOT NULL), []) AS words
FROM news_requests q LEFT JOIN parts w ON w.req_id = q.req_id
GROUP BY q.req_id
"""

IDF_RELOADED_TFIDF_SQL = f"SELECT doc_id, crawled_at, bucket, tfidf FROM ({DOCUMENT_TFIDF_SQL}) t"

# Request words as in LONGEST_MATCH_WORDS_SQL, hashed into buckets, weighted
# with idf fitted over the training rows (rows whose trimmed tag is a number).
FEATURIZED_REQUESTS_SQL = _LONGEST_MATCH_WALK + f""",
rw AS (SELECT req_id, word AS w FROM words),
trn AS (
  SELECT row_number() OVER () AS rid,
         list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[ \\t\\n\\x0B\\f\\r]+'), lambda t: t <> '') AS tokens
  FROM news_docs
  WHERE regexp_full_match(regexp_replace(tag, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
                          '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
),
tt AS (SELECT rid, unnest(tokens) AS w FROM trn),
vocab AS (SELECT w FROM rw UNION SELECT w FROM tt),
{_WORD_BUCKETS},
dfs AS (SELECT bucket, count(DISTINCT rid) AS df FROM tt JOIN buckets USING (w) GROUP BY bucket),
tf AS (SELECT req_id, bucket, count(*)::DOUBLE AS tf FROM rw JOIN buckets USING (w) GROUP BY req_id, bucket)
SELECT req_id, tf.bucket, tf, tf * ln(((SELECT count(*) FROM trn) + 1.0) / (coalesce(dfs.df, 0) + 1.0)) AS tfidf
FROM tf LEFT JOIN dfs ON dfs.bucket = tf.bucket
"""
