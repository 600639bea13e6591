"""Hashed term frequencies and inverse document frequencies.

Tokens are hashed with MurmurHash3 (x86, 32 bit, seed 42) of their UTF-8 bytes
into a fixed number of buckets; a bucket's idf is ``ln((N + 1) / (df + 1))``
over the fitted rows. The stages are Spark ML transformers, so they can be
saved in a pipeline and applied to batch or streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, IDFModel, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.functions.text import TOKENS_SQL
from topicweave.functions.vectors import vector_parts

DEFAULT_WIDTH = 4096


def tokenizer_stage(text_col: str = "text", tokens_col: str = "tokens") -> SQLTransformer:
    """Pipeline stage adding lower-cased white-space tokens of ``text_col``."""
    expr = TOKENS_SQL.format(c=f"`{text_col}`")
    return SQLTransformer(statement=f"SELECT *, {expr} AS `{tokens_col}` FROM __THIS__")


def hashing_stage(width: int = DEFAULT_WIDTH, tokens_col: str = "tokens", tf_col: str = "tf") -> HashingTF:
    """Pipeline stage counting tokens per hash bucket."""
    return HashingTF(inputCol=tokens_col, outputCol=tf_col, numFeatures=width)


def hashed_tf(df: DataFrame, text_col: str = "text", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``tokens`` and the sparse term-count vector ``tf`` of ``text_col``."""
    return hashing_stage(width).transform(tokenizer_stage(text_col).transform(df))


def fit_idf(tf_df: DataFrame, tf_col: str = "tf", out_col: str = "tfidf") -> IDFModel:
    """Fit bucket idf weights over every row of ``tf_df`` (no minimum document frequency)."""
    return IDF(inputCol=tf_col, outputCol=out_col, minDocFreq=0).fit(tf_df)


def idf_table(spark: SparkSession, model: IDFModel) -> DataFrame:
    """One row per bucket: ``bucket``, ``df`` and ``idf`` of a fitted model (width-sized)."""
    import numpy as np
    import pandas as pd

    idf = model.idf.toArray().astype(np.float64)
    frame = pd.DataFrame(
        {
            "bucket": np.arange(len(idf), dtype=np.int32),
            "df": np.asarray(list(model.docFreq), dtype=np.int64),
            "idf": idf,
        }
    )
    return spark.createDataFrame(frame, "bucket int, df bigint, idf double")


def long_form(df: DataFrame, keys: list[str], tf_col: str = "tf", tfidf_col: str | None = None) -> DataFrame:
    """One row per key and stored bucket of the ``tf`` vector, with ``tf`` (and ``tfidf``) values.

    Each vector is unpacked once per row into its storage struct; the tf-idf
    vector shares the tf vector's stored indices, so both are zipped position
    by position without expanding to the full width.
    """
    parts = [vector_parts(tf_col).alias("a")]
    if tfidf_col is not None:
        parts.append(vector_parts(tfidf_col).alias("b"))
    unpacked = df.select(*keys, *parts)
    arrays = [F.col("a.indices").alias("bucket"), F.col("a.values").alias("tf")]
    if tfidf_col is not None:
        arrays.append(F.col("b.values").alias("tfidf"))
    out = unpacked.select(*keys, F.inline(F.arrays_zip(*arrays)))
    return out.select(*keys, "bucket", "tf", *(["tfidf"] if tfidf_col is not None else []))
