"""Labeled sparse feature vectors: validation, vector columns and LIBSVM export.

A stored point is ``width``, ``indices`` (0-based, possibly unsorted) and
``vals``. It is a valid vector when both lists have the same length, every
index lies in ``0..width-1`` and no index repeats. All checks and vector
construction run as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.functions.vectors import dense_vector, sparse_vector
from topicweave.session import output_dir, read_table
from topicweave.sources import files


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sparse_points")


def invalid_reason(width: str = "width", indices: str = "indices", vals: str = "vals") -> Column:
    """Why a stored vector is invalid, or null when it is a valid sparse vector."""
    idx, v, w = F.col(indices), F.col(vals), F.col(width)
    return (
        F.when(idx.isNull() | v.isNull() | w.isNull(), F.lit("missing field"))
        .when(F.size(idx) != F.size(v), F.lit("indices and values differ in length"))
        .when(F.exists(idx, lambda i: i.isNull() | (i < 0) | (i >= w)), F.lit("index out of range"))
        .when(F.size(F.array_distinct(idx)) != F.size(idx), F.lit("repeated index"))
    )


def sorted_entries(indices: str = "indices", vals: str = "vals") -> Column:
    """The (index, value) pairs of a vector ordered by index."""
    return F.array_sort(F.arrays_zip(F.col(indices).alias("i"), F.col(vals).alias("v")))


def with_sparse_features(df: DataFrame, out_col: str = "features") -> DataFrame:
    """Add a sparse vector of size ``width`` from valid rows' entries (indices ascending)."""
    e = sorted_entries()
    return df.withColumn(out_col, sparse_vector(F.col("width"), e.getField("i"), e.getField("v")))


def dense_values(width: str = "width", indices: str = "indices", vals: str = "vals") -> Column:
    """``array<double>`` of ``width`` elements: each stored value at its index, 0.0 elsewhere."""
    from pyspark.ml.functions import vector_to_array as to_array

    e = sorted_entries(indices, vals)
    return to_array(sparse_vector(F.col(width), e.getField("i"), e.getField("v")))


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(spark, data_dir).where(invalid_reason().isNull())


def vector_to_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point_id, values``: every valid vector expanded to a dense array of doubles."""
    return valid_points(spark, data_dir).select("point_id", dense_values().alias("values"))


def vector_element(spark: SparkSession, data_dir: str, positions: tuple = (5, 4095)) -> DataFrame:
    """``point_id, v5, v4095``: elements by position, 0.0 when not stored, null beyond the width."""

    def element(p: int) -> Column:
        pos = F.array_position(F.col("indices"), F.lit(p))
        stored = F.when(pos > 0, F.element_at(F.col("vals"), pos.cast("int"))).otherwise(F.lit(0.0))
        return F.when(F.col("width") > p, stored.cast("double"))

    return valid_points(spark, data_dir).select(
        "point_id", *[element(p).alias(f"v{p}") for p in positions]
    )


def labeled_points(spark: SparkSession, data_dir: str, densify: bool = False) -> DataFrame:
    """``point_id, label, features``: valid labeled points as sparse (or dense) vectors."""
    valid = valid_points(spark, data_dir).where(F.col("label").isNotNull())
    if densify:
        return valid.select("point_id", F.col("label").cast("double"), dense_vector(dense_values()).alias("features"))
    return with_sparse_features(valid).select("point_id", F.col("label").cast("double"), "features")


def assemble_sparse_vectors(cells: DataFrame) -> DataFrame:
    """``point_id, features`` from ``(point_id, width, index, value)`` cells in any order.

    Cells are regrouped per point (partial aggregation per task first);
    indices are sorted inside the row, and a point whose only cell has a null
    index gets an empty vector of its width.
    """
    grouped = cells.groupBy("point_id").agg(
        F.max("width").alias("width"),
        F.array_sort(
            F.collect_list(F.when(F.col("index").isNotNull(), F.struct(F.col("index").alias("i"), F.col("value").cast("double").alias("v"))))
        ).alias("e"),
    )
    return grouped.select(
        "point_id", sparse_vector(F.col("width"), F.col("e").getField("i"), F.col("e").getField("v")).alias("features")
    )


def libsvm_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid labeled points as LIBSVM files, quarantine the rest, and read the lines back.

    Labels and values are written in their shortest exact decimal form, so
    every number parses back to the stored double.
    """
    pts = points(spark, data_dir).withColumn(
        "reason", F.when(F.col("label").isNull(), F.lit("missing label")).otherwise(invalid_reason())
    )
    out = output_dir(spark, data_dir, "libsvm")
    bad = output_dir(spark, data_dir, "libsvm_quarantine")
    pts.where(F.col("reason").isNotNull()).select("point_id", "reason").write.mode("overwrite").parquet(bad)
    valid = with_sparse_features(pts.where(F.col("reason").isNull()))
    files.write_libsvm(valid.select(F.col("label").cast("double"), "features"), out)
    return files.read_lines(spark, out).select(F.col("value").alias("line"))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over ``sparse_points`` that state what the queries return.

_VALID_POINTS = """
SELECT * FROM sparse_points
WHERE len(indices) = len(vals)
  AND len(list_filter(indices, lambda i: i IS NULL OR i < 0 OR i >= width)) = 0
  AND len(list_distinct(indices)) = len(indices)
"""

DENSE_VALUES_SQL = f"""
SELECT point_id,
       list_transform(generate_series(0, width - 1),
                      lambda p: coalesce(vals[list_position(indices, p::INTEGER)], 0.0)::DOUBLE) AS values
FROM ({_VALID_POINTS}) v
"""

ELEMENTS_5_AND_4095_SQL = f"""
SELECT point_id,
       coalesce(vals[list_position(indices, 5)], 0.0)::DOUBLE AS v5,
       CASE WHEN width > 4095 THEN coalesce(vals[list_position(indices, 4095)], 0.0)::DOUBLE END AS v4095
FROM ({_VALID_POINTS}) v
"""
