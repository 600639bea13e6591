"""Document collections through Spark's data source API.

A collection is addressed by a source format, options and an optional path:
the file export of the document store (Parquet or JSON lines) here, or a
database connector such as ``mongodb`` where it is installed on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_collection(
    spark: SparkSession, fmt: str = "parquet", path: str | None = None, options: dict | None = None, schema=None
) -> DataFrame:
    """Load a collection as a DataFrame with nested fields."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def append_collection(df: DataFrame, fmt: str = "parquet", path: str | None = None, options: dict | None = None) -> None:
    """Append documents to a collection; existing documents are never overwritten."""
    writer = df.write.format(fmt).options(**(options or {})).mode("append")
    if path is not None:
        writer.save(path)
    else:
        writer.save()
