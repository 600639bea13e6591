"""Text, CSV, JSON-lines and LIBSVM files.

Texts contain line breaks, quotes and commas, so CSV is written with quoting
of every special character and read with ``multiLine``; a CSV file written
this way cannot be split, so the writer keeps the partitioning of the data
(many files) rather than one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that make CSV round trips exact for texts with line breaks,
# quotes, commas and leading or trailing white space.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": None,
    "emptyValue": '""',
}
# A null is written as an unquoted empty field and an empty string as "".
# On reading, Spark turns both into the null marker unless they differ, so
# the reader's null marker is a lone NUL character (which a quoted empty
# field never equals) and the empty string reads back as itself.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header, replacing earlier output."""
    writer = df.write.mode("overwrite")
    for k, v in CSV_WRITE_OPTIONS.items():
        if v is not None:
            writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a CSV folder with a header line.

    Without ``schema`` every column is a string, named by the header; with a
    schema the header line is skipped and columns are taken by position.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def write_lines(df: DataFrame, path: str) -> None:
    """Write a one-string-column DataFrame as text files, one line per row, replacing earlier output."""
    df.write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the text files; LF, CRLF and CR all end a line."""
    return spark.read.text(path)


def read_json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON-lines files, inferring a nested schema unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_libsvm(df: DataFrame, path: str, label_col: str = "label", features_col: str = "features") -> None:
    """Write labeled vectors as LIBSVM text (1-based indices), replacing earlier output."""
    df.select(label_col, features_col).write.mode("overwrite").format("libsvm").save(path)
