"""Request tables built from records held in memory (a caller's batch of texts)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("tag", T.StringType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)


def request_table(spark: SparkSession, records) -> tuple[DataFrame, int]:
    """Build ``id, tag, text`` (tag is a copy of id) under a non-null schema from ``(id, text)`` records.

    Records with a null field break the schema; they are rejected and counted.
    Returns the table and the number of rejected records.
    """
    accepted, rejected = [], 0
    for rid, text in records:
        if rid is None or text is None:
            rejected += 1
        else:
            accepted.append((rid, rid, text))
    if rejected:
        log.info("request_table: rejected %d records with a null id or text", rejected)
    return spark.createDataFrame(accepted, REQUEST_SCHEMA), rejected
