"""Session-level helpers: table loading, the shared work folder, cut lineage."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for models, written tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the SparkContext), so every executor and a restarted job see the same
    files. A local session without one uses its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        # The default warehouse of a cluster job lies on the machine that started it.
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/") + "/topicweave"


def data_key(data_dir: str) -> str:
    """A short stable key for an input folder, used to name derived outputs."""
    # A path with a scheme (hdfs:, s3a:) is absolute already.
    place = data_dir.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", data_dir) else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable output folder for one job over one input folder; reruns replace it."""
    return f"{work_root(spark)}/{data_key(data_dir)}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never used folder under the work root (for one run of a job)."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def in_new_session(spark: SparkSession, load: Callable[[], T]) -> tuple[SparkSession, T]:
    """A new session, and what ``load`` returns when that session is the active one.

    Models are read by the active session, and creating a table makes a session active.
    """
    other = spark.newSession()
    other.createDataFrame([(0,)], "x int")
    try:
        return other, load()
    finally:
        spark.createDataFrame([(0,)], "x int")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint folder.

    Used where later steps must not be pushed below this point by the
    optimizer (or where a long lineage should not be recomputed after an
    executor loss). Without a checkpoint folder the data is written as a
    Parquet table under the work folder instead.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        root = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    path = fresh_dir(df.sparkSession, "materialised")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a freshly read table over the cluster when its scan would leave half of the task slots idle.

    A few large row groups give few tasks, and CPU-heavy per-row work after them
    (tokenizing, topic inference) would run on a handful of cores. Spark sizes
    its splits to fill the slots, so this only touches tables of a few megabytes
    per slot; larger ones are read as they are. Apply it to scans only: finding
    the partition count of a plan with shuffles would run those shuffles.
    """
    if df.isStreaming:
        return df
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(slots) if 2 * parts <= slots else df
