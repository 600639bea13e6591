"""A stored collection of documents that are updated by key.

The documents lie in parts by a hash of their key. An update writes the parts that
it changes anew, beside the old ones, and then publishes a list of the parts that
count from now on. That list is one row in one file: readers see all changes of a run
or none, and a run that fails leaves the collection as it was.

Folder ``parts/<run>/_part=<n>`` holds documents, ``published/version=<n>`` the lists.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

# A list of parts: the collection's layout, and the run that last wrote each part that has documents.
PUBLISHED = "key string, time string, schema string, n_parts int, runs map<int, string>"
# Documents of a new collection go to parts of about so many.
PART_ROWS = 1_000_000


class KeyedStore:
    """The collection in folder ``path``. Use one writer at a time; readers need not wait for it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _published(self) -> Row | None:
        try:
            lists = self.spark.read.schema(f"{PUBLISHED}, version long").parquet(f"{self.path}/published")
        except AnalysisException as fault:
            if fault.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return lists.orderBy(F.desc("version")).first()

    def _current(self) -> Row:
        current = self._published()
        if current is None:
            raise ValueError(f"There is no collection in {self.path}")
        return current

    def _publish(self, version: int, *layout) -> None:
        # Fails if another writer has published this version.
        self.spark.createDataFrame([layout], PUBLISHED).coalesce(1).write.mode("error").parquet(f"{self.path}/published/version={version}")

    def _read(self, current: Row, parts: list[int] | None = None) -> DataFrame:
        paths = [f"{self.path}/parts/{run}/_part={part}" for part, run in current["runs"].items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], current["schema"])
        return self.spark.read.schema(current["schema"]).parquet(*paths)

    def _write(self, docs: DataFrame) -> dict[int, str]:
        """Write documents by their ``_part``; returns the run of each part written."""
        run = uuid.uuid4().hex
        folder = f"{self.path}/parts/{run}"
        docs.write.partitionBy("_part").parquet(folder)
        written = self.spark.read.schema("_part int").parquet(folder).select("_part").distinct().collect()
        return {row["_part"]: run for row in written}

    def create(self, docs: DataFrame, key: str, time: str, part_rows: int = PART_ROWS) -> None:
        """Store ``docs`` as a new collection. ``key`` names a document, and ``time`` is when it was last changed.

        Keys have to be distinct; documents without a key are kept, but never updated.
        """
        if self._published() is not None:
            raise ValueError(f"There is a collection in {self.path} already")
        n_parts = max(1, -(-docs.count() // part_rows))
        placed = docs.withColumn("_part", part_of(docs, key, n_parts)).repartition("_part")
        self._publish(1, key, time, docs._jdf.schema().toDDL(), n_parts, self._write(placed))

    def read(self) -> DataFrame:
        """All documents, as last published. Later updates don't change what this DataFrame returns."""
        return self._read(self._current())

    def merge(self, changes: DataFrame) -> int:
        """Put new and changed documents into the collection; returns the number of parts written anew.

        A change replaces the stored document of its key if it is later, and is
        dropped otherwise. One without a time is earlier than all others. A new
        key adds the document. Of several changes of a key the latest counts; of
        equally late ones, always the same. Changes without a key are dropped.
        """
        current = self._current()
        key, time, n_parts = current["key"], current["time"], current["n_parts"]
        fields = self.spark.createDataFrame([], current["schema"]).columns
        changes = changes.select(*fields).where(F.col(key).isNotNull())
        changes = changes.withColumn("_part", part_of(changes, key, n_parts))
        latest = Window.partitionBy("_part", key)

        # Keys and times alone tell which changes take effect, and so which parts are touched.
        stored = self._read(current).select(F.col(key).alias("_key"), F.col(time).alias("_time"))
        newest = changes.groupBy("_part", key).agg(F.max(time).alias("_newest"))
        later = F.col("_key").isNull() | (F.col("_newest") > F.col("_time")) | (F.col("_newest").isNotNull() & F.col("_time").isNull())
        touched = [row["_part"] for row in newest.join(stored, F.col(key) == F.col("_key"), "left").where(later).select("_part").distinct().collect()]
        if not touched:
            return 0

        old = self._read(current, touched)
        both = old.withColumns({"_part": part_of(old, key, n_parts), "_new": F.lit(False)}).unionByName(
            changes.where(F.col("_part").isin(touched)).withColumn("_new", F.lit(True))
        )
        best = F.row_number().over(latest.orderBy(F.col(time).desc_nulls_last(), "_new", F.xxhash64(F.to_json(F.struct(*fields)))))
        kept = both.repartition("_part").withColumn("_rank", best).where((F.col("_rank") == 1) | F.col(key).isNull())
        runs = {**current["runs"], **self._write(kept.drop("_new", "_rank"))}
        self._publish(current["version"] + 1, key, time, current["schema"], n_parts, runs)
        return len(touched)


def part_of(docs: DataFrame, key: str, n_parts: int) -> Column:
    """The part that a document belongs to; those without a key are spread by their content."""
    content = F.to_json(F.struct(*[c for c in docs.columns if not c.startswith("_")]))
    return F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), content)), F.lit(n_parts)).cast("int")
