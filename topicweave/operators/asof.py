"""Join each event with the version of its item that was current at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slice(time: str, seconds: int) -> Column:
    """The number of the stretch of ``seconds`` that a time falls in."""
    second = F.unix_date(F.to_date(time)).cast("bigint") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.floor(second / seconds)


def with_current_version(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str, event_id: list[str], slice_seconds: int = 3600
) -> DataFrame:
    """All columns of ``events``, and ``version``: the latest row of ``versions`` of the same key that isn't later.

    ``version`` is a struct with the columns of ``versions`` but the key; it is null
    where an event has no key or time, or its item had no version yet. Events that share
    ``event_id`` are copies and come once. Versions of one key and time are copies too.

    Events and versions are sorted together by key and slice of time, so a key that
    holds most rows is spread over many tasks. What each slice needs to know of the
    ones before it is one row: the version that was current when it began.
    """
    slice_, kind, at = "_slice", "_kind", "_at"
    fields = [c for c in versions.columns if c != key]
    version = F.struct(*fields).alias("version")
    dated = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
    news = dated.select(F.col(key).alias("_key"), _slice(version_time, slice_seconds).alias(slice_), F.col(version_time).alias(at), version)
    asked = events.select(F.col(key).alias("_key"), _slice(event_time, slice_seconds).alias(slice_), F.col(event_time).alias(at), F.struct(*events.columns).alias("event"))

    # One row per key and slice: the last version in it. A slice begins with the last one before it.
    no_version = F.lit(None).cast(news.schema["version"].dataType)
    in_slice = news.select("_key", slice_, at, "version").unionByName(asked.where("_key IS NOT NULL").select("_key", slice_, F.lit(None).alias(at), no_version.alias("version")))
    last = in_slice.groupBy("_key", slice_).agg(F.max_by("version", at).alias("version"))
    before = Window.partitionBy("_key").orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    begins = last.select("_key", slice_, F.last("version", ignorenulls=True).over(before).alias("version")).where("version IS NOT NULL")

    no_event, no_time = F.lit(None).cast(asked.schema["event"].dataType).alias("event"), F.lit(None).cast(news.schema[at].dataType).alias(at)
    every = (
        begins.select("_key", slice_, F.lit(0).alias(kind), no_time, "version", no_event)
        .unionByName(news.select("_key", slice_, F.lit(1).alias(kind), at, "version", no_event))
        .unionByName(asked.select("_key", slice_, F.lit(2).alias(kind), at, no_version.alias("version"), "event"))
    )
    so_far = Window.partitionBy("_key", slice_).orderBy(F.col(at).asc_nulls_first(), kind)
    found = every.select("_key", slice_, kind, "event", F.last("version", ignorenulls=True).over(so_far).alias("version")).where(F.col(kind) == 2)
    # Copies have the same key and time, so they are in one task already.
    ids = [F.col("event").getField(c).alias(f"_id{i}") for i, c in enumerate(event_id)]
    once = found.select("*", *ids).dropDuplicates(["_key", slice_, *[f"_id{i}" for i in range(len(event_id))]])
    return once.select("event.*", "version")
