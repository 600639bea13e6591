"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v), places)
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), places) for x in v.toArray())
    if isinstance(v, (datetime.datetime, datetime.date, str, bytes)):
        return v
    if hasattr(v, "tolist"):
        return norm(v.tolist(), places)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> None:
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
