"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def _value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _value(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_value(float(x)) for x in v.toArray())
    return v


def rows(records) -> Counter:
    return Counter(tuple(_value(x) for x in r) for r in records)


def duckdb_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return rows(con.sql(sql).fetchall())


def differences(spark_df, data_dir: str, sql: str, show: int = 5) -> str:
    """Empty when equal; otherwise a short report of rows on one side only."""
    mine = rows(spark_df.collect())
    ref = duckdb_rows(data_dir, sql)
    if mine == ref:
        return ""
    extra, missing = mine - ref, ref - mine
    return (
        f"spark {sum(mine.values())} rows, sql {sum(ref.values())} rows; "
        f"only in spark {sum(extra.values())}: {list(extra)[:show]}; only in sql {sum(missing.values())}: {list(missing)[:show]}"
    )
