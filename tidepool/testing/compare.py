"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets.

Values are normalised before comparing: timestamps to UTC microseconds, nested rows and lists
to tuples, floats to 12 significant digits.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

_EPOCH = dt.datetime(1970, 1, 1)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - _EPOCH).total_seconds() * 1_000_000))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    """The rows of a Spark result as a multiset of normalised tuples."""
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[Counter, list[str]]:
    """The rows of a DuckDB query over the folder's tables, as a multiset, with column names."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Counter(tuple(_norm(x) for x in row) for row in cur.fetchall()), cols


def diff(spark_result: DataFrame, folder: str, sql: str, show: int = 5) -> str | None:
    """``None`` when both sides hold the same rows, else a short description of the difference."""
    got = spark_rows(spark_result)
    want, cols = duckdb_rows(folder, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_result.columns]:
        return f"columns differ: spark {spark_result.columns} sql {cols}"
    if got == want:
        return None
    extra = list((got - want).items())[:show]
    missing = list((want - got).items())[:show]
    return (f"rows: spark {sum(got.values())} sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}")
