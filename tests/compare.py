"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["accidents", "vehicles", "casualties", "feed_lines", "code_lists", "run_parameters"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | decimal.Decimal):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (same column names in the same order), else a report."""
    cols, expected = duckdb_rows(folder, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected)
    if got == want:
        return None
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return f"rows spark={sum(got.values())} sql={sum(want.values())}; extra {extra}; missing {missing}"
