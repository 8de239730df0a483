"""Compare a Spark result with a DuckDB statement over the same extracts, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame

from orgspark.sources.tables import EARLIER_SCHEMAS, SCHEMAS, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS | EARLIER_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df: DataFrame) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x) for x in r))
    return sorted(out, key=_key)


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    return cols, sorted(rows, key=_key)


def compare(df: DataFrame, root: str, sql: str) -> tuple[bool, str]:
    cols, want = sql_rows(root, sql)
    got = rows_of(df)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark {df.columns} sql {cols}"
    if got == want:
        return True, f"{len(got)} rows equal"
    gs, ws = list(got), list(want)
    from collections import Counter

    cg, cw = Counter(gs), Counter(ws)
    extra = list((cg - cw).elements())[:5]
    missing = list((cw - cg).elements())[:5]
    return False, f"spark {len(got)} rows, sql {len(want)}; extra {extra}; missing {missing}"


def assert_matches(df: DataFrame, root: str, sql: str) -> None:
    ok, msg = compare(df, root, sql)
    assert ok, msg
