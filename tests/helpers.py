"""Comparison of Spark results with DuckDB statements of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["accounts", "salespeople", "targets", "opportunities", "activities"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False, relations: dict | None = None) -> int:
    """Assert that a Spark DataFrame holds exactly the rows of a DuckDB query,
    as a multiset, and in the same order when ``ordered``. Returns the count."""
    got = normalise(spark_df.collect())
    con = duck_connection(tables_dir)
    for name, table in (relations or {}).items():
        con.register(name, table)
    cur = con.execute(sql)
    want = normalise(cur.fetchall())
    names = [d[0] for d in cur.description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != duckdb {w}"
    return len(got)
