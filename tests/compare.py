"""Comparing Spark results with DuckDB expected-result SQL or Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("event_messages", "push_envelopes", "stored_events", "anomaly_labels")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def sql_rows(root: str, sql: str, columns: list[str]):
    con = duck(root)
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def spark_rows(df, columns: list[str]):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same(got, want):
    g, w = bag(got), bag(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
