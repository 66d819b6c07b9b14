"""Comparing a Spark result with a DuckDB result: same columns, same rows (as a multiset, or
in order), doubles equal within a relative tolerance."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from snowpaw.sources.feeds import table_path

REL = 1e-9


def duckdb_rows(source_dir: str, sql: str, tables=("sales_feed_a", "sales_feed_b", "csv_drops")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(source_dir, t)}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def same_value(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(float(a)) or math.isnan(float(b)):
            return math.isnan(float(a)) and math.isnan(float(b))
        return math.isclose(float(a), float(b), rel_tol=REL, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, duck_cols, duck_rows, ordered: bool = False):
    assert spark_df.columns == list(duck_cols), (spark_df.columns, duck_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(same_value(x, y) for x, y in zip(g, w)), f"row {i}: {g} != {w}"
