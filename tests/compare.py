"""Comparing a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

TABLES = ("rental_cars", "rental_moment_data", "delivery_moment_data", "office_data",
          "trade_mark_type", "car_type", "motor_type", "rental_agreements")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, float_digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, float_digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, float_digits=9):
    return collections.Counter(tuple(_norm(v, float_digits) for v in row) for row in df.collect())


def rows_of_duck(con, sql, float_digits=9):
    return collections.Counter(tuple(_norm(v, float_digits) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql, float_digits=9):
    """Same column names and the same multiset of rows."""
    expected_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == expected_cols
    got, want = rows_of_spark(df, float_digits), rows_of_duck(con, sql, float_digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
