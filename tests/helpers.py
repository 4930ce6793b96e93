"""Comparison helpers for tests: normalised, order-free row comparison."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(table_dir: str, sql: str):
    con = duckdb.connect()
    for t in ("sale_rows", "export_lines", "export_files", "export_manifests", "check_rules"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{table_dir}/{t}.parquet'")
    out = sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)
    con.close()
    return out
