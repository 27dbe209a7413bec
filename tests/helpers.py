"""Comparison helpers for tests: multiset equality with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("car_listings", "price_events", "dealers", "dealer_changes", "export_lines", "make_catalog")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duckdb_rows(data_dir: str, sql: str, names):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    got = [d[0] for d in cur.description]
    idx = [got.index(n) for n in names]
    return [tuple(norm(r[i]) for i in idx) for r in cur.fetchall()]


def close(a, b):
    """Equal but for the last digits of floats, which depend on the order of additions."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(close, a, b))
    return a == b


def differing_rows(actual, expected):
    """Rows of either side without a counterpart on the other."""
    a, b = Counter(actual), Counter(expected)
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    for row in list(only_a) if len(only_a) < 1000 else ():
        found = next((i for i, other in enumerate(only_b) if close(row, other)), None)
        if found is not None:
            only_a.remove(row)
            del only_b[found]
    return only_a, only_b


def assert_same_rows(actual, expected):
    only_a, only_b = differing_rows(actual, expected)
    assert not only_a and not only_b, f"only in actual: {only_a[:5]}; only in expected: {only_b[:5]}"
