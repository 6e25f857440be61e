"""Folders of the test tables, and comparison of rows with what SQL returns."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = [
    "claims", "members", "drug_count", "lab_count", "days_y2", "days_y3", "days_y4",
    "condition_codes", "procedure_codes",
]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck_for(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rounded(v):
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return round(v, 5) if isinstance(v, float) else v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 5)
        if isinstance(v, tuple):
            v = repr(_rounded(v))
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(out)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual, expected):
    """Multiset equality of row tuples, doubles to a relative 1e-6."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"\n{x}\n{y}"
