"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from starmart.sources.feeds import FEED_SCHEMAS, SalesFeeds

FEEDS = ("customer_snapshots", "product_catalog", "seller_roster", "sale_headers",
         "sale_details", "monthly_targets", "state_codes")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str, tables=FEEDS) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, ""))  # floats are compared approximately, not sorted on
        elif isinstance(v, (list, tuple)):
            out.append((1, repr(v)))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, (int, decimal.Decimal)):
            out.append((2, float(v), str(v)))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((3, v.isoformat()))
        else:
            out.append((4, str(v)))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, rel=1e-9, label=""):
    """Multiset equality of two row lists; floats within ``rel``."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows vs {len(expected)} expected"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} vs {len(y)}"
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"{label}: row {i}: {x} != {y}"


def assert_matches_sql(df, con, sql, rel=1e-9, label=""):
    expected = [tuple(r) for r in con.execute(sql).fetchall()]
    assert_same_rows(rows_of(df), expected, rel, label)


def small_feeds(spark, **rows):
    """Feeds of a few rows each, given by table name in the order of their columns."""
    return SalesFeeds(*[spark.createDataFrame(rows.get(name, []), FEED_SCHEMAS[name]) for name in FEEDS])
