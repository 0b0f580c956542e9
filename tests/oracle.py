"""Comparing a Spark result with a DuckDB reference query over the same feeds."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

FEEDS = ("calendar", "suppliers", "inventory", "production", "purchase_orders",
         "sales_forecast", "logistics")


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{feed_dir}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        mag = math.floor(math.log10(abs(f)))
        return round(f, max(0, digits - 1 - mag)) if mag < digits else round(f)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _sort_key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def normalize(rows, digits: int = 9, sort_digits: int | None = None):
    """Rows with plain Python values, sorted by values rounded to ``sort_digits``
    significant digits (so float noise cannot reorder them)."""
    sort_digits = sort_digits or digits
    pairs = [(tuple(_norm(v, sort_digits) for v in r), tuple(_norm(v, digits) for v in r))
             for r in rows]
    return [p[1] for p in sorted(pairs, key=lambda p: _sort_key(p[0]))]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, con, sql: str, digits: int = 15, rel: float = 1e-6) -> None:
    """Same rows in any order; numbers agree to a relative tolerance."""
    got = normalize([tuple(r) for r in spark_df.collect()], digits, 6)
    want = normalize(con.execute(sql).fetchall(), digits, 6)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w)), \
            f"row {g} differs from reference {w}"
