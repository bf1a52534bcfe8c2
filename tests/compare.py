"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

BASE_TABLES = ("earnings_core", "earnings_uploads", "threshold_parameters")


def duck(folder: str, sql: str, **views: str):
    """Columns and rows of ``sql`` over the tables in ``folder`` and over Parquet folders given as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BASE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, path in views.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", f"{v.normalize():f}" if v == v else "nan")
    if isinstance(v, float):
        return ("n", f"{Decimal(repr(v)).normalize():f}")
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_df, ref_cols, ref_rows, ordered=False):
    """Empty string when equal; otherwise a short description of the difference."""
    if list(spark_df.columns) != list(ref_cols):
        return f"columns differ: {spark_df.columns} vs {ref_cols}"
    got = rows_of(spark_df)
    want = [tuple(_norm(x) for x in r) for r in ref_rows]
    if ordered:
        return "" if got == want else f"order or rows differ: {got[:3]} vs {want[:3]}"
    g, w = Counter(got), Counter(want)
    if g == w:
        return ""
    extra = list((g - w).elements())[:3]
    missing = list((w - g).elements())[:3]
    return f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
