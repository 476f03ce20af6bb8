"""Compare a Spark result with a reference SQL statement run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("invoice_rows", "workbook_files", "sheet_cells")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the folder's tables, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row: tuple):
    return tuple(
        (x is None, str(type(x)), (round(x, 6) if isinstance(x, float) else x) if x is not None else 0)
        for x in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Fail when the Spark DataFrame and the SQL differ in columns or rows."""
    names, expected = duckdb_rows(tables_dir, sql)
    got_rows = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    exp_rows = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        exp_rows = sorted(exp_rows, key=_key)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    for g, e in zip(got_rows, exp_rows):
        assert _same(g, e), (g, e)
    return len(got_rows)
