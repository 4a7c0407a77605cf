"""Helpers shared by the tests: a DuckDB connection over the landing tables and an
order-insensitive comparison of two results with a tolerance on floating-point values."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("customer_feed", "transaction_btc", "transaction_commodities", "quotation_btc",
          "quotation_yfinance", "state_codes", "trade_history")

# Columns stamped with the run time; they are never compared.
RUN_TIME_COLUMNS = {"processed_at", "calculated_at", "ingested_at"}


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool) or v is None or isinstance(v, (str, int, dt.date)):
        return v
    if isinstance(v, float):
        return v
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}"))
        else:
            key.append((2, repr(v)))
    return tuple(key)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(rel, columns):
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rel, ignore=RUN_TIME_COLUMNS):
    """Equal as multisets of rows, columns by name, floats within a relative 1e-9."""
    columns = [c for c in spark_df.columns if c not in ignore]
    assert [c for c in duck_rel.columns if c not in ignore] == columns, (
        f"columns differ: {duck_rel.columns} vs {spark_df.columns}")
    left = sorted(rows_of_spark(spark_df, columns), key=_sort_key)
    right = sorted(rows_of_duck(duck_rel, columns), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b), f"rows differ:\n spark     {a}\n reference {b}"
