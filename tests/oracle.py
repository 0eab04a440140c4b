"""Compare a Spark DataFrame with the rows DuckDB returns for a DuckDB SQL statement.

The five tables are registered in DuckDB as views over the same Parquet files.  Rows are
compared as multisets: values are normalised (decimals to floats, dates to ISO text), rows are
sorted, and doubles must agree to 1e-6.  Column names and types must agree too.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["supermarket_sales", "pizza_orders", "order_details", "pizzas", "pizza_types"]

SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
}


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.4f}" if isinstance(v, float) else str(v)) for v in row
    )


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_types(df) -> list[str]:
    out = []
    for f in df.schema.fields:
        s = f.dataType.simpleString()
        out.append(SPARK_TO_DUCK.get(s, s.upper()))
    return out


def assert_matches_sql(df, sql: str, data_dir: str) -> int:
    """Assert ``df`` holds the same rows, names and types as ``sql`` in DuckDB; return the row count."""
    con = duck_connection(data_dir)
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    duck_types = [str(t) for t in rel.types]
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert df.columns == duck_cols, f"columns {df.columns} != {duck_cols}"
    assert spark_types(df) == duck_types, f"types {spark_types(df)} != {duck_types}"
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert all(_same(x, y) for x, y in zip(a, e)), f"row {a} != {e}"
    return len(actual)
