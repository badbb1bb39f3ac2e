"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["trees", "companies", "snap", "districts", "boundaries"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.5g}"), v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.replace(tzinfo=None) - v.utcoffset()
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if hasattr(v, "asDict"):
        return ("m", tuple((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return ("m", tuple((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("v", v)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 3 and a[0] == "f" and len(b) == 3 and b[0] == "f":
            return math.isclose(a[2], b[2], rel_tol=1e-9, abs_tol=1e-12)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, data_dir: str, max_show: int = 5) -> str | None:
    """None when the two results hold the same rows and column names, else a description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=repr)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=repr)
    if len(s) == len(d) and all(_close(a, b) for a, b in zip(s, d)):
        return None
    only_s = [r for r in s if not any(_close(r, x) for x in d)][:max_show]
    only_d = [r for r in d if not any(_close(r, x) for x in s)][:max_show]
    return f"rows differ: spark {len(s)} duckdb {len(d)}\n only spark: {only_s}\n only duckdb: {only_d}"
