"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from platewise.sources.raw import RAW_TABLES, table_path


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "is_integer") and isinstance(v, float):
        return None if math.isnan(v) else v
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{round(v, 4):.4f}" if isinstance(v, float) else str(v))
        for v in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_result, duck_result, ordered: bool = False):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert list(s_cols) == list(d_cols), f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_sort_key), sorted(d_rows, key=_sort_key)
    bad = [(s, d) for s, d in zip(s_rows, d_rows) if not all(_same(a, b) for a, b in zip(s, d))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
