"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    return v


def _rows(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, _rows([tuple(_row_value(x) for x in r) for r in rows])


def _row_value(x):
    from pyspark.sql import Row
    if isinstance(x, Row):
        return tuple(_row_value(v) for v in x)
    if isinstance(x, list):
        return [_row_value(v) for v in x]
    return x


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return cols, _rows([tuple(_duck_value(x) for x in r) for r in rows])


def _duck_value(x):
    if isinstance(x, dict):
        return tuple(_duck_value(v) for v in x.values())
    if isinstance(x, list):
        return [_duck_value(v) for v in x]
    return x


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal (columns, row multiset); else a short description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    if s_rows == d_rows:
        return None
    s_set, d_set = pd.Series(s_rows).value_counts(), pd.Series(d_rows).value_counts()
    only_s = [r for r in s_set.index if s_set[r] != d_set.get(r, 0)][:limit]
    only_d = [r for r in d_set.index if d_set[r] != s_set.get(r, 0)][:limit]
    return f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}\n spark-only {only_s}\n duck-only {only_d}"
