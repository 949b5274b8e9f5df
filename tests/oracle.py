"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime
import decimal

import duckdb
import pandas as pd

RAW_TABLES = ["wire_transfer", "pattern_file_line", "bank_master", "account_master"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return "None"
    if isinstance(v, float) and v != v:
        return "None"
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return str(bool(v))
    if isinstance(v, (decimal.Decimal, float, int)) or type(v).__name__.startswith(("int", "float")):
        return f"{float(v):.6f}"
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    try:
        if pd.isna(v):
            return "None"
    except (TypeError, ValueError):
        pass
    return str(v)


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False))


def assert_same(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w
