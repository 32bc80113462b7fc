"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["salestransactions_bronze", "customers_bronze", "provider_bronze", "ingredients_bronze",
          "recipes_bronze", "rawmaterialtype_bronze", "flavours_bronze", "stocks_bronze",
          "ingredientsrawmaterial_bronze", "landing_files"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0null",)
        return ("1num", round(v, 6))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("2list", tuple(_norm(x) for x in v))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("1num", round(float(v), 6))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if pd.isna(v) if not isinstance(v, (bool,)) else False:
        return ("0null",)
    return ("3", str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def close(a, b, rel: float = 1e-6) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "1num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-6)
    if a[0] == "2list":
        return len(a[1]) == len(b[1]) and all(close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def diff(spark_df: pd.DataFrame, ref_df: pd.DataFrame) -> str | None:
    """None when equal as multisets of rows (numbers within 1e-6), else a description."""
    if list(spark_df.columns) != list(ref_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(ref_df.columns)}"
    left, right = rows_of(spark_df), rows_of(ref_df)
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(close(x, y) for x, y in zip(a, b)):
            return f"first differing row {i}: {a} vs {b}"
    return None
