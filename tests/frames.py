"""Comparison of Spark results with reference results computed by DuckDB or pandas."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "sheet_rows", "purchase_histories", "segment_rules"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist()) if hasattr(v, "__len__") else v.tolist()
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9, columns=None):
    """Same multiset of rows, floats compared with a tolerance, column names and order checked."""
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(rows_of(got, columns), key=_sort_key)
    b = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)), f"{ra} != {rb}"
