"""Compare a Spark result with the same query stated in DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["docket_documents", "base_loads", "charge_code_loads", "case_loads", "case_charge_loads",
          "case_personnel_loads"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = [_norm(x) for x in v]
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items) and all(isinstance(x[0], str) for x in items):
            return tuple(items)
        return tuple(items)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).fetchdf()
    return list(pdf.columns), rows_of(pdf)


def assert_same(df, con, sql: str) -> int:
    cols_s, rows_s = spark_rows(df)
    cols_d, rows_d = duck_rows(con, sql)
    assert cols_s == cols_d, (cols_s, cols_d)
    if rows_s != rows_d:
        only_s = [r for r in rows_s if r not in set(rows_d)][:5]
        only_d = [r for r in rows_d if r not in set(rows_s)][:5]
        raise AssertionError(f"{len(rows_s)} spark rows vs {len(rows_d)} oracle rows\n"
                             f"spark only: {only_s}\noracle only: {only_d}")
    return len(rows_s)
