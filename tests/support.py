"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("flight_records", "flight_records_legacy", "landed_files", "carriers")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(records, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def spark_rows(df, digits=6):
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(data_dir, sql, columns, digits=6):
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    pos = [names.index(c) for c in columns]
    recs = [tuple(r[i] for i in pos) for r in cur.fetchall()]
    return rows_of(recs, digits)


def assert_same(df, data_dir, sql, digits=6):
    got = spark_rows(df, digits)
    want = duck_rows(data_dir, sql, df.columns, digits)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
