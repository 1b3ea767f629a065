"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["txn_events", "model_scores", "card_rows", "card_csv_lines", "model_bundles"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), (round(x, 4) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(xs, ys) -> bool:
    xs, ys = sorted(xs, key=_key), sorted(ys, key=_key)
    return len(xs) == len(ys) and all(close(x, y) for x, y in zip(xs, ys))


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(norm(v) for v in r) for r in res.fetchall()]


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]
