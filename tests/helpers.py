"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables
and compare row multisets with a Spark result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = [
    "friends", "customer_orders", "weather_readings", "ratings", "movies", "hero_graph",
    "hero_names", "book_lines", "access_log", "regression_points", "house_sales",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
        if not isinstance(v, list):
            return norm(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        return t.tz_convert(None) if t.tzinfo else t
    return v


def rows(pdf: pd.DataFrame) -> list:
    out = [tuple(norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = rows(spark_df.toPandas())
    want = rows(con.execute(sql).df())
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        only_got = set(got) - set(want)
        only_want = set(want) - set(got)
        raise AssertionError(f"rows differ: spark-only {list(only_got)[:5]} duckdb-only {list(only_want)[:5]}")
