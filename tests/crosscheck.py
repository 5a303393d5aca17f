"""Compare a Spark job's rows with its DuckDB form, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("transcriptions", "transcriptions_late", "page_catalog")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    return v


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def differences(spark_df, data_dir: str, sql: str, limit: int = 5):
    """Empty list when equal; otherwise a few rows only one side has."""
    cols, drows = duckdb_rows(data_dir, sql)
    scols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        return [("columns", cols, scols)]
    left = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    right = Counter(tuple(_norm(v) for v in r) for r in drows)
    if left == right:
        return []
    only_spark = list((left - right).items())[:limit]
    only_duck = list((right - left).items())[:limit]
    return [("spark only", only_spark), ("duckdb only", only_duck), ("sizes", sum(left.values()), sum(right.values()))]
