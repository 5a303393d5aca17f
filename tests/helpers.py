"""Small helpers for building input rows and comparing results in tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crowdledger import schemas


def submissions_frame(spark: SparkSession, rows) -> DataFrame:
    """Build a submissions table from ``(txn_no, page, row, col, ans, user_id)``
    tuples; ``time`` is ``txn_no`` minutes after the epoch and ``original_ans``
    equals ``ans`` (blank when invalid)."""
    data = [
        (t, p, r, c, a, "" if a is None else a, u, dt.datetime(1970, 1, 1) + dt.timedelta(minutes=t))
        for (t, p, r, c, a, u) in rows
    ]
    return spark.createDataFrame(data, schemas.SUBMISSIONS)


def as_dicts(df: DataFrame, key) -> dict:
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d[k] for k in key) if isinstance(key, (list, tuple)) else d[key]] = d
    return out
