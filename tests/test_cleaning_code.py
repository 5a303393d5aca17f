"""Cleaning stays compiled, and dates keep their rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from crowdledger import schemas
from crowdledger.functions.cleaning import clean_date
from crowdledger.operators import ingest


def test_cleaning_code_is_small_enough_to_be_compiled(spark):
    """Java only interprets methods of more than 8000 bytes."""
    raw = spark.createDataFrame([], schemas.TRANSCRIPTIONS).union(spark.range(1).select("id", *[F.col("id").cast("string")] * 6))
    parts = ingest.clean_submissions(raw)._jdf.queryExecution().debug().codegenToSeq()
    assert max((parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())), default=0) <= 8000


def test_dates_with_a_fourth_part_or_a_bad_day(spark):
    texts = ["103/2/5", "103/2/5/x\ny", "103/2/5x", "103/2/30", "8088/12/31", "8089/1/1", "103/100/1", "99999999999999999999/1/1", "0/1/1"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.d for r in rows.select("i", clean_date(rows.t).alias("d")).orderBy("i").collect()]
    assert found == ["103/02/05", "103/02/05", None, None, "8088/12/31", None, None, None, "0/01/01"]
