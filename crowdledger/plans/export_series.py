"""A series of transcription exports, loaded one after another into one table.

Layout under ``root``::

    series/load_no=<n>/outcome=accepted/    submissions that export n was the first to hold
    series/load_no=<n>/outcome=rejected/    its rejected raw rows, likewise
    journal/load_no=<n>/                    what was loaded, written when load n is complete

A load writes only its own folder, so it can't change what an earlier one stored. Started
again after a stop, a series goes on with the first load that the journal lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from crowdledger.operators import ingest
from crowdledger.plans.pipeline import loads_schema


def _loads(spark: SparkSession, root: str, count: int) -> DataFrame:
    """The rows of loads 0 to ``count`` - 1."""
    schema = StructType([*loads_schema().fields, StructField("load_no", IntegerType())])
    if not count:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/series").parquet(*[f"{root}/series/load_no={n}" for n in range(count)])


def _journaled(spark: SparkSession, root: str, number: int) -> str | None:
    """What the journal has for a load; None if it was never completed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/journal/load_no={number}/_SUCCESS")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema("content string").parquet(f"{root}/journal/load_no={number}").first().content


def load_export(spark: SparkSession, raw: DataFrame, root: str, number: int, least: int | None, most: int | None) -> None:
    """Writes load ``number``: the rows of ``raw`` whose ``seq``, from ``least`` to ``most``, no earlier load holds.

    Rows repeated in the export count once. Should rows with one ``seq`` differ, the smallest by content stays.
    """
    content = [c for c in raw.columns if c != "seq"]
    once = raw.groupBy("seq").agg(F.min(F.struct(*content)).alias("_row")).select("seq", "_row.*")
    if number:
        earlier = _loads(spark, root, number).select(F.col("txn_no").alias("seq")).where(F.col("seq").between(least, most))
        once = once.join(earlier, "seq", "left_anti")
    ingest.classify_rows(once).write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/series/load_no={number}")


def load_series(spark: SparkSession, exports: list[DataFrame], root: str) -> DataFrame:
    """The submissions of all ``exports`` after loading them in turn, with ``load_no``, the first load (from 0)
    that held the row.

    Loads that are complete are not repeated. An export is known by its content and that of the exports before
    it, so a changed one is loaded again with all that follow it.
    """
    before = ""
    for number, raw in enumerate(exports):
        rows = raw.agg(
            F.count("*").alias("n"), F.sum(F.xxhash64(*raw.columns).cast("decimal(20,0)")).alias("hashes"),
            F.min("seq").alias("least"), F.max("seq").alias("most"),
        ).first()
        content = f"{before}{rows.n}:{rows.hashes} "
        if _journaled(spark, root, number) != content:
            load_export(spark, raw, root, number, rows.least, rows.most)
            entry = spark.createDataFrame([(content,)], "content string").coalesce(1)
            entry.write.mode("overwrite").parquet(f"{root}/journal/load_no={number}")
        before = content
    return _loads(spark, root, len(exports)).where(F.col("outcome") == ingest.ACCEPTED).select(*ingest.SUBMISSION_COLUMNS, "load_no")


def series_quarantine(spark: SparkSession, root: str, count: int) -> DataFrame:
    """The rejected rows of the first ``count`` loads, each once, with the load that held it first."""
    rejected = _loads(spark, root, count).where(F.col("outcome") == ingest.REJECTED)
    return rejected.select(F.col("txn_no").alias("seq"), *[F.col(f"raw_{c}").alias(c) for c in ingest.RAW_KEY_COLUMNS], "load_no")
