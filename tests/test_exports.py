"""Ordered exports in one file: many tasks sort, and the task that writes only reads their parts in turn."""

from __future__ import annotations

import glob

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from crowdledger.sources import sinks


def test_one_ordered_file_whose_writer_sorts_nothing(spark, scratch_dir, monkeypatch):
    plans, write = [], DataFrameWriter.csv

    def csv(self, *args, **options):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "csv", csv)
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("key"), "id")
    sinks.export_csv(rows, f"{scratch_dir}/rows", order_by=["key"])
    (file,) = glob.glob(f"{scratch_dir}/rows/*.csv")
    with open(file) as lines:
        keys = [int(line.split(",")[0]) for line in list(lines)[1:]]
    assert keys == sorted(r.key for r in rows.collect())
    assert "Sort" not in plans[0].split("InMemoryRelation")[0]
