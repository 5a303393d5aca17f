"""Intermediate tables of a running job, kept in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crowdledger.session import checkpoint_dir, single_use_shuffles


class StageTables:
    """A folder of its own for tables that several later steps read.

    ``store`` writes a table as Parquet and reads it back. Lineage ends there, as with a
    checkpoint, but the copy is compressed, and later steps read only the columns and row
    groups that they need. The folder goes when the application ends, or with ``remove``
    as soon as nothing reads its tables any more.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/tables-{uuid.uuid4()}")
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)
        self._count = 0

    @property
    def path(self) -> str:
        return self._folder.toString()

    def store(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self.path}/{self._count}"
        with single_use_shuffles(self._spark):
            df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        self._files.delete(self._folder, True)


_passing: ContextVar[StageTables | None] = ContextVar("_passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes what ``stored`` writes inside the block at its end, for jobs whose results are published by then."""
    tables = StageTables(spark)
    outer = _passing.set(tables)
    try:
        yield
    finally:
        _passing.reset(outer)
        tables.remove()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a stage table that lasts as long as the application, or the ``passing_tables`` block around it."""
    return (_passing.get() or StageTables(df.sparkSession)).store(df)


class TableSet:
    """Named tables under ``root`` that are replaced together.

    Each replacement writes all tables into a folder of its own and marks it as complete at the
    end. Readers take the latest complete one, so they never see one table new and another
    old, even if a replacement was stopped. Earlier versions stay until their owner deletes them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")

    @property
    def version(self) -> int:
        """Number of the latest complete version; 0 if there is none."""
        number = 0
        while self._files.exists(self._path(f"version={number + 1}/_COMPLETE")):
            number += 1
        return number

    def replace(self, tables: dict[str, DataFrame]) -> None:
        number = self.version + 1
        for name, table in tables.items():
            with single_use_shuffles(self._spark):
                table.write.mode("overwrite").option("compression", "zstd").parquet(f"{self._root}/version={number}/{name}")
        self._files.create(self._path(f"version={number}/_COMPLETE"), True).close()

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._root}/version={self.version}/{name}")
