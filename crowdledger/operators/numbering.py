"""Dense numbering and ordered running totals without a single-partition window.

A global ``row_number()`` or running ``sum`` over an unpartitioned window moves
every row into one task. Instead rows are range-partitioned on the ordering key,
each bucket is numbered locally, and each bucket's offset comes from the sizes of
the buckets before it. The bucket table has one row per bucket, so broadcasting
it is bounded by the bucket count, not by the data.

The bucketed rows are stored first: bucket ids come from the range
shuffle, and the offsets and the local numbers must see the same assignment even
if a task is re-run after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdledger.session import checkpoint_dir
from crowdledger.stage_tables import stored

_BUCKET = "_nb_bucket"
_LOCAL = "_nb_local"
_SIZE = "_nb_size"
_OFFSET = "_nb_offset"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


_TOTAL = "_nb_total"


def _offsets(bucketed: DataFrame, values: list[str]) -> DataFrame:
    """Per bucket and value: the exclusive running total and the grand total.

    One row per bucket, so the unpartitioned window here is bounded by the bucket
    count."""
    sizes = bucketed.groupBy(_BUCKET).agg(*[F.sum(v).alias(f"{_SIZE}{i}") for i, v in enumerate(values)])
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = [_BUCKET]
    for i in range(len(values)):
        cols.append(F.coalesce(F.sum(f"{_SIZE}{i}").over(before), F.lit(0)).cast("long").alias(f"{_OFFSET}{i}"))
        cols.append(F.sum(f"{_SIZE}{i}").over(everything).cast("long").alias(f"{_TOTAL}{i}"))
    return sizes.select(*cols)


def dense_number(df: DataFrame, order_cols: list, name: str = "n", buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... in the order of ``order_cols`` with no gaps.

    Rows with equal keys get distinct, arbitrary consecutive numbers; give a
    unique key for a reproducible numbering.
    """
    ordered = (
        df.repartitionByRange(_bucket_count(df, buckets), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_BUCKET, F.spark_partition_id())
        # Inside one partition the id counts rows in order from (partition << 33).
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_BUCKET).cast("long"), 33))
    )
    ordered = stored(ordered)
    offsets = _offsets(ordered.withColumn("_nb_one", F.lit(1)), ["_nb_one"])
    return (
        ordered.join(F.broadcast(offsets), _BUCKET)
        .withColumn(name, F.col(f"{_OFFSET}0") + F.col(_LOCAL) + 1)
        .drop(_BUCKET, _LOCAL, f"{_OFFSET}0", f"{_TOTAL}0")
    )


def running_total(
    df: DataFrame,
    order_cols: list,
    value: str | list[str],
    name: str | list[str],
    buckets: int | None = None,
    total_name: str | list[str] | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows strictly before each row in the
    order of ``order_cols`` (an exclusive running total). Keys should be unique.
    With ``total_name``, also add the sum of ``value`` over all rows. Several
    values may be given as lists; they share one bucketing pass."""
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    totals = [total_name] if isinstance(total_name, str) else list(total_name or [])
    checkpoint_dir(df.sparkSession)
    bucketed = (
        df.repartitionByRange(_bucket_count(df, buckets), *order_cols)
        .withColumn(_BUCKET, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    offsets = _offsets(bucketed, values)
    local = Window.partitionBy(_BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed
    for i, v in enumerate(values):
        out = out.withColumn(f"{_LOCAL}{i}", F.coalesce(F.sum(v).over(local), F.lit(0)))
    out = out.join(F.broadcast(offsets), _BUCKET)
    drop = [_BUCKET]
    for i, n in enumerate(names):
        out = out.withColumn(n, (F.col(f"{_OFFSET}{i}") + F.col(f"{_LOCAL}{i}")).cast("long"))
        drop += [f"{_LOCAL}{i}", f"{_OFFSET}{i}"]
        if i < len(totals) and totals[i]:
            out = out.withColumnRenamed(f"{_TOTAL}{i}", totals[i])
        else:
            drop.append(f"{_TOTAL}{i}")
    return out.drop(*drop)


def running_max_by_key(
    df: DataFrame, key_cols: list[str], order_col: str, value: str, name: str, buckets: int | None = None
) -> DataFrame:
    """Add ``name`` = max of ``value`` over the rows with the same key and an
    ``order_col`` at or before this row's (a running maximum per key).

    Rows are range-partitioned on (key, order), so one key with a large share of
    the rows spreads over several buckets. Each bucket takes the running maximum
    locally; what earlier buckets contribute comes from a small table with one
    row per (bucket, key), whose per-key window holds at most one row per bucket.
    """
    checkpoint_dir(df.sparkSession)
    bucketed = (
        df.repartitionByRange(_bucket_count(df, buckets), *key_cols, order_col)
        .withColumn(_BUCKET, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = (
        Window.partitionBy(_BUCKET, *key_cols).orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    per_bucket = bucketed.groupBy(_BUCKET, *key_cols).agg(F.max(value).alias("_nb_bucket_max"))
    earlier = Window.partitionBy(*key_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(_BUCKET, *key_cols, F.max("_nb_bucket_max").over(earlier).alias("_nb_carry"))
    local = bucketed.withColumn("_nb_local", F.max(value).over(local_w))
    joined = local.join(carry, [_BUCKET, *key_cols], "left") if key_cols else local.join(carry, _BUCKET, "left")
    return joined.withColumn(name, F.greatest("_nb_local", "_nb_carry")).drop(
        _BUCKET, "_nb_local", "_nb_carry"
    )
