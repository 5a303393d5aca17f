"""From decided cells to ledger records: pivot, types, confidences, candidates.

The pivot is one aggregation keyed by ``(page, row)`` with a conditional
expression per field, so each printed table row becomes one record in a single
shuffle and no value is carried from one record to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdledger.functions.dates import roc_text_to_date
from crowdledger.operators.numbering import dense_number

FIELDS = list(range(2, 10))
RECORD_COLUMNS = [
    "page", "row", "txn_dt", "txn_code", "user_nm", "id", "receive_money", "pay_money", "cash_ind", "area",
]
# Fields whose ratios make up each record confidence: date, category, name, id,
# amounts and address for ``correct_rate``; name, id and amounts for the other.
RATE_FIELDS = (2, 3, 4, 5, 6, 7, 9)
RATE_IMP_FIELDS = (4, 5, 6, 7)


def pivot_cells(cells: DataFrame) -> DataFrame:
    """One row per ``(page, row)`` (page 0 and header row 1 excluded) that has a
    field-9 cell, decided or not, with ``ans_N`` and ``ratio_N`` for fields 2-9;
    both NULL when the cell is missing or undecided."""
    body = cells.where((F.col("page") != 0) & (F.col("row") != 1) & F.col("col").between(2, 9))
    aggs = []
    for n in FIELDS:
        aggs.append(F.max(F.when(F.col("col") == n, F.col("ans"))).alias(f"ans_{n}"))
    for n in FIELDS:
        aggs.append(F.max(F.when(F.col("col") == n, F.col("winner_ratio"))).alias(f"ratio_{n}"))
    aggs.append(F.max(F.col("col") == 9).alias("_has_9"))
    # Dealt by record first: the cells are then sorted once, not before and after the shuffle.
    needed = body.select("page", "row", "col", "ans", "winner_ratio").repartition("page", "row")
    wide = needed.groupBy("page", "row").agg(*aggs)
    return wide.where(F.col("_has_9")).drop("_has_9")


def type_records(wide: DataFrame) -> DataFrame:
    """Typed ledger fields: Gregorian date (1970-01-01 when the date is undecided),
    integer amounts (NULL when blank, undecided or out of range), texts, and the
    cash flag as ``''`` when undecided."""
    txn_dt = F.when(F.col("ratio_2").isNull(), F.lit("1970-01-01").cast("date")).otherwise(
        roc_text_to_date(F.col("ans_2"))
    )
    return wide.select(
        "page",
        "row",
        txn_dt.alias("txn_dt"),
        F.col("ans_3").alias("txn_code"),
        F.col("ans_4").alias("user_nm"),
        F.col("ans_5").alias("id"),
        F.col("ans_6").try_cast("long").alias("receive_money"),
        F.col("ans_7").try_cast("long").alias("pay_money"),
        F.coalesce(F.col("ans_8"), F.lit("")).alias("cash_ind"),
        F.col("ans_9").alias("area"),
        *[f"ratio_{n}" for n in FIELDS],
    )


def _product(fields) -> Column:
    out = F.lit(1.0)
    for n in fields:
        out = out * F.col(f"ratio_{n}")
    return out


def _all_present(fields) -> Column:
    ok = F.lit(True)
    for n in fields:
        ok = ok & F.col(f"ratio_{n}").isNotNull()
    return ok


def record_confidence(typed: DataFrame, mode: str = "intended") -> DataFrame:
    """Add ``correct_rate`` and ``correct_rate_imp``, rounded to 6 places.

    ``intended``: the product of the field ratios, 0 when any factor is NULL.
    ``legacy``: the products as the historical ledger published them, which
    only hold when the date's ratio is below 1 and the factors are present; else
    0 for ``correct_rate`` and 1 for ``correct_rate_imp``.
    """
    rate = _product(RATE_FIELDS)
    rate_imp = _product(RATE_IMP_FIELDS)
    if mode == "intended":
        cr = F.when(_all_present(RATE_FIELDS), rate).otherwise(F.lit(0.0))
        cri = F.when(_all_present(RATE_IMP_FIELDS), rate_imp).otherwise(F.lit(0.0))
    elif mode == "legacy":
        date_uncertain = F.coalesce(F.col("ratio_2") < 1, F.lit(False))
        cr = F.when(date_uncertain & _all_present(RATE_FIELDS), rate).otherwise(F.lit(0.0))
        cri = F.when(date_uncertain & _all_present((2, 3, 4, 5, 6, 7)), rate_imp).otherwise(F.lit(1.0))
    else:
        raise ValueError("mode must be 'intended' or 'legacy'")
    return typed.select(
        *RECORD_COLUMNS,
        F.round(cr, 6).alias("correct_rate"),
        F.round(cri, 6).alias("correct_rate_imp"),
    )


def build_records(cells: DataFrame, mode: str = "intended") -> DataFrame:
    """Pivot, type and score decided cells into the records table."""
    return record_confidence(type_records(pivot_cells(cells)), mode)


def build_ledger(records: DataFrame, page_dim: DataFrame) -> DataFrame:
    """Records with their page's candidate (NULL when the page is unknown or its
    title unmatched) and ``no`` = 1, 2, ... by (page, row)."""
    candidate = page_dim.select(F.col("id").alias("_page_id"), "candidate_no")
    joined = records.join(candidate, records["page"] == candidate["_page_id"], "left").drop("_page_id")
    numbered = dense_number(joined, ["page", "row"], "no")
    return numbered.select(
        "no", "page", "row", "txn_dt",
        F.lit(None).cast("string").alias("main_txn_code"),
        "txn_code", "user_nm", "id", "receive_money", "pay_money", "cash_ind", "area",
        "correct_rate", "correct_rate_imp", "candidate_no",
    )
