"""Declared schemas for every input and stored table. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


# The transcription export: one row per typed answer, every field as text.
TRANSCRIPTIONS = _schema(
    ("seq", LongType()),
    ("page", StringType()),
    ("row", StringType()),
    ("col", StringType()),
    ("ans", StringType()),
    ("user_id", StringType()),
    ("time", StringType()),
)

# The scanned-page catalog listing.
PAGE_CATALOG = _schema(
    ("pos", LongType()),
    ("id", LongType()),
    ("file", StringType()),
    ("page", LongType()),
    ("pic_url", StringType()),
    ("pic_width", LongType()),
    ("pic_height", LongType()),
    ("reverse", BooleanType()),
    ("tables_api_url", StringType()),
)

# A submission CSV without a sequence column: six text fields in file order.
SUBMISSION_CSV = _schema(
    ("page", StringType()),
    ("row", StringType()),
    ("col", StringType()),
    ("ans", StringType()),
    ("user_id", StringType()),
    ("time", StringType()),
)

SUBMISSIONS = _schema(
    ("txn_no", LongType()),
    ("page", LongType()),
    ("row", LongType()),
    ("col", LongType()),
    ("ans", StringType()),
    ("original_ans", StringType()),
    ("user_id", LongType()),
    ("time", TimestampNTZType()),
)

VOTES = _schema(
    ("page", LongType()),
    ("row", LongType()),
    ("col", LongType()),
    ("user_id", LongType()),
    ("ans", StringType()),
    ("original_ans", StringType()),
    ("txn_no", LongType()),
    ("time", TimestampNTZType()),
)

CELLS = _schema(
    ("page", LongType()),
    ("row", LongType()),
    ("col", LongType()),
    ("ans", StringType()),
    ("vote_type", IntegerType()),
    ("winner_ratio", DoubleType()),
    ("vote_cnt", LongType()),
    ("vote_correct_cnt", LongType()),
    ("vote_error_cnt", LongType()),
)

USER_INFO = _schema(
    ("user_id", LongType()),
    ("input_cnt", LongType()),
    ("valid_input_cnt", LongType()),
    ("correct_cnt", LongType()),
    ("odd_input_cnt", LongType()),
    ("correct_rate", DoubleType()),
    ("rank", LongType()),
    ("score", DoubleType()),
    ("work_time", DoubleType()),
)

PAGE_DIM = _schema(
    ("page_no", LongType()),
    ("id", LongType()),
    ("file", StringType()),
    ("page", LongType()),
    ("pic_url", StringType()),
    ("pic_width", LongType()),
    ("pic_height", LongType()),
    ("reverse", IntegerType()),
    ("tables_api_url", StringType()),
    ("from_txndt", DateType()),
    ("to_txndt", DateType()),
    ("txn_code", StringType()),
    ("candidate_no", IntegerType()),
)

CANDIDATES = _schema(
    ("candidate_no", IntegerType()),
    ("account1", StringType()),
    ("account2", StringType()),
    ("position1", StringType()),
    ("position2", StringType()),
    ("term", IntegerType()),
)

LEDGER_COLUMNS = [
    "no", "page", "row", "txn_dt", "main_txn_code", "txn_code", "user_nm", "id",
    "receive_money", "pay_money", "cash_ind", "area", "correct_rate", "correct_rate_imp",
    "candidate_no",
]

# Column order of the published ledger CSV.
LEDGER_EXPORT_COLUMNS = [
    "candidate_no", "page", "row", "txn_dt", "main_txn_code", "txn_code", "user_nm", "id",
    "receive_money", "pay_money", "cash_ind", "area", "correct_rate", "correct_rate_imp",
]

LEDGER_EXPORT = _schema(
    ("candidate_no", IntegerType()),
    ("page", LongType()),
    ("row", LongType()),
    ("txn_dt", DateType()),
    ("main_txn_code", StringType()),
    ("txn_code", StringType()),
    ("user_nm", StringType()),
    ("id", StringType()),
    ("receive_money", StringType()),
    ("pay_money", StringType()),
    ("cash_ind", StringType()),
    ("area", StringType()),
    ("correct_rate", DoubleType()),
    ("correct_rate_imp", DoubleType()),
)

# Headings of a per-account statement file, in column order: transaction date,
# category, donor or payee, national id or business number, amount received,
# amount paid, monetary flag, address, source page, source row.
STATEMENT_HEADINGS = [
    "交易日期", "收支科目", "捐贈者/支出對象", "身份證/統一編", "收入金額", "支出金額",
    "金錢類", "地址", "原始文件頁碼", "原始文件行號",
]

CELL = ["page", "row", "col"]
