"""Writers: stage tables, CSV exports, the ledger export and per-account files.

Every writer replaces its target, so a rerun leaves the same state as one clean
run. CSV exports keep leading and trailing spaces, write quotes as doubled quotes,
write a blank string as ``""`` and NULL as an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from crowdledger import schemas
from crowdledger.session import single_use_shuffles

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def publish_table(df: DataFrame, path: str, sort_within: list[str] | None = None) -> DataFrame:
    """Replace the stored table at ``path`` and return a DataFrame reading it back.

    Reading back cuts the lineage, so later stages restart from the stored table.
    ``sort_within`` sorts rows inside each file, which keeps Parquet row-group
    statistics tight for later filters on those columns.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    with single_use_shuffles(df.sparkSession):
        out.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_tables(frames: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Replace several stage tables under ``root``; returns them read back."""
    return {name: publish_table(df, f"{root}/{name}") for name, df in frames.items()}


def export_csv(df: DataFrame, path: str, single_file: bool = True, order_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header, replacing ``path``.

    With ``single_file`` the rows go to one file (for small exports and ordered
    files); a total order is applied by a range sort before the single writer.
    """
    if single_file and order_by:
        return _write_ordered(df.orderBy(*order_by), path)
    out = df.orderBy(*order_by) if order_by else df
    _write_csv(out.coalesce(1) if single_file else out, path)


def _write_csv(df: DataFrame, path: str) -> None:
    with single_use_shuffles(df.sparkSession):
        df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def _write_ordered(ordered: DataFrame, path: str) -> None:
    """Write sorted rows as one CSV. Many tasks sort them and keep the parts on disk; the one task that
    writes the file only reads these in turn, so it never holds more than a few rows."""
    parts = ordered.persist(StorageLevel.DISK_ONLY)
    try:
        parts.count()
        _write_csv(parts.coalesce(1), path)
    finally:
        parts.unpersist()


def format_confidence(x):
    """Three decimals, halves away from zero, with a leading sign space
    (`` 0.667``); NULL stays NULL."""
    return F.when(x.isNotNull(), F.format_string("% .3f", F.round(x, 3)))


def ledger_export_rows(ledger: DataFrame) -> DataFrame:
    """The 14-column text form of the ledger; NULLs stay NULL."""
    return ledger.select(
        F.col("candidate_no").cast("string").alias("candidate_no"),
        F.col("page").cast("string").alias("page"),
        F.col("row").cast("string").alias("row"),
        F.date_format("txn_dt", "yyyy-MM-dd").alias("txn_dt"),
        F.col("main_txn_code").cast("string").alias("main_txn_code"),
        "txn_code",
        "user_nm",
        "id",
        F.col("receive_money").cast("string").alias("receive_money"),
        F.col("pay_money").cast("string").alias("pay_money"),
        "cash_ind",
        "area",
        format_confidence(F.col("correct_rate")).alias("correct_rate"),
        format_confidence(F.col("correct_rate_imp")).alias("correct_rate_imp"),
    )


def export_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write the ledger export as one CSV ordered by page then row; return its rows."""
    rows = ledger_export_rows(ledger)
    ordered = (
        rows.withColumn("_p", F.col("page").cast("long"))
        .withColumn("_r", F.col("row").cast("long"))
        .orderBy("_p", "_r")
        .drop("_p", "_r")
    )
    _write_ordered(ordered, path)
    return rows


# Stands for NULL while parsing; no exported text holds this control sequence.
READ_NULL_MARKER = "\u0000\u0001null"


def read_ledger_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger export back into typed rows.

    An empty unquoted field is NULL and a quoted empty field is a blank string, so
    blanks and NULLs stay apart. Amounts that are empty or not integers are NULL.
    """
    df = (
        spark.read.schema(schemas.LEDGER_EXPORT)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "PERMISSIVE")
        # The parser reports an unquoted empty field as the null marker and a
        # quoted one as the empty value, so only unquoted empties become NULL.
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )
    return df.select(
        "candidate_no", "page", "row", "txn_dt", "main_txn_code", "txn_code", "user_nm", "id",
        F.col("receive_money").try_cast("long").alias("receive_money"),
        F.col("pay_money").try_cast("long").alias("pay_money"),
        "cash_ind", "area", "correct_rate", "correct_rate_imp",
    )


def export_accounts(statements: DataFrame, root: str) -> None:
    """Write one CSV per account under ``root/account=<account>/``.

    Each account's rows go to a single task, sorted by page then row, so each
    account gets one file in order. Columns carry the statement headings.
    """
    page_heading, row_heading = schemas.STATEMENT_HEADINGS[-2:]
    renamed = statements.select(
        "account",
        *[
            expr.alias(heading)
            for expr, heading in zip(
                [
                    F.date_format("txn_dt", "yyyy-MM-dd"),
                    F.col("txn_code"),
                    F.col("user_nm"),
                    F.col("id"),
                    F.col("receive_money").cast("string"),
                    F.col("pay_money").cast("string"),
                    F.col("cash_ind"),
                    F.col("area"),
                    F.col("page"),
                    F.col("row"),
                ],
                schemas.STATEMENT_HEADINGS,
            )
        ],
    )
    (
        renamed.repartition("account")
        .sortWithinPartitions("account", page_heading, row_heading)
        .write.mode("overwrite")
        .partitionBy("account")
        .options(**CSV_WRITE_OPTIONS)
        .csv(root)
    )
