"""Ingest: set malformed rows aside and turn raw answers into typed submissions.

The whole cleaning step is one projection over the scan: key checks, trimming,
digit folding, the field rule picked by ``col`` and the time conversion are all
built-in expressions, so there is no shuffle and no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdledger.functions import cleaning
from crowdledger.functions.dates import epoch_text_to_time

SUBMISSION_COLUMNS = ["txn_no", "page", "row", "col", "ans", "original_ans", "user_id", "time"]


def accepted_condition() -> Column:
    """True for a loadable row: every key is a run of ASCII digits after trimming
    spaces, and the time is blank or such a run. NULLs are rejected.

    One pattern checks all fields of a row, joined by a character that no good field holds.
    """
    slash = F.lit("/")
    fields = F.concat("page", slash, "row", slash, "col", slash, "user_id", slash, "time")
    return F.coalesce(fields.rlike(r"^( *[0-9]+ */){4} *[0-9]* *\z"), F.lit(False))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows that cannot be loaded, with their values exactly as stored."""
    return raw.where(~accepted_condition()).select("seq", "page", "row", "col", "user_id", "time")


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Rows that can be loaded, still as stored."""
    return raw.where(accepted_condition())


def split_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of the raw export."""
    return accepted_rows(raw), quarantine_rows(raw)


def normalize_answers(raw: DataFrame) -> DataFrame:
    """Accepted rows with ``original_ans`` (trimmed, apostrophes removed) and ``ans``
    (that text with full-width digits folded), before any field rule."""
    original = cleaning.original_answer(F.col("ans"))
    return accepted_rows(raw).select(
        F.col("seq").alias("txn_no"),
        original.alias("original_ans"),
        cleaning.normalize_answer(original).alias("ans"),
    )


def stamp_times(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Accepted rows with their epoch-seconds time as wall-clock time in ``tz``."""
    return accepted_rows(raw).select(F.col("seq").alias("txn_no"), epoch_text_to_time(F.col("time"), tz).alias("time"))


ACCEPTED = "accepted"
REJECTED = "rejected"
RAW_KEY_COLUMNS = ["page", "row", "col", "user_id", "time"]


def classify_rows(
    raw: DataFrame,
    rules: dict[int, Callable[[Column], Column]] | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """Every raw row, in one projection: ``outcome`` is ``accepted`` or
    ``rejected``; accepted rows carry the cleaned submission columns, rejected rows
    their key and time text as stored (``raw_*``). One scan feeds both the
    submissions and the quarantine.

    The work is split into projections so each rule reads the normalized answer
    as a column: the optimizer keeps projections apart when merging them would
    repeat an expensive expression, which keeps generated code compact. Every
    typed expression is guarded by the acceptance test, so malformed keys are
    never cast.
    """
    ok = F.col("_ok")

    def guard(c: Column) -> Column:
        return F.when(ok, c)

    flagged = raw.withColumn("_ok", accepted_condition())
    staged = flagged.select(
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        "_ok",
        F.col("seq").alias("txn_no"),
        guard(F.col("page").try_cast("long")).alias("page"),
        guard(F.col("row").try_cast("long")).alias("row"),
        guard(F.col("col").try_cast("long")).alias("col"),
        guard(cleaning.original_answer(F.col("ans"))).alias("original_ans"),
        guard(F.col("user_id").try_cast("long")).alias("user_id"),
        guard(epoch_text_to_time(F.col("time"), tz)).alias("time"),
        *[F.when(~ok, F.col(c)).alias(f"raw_{c}") for c in RAW_KEY_COLUMNS],
    ).withColumn("_norm", cleaning.normalize_answer(F.col("original_ans")))
    ruled = staged.withColumn(
        "_ruled", guard(cleaning.apply_field_rules(F.col("col"), F.col("_norm"), rules, check_marker=False))
    )
    return ruled.select(
        "outcome",
        *SUBMISSION_COLUMNS[:4],
        cleaning.drop_marker(F.col("_ruled")).alias("ans"),
        "original_ans",
        "user_id",
        "time",
        *[f"raw_{c}" for c in RAW_KEY_COLUMNS],
    )


def accepted_of(classified: DataFrame) -> DataFrame:
    """The submissions among ``classify_rows`` output."""
    return classified.where(F.col("outcome") == ACCEPTED).select(*SUBMISSION_COLUMNS)


def rejected_of(classified: DataFrame) -> DataFrame:
    """The quarantined rows among ``classify_rows`` output, values as stored."""
    return classified.where(F.col("outcome") == REJECTED).select(
        F.col("txn_no").alias("seq"), *[F.col(f"raw_{c}").alias(c) for c in RAW_KEY_COLUMNS]
    )


def clean_submissions(
    raw: DataFrame,
    rules: dict[int, Callable[[Column], Column]] | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """The submissions table: accepted rows, typed keys, normalized and field-checked
    answers (NULL = invalid) and wall-clock times. ``txn_no`` is the export's
    ``seq``, so "latest" means latest in export order."""
    return accepted_of(classify_rows(raw, rules, tz))


def field_answers(submissions: DataFrame, codes: tuple[int, ...]) -> DataFrame:
    """``txn_no`` and cleaned ``ans`` of the submissions for the given field codes."""
    return submissions.where(F.col("col").isin(*codes)).select("txn_no", "ans")


def dataset_summary(submissions: DataFrame) -> DataFrame:
    """Distinct cells, distinct contributors and submissions, exactly."""
    return submissions.agg(
        F.count_distinct("page", "row", "col").alias("cells"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("submissions"),
    )


def dataset_summary_approx(submissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cells and contributors (HyperLogLog++, relative standard
    deviation ``rsd``) in one pass without a shuffle of distinct keys; exact count."""
    return submissions.agg(
        F.approx_count_distinct(F.struct("page", "row", "col"), rsd).cast("double").alias("cells"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.count(F.lit(1)).alias("submissions"),
    )


def dense_submission_numbers(submissions: DataFrame) -> DataFrame:
    """Number accepted submissions 1, 2, ... in export order with no gaps."""
    from crowdledger.operators.numbering import dense_number

    return dense_number(submissions.select(F.col("txn_no").alias("seq")), ["seq"], "n")


def ingest_csv(csv_rows: DataFrame) -> DataFrame:
    """Give rows of a submission CSV (from ``read_submission_csv``) a ``seq`` in file
    order, as a raw export; rows with the wrong field count get NULL keys and so
    are rejected by the key checks."""
    from crowdledger.operators.numbering import dense_number

    numbered = dense_number(csv_rows, ["_file", "_block", "_pos"], "seq")
    bad = F.col("_corrupt_record").isNotNull()
    return numbered.select(
        "seq",
        *[F.when(~bad, F.col(c)).alias(c) for c in ("page", "row", "col")],
        "ans",
        F.when(~bad, F.col("user_id")).alias("user_id"),
        F.when(~bad, F.coalesce(F.col("time"), F.lit(""))).alias("time"),
    )
