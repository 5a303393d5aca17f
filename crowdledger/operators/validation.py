"""Checks of answers against their page's context (category and period).

The page dimension joins on ``submissions.page == page_dim.id``. It has one row
per catalog page, so adaptive execution broadcasts it when its measured size is
small and falls back to a shuffle join when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdledger.functions.dates import roc_text_to_date

# Page categories whose pages accept any category answer: income and expense,
# public-relations expense, anonymous donation.
EXEMPT_CATEGORIES = ("收入支出", "公共關係費用支出", "匿名捐贈")

SUBMISSION_COLUMNS = ["txn_no", "page", "row", "col", "user_id", "ans", "original_ans", "time"]


def attach_page_context(submissions: DataFrame, page_dim: DataFrame) -> DataFrame:
    """Every submission with its page's period and category (``txn_code_c``);
    NULL context for pages missing from the catalog."""
    context = page_dim.select(
        F.col("id").alias("_page_id"), "from_txndt", "to_txndt", F.col("txn_code").alias("txn_code_c")
    )
    joined = submissions.join(context, submissions["page"] == context["_page_id"], "left")
    return joined.drop("_page_id")


def check_page_category(ext: DataFrame, exempt: tuple[str, ...] = EXEMPT_CATEGORIES) -> DataFrame:
    """Add ``ans1``: on field 3 a category answer is invalid when the page category
    is longer than two characters, not exempt, and its first 8 characters differ
    from the answer. Lengths count characters. Other fields keep ``ans``."""
    code = F.col("txn_code_c")
    contradicts = (
        (F.col("col") == 3)
        & code.isNotNull()
        & (F.length(code) > 2)
        & ~code.isin(*exempt)
        & (F.col("ans") != F.substring(code, 1, 8))
    )
    return ext.withColumn("ans1", F.when(F.coalesce(contradicts, F.lit(False)), F.lit(None).cast("string")).otherwise(F.col("ans")))


def suppress_rare_categories(ext: DataFrame, min_count: int = 5) -> DataFrame:
    """The validated submissions. A field-3 answer survives only when
    ``(ans1, ans, txn_code_c)`` are all non-NULL and that triple occurs on at least
    ``min_count`` field-3 submissions over all pages; otherwise it is invalid.

    The triple counts are pre-aggregated map-side, so a dominant category costs a
    few partial counts instead of one large group. Only the field-3 answers are joined with them; all other
    rows pass by without a shuffle. The two kinds are told apart by ``col`` alone, so reading one never cleans the other.
    """
    triple = ["ans1", "ans", "txn_code_c"]
    is_category = F.coalesce(F.col("col") == 3, F.lit(False))
    answers = ext.where(is_category)
    common = answers.dropna(subset=triple).groupBy(*triple).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count).drop("_n")
    checked = answers.join(common.withColumn("_common", F.lit(True)), triple, "left")

    def with_answer(rows: DataFrame, keeps: Column) -> DataFrame:
        return rows.select(*[F.when(keeps, F.col("ans1")).alias("ans") if c == "ans" else c for c in SUBMISSION_COLUMNS])

    return ext.where(~is_category).select(*SUBMISSION_COLUMNS).union(with_answer(checked, F.col("_common")))


def validate(submissions: DataFrame, page_dim: DataFrame, min_count: int = 5) -> DataFrame:
    """Context checks in order: attach context, page category, rare categories."""
    ext = check_page_category(attach_page_context(submissions, page_dim))
    return suppress_rare_categories(ext, min_count)


def check_date_in_period(ext: DataFrame) -> DataFrame:
    """Field-2 rows with ``ans_checked``: NULL for a date outside the page's
    inclusive period; pages lacking either bound are not checked."""
    when = roc_text_to_date(F.col("ans"))
    outside = (
        F.col("ans").isNotNull()
        & F.col("from_txndt").isNotNull()
        & F.col("to_txndt").isNotNull()
        & ((when < F.col("from_txndt")) | (when > F.col("to_txndt")))
    )
    return ext.where(F.col("col") == 2).select(
        "txn_no", "page", "ans",
        F.when(F.coalesce(outside, F.lit(False)), F.lit(None).cast("string")).otherwise(F.col("ans")).alias("ans_checked"),
    )


def pages_to_recheck(checked: DataFrame) -> DataFrame:
    """Distinct pages where the period check changed a date, in page order."""
    changed = checked.where(F.col("ans").isNotNull() & F.col("ans_checked").isNull())
    return changed.select("page").distinct().orderBy("page")


def audit_category_changes(ext: DataFrame) -> DataFrame:
    """Field-3 submissions that the page-category check made invalid."""
    return ext.where((F.col("col") == 3) & F.col("ans").isNotNull() & F.col("ans1").isNull()).select(
        "txn_no", "page", "row", "user_id", "original_ans", "ans", "ans1", "txn_code_c"
    )
