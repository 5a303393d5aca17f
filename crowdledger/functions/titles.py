"""Column expressions that parse a scanned report's compound title.

A title reads ``account[-category[-from-to]]``. The account segment names the
campaign account: ``第{term}屆{offices}擬參選人{names}政治獻金專戶`` (``任`` for a
presidential term); a two-person ticket joins offices and names with ``、``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdledger.functions.dates import roc_period_bound

# Numeral characters rewritten in the account segment before matching, in order:
# 七 -> 7, 八 -> 8, 十 -> 10, and the enumeration comma 、 -> ','.
ACCOUNT_NUMERALS = (("七", "7"), ("八", "8"), ("十", "10"), ("、", ","))

# 第九 followed by 屆, 任 or | is rewritten to 9 (the whole match).
TERM_NINE = "第九[屆任|]"

# The account pattern, matched from the start of the normalized segment:
# 第, term digits, one of 屆 任 |, offices, 擬參選人, names, 政治獻金專戶.
# (?d) makes '.' exclude only LF, as in the titles' original parsing.
ACCOUNT_PATTERN = r"(?d)^第([0-9]+)[屆任|](.+)擬參選人(.+)政治獻金專戶"


def title_segments(file: Column) -> Column:
    """All '-'-separated segments of the title, as an array."""
    return F.split(file, "-", -1)


def account_segment(file: Column) -> Column:
    """The raw first segment: the title up to its first '-'."""
    return F.substring_index(file, "-", 1)


def normalized_account(file: Column) -> Column:
    """The first segment with numerals rewritten as the account parser expects."""
    out = account_segment(file)
    for search, repl in ACCOUNT_NUMERALS:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return F.regexp_replace(out, TERM_NINE, "9")


def account_fields(file_norm: Column) -> dict[str, Column]:
    """term, position1/2 and account1/2 parsed from a normalized account segment.

    An unmatched title gives NULL for all five. The second position or name is set
    only when its list has exactly two entries.
    """
    matched = F.coalesce(file_norm.rlike(ACCOUNT_PATTERN), F.lit(False))
    term = F.regexp_extract(file_norm, ACCOUNT_PATTERN, 1).try_cast("int")
    offices = F.split(F.regexp_extract(file_norm, ACCOUNT_PATTERN, 2), ",", -1)
    names = F.split(F.regexp_extract(file_norm, ACCOUNT_PATTERN, 3), ",", -1)
    return {
        "term": F.when(matched, term),
        "position1": F.when(matched, F.get(offices, 0)),
        "position2": F.when(matched & (F.size(offices) == 2), F.get(offices, 1)),
        "account1": F.when(matched, F.get(names, 0)),
        "account2": F.when(matched & (F.size(names) == 2), F.get(names, 1)),
    }


def page_category(file: Column) -> Column:
    """Second segment up to its first '.', NULL when the title has no '-'."""
    parts = title_segments(file)
    return F.when(F.size(parts) > 1, F.substring_index(F.get(parts, 1), ".", 1))


def raw_category_segment(file: Column) -> Column:
    """The raw second segment (not cut at '.'), NULL when the title has no '-'."""
    parts = title_segments(file)
    return F.when(F.size(parts) > 1, F.get(parts, 1))


def period_bounds(file: Column) -> tuple[Column, Column]:
    """(from, to) dates from segments three and four, swapped when reversed.

    Each bound is NULL when missing or not a real ROC date; a NULL bound is never
    filled in, and only two valid bounds are ever swapped.
    """
    parts = title_segments(file)
    a = roc_period_bound(F.get(parts, 2))
    b = roc_period_bound(F.get(parts, 3))
    swap = F.coalesce(a > b, F.lit(False))
    return F.when(swap, b).otherwise(a), F.when(swap, a).otherwise(b)
