"""Column expressions that normalize and validate typed answers.

Every rule takes and returns a string ``Column``. A NULL result means the answer
is invalid: it still counts as the contributor's vote on the cell, but it can never
win. A blank string is a real answer and can win a cell where blank is allowed.

All rules are built-in Spark expressions, so they run inside whole-stage codegen
with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The loader's marker for a rejected answer: thirteen capital F. An answer that
# cleans to this text is treated as invalid, and CSV exports write it back.
INVALID_MARKER = "FFFFFFFFFFFFF"

# Characters stripped from both ends of an answer: space, tab, LF, CR, VT and FF.
EDGE_WHITESPACE = " \t\n\r\x0b\x0c"

# Full-width digits U+FF10..U+FF19 and their ASCII equivalents.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# ASCII letters, for upper-casing without touching any other script.
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Characters folded in names (field 4): full-width hyphen-minus, em dash and full-width parentheses.
NAME_CHARACTERS = ("－—（）", "--()")
# What becomes '-' in names after that, in this order: a spaced hyphen, an ideographic space and a double space.
NAME_HYPHENS = (" - ", "　", "  ")

# Characters that may not start a category answer (field 3): ASCII letters and
# digits and , ( ) * \ / . ] [
CATEGORY_BAD_START = r"^[0-9a-zA-Z,()*\\/.\]\[]"

# Words for the monetary flag (field 8): yes and no.
CASH_YES = "是"
CASH_NO = "否"

# Text that marks a political party as donor; such an id is never masked (field 5).
PARTY_WORD = "政黨"

# Variant and standard forms of the character 'Tai' folded in addresses (field 9).
ADDRESS_VARIANT = "台"
ADDRESS_STANDARD = "臺"

# Slash look-alikes accepted in dates: full-width solidus and box-drawing diagonal.
DATE_SLASHES = "／╱"


def _null() -> Column:
    return F.lit(None).cast("string")


def original_answer(ans: Column) -> Column:
    """Trim edge whitespace, then delete every apostrophe; NULL reads as blank."""
    trimmed = F.btrim(F.coalesce(ans, F.lit("")), F.lit(EDGE_WHITESPACE))
    return F.replace(trimmed, F.lit("'"), F.lit(""))


def normalize_answer(original: Column) -> Column:
    """Turn full-width digits into ASCII digits; nothing else changes."""
    return F.translate(original, FULLWIDTH_DIGITS, ASCII_DIGITS)


def clean_date(x: Column) -> Column:
    """Field 2: canonical ``y/MM/DD`` in ROC years, or NULL.

    Keeps the text before the first space, accepts two slash look-alikes, needs a
    ``digits/digits/digits`` start with an all-digit day part, and a real date in
    Gregorian year ``y + 1911`` no later than 9999. A fourth part is ignored.
    """
    text = F.translate(F.substring_index(x, " ", 1), DATE_SLASHES, "//")
    shaped = text.rlike(r"(?s)^[0-9]+/[0-9]+/[0-9]+(/.*)?\z")
    numbers = F.when(shaped, F.transform(F.slice(F.split(text, "/", -1), 1, 3), lambda part: part.try_cast("long")))

    def canonical(n: Column) -> Column:
        y, m, d = (F.get(n, i) for i in range(3))
        gregorian = F.when(y <= 9999 - 1911, y) + 1911
        real = F.format_string("%04d-%02d-%02d", gregorian, m, d).try_cast("date").isNotNull()
        return F.when(real, F.format_string("%d/%02d/%02d", y, m, d))

    # As an element of an array the numbers are read once, not wherever the rule names them.
    return F.get(F.transform(F.array(numbers), canonical), 0)


def clean_category(x: Column) -> Column:
    """Field 3: invalid when under 12 UTF-8 bytes or starting with an ASCII letter,
    digit or one of ``,()*\\/.][``; only the first character is checked."""
    bad = (F.octet_length(x) < 12) | x.rlike(CATEGORY_BAD_START)
    return F.when(~bad, x)


def clean_name(x: Column) -> Column:
    """Field 4: a blank name is invalid; otherwise apply the ordered replacements.

    A three-space rule that followed the double-space rule could never fire, so it
    is left out.
    """
    out = F.translate(x, *NAME_CHARACTERS)
    for search in NAME_HYPHENS:
        out = F.replace(out, F.lit(search), F.lit("-"))
    return F.when(x != "", out)


def mask_id(x: Column) -> Column:
    """Field 5: upper-case ASCII letters, then the first matching rule wins.

    Blank or party text is kept; under 3 bytes is invalid; letter+digit+digit keeps
    3 characters plus seven ``*``; letter+any ASCII+digit keeps 2 plus eight ``*``;
    all ASCII digits is kept; anything else is invalid.
    """
    u = F.translate(x, ASCII_LOWER, ASCII_UPPER)
    return (
        F.when((u == "") | u.contains(PARTY_WORD), u)
        .when(F.octet_length(u) < 3, _null())
        .when(u.rlike(r"^[A-Za-z][0-9][0-9]"), F.concat(F.substring(u, 1, 3), F.lit("*" * 7)))
        .when(u.rlike(r"^[A-Za-z][\x00-\x7F][0-9]"), F.concat(F.substring(u, 1, 2), F.lit("*" * 8)))
        .when(u.rlike(r"^[0-9]+\z"), u)
        .otherwise(_null())
    )


def clean_amount(x: Column) -> Column:
    """Fields 6 and 7: delete ``,``, U+FF0C and spaces; keep blank or all-digit text.

    The value stays text, so ``0500`` and ``500`` are different votes.
    """
    y = F.translate(x, ",， ", "")
    return F.when(y.rlike(r"^[0-9]*\z"), y)


def clean_cash_flag(x: Column) -> Column:
    """Field 8: text containing yes becomes yes, else containing no becomes no;
    blank stays blank; anything else is invalid."""
    return (
        F.when(x.contains(CASH_YES), F.lit(CASH_YES))
        .when(x.contains(CASH_NO), F.lit(CASH_NO))
        .when(x == "", F.lit(""))
        .otherwise(_null())
    )


def clean_address(x: Column) -> Column:
    """Field 9: fold the variant character; nothing is rejected."""
    return F.replace(x, F.lit(ADDRESS_VARIANT), F.lit(ADDRESS_STANDARD))


# Field code -> rule. Callers may pass their own mapping to ``apply_field_rules``.
FIELD_RULES: dict[int, Callable[[Column], Column]] = {
    2: clean_date,
    3: clean_category,
    4: clean_name,
    5: mask_id,
    6: clean_amount,
    7: clean_amount,
    8: clean_cash_flag,
    9: clean_address,
}


def drop_marker(ans: Column) -> Column:
    """NULL for an answer equal to the invalid marker, else the answer."""
    return F.nullif(ans, F.lit(INVALID_MARKER))


def apply_field_rules(
    col: Column,
    ans: Column,
    rules: dict[int, Callable[[Column], Column]] | None = None,
    check_marker: bool = True,
) -> Column:
    """Rewrite ``ans`` with the rule chosen by ``col``; other codes keep it.

    The result is NULL when the rule rejects the answer, and, with
    ``check_marker``, when it equals the invalid marker.
    """
    rules = FIELD_RULES if rules is None else rules
    chain = None
    for code, rule in rules.items():
        chain = F.when(col == code, rule(ans)) if chain is None else chain.when(col == code, rule(ans))
    out = ans if chain is None else chain.otherwise(ans)
    return drop_marker(out) if check_marker else out
