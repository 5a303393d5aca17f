"""Column expressions for ROC-calendar dates and submission times.

The ROC calendar counts years from 1912: Gregorian year = ROC year + 1911.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROC_OFFSET = 1911
# Written as text so the literal does not depend on the session or host time zone.
EPOCH = "1970-01-01 00:00:00"
# Latest second that a timestamp in microseconds can hold.
MAX_EPOCH_SECONDS = 9223372036854


def roc_date(y: Column, m: Column, d: Column) -> Column:
    """Gregorian DATE for ROC year ``y``, month ``m``, day ``d``; NULL when not a real
    date or when the Gregorian year passes 9999."""
    year = F.when(y <= 9999, y) + ROC_OFFSET
    ts = F.try_make_timestamp_ntz(
        year.cast("int"), m.try_cast("int"), d.try_cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    ok = (year <= 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(ok, ts.cast("date"))


def roc_text_to_date(text: Column) -> Column:
    """Read a canonical ``y/MM/DD`` answer as a Gregorian DATE (NULL if unreadable)."""
    parts = F.split(text, "/", -1)
    y = F.get(parts, 0).try_cast("long")
    m = F.get(parts, 1).try_cast("long")
    d = F.get(parts, 2).try_cast("long")
    return roc_date(y, m, d)


def roc_period_bound(segment: Column) -> Column:
    """A catalog period bound: exactly three '/'-separated integers forming a real
    ROC date, else NULL (also NULL for a missing segment)."""
    parts = F.split(segment, "/", -1)
    trimmed = [F.btrim(F.get(parts, i)) for i in range(3)]
    digits = F.lit(True)
    for p in trimmed:
        digits = digits & p.rlike(r"^[0-9]+\z")
    y, m, d = (p.try_cast("long") for p in trimmed)
    shaped = F.coalesce(digits & (F.size(parts) == 3), F.lit(False))
    return F.when(shaped, roc_date(y, m, d))


def epoch_text_to_time(text: Column, tz: str = "UTC") -> Column:
    """Epoch seconds as text -> wall-clock TIMESTAMP_NTZ in zone ``tz``.

    Blank means the epoch itself. The text must already be validated as digits.
    Seconds beyond the range of timestamps (year 294247) give NULL.
    """
    secs = F.concat(F.lit("0"), F.btrim(text, F.lit(" "))).try_cast("long")
    utc = F.when(
        secs <= MAX_EPOCH_SECONDS,
        F.timestamp_add("SECOND", secs, F.lit(EPOCH).cast("timestamp_ntz")),
    )
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
