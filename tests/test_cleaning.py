"""Answer cleaning, one case per rule, worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crowdledger.operators import ingest
from crowdledger import schemas

SP = " "

# (col, typed answer, expected cleaned answer or None for invalid)
CASES = [
    (1, f"{SP}１'２{SP}", "12"),
    (2, f"１００／1╱2{SP}上午", "100/01/02"),
    (2, "101/2/29", "101/02/29"),
    (2, "100/2/29", None),
    (2, "100/1/2/9", "100/01/02"),
    (2, "100/1/2x", None),
    (2, "2011/1/2", "2011/01/02"),
    (2, "8089/1/1", None),
    (2, "", None),
    (2, "0100/01/002", "100/01/02"),
    (2, "100/13/1", None),
    (3, "雜支支出", "雜支支出"),
    (3, "支出", None),
    (3, "1雜支支出", None),
    (3, "雜支支出1", "雜支支出1"),
    (3, "(雜支支出)", None),
    (4, "", None),
    (4, f"甲{SP}－{SP}乙（股）", "甲-乙(股)"),
    (4, f"甲{SP}{SP}{SP}乙", f"甲-{SP}乙"),
    (4, "甲—乙　丙", "甲-乙-丙"),
    (5, "a123456789", "A12*******"),
    (5, "ab12345678", "AB********"),
    (5, "AB********", None),
    (5, "123456789", "123456789"),
    (5, "12", None),
    (5, "某政黨", "某政黨"),
    (5, "", ""),
    (5, "甲乙丙", None),
    (6, f"１，0{SP}00", "1000"),
    (6, "", ""),
    (6, "1,000", "1000"),
    (7, "0500", "0500"),
    (7, "-5", None),
    (7, "5.0", None),
    (8, "不是", "是"),
    (8, "否。", "否"),
    (8, "Y", None),
    (8, "", ""),
    (9, "台北市", "臺北市"),
    (9, "", ""),
    (9, "FFFFFFFFFFFFF", None),
    (10, "anything", "anything"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    raw = spark.createDataFrame(
        [(i + 1, "1", "2", str(col), ans, "7", "100") for i, (col, ans, _) in enumerate(CASES)],
        schemas.TRANSCRIPTIONS,
    )
    return {r["txn_no"]: r for r in ingest.clean_submissions(raw).collect()}


@pytest.mark.parametrize("idx", range(len(CASES)))
def test_rule(cleaned, idx):
    col, typed, expected = CASES[idx]
    assert cleaned[idx + 1]["ans"] == expected, (col, typed)


def test_original_answer_keeps_full_width_digits(cleaned):
    assert cleaned[1]["original_ans"] == "１２"


def test_apostrophe_shields_white_space(spark):
    raw = spark.createDataFrame([(1, "1", "2", "9", "' a '", "7", "")], schemas.TRANSCRIPTIONS)
    row = ingest.normalize_answers(raw).collect()[0]
    assert row["original_ans"] == " a "


def test_quarantine_and_times(spark):
    rows = [
        (1, " 12", "3", "4", "x", "5", " 1420070400 "),
        (2, "12.0", "3", "4", "x", "5", "1"),
        (3, "1", "3", "4", "x", "5", "abc"),
        (4, "1", "", "4", "x", "5", "1"),
        (5, "1", "3", "4", None, "5", ""),
        (6, "1", "3", "4", "x", None, "1"),
        (7, "1", "3", "4", "x", "l2", "1"),
        (8, "1", "3", "4", "x", "5", "1.42e9"),
    ]
    raw = spark.createDataFrame(rows, schemas.TRANSCRIPTIONS)
    rejected = sorted(r["seq"] for r in ingest.quarantine_rows(raw).collect())
    assert rejected == [2, 3, 4, 6, 7, 8]
    subs = {r["txn_no"]: r for r in ingest.clean_submissions(raw).collect()}
    assert sorted(subs) == [1, 5]
    assert subs[1]["page"] == 12 and str(subs[1]["time"]) == "2015-01-01 00:00:00"
    assert str(subs[5]["time"]) == "1970-01-01 00:00:00"
    times = {r["txn_no"]: r["time"] for r in ingest.stamp_times(raw).collect()}
    assert str(times[5]) == "1970-01-01 00:00:00"


def test_blank_answer_is_blank_text(spark):
    raw = spark.createDataFrame([(1, "1", "2", "6", None, "7", "1")], schemas.TRANSCRIPTIONS)
    row = ingest.clean_submissions(raw).collect()[0]
    assert row["ans"] == "" and row["original_ans"] == ""


def test_time_zone_parameter(spark):
    raw = spark.createDataFrame([(1, "1", "2", "6", "1", "7", "0")], schemas.TRANSCRIPTIONS)
    row = ingest.clean_submissions(raw, tz="Asia/Taipei").select(F.col("time").cast("string")).collect()[0]
    assert row[0] == "1970-01-01 08:00:00"


def test_times_do_not_depend_on_session_zone(spark):
    raw = spark.createDataFrame(
        [(1, "1", "2", "6", "1", "7", "1420070400"), (2, "1", "2", "6", "1", "7", "")], schemas.TRANSCRIPTIONS
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = {r["txn_no"]: str(r["time"]) for r in ingest.stamp_times(raw).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == {1: "2015-01-01 00:00:00", 2: "1970-01-01 00:00:00"}


def test_split_rows_partitions_the_export(spark):
    raw = spark.createDataFrame(
        [(1, "1", "2", "3", "a", "4", ""), (2, "x", "2", "3", "a", "4", "")], schemas.TRANSCRIPTIONS
    )
    accepted, rejected = ingest.split_rows(raw)
    assert [r["seq"] for r in accepted.collect()] == [1]
    assert [r["seq"] for r in rejected.collect()] == [2]
