"""Records, confidences, the ledger, reports and the CSV round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from crowdledger import schemas
from crowdledger.operators import ledger
from crowdledger.sources import sinks
from tests.helpers import as_dicts

FIELDS = {2: "100/01/02", 3: "人事費用支出", 4: "某甲", 5: "A12*******", 6: "", 7: "0500", 8: "是", 9: "臺北市"}


def cells_for(spark, records):
    """records: {(page, row): {col: ratio or None (undecided) or 'missing'}}"""
    rows = []
    for (page, row), ratios in records.items():
        for col, ans in FIELDS.items():
            r = ratios.get(col, 1.0)
            if r == "missing":
                continue
            decided = r is not None
            rows.append((page, row, col, ans if decided else None, 1 if decided else 0, r, 3, 3, 0))
    return spark.createDataFrame(rows, schemas.CELLS)


CONFIDENCE_CASES = [
    ({}, (0.0, 1.0), (1.0, 1.0)),
    ({2: 0.5, 4: 0.8}, (0.4, 0.8), (0.4, 0.8)),
    ({4: 0.8}, (0.0, 1.0), (0.8, 0.8)),
    ({2: 0.5, 5: None}, (0.0, 1.0), (0.0, 0.0)),
    ({2: 0.5, 4: 0.8, 9: None}, (0.0, 0.8), (0.0, 0.8)),
    ({2: 0.5, 8: None}, (0.5, 1.0), (0.5, 1.0)),
]


@pytest.mark.parametrize("ratios,legacy,intended", CONFIDENCE_CASES)
def test_confidences(spark, ratios, legacy, intended):
    cells = cells_for(spark, {(1, 2): ratios})
    for mode, want in (("legacy", legacy), ("intended", intended)):
        rec = ledger.build_records(cells, mode).collect()[0]
        assert (rec["correct_rate"], rec["correct_rate_imp"]) == pytest.approx(want), mode


def test_pivot_rules(spark):
    cells = cells_for(spark, {
        (0, 2): {}, (1, 1): {}, (1, 2): {}, (1, 3): {9: "missing"}, (1, 4): {2: None, 6: None, 8: None},
    })
    recs = as_dicts(ledger.build_records(cells), ["page", "row"])
    assert sorted(recs) == [(1, 2), (1, 4)]
    assert recs[(1, 2)]["txn_dt"] == dt.date(2011, 1, 2)
    assert recs[(1, 2)]["receive_money"] is None and recs[(1, 2)]["pay_money"] == 500
    assert recs[(1, 4)]["txn_dt"] == dt.date(1970, 1, 1)
    assert recs[(1, 4)]["cash_ind"] == "" and recs[(1, 4)]["receive_money"] is None


def test_amount_overflow_is_null(spark):
    wide = spark.createDataFrame(
        [(1, 2) + ("100/01/02", "c", "n", "i", "99999999999999999999", "12", "否", "a") + (1.0,) * 8],
        "page long, row long, " + ", ".join(f"ans_{n} string" for n in range(2, 10)) + ", "
        + ", ".join(f"ratio_{n} double" for n in range(2, 10)),
    )
    rec = ledger.type_records(wide).collect()[0]
    assert rec["receive_money"] is None and rec["pay_money"] == 12


def _ledger_rows(spark, rows):
    cols = ["no", "page", "row", "txn_dt", "main_txn_code", "txn_code", "user_nm", "id", "receive_money",
            "pay_money", "cash_ind", "area", "correct_rate", "correct_rate_imp", "candidate_no"]
    schema = ("no long, page long, row long, txn_dt date, main_txn_code string, txn_code string, user_nm string, "
              "id string, receive_money long, pay_money long, cash_ind string, area string, correct_rate double, "
              "correct_rate_imp double, candidate_no int")
    return spark.createDataFrame([dict(zip(cols, r)) for r in rows], schema)


def test_ledger_export_round_trip(spark, scratch_dir):
    d = dt.date(2011, 1, 2)
    rows = [
        (1, 1, 2, d, None, "雜支支出", ' "甲" , 乙 ', "", 100, None, "", "臺北市", 0.6666667, 1.0, 3),
        (2, 1, 10, None, None, None, "丙", None, None, 0, "是", None, 0.0625, None, None),
    ]
    led = _ledger_rows(spark, rows)
    path = os.path.join(scratch_dir, "ledger_csv")
    text_rows = as_dicts(sinks.export_ledger(led, path), "row")
    assert text_rows["2"]["correct_rate"] == " 0.667" and text_rows["2"]["correct_rate_imp"] == " 1.000"
    assert text_rows["10"]["correct_rate"] == " 0.063" and text_rows["10"]["correct_rate_imp"] is None
    assert text_rows["2"]["txn_dt"] == "2011-01-02"
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ",".join(schemas.LEDGER_EXPORT_COLUMNS)
    back = as_dicts(sinks.read_ledger_export(spark, path), "row")
    assert back[2]["user_nm"] == ' "甲" , 乙 ' and back[2]["id"] == "" and back[2]["cash_ind"] == ""
    assert back[10]["id"] is None and back[10]["area"] is None and back[10]["txn_dt"] is None
    assert back[2]["correct_rate"] == 0.667 and back[2]["candidate_no"] == 3
    assert back[2]["receive_money"] == 100 and back[10]["pay_money"] == 0


def test_publish_tables_replace_and_read_back(spark, scratch_dir):
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string")
    out = sinks.publish_tables({"t": first}, scratch_dir)
    assert [tuple(r) for r in out["t"].collect()] == [(1, "a")]
    out = sinks.publish_tables({"t": second}, scratch_dir)
    assert sorted(tuple(r) for r in out["t"].collect()) == [(2, "b"), (3, "c")]
