"""Readers for the catalog JSON document and the submission CSV."""

from __future__ import annotations

import json
import os

from crowdledger.operators import ingest
from crowdledger.sources import tables


def test_catalog_json_document(spark, scratch_dir):
    # A made-up two-page catalog in the downloaded document shape.
    doc = {"data": [
        {"id": "7", "file": "第8屆立法委員擬參選人甲政治獻金專戶-收入", "page": "1", "pic_url": "u1",
         "pic_width": "100", "pic_height": "200", "reverse": True, "tables_api_url": "t1"},
        {"id": "3", "file": "標題", "page": "2", "pic_url": "u2", "pic_width": "", "pic_height": "5",
         "tables_api_url": "t2"},
    ]}
    path = os.path.join(scratch_dir, "catalog.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh, ensure_ascii=False, indent=2)
    rows = tables.read_catalog(tables.read_catalog_json(spark, path)).orderBy("pos").collect()
    assert [(r["pos"], r["id"], r["reverse"]) for r in rows] == [(1, 7, 1), (2, 3, 0)]
    assert rows[0]["pic_width"] == 100 and rows[1]["pic_width"] is None
    assert rows[0]["file"].startswith("第8屆")


def test_submission_csv(spark, scratch_dir):
    # Made-up export rows: quoted commas and newlines, short and long rows, a bad time.
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('page,row,col,ans,user_id,time\n')
        fh.write('1,2,4,"甲, 乙",7,1420070400\n')
        fh.write('1,3,9,"台北\n市",7,\n')
        fh.write('1,4,6\n')
        fh.write('1,5,6,"",7,abc\n')
        fh.write('1,6,6,,7,5\n')
        fh.write('1,7,6,1,7\n')
        fh.write('1,8,6,1,7,5,9\n')
    raw = ingest.ingest_csv(tables.read_submission_csv(spark, path, multiline=True))
    by_seq = {r["seq"]: r for r in raw.collect()}
    assert sorted(by_seq) == [1, 2, 3, 4, 5, 6, 7]
    assert by_seq[1]["ans"] == "甲, 乙" and by_seq[2]["ans"] == "台北\n市"
    assert by_seq[4]["ans"] == "" and by_seq[5]["ans"] is None
    # Short rows, rows with five or seven fields and a bad time are set aside.
    assert sorted(r["seq"] for r in ingest.quarantine_rows(raw).collect()) == [3, 4, 6, 7]
    subs = {r["txn_no"]: r for r in ingest.clean_submissions(raw).collect()}
    assert subs[2]["ans"] == "臺北\n市" and str(subs[2]["time"]) == "1970-01-01 00:00:00"
