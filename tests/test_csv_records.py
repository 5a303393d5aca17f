"""CSV exports as texts: every record with its place and its exact text."""

from __future__ import annotations

import os

from crowdledger.plans import pipeline

HEADER = "page,row,col,ans,user_id,time\n"
# Made-up records: the text, and the number of fields.
RECORDS = [
    ("1,2,4,Ann,7,5", 6),
    ('1,2,4,"two\nlines, ""quoted""",7,', 6),
    ("", 0),
    ("1,2,6,1,000,7,5", 7),
    ('"1","2","4","","7","5"', 6),
    (HEADER[:-1], 6),
    ('1,2,9,5" pipe,7,5', 6),
    ("1,2,4", 3),
    ("1,2,4,x,7,1.4e9", 6),
    ('""', 1),
    (" 1 ,2,4,x,7, ", 6),
    ('1,2,4,"never closed,7,5\n1,2,4,x,7,5\n', 4),
]
BROKEN = [3, 4, 6, 8, 9, 10, 12]


def test_good_and_broken_records_are_all_records(spark, scratch_dir):
    body = HEADER + "\n".join(text for text, _ in RECORDS)
    files = spark.createDataFrame([(1, body), (2, HEADER + "1,1,1,a,1,1\n"), (3, None), (4, "")], "file_no long, body string")
    broken = pipeline.load_csv_files(spark, files, scratch_dir).collect()
    assert sorted((r.file_no, r.record_no, r.field_cnt, r.text) for r in broken) == [(1, n, RECORDS[n - 1][1], RECORDS[n - 1][0]) for n in BROKEN]
    good = pipeline.stored_csv_records(spark, scratch_dir).where("outcome = 'accepted'").collect()
    assert {(r.file_no, r.record_no) for r in good} == {(1, n) for n in range(1, 13) if n not in BROKEN} | {(2, 1)}
    assert {r.ans for r in good} == {"Ann", 'two\nlines, "quoted"', "", '5" pipe', "x", "a"}
