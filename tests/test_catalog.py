"""Catalog titles: accounts, categories, periods, candidates and the page table.

The titles, names and urls below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from crowdledger import schemas
from crowdledger.operators import dimensions, validation
from tests.helpers import as_dicts, submissions_frame

TITLES = [
    (1, "第八屆立法委員擬參選人甲政治獻金專戶-人事費用支出-100/5/1-101/1/13"),
    (2, "第8屆立法委員擬參選人甲政治獻金專戶-收入-101/1/13-100/5/1"),
    (3, "第13任總統、副總統擬參選人乙、丙政治獻金專戶-匿名捐贈-100/2/30-100/3/1"),
    (4, "第13任總統擬參選人乙政治獻金專戶-雜支支出.pdf"),
    (5, "第七屆立法委員補選擬參選人甲政治獻金專戶"),
    (6, "沒有格式的標題-其他"),
    (7, "第九屆市議員擬參選人丁政治獻金專戶--100/1/1"),
]


def catalog_frame(spark, titles, repeat_first=False):
    rows = [
        (pos, pid, f, 1, f"https://scans.invalid/{pid}.png", 10, None, pos == 3, f"https://tables.invalid/{pid}")
        for pos, (pid, f) in enumerate(titles, start=1)
    ]
    if repeat_first:
        pid, f = titles[0]
        rows.append((len(rows) + 1, pid, f, 1, f"https://scans.invalid/{pid}.png", 10, None, None, "x"))
    return spark.createDataFrame(rows, schemas.PAGE_CATALOG)


@pytest.fixture(scope="module")
def pages(spark):
    return as_dicts(dimensions.build_pages(catalog_frame(spark, TITLES, repeat_first=True)), "id")


def test_candidates(spark):
    cands = as_dicts(dimensions.build_candidates(catalog_frame(spark, TITLES)), "candidate_no")
    assert len(cands) == 3
    assert (cands[1]["account1"], cands[1]["term"], cands[1]["position1"]) == ("甲", 8, "立法委員")
    assert (cands[2]["account1"], cands[2]["account2"], cands[2]["position2"], cands[2]["term"]) == ("乙", "丙", "副總統", 13)
    assert (cands[3]["position1"], cands[3]["term"]) == ("立法委員補選", 7)


def test_page_candidates(pages):
    assert [pages[i]["candidate_no"] for i in (1, 2, 3, 4, 5)] == [1, 1, 2, 2, 3]
    assert pages[6]["candidate_no"] is None and pages[7]["candidate_no"] is None


def test_page_categories_and_periods(pages):
    assert [pages[i]["txn_code"] for i in (1, 2, 3, 4, 5, 7)] == ["人事費用支出", "收入", "匿名捐贈", "雜支支出", None, ""]
    assert (pages[1]["from_txndt"], pages[1]["to_txndt"]) == (dt.date(2011, 5, 1), dt.date(2012, 1, 13))
    assert (pages[2]["from_txndt"], pages[2]["to_txndt"]) == (dt.date(2011, 5, 1), dt.date(2012, 1, 13))
    assert (pages[3]["from_txndt"], pages[3]["to_txndt"]) == (None, dt.date(2011, 3, 1))
    assert (pages[4]["from_txndt"], pages[4]["to_txndt"]) == (None, None)
    assert (pages[7]["from_txndt"], pages[7]["to_txndt"]) == (dt.date(2011, 1, 1), None)


def test_page_fields(pages):
    assert len(pages) == 7
    assert pages[1]["page_no"] == 1 and pages[7]["page_no"] == 7
    assert pages[3]["reverse"] == 1 and pages[1]["reverse"] == 0
    assert pages[1]["file"] == "第8屆立法委員擬參選人甲政治獻金專戶"
    assert pages[3]["file"] == "第13任總統,副總統擬參選人乙,丙政治獻金專戶"
    assert pages[7]["file"] == "9市議員擬參選人丁政治獻金專戶"
    assert pages[1]["tables_api_url"] == "https://tables.invalid/1"


def test_short_key_takes_latest_candidate(spark):
    titles = [
        (1, "第1屆甲職擬參選人甲、乙政治獻金專戶"),       # short key (one office): creates 1
        (2, "第1屆甲職,乙職擬參選人甲,丙政治獻金專戶"),  # full key: creates 2
        (3, "第1屆甲職擬參選人甲政治獻金專戶"),           # short key: latest is 2
        (4, "第1屆甲職,乙職擬參選人甲,丙政治獻金專戶"),  # full key: its own, 2
        (5, "第1屆甲職,丁職擬參選人甲,丙政治獻金專戶"),  # new full key: creates 3
        (6, "第1屆甲職擬參選人甲政治獻金專戶"),           # short key: latest is 3
    ]
    catalog = catalog_frame(spark, titles)
    cands = as_dicts(dimensions.build_candidates(catalog), "candidate_no")
    assert sorted(cands) == [1, 2, 3]
    assert (cands[1]["account2"], cands[1]["position2"]) == ("乙", None)
    pages = as_dicts(dimensions.build_pages(catalog), "id")
    assert [pages[i]["candidate_no"] for i in range(1, 7)] == [1, 2, 2, 2, 3, 3]


def test_category_checks(spark):
    catalog = catalog_frame(spark, TITLES[:5])
    page_dim = dimensions.build_pages(catalog)
    rows = []
    n = 0

    def add(page, ans, copies, users=None):
        nonlocal n
        for i in range(copies):
            n += 1
            rows.append((n, page, 2, 3, ans, users if users is not None else 100 + n))

    add(1, "人事費用支出", 5)
    add(1, "雜支支出", 5)
    add(2, "個人捐贈收入", 5, users=9)
    add(2, "其他收入", 4)
    add(3, "匿名捐贈收入", 5)
    add(5, "雜支支出", 5)
    subs = submissions_frame(spark, rows)
    validated = as_dicts(validation.validate(subs, page_dim), "txn_no")
    by_answer = {}
    for r in rows:
        by_answer.setdefault((r[1], r[4]), set()).add(validated[r[0]]["ans"])
    assert by_answer[(1, "人事費用支出")] == {"人事費用支出"}
    assert by_answer[(1, "雜支支出")] == {None}
    assert by_answer[(2, "個人捐贈收入")] == {"個人捐贈收入"}
    assert by_answer[(2, "其他收入")] == {None}
    assert by_answer[(3, "匿名捐贈收入")] == {"匿名捐贈收入"}
    assert by_answer[(5, "雜支支出")] == {None}
    audit = validation.audit_category_changes(validation.check_page_category(validation.attach_page_context(subs, page_dim)))
    assert {r["ans"] for r in audit.collect()} == {"雜支支出"}


def test_period_check(spark):
    catalog = catalog_frame(spark, TITLES[:4])
    page_dim = dimensions.build_pages(catalog)
    subs = submissions_frame(spark, [
        (1, 1, 2, 2, "100/05/01", 1), (2, 1, 2, 2, "101/01/14", 1), (3, 3, 2, 2, "99/01/01", 1),
        (4, 4, 2, 2, "99/01/01", 1), (5, 2, 2, 2, "100/04/30", 1), (6, 9, 2, 2, "99/01/01", 1),
    ])
    checked = as_dicts(validation.check_date_in_period(validation.attach_page_context(subs, page_dim)), "txn_no")
    assert [checked[i]["ans_checked"] is None for i in range(1, 7)] == [False, True, False, False, True, False]
    pages = [r["page"] for r in validation.pages_to_recheck(
        validation.check_date_in_period(validation.attach_page_context(subs, page_dim))).collect()]
    assert pages == [1, 2]


def test_bucketed_running_max_matches_window(spark):
    from pyspark.sql import Window, functions as F

    from crowdledger.operators.numbering import running_max_by_key

    # One hot key holding most rows, a few small keys, NULL values in between.
    rows = [(("hot" if i % 5 else f"k{i % 3}"), i, (i * 7919) % 101 if i % 4 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, pos long, v long")
    got = running_max_by_key(df, ["key"], "pos", "v", "m", buckets=7)
    w = Window.partitionBy("key").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(tuple(r) for r in got.select("key", "pos", "v", "m").collect()) == sorted(
        tuple(r) for r in want.collect()
    )
