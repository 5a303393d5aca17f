"""The catalog as JSON documents, and its replacement by a newer one."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import DataFrame

from crowdledger.plans import pipeline
from crowdledger.sources.tables import catalog_listings
from crowdledger.stage_tables import TableSet

TITLE = "第8屆立法委員擬參選人{}政治獻金專戶-收入"


def listed(spark, bodies):
    return catalog_listings(spark.createDataFrame(bodies, "doc long, body string")).orderBy("pos").collect()


def test_values_are_read_by_their_type(spark):
    ids = [("1", 1), ("1.9", 1), ("-1.9", -1), ("1e2", 100), ('" 12\\n"', 12), ('"+5"', 5), ('"1.0"', None), ('""', None), ('"x"', None),
           ("true", None), ("null", None), ("[1]", None), ("123456789012345678901234567890", None), ('"9223372036854775808"', None)]
    flags = [("null", 0), ("false", 0), ("0", 0), ("0.0", 0), ('""', 0), ("[]", 0), ("{}", 0), ("true", 1), ("2", 1), ("0.1", 1),
             ('"0"', 1), ('"false"', 1), ("[0]", 1), ('{"a":0}', 1)]
    pages = [f'{{"id": {text}}}' for text, _ in ids] + [f'{{"reverse": {text}, "id": 1}}' for text, _ in flags]
    rows = listed(spark, [(1, f'{{"data": [{", ".join(pages)}, 3, null]}}')])
    assert [r.id for r in rows[: len(ids)]] == [value for _, value in ids]
    assert [r.reverse for r in rows[len(ids) : -2]] == [value for _, value in flags]
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1].id is None and rows[-1].reverse == 0


def test_documents_that_are_no_catalog_give_no_rows(spark):
    one = '{"x": [1], "data": [{"file": " \\u7532\\/a ", "id": 2, "id": 1}]}'
    bad = [f"{one} x", f"{one},{one}", f"{one}],[1", "{'data': [1]}", '{"data": {"id": 1}}', '{"datum": []}', "[1]", "", '{"data": [1,]}', '{"data": null}']
    rows = listed(spark, [(20, one), (3, f" {one}\n"), *[(5 + k, body) for k, body in enumerate(bad)]])
    assert [(r.pos, r.id, r.file, r.page) for r in rows] == [(1, 1, " 甲/a ", None), (2, 1, " 甲/a ", None)]


def catalog(spark, pages):
    rows = [{"id": i, "file": TITLE.format(name), "page": 1, "pic_width": width} for i, name, width in pages]
    return catalog_listings(spark.createDataFrame([(1, json.dumps({"data": rows}))], "doc long, body string"))


def test_a_refresh_replaces_all_tables_or_none(spark, scratch_dir, monkeypatch):
    older = [(1, "甲", 5), (2, "乙", 5), (3, "丙", None), (3, "later copy", 1), (None, "x", 1)]
    newer = [(3, "丙", None), (4, "丁", 5), (2, "乙", 6), (None, "y", 1)]
    assert pipeline.refresh_page_catalog(spark, catalog(spark, older), scratch_dir).count() == 3
    tables = TableSet(spark, f"{scratch_dir}/catalog")

    def names():
        pages = tables.read("page_dim").join(tables.read("candidates"), "candidate_no", "left").collect()
        return {r.id: r.account1 for r in pages}

    write = TableSet.replace

    def stop_at_candidates(self, frames):
        # A table that can't be written stands for a job that was stopped there.
        write(self, {**frames, "candidates": DataFrame.selectExpr(frames["candidates"], "raise_error('stopped') AS x")})

    with monkeypatch.context() as patch:
        patch.setattr(TableSet, "replace", stop_at_candidates)
        with pytest.raises(Exception, match="stopped"):
            pipeline.refresh_page_catalog(spark, catalog(spark, newer), scratch_dir)
    assert names() == {1: "甲", 2: "乙", 3: "丙"}
    changes = pipeline.refresh_page_catalog(spark, catalog(spark, newer), scratch_dir).collect()
    assert sorted(tuple(r) for r in changes) == [
        (1, "removed", TITLE.format("甲"), None), (2, "changed", TITLE.format("乙"), TITLE.format("乙")), (4, "added", None, TITLE.format("丁")),
    ]
    assert names() == {2: "乙", 3: "丙", 4: "丁"}
    assert pipeline.refresh_page_catalog(spark, catalog(spark, newer[::-1]), scratch_dir).count() == 0
