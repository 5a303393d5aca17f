"""Stored-table jobs: late-export merge, revote, streaming and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crowdledger.operators import dimensions, ingest
from crowdledger.plans import pipeline
from crowdledger.plans.consensus import consensus
from crowdledger.sources import tables
from crowdledger.streaming import jobs as streaming


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_merge_late_export_is_idempotent(spark, small, scratch_dir):
    raw = tables.read_transcriptions(spark, f"{small}/transcriptions.parquet")
    late = tables.read_transcriptions(spark, f"{small}/transcriptions_late.parquet")
    root = os.path.join(scratch_dir, "store")
    pipeline.ingest_transcriptions(spark, raw, root)
    first = _rows(pipeline.merge_late_export(spark, late, root))
    again = _rows(pipeline.merge_late_export(spark, late, root))
    assert first == again
    union = raw.unionByName(late).dropDuplicates(["seq"])
    expected = _rows(ingest.clean_submissions(union))
    assert first == expected
    assert len({r[0] for r in first}) == len(first)
    rejects = pipeline.stored_quarantine(spark, root)
    assert rejects.count() == rejects.select("seq").distinct().count()
    assert _rows(rejects, ["seq"]) == _rows(ingest.quarantine_rows(union), ["seq"])


def test_revote_equals_full_recompute(spark, small, scratch_dir):
    raw = tables.read_transcriptions(spark, f"{small}/transcriptions.parquet")
    late = tables.read_transcriptions(spark, f"{small}/transcriptions_late.parquet")
    catalog = tables.read_page_catalog_table(spark, f"{small}/page_catalog.parquet")
    page_dim = dimensions.build_pages(catalog).checkpoint()
    root = os.path.join(scratch_dir, "store")
    pipeline.ingest_transcriptions(spark, raw, root)
    merged = pipeline.merge_late_export(spark, late, root)
    cells = pipeline.publish_consensus(spark, merged, page_dim, root).cells
    union = raw.unionByName(late).dropDuplicates(["seq"])
    fresh = consensus(ingest.clean_submissions(union), page_dim).cells
    assert _rows(cells) == _rows(fresh)
    stored = spark.read.parquet(f"{root}/cells")
    assert stored.count() == stored.select("page", "row", "col").distinct().count()


def _split_export(spark, small, folder, parts=3):
    raw = tables.read_transcriptions(spark, f"{small}/transcriptions.parquet", spread_rows=False)
    bounds = raw.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        raw.where((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i}")
        )
    return raw


def test_stream_ingest_batches_and_restart(spark, small, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    raw = _split_export(spark, small, src)
    root = os.path.join(scratch_dir, "stream")
    glob = os.path.join(src, "*", "*.parquet")
    got = streaming.stream_ingest(spark, glob, root, files_per_batch=1)
    expected = _rows(ingest.clean_submissions(raw))
    assert _rows(got) == expected
    batches = {r[0] for r in spark.read.parquet(f"{root}/loads").select("batch").distinct().collect()}
    assert len(batches) == 3
    again = streaming.stream_ingest(spark, glob, root, files_per_batch=1)
    assert _rows(again) == expected


def test_stream_consensus_matches_batch(spark, small, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    raw = _split_export(spark, small, src, parts=2)
    catalog = tables.read_page_catalog_table(spark, f"{small}/page_catalog.parquet")
    page_dim = dimensions.build_pages(catalog).checkpoint()
    root = os.path.join(scratch_dir, "stream")
    glob = os.path.join(src, "*", "*.parquet")
    cells = streaming.stream_consensus(spark, glob, page_dim, root, files_per_batch=1)
    want_cells = _rows(consensus(ingest.clean_submissions(raw), page_dim).cells)
    assert _rows(cells) == want_cells
    sparse = streaming.stream_consensus(
        spark, glob, page_dim, os.path.join(scratch_dir, "sparse"), files_per_batch=1, refresh_every=5
    )
    assert _rows(sparse) == want_cells
    activity = streaming.stream_user_activity(spark, glob, page_dim, os.path.join(scratch_dir, "act"), files_per_batch=1)
    from crowdledger.operators import reliability, validation, voting

    voters = voting.voter_table(validation.validate(ingest.clean_submissions(raw), page_dim))
    want = reliability.user_activity_from_voters(voters, voting.votes_from_voters(voters))
    assert _rows(activity) == _rows(want)


def test_pipeline_rerun_leaves_same_state(spark, small, scratch_dir):
    root = os.path.join(scratch_dir, "run")
    first = _rows(pipeline.transcriptions_to_ledger(
        spark, f"{small}/transcriptions.parquet", f"{small}/page_catalog.parquet", root))
    second = _rows(pipeline.transcriptions_to_ledger(
        spark, f"{small}/transcriptions.parquet", f"{small}/page_catalog.parquet", root))
    assert first == second
    for table in ("loads", "page_dim", "candidates", "votes", "user_info", "cells", "records", "ledger"):
        assert os.path.exists(os.path.join(root, table, "_SUCCESS")), table
    assert os.path.exists(os.path.join(root, "exports", "ledger"))
    nos = sorted(r[0] for r in first)
    assert nos == list(range(1, len(nos) + 1))


def test_votes_export_file(spark, small):
    import glob

    from crowdledger import jobs
    from crowdledger.session import output_root

    rows = jobs.export_votes_csv(spark, small)
    files = glob.glob(os.path.join(output_root(spark), "export_votes_csv", "*", "votes", "*.csv"))
    assert len(files) == 1
    import csv

    with open(files[0], encoding="utf-8", newline="") as fh:
        text = fh.read()
    records = list(csv.reader(text.splitlines(keepends=True)))
    assert records[0] == ["page", "row", "col", "user_id", "ans", "txn_no", "time"]
    assert len(records) - 1 == rows.count()
    assert any(r[4] == "FFFFFFFFFFFFF" for r in records[1:])
    assert ',"",' in text
