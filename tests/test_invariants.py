"""Invariants of the voting job on the shared tables, and plan shape checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crowdledger import jobs
from crowdledger.plans.consensus import consensus
from crowdledger.operators import dimensions, ingest
from crowdledger.sources import tables


@pytest.fixture(scope="module")
def v4(spark, data_root):
    d = os.path.join(data_root, "odd")
    subs = ingest.clean_submissions(tables.read_transcriptions(spark, f"{d}/transcriptions.parquet")).checkpoint()
    page_dim = dimensions.build_pages(tables.read_page_catalog_table(spark, f"{d}/page_catalog.parquet")).checkpoint()
    return subs, page_dim, consensus(subs, page_dim)


def test_one_vote_per_cell_and_contributor(v4):
    _, _, res = v4
    keys = ["page", "row", "col", "user_id"]
    assert res.votes.count() == res.votes.select(*keys).distinct().count()


def test_contributor_counts(v4):
    _, _, res = v4
    users = res.user_info
    assert users.where(F.col("valid_input_cnt") + F.col("odd_input_cnt") > F.col("input_cnt")).count() == 0
    assert users.where(F.col("correct_cnt") > F.col("valid_input_cnt")).count() == 0
    assert users.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert users.agg(F.min("rank")).first()[0] == 1


def test_partitioning_does_not_change_results(spark, v4):
    subs, page_dim, res = v4
    spread = consensus(subs.repartition(3, "txn_no"), page_dim).cells
    key = ["page", "row", "col"]
    a = sorted(tuple(r) for r in res.cells.orderBy(*key).collect())
    b = sorted(tuple(r) for r in spread.orderBy(*key).collect())
    assert a == b


@pytest.mark.parametrize("name", ["resolve_cells", "build_ledger", "user_profiles", "consensus_v3"])
def test_plan_shape(spark, data_root, name):
    """No Python in the plan and no cartesian product."""
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert word not in plan, word


def test_approximate_summary_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    approx = jobs.dataset_summary_approx(spark, d).first()
    exact = jobs.dataset_summary(spark, d).first()
    assert approx["submissions"] == exact["submissions"]
    assert abs(approx["cells"] - exact["cells"]) <= 0.05 * exact["cells"]
    assert abs(approx["users"] - exact["users"]) <= 0.05 * exact["users"]
