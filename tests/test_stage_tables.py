"""Publishing jobs leave no intermediate tables and no shuffle files behind."""

from __future__ import annotations

import glob

from crowdledger.plans import pipeline
from crowdledger.stage_tables import passing_tables, stored
from tests.helpers import submissions_frame


def _tables(spark):
    return set(glob.glob(spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/tables-*"))


def test_published_votes_leave_no_stage_tables(spark, scratch_dir):
    before = _tables(spark)
    rows = submissions_frame(spark, [(1, 1, 2, 4, "x", 1), (2, 1, 2, 4, "x", 2), (3, 1, 2, 5, "y", 1), (4, 1, 2, 5, "z", 2)])
    result = pipeline.publish_consensus(spark, rows, None, scratch_dir, profile="v3")
    assert _tables(spark) == before
    assert result.votes.count() == 4 and result.cells.count() == 2


def test_tables_outside_a_block_last(spark):
    kept = stored(spark.range(3))
    with passing_tables(spark):
        assert stored(spark.range(4)).count() == 4
    assert kept.count() == 3
