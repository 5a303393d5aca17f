"""Votes with their cell's decision: one shuffle, and the same figures as the separate steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crowdledger.operators import voting
from crowdledger.plans.consensus import consensus
from crowdledger.schemas import CELL
from tests.helpers import submissions_frame

ROWS = [
    (1, 1, 2, 3, "x", 1), (2, 1, 2, 3, "x", 2), (3, 1, 2, 3, "y", 3), (4, 1, 2, 3, None, 4),
    (5, 1, 2, 4, "x", 1), (6, 1, 2, 4, "y", 2), (7, 1, 2, 4, None, 1),
    (8, 1, 2, 5, None, 1), (9, 1, 2, 6, "", 4), (10, 1, 2, 6, "z", 4),
]


@pytest.mark.parametrize("invalid_votes", [True, False])
def test_decisions_match_the_separate_steps(spark, invalid_votes):
    voters = voting.voter_table(submissions_frame(spark, ROWS))
    found = voting.decided_votes(voters, invalid_votes)
    want = voting.cell_summary(voting.answer_tally(voting.votes_from_voters(voters, invalid_votes)))
    cells = voting.decided_cells(found).where("vote_cnt IS NOT NULL").select(*want.columns)
    assert sorted(map(tuple, cells.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert voting.decided_cells(found).count() == 4


def test_votes_are_shuffled_once(spark):
    plans = {}

    def keep(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return df

    consensus(submissions_frame(spark, ROWS), profile="v3", materialize=keep)
    by_cell = [line for line in plans["stats"].splitlines() if "hashpartitioning(" + CELL[0] in line]
    assert len(by_cell) == 1


def test_many_submissions_are_dealt_over_more_tasks(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    submissions = submissions_frame(spark, ROWS)
    voters = voting.voter_table(submissions, rows=(usual + 3) * voting.ROWS_PER_TASK)
    assert voters.rdd.getNumPartitions() == usual + 3
    assert sorted(map(str, voters.collect())) == sorted(map(str, voting.voter_table(submissions).collect()))


def test_original_answers_are_sent_only_where_cleaning_changed_them(spark):
    submissions = submissions_frame(spark, ROWS[:4]).withColumn("original_ans", F.expr("CASE txn_no WHEN 2 THEN 'x?' WHEN 4 THEN '??' ELSE ans END"))
    voters = voting.voter_table(submissions)
    sent = voters._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "null else original_ans" in sent
    assert {r.user_id: r.original for r in voters.select("user_id", F.col("_l.original_ans").alias("original")).collect()} == {1: "x", 2: "x?", 3: "y", 4: "??"}
