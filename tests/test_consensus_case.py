"""Hand-worked voting case: five cells of one name column (field 4).

Submissions are ``txn_no:user:answer``; ``None`` is an invalid (blank) name.
"""

from __future__ import annotations

import pytest

from crowdledger.plans.consensus import consensus
from crowdledger.operators import tiebreak, voting
from tests.helpers import as_dicts, submissions_frame

CASE = [
    # row 2: A wins 2 of 4 votes, one invalid
    (1, 1, 2, 4, "A", 1), (2, 1, 2, 4, "A", 2), (3, 1, 2, 4, "B", 3), (4, 1, 2, 4, None, 5),
    # row 3: user 1 types B, A, then an invalid answer: the vote is A
    (5, 1, 3, 4, "B", 1), (6, 1, 3, 4, "A", 1), (7, 1, 3, 4, None, 1),
    # row 4: tie between users 1 and 2, broken by accuracy
    (8, 1, 4, 4, "A", 1), (9, 1, 4, 4, "B", 2),
    # row 5: tie between users 3 and 4, both with accuracy 0
    (10, 1, 5, 4, "A", 3), (11, 1, 5, 4, "B", 4),
    # row 6: only an invalid answer
    (12, 1, 6, 4, None, 5),
]


@pytest.fixture()
def result(spark):
    return consensus(submissions_frame(spark, CASE), profile="v3", materialize=None)


def _v4_without_checks(spark, rows, **kw):
    from dataclasses import replace

    from crowdledger.plans.consensus import PROFILES

    prof = replace(PROFILES["v4"], context_checks=False)
    return consensus(submissions_frame(spark, rows), profile=prof, **kw)


def test_cells_v4(spark):
    res = _v4_without_checks(spark, CASE)
    cells = as_dicts(res.cells, "row")
    assert len(cells) == 5
    assert (cells[2]["ans"], cells[2]["vote_type"], cells[2]["winner_ratio"]) == ("A", 1, 0.5)
    assert (cells[2]["vote_cnt"], cells[2]["vote_correct_cnt"], cells[2]["vote_error_cnt"]) == (4, 2, 1)
    assert (cells[3]["ans"], cells[3]["vote_type"], cells[3]["winner_ratio"], cells[3]["vote_cnt"]) == ("A", 1, 1.0, 1)
    assert (cells[4]["ans"], cells[4]["vote_type"], cells[4]["vote_cnt"]) == ("A", 2, 1)
    assert cells[4]["winner_ratio"] == pytest.approx(0.379433, abs=1e-6)
    assert (cells[5]["ans"], cells[5]["vote_type"], cells[5]["winner_ratio"], cells[5]["vote_cnt"]) == (None, 0, None, 2)
    assert (cells[6]["vote_type"], cells[6]["vote_cnt"], cells[6]["vote_error_cnt"]) == (0, 1, 1)


def test_users_v4(spark):
    res = _v4_without_checks(spark, CASE)
    users = as_dicts(res.user_info, "user_id")
    u1 = users[1]
    assert (u1["input_cnt"], u1["valid_input_cnt"], u1["correct_cnt"], u1["odd_input_cnt"]) == (5, 3, 2, 0)
    assert u1["correct_rate"] == pytest.approx(2 / 3)
    assert (u1["rank"], u1["score"], u1["work_time"]) == (1, 1.0, 7.0)
    u2 = users[2]
    assert (u2["input_cnt"], u2["valid_input_cnt"], u2["correct_cnt"], u2["correct_rate"]) == (2, 2, 1, 0.5)
    assert (u2["rank"], u2["score"], u2["work_time"]) == (2, 0.75, 7.0)
    u5 = users[5]
    assert (u5["input_cnt"], u5["valid_input_cnt"], u5["odd_input_cnt"], u5["correct_rate"]) == (2, 0, 2, -1.0)
    assert (u5["rank"], u5["score"], u5["work_time"]) == (5, 0.0, 8.0)
    assert (users[3]["rank"], users[3]["score"], users[3]["correct_rate"]) == (3, 0.5, 0.0)
    assert (users[4]["rank"], users[4]["score"], users[4]["work_time"]) == (4, 0.25, 0.0)


def test_original_answer_from_latest_submission(spark):
    res = _v4_without_checks(spark, CASE)
    votes = as_dicts(res.votes, ["row", "user_id"])
    vote = votes[(3, 1)]
    assert (vote["ans"], vote["txn_no"], vote["original_ans"]) == ("A", 6, "")


def test_log_variants(spark):
    res = _v4_without_checks(spark, CASE, materialize=None)
    ln_scores = tiebreak.score_answers(
        tiebreak.weight_votes(tiebreak.undecided_votes(res.votes, res.winners), res.user_info), log="ln"
    )
    s = as_dicts(ln_scores.where("row = 4"), "ans")
    assert s["A"]["guess_rate"] == pytest.approx(2 / 3)
    assert s["B"]["guess_rate"] == pytest.approx(0.5)
    s10 = as_dicts(res.scores.where("row = 4"), "ans")
    assert s10["B"]["guess_rate"] == pytest.approx(0.259944, abs=1e-6)


def test_null_score_wins_without_minus_one_user(spark):
    rows = [r for r in CASE if r[5] != 5]
    res = _v4_without_checks(spark, rows)
    cells = as_dicts(res.cells, "row")
    assert as_dicts(res.user_info, "user_id")[4]["score"] == 0.0
    assert (cells[5]["ans"], cells[5]["vote_type"], cells[5]["winner_ratio"]) == ("B", 2, None)


def test_profile_v3(spark, result):
    cells = as_dicts(result.cells, "row")
    assert (cells[4]["vote_type"], cells[4]["vote_cnt"], cells[4]["ans"]) == (0, 2, None)
    assert cells[3]["vote_type"] == 1


def test_profile_v2(spark):
    res = consensus(submissions_frame(spark, CASE), profile="v2", materialize=None)
    cells = as_dicts(res.cells, "row")
    assert cells[3]["vote_type"] == 0
    assert cells[4]["vote_type"] == 0
    assert as_dicts(res.user_info, "user_id")[1]["correct_rate"] == pytest.approx(1 / 3)


def test_profile_v1(spark):
    res = consensus(submissions_frame(spark, CASE), profile="v1", materialize=None)
    cells = as_dicts(res.cells, "row")
    assert cells[2]["winner_ratio"] == pytest.approx(2 / 3) and cells[2]["vote_cnt"] == 3
    assert cells[6]["vote_cnt"] is None
    assert all(c["vote_error_cnt"] == 0 for c in cells.values())


def test_winner_needs_strict_top(spark):
    tally = spark.createDataFrame(
        [(1, 2, 3, "x", 2), (1, 2, 3, "y", 2), (1, 2, 4, "x", 3), (1, 2, 4, "y", 1), (1, 2, 4, None, 5)],
        "page long, row long, col long, ans string, cnt long",
    )
    summary = as_dicts(voting.cell_summary(tally), "col")
    assert summary[3]["winner"] is None
    assert (summary[4]["winner"], summary[4]["win_cnt"], summary[4]["vote_cnt"], summary[4]["vote_error_cnt"]) == ("x", 3, 9, 5)


def test_stepwise_contributor_tables_match_one_pass(spark):
    from crowdledger.operators import reliability

    res = _v4_without_checks(spark, CASE, materialize=None)
    validated = res.validated
    activity = reliability.user_activity(validated, res.votes)
    stepwise = reliability.user_accuracy(activity, reliability.correct_counts(res.votes, res.winners))
    work = reliability.user_work_time(validated)
    joined = stepwise.join(work, "user_id")
    one_pass = res.user_info.drop("rank", "score")
    assert sorted(tuple(r) for r in joined.collect()) == sorted(tuple(r) for r in one_pass.select(*joined.columns).collect())
