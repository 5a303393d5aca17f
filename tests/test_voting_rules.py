"""Hand-worked values for single voting rules and dataset figures."""

import math

import pytest

from crowdledger.operators import ingest, tiebreak, validation, voting
from crowdledger.plans.consensus import consensus
from tests.helpers import as_dicts, submissions_frame

SCORES = "page long, row long, col long, ans string, guess_rate double, vote_cnt long"


def test_quorum_counts_valid_votes_of_the_whole_cell(spark):
    tally = [(1, 1, 4, "A", 1), (1, 1, 4, "B", 1), (1, 2, 4, "A", 1), (1, 2, 4, None, 3), (1, 3, 4, "A", 2)]
    kept = voting.require_quorum(spark.createDataFrame(tally, "page long, row long, col long, ans string, cnt long"), min_votes=2)
    assert sorted((r.row, r.ans, r.cnt) for r in kept.collect()) == [(1, "A", 1), (1, "B", 1), (3, "A", 2)]


def test_threshold_keeps_ties_and_unscored_answers_can_block(spark):
    rows = [
        (1, 1, 4, "A", 0.9, 1), (1, 1, 4, "B", 0.9, 1), (1, 1, 4, "C", 0.85, 1),
        (1, 2, 4, "A", 0.79, 1),
        (1, 3, 4, "A", 0.9, 1), (1, 3, 4, "B", None, 1),
    ]
    scores = spark.createDataFrame(rows, SCORES)
    assert sorted((r.row, r.ans) for r in tiebreak.threshold_winners(scores).collect()) == [(1, "A"), (1, "B"), (3, "A")]
    assert sorted((r.row, r.ans) for r in tiebreak.threshold_winners(scores, nulls_first=True).collect()) == [(1, "A"), (1, "B")]


def test_rare_categories_are_invalid_and_other_fields_stay(spark):
    def row(number, field, answer, code, checked=None):
        return number, 1, number, field, 7, answer, answer, None, code, checked

    rows = [row(n, 3, "rent", "x", "rent") for n in range(3)] + [row(3, 3, "food", "x", "food"), row(4, 3, "rent", None, "rent"), row(5, 3, "rent", "x"), row(6, 4, "food", "x", "food")]
    ext = spark.createDataFrame(rows, "txn_no long, page long, row long, col int, user_id long, ans string, original_ans string, time timestamp_ntz, txn_code_c string, ans1 string")
    found = {r.txn_no: r.ans for r in validation.suppress_rare_categories(ext, min_count=3).collect()}
    assert found == {0: "rent", 1: "rent", 2: "rent", 3: None, 4: None, 5: None, 6: "food"}


def test_dataset_figures_and_gapless_numbers(spark):
    rows = submissions_frame(spark, [(5, 1, 1, 4, "A", 1), (9, 1, 1, 4, "B", 2), (40, 1, 2, 4, None, 1)])
    assert tuple(ingest.dataset_summary(rows).first()) == (2, 2, 3)
    assert sorted((r.seq, r.n) for r in ingest.dense_submission_numbers(rows).collect()) == [(5, 1), (9, 2), (40, 3)]


@pytest.mark.parametrize("worse_user", [True, False])
def test_weighted_answer_above_the_minimum_decides(spark, worse_user):
    """Users 1 and 2 are right on nine of their ten answers, users 4 and 5 on none. So in the
    open cell A scores 1 - exp(2 * log10(0.1)) = 1 - exp(-2). B scores 0 if a sixth user
    ranks below its supporters; otherwise it has no score, which blocks the cell in v3."""
    rows = [(cell, user, answer) for cell in range(1, 10) for user, answer in [(1, "Y"), (2, "Y"), (3, "Y"), (4, "N"), (5, "M")]]
    rows += [(10, 1, "A"), (10, 2, "A"), (10, 4, "B"), (10, 5, "B")] + [(1, 6, "Q")] * worse_user
    submissions = submissions_frame(spark, [(number, 1, cell, 4, answer, user) for number, (cell, user, answer) in enumerate(rows)])
    for profile in ("v1", "v2", "v3"):
        cell = as_dicts(consensus(submissions, profile=profile).cells, "row")[10]
        if profile == "v3" and not worse_user:
            assert (cell["ans"], cell["vote_type"]) == (None, 0)
        else:
            assert (cell["ans"], cell["vote_type"], cell["vote_cnt"]) == ("A", 2, 2)
            assert cell["winner_ratio"] == pytest.approx(1 - math.exp(-2))
