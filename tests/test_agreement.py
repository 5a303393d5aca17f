"""Agreement beyond chance and shared mistakes, by hand and by all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from crowdledger.operators.agreement import field_agreement, shared_errors
from crowdledger.session import session_setting

VOTES = "page long, row long, col long, user_id long, ans string"


def test_alpha_by_hand(spark):
    # Field 4: votes aa, ab, b(null): n = 4, D = 0 + 2/1, E = 16 - 9 - 1 = 6, alpha = 1 - 3 * 2 / 6 = 0.
    # Field 5: ab, ab: D = 4, E = 16 - 8 = 8, alpha = 1 - 3 * 4 / 8 = -0.5. Field 6: one answer only.
    # Field 7: aaa, bb: D = 0, alpha 1. Field 8: no cell with two votes. Field 9: aab: D = 4/2, E = 4, alpha 0.
    cells = {4: ["aa", "ab", "b-"], 5: ["ab", "ab"], 6: ["  ", "  "], 7: ["aaa", "bb"], 8: ["a", "b-"], 9: ["aab"]}
    rows = [(1, r, col, u, None if a == "-" else a) for col, texts in cells.items() for r, t in enumerate(texts) for u, a in enumerate(t)]
    found = {r["col"]: (r.cell_cnt, r.vote_cnt, r.alpha) for r in field_agreement(spark.createDataFrame(rows, VOTES)).collect()}
    assert found == {4: (2, 4, 0.0), 5: (2, 4, -0.5), 6: (2, 4, None), 7: (2, 5, 1.0), 9: (1, 3, 0.0)}


@pytest.mark.parametrize("busy", [2, 7, 200])
def test_shared_errors_match_all_pairs(spark, busy):
    rng = random.Random(3)
    rows = []
    for row in range(40):
        for user in rng.sample(range(30), rng.choice([1, 2, 4, 25])):
            answer = rng.choice(["right", "right", "", "x", "y", None])
            rows.append((1, row, 4, user, answer, int(answer == "right")))
    same, both, cells = Counter(), Counter(), defaultdict(list)
    for _, row, _, user, answer, ok in rows:
        if answer is not None:
            cells[row].append((user, answer, ok))
    for votes in cells.values():
        for a, b in combinations(sorted(votes), 2):
            both[a[0], b[0]] += 1
            same[a[0], b[0]] += a[1] == b[1] and not a[2]
    found = shared_errors(spark.createDataFrame(rows, f"{VOTES}, correct_ind int"), busy=busy).collect()
    assert {(r.user_a, r.user_b): (r.same_error_cnt, r.both_cnt) for r in found} == {k: (n, both[k]) for k, n in same.items() if n}
    assert len({(r.user_a, r.user_b) for r in found}) == len(found)


def test_pairs_of_usual_cells_are_made_where_the_votes_lie(spark):
    votes = spark.createDataFrame([(1, 1, 4, 1, "x", 0), (1, 1, 4, 2, "x", 0), (1, 1, 4, 3, "y", 1)], f"{VOTES}, correct_ind int")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = shared_errors(votes)._jdf.queryExecution().executedPlan().toString()
    # Parts of a cell are dealt over tasks only where a mistake is shared by very many.
    assert "hashpartitioning(page" in plan and "_part" not in plan
