"""Answers weighted by estimated accuracy, and the votes that a decision needs, against plain loops."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from crowdledger.operators.agreement import answers_needed
from crowdledger.plans.joint_consensus import joint_consensus

VOTES = "page long, row long, col long, user_id long, ans string, txn_no long"


def joint_by_hand(rows, rounds=10):
    """rows as in VOTES. Returns ({cell: (ans, p, answers, votes)}, {user: accuracy})."""
    cells = defaultdict(list)
    for *cell, user, ans, _ in rows:
        if ans is not None:
            cells[tuple(cell)].append((user, ans))
    p = {cell: {a: n / len(votes) for a, n in Counter(a for _, a in votes).items()} for cell, votes in cells.items()}
    for _ in range(rounds):
        s, n = Counter(), Counter()
        for cell, votes in cells.items():
            for user, ans in votes:
                s[user] += p[cell][ans]
                n[user] += 1
        accuracy = {user: (1 + s[user]) / (2 + n[user]) for user in n}
        for cell, votes in cells.items():
            k = len(p[cell])
            if k > 1:
                logs = {a: sum(math.log(accuracy[u] if v == a else (1 - accuracy[u]) / (k - 1)) for u, v in votes) for a in p[cell]}
                top = max(logs.values())
                total = sum(math.exp(x - top) for x in logs.values())
                p[cell] = {a: math.exp(x - top) / total for a, x in logs.items()}
            else:
                p[cell] = dict.fromkeys(p[cell], 1.0)
    found = {}
    for cell, answers in p.items():
        best = max(answers.values())
        near = [a for a, x in answers.items() if x >= best - 1e-9]
        found[cell] = (near[0] if len(near) == 1 else None, best, len(answers), len(cells[cell]))
    return found, accuracy


def needed_by_hand(rows):
    cells = defaultdict(list)
    for *cell, _, ans, txn_no in rows:
        cells[tuple(cell)].append((txn_no, ans))

    def winner(votes):
        top = Counter(a for _, a in votes if a is not None).most_common(2)
        return top[0][0] if top and (len(top) == 1 or top[0][1] > top[1][1]) else None

    found = defaultdict(lambda: [0, 0, 0])
    for cell, votes in cells.items():
        votes.sort(key=lambda v: v[0])
        last = winner(votes)
        for n in range(1, len(votes) + 1):
            now, counts = winner(votes[:n]), found[cell[2], n]
            counts[0] += 1
            counts[1] += now is not None
            counts[2] += now is not None and now == last
    return sorted((*key, *counts) for key, counts in found.items())


def some_votes(seed):
    """Made-up votes: contributors with low numbers are usually right."""
    rng = random.Random(seed)
    rows, order = [], rng.sample(range(10**6), 10**4)
    for row in range(150):
        for user in rng.sample(range(40), rng.choice([1, 2, 3, 5, 9])):
            ans = "right" if rng.random() < 0.9 - user / 60 else rng.choice(["", "x", "y", None])
            rows.append((1, row, row % 3, user, ans, order.pop()))
    return rows


def test_joint_estimates_match_a_loop(spark):
    # One cell has so many votes that a plain product of accuracies would be 0.
    rows = some_votes(1) + [(2, 1, 4, user, "ab"[user % 2], user) for user in range(1000, 4001)]
    result = joint_consensus(spark.createDataFrame(rows, VOTES))
    cells, accuracy = joint_by_hand(rows)
    found = {(r.page, r.row, r.col): r for r in result.cells.collect()}
    assert found.keys() == cells.keys()
    for cell, (ans, p, answers, votes) in cells.items():
        r = found[cell]
        assert (r.ans, r.answer_cnt, r.vote_cnt) == (ans, answers, votes) and r.probability == pytest.approx(p, abs=1e-9)
    assert {r.user_id: r.accuracy for r in result.accuracy.collect()} == pytest.approx(accuracy)


def test_equal_support_is_a_tie(spark):
    rows = [(1, 1, 4, 1, "a", 1), (1, 1, 4, 2, "b", 2), (1, 2, 4, 1, "", 3), (1, 3, 4, 1, None, 4)]
    found = sorted(tuple(r) for r in joint_consensus(spark.createDataFrame(rows[:2], VOTES)).cells.collect())
    assert found == [(1, 1, 4, None, 0.5, 2, 2)]
    found = {r.row: r for r in joint_consensus(spark.createDataFrame(rows, VOTES)).cells.collect()}
    assert found.keys() == {1, 2} and found[1].ans == "a" and found[2].ans == "" and found[2].probability == 1


def test_answers_needed_match_a_loop(spark):
    rows = some_votes(2)
    assert sorted(tuple(r) for r in answers_needed(spark.createDataFrame(rows, VOTES)).collect()) == needed_by_hand(rows)
