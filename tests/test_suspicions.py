"""Contradicted names and payments to donors, against all pairs of made-up transactions."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

from crowdledger.operators.suspicions import contradicted_names, payments_to_donors

LEDGER = "page long, row long, candidate_no int, user_nm string, id string, txn_dt date, receive_money long, pay_money long"
UNDATED = date(1970, 1, 1)


def names_by_hand(rows):
    """rows as in LEDGER."""
    valid = [r for r in rows if r[3] is not None and r[4] and len(r[4]) == 8 and all(c in "0123456789" for c in r[4])]
    total, names = Counter(r[4] for r in valid), Counter((r[4], r[3]) for r in valid)
    usual = {number: (name, n) for (number, name), n in names.items() if 2 * n > total[number]}
    return sorted((r[0], r[1], r[4], r[3], *usual[r[4]], total[r[4]]) for r in valid if r[4] in usual and usual[r[4]][0] != r[3])


def payments_by_hand(rows):
    valid = [r for r in rows if r[2] is not None and r[3] is not None and r[5] not in (None, UNDATED)]
    party = lambda r: (r[2], r[3], r[4] or "")
    gifts = {}
    for r in valid:
        if (r[6] or 0) > 0:
            gifts.setdefault(party(r), []).append(r)
    found = []
    for r in valid:
        if (r[7] or 0) > 0:
            earlier = [g for g in gifts.get(party(r), []) if g[5] <= r[5] and g[:2] != r[:2]]
            if earlier:
                last = max(earlier, key=lambda g: (g[5], g[0], g[1]))
                found.append((r[0], r[1], *party(r), r[5], r[7], last[5], last[0], last[1], len(earlier), sum(g[6] for g in earlier)))
    return sorted(found)


def test_names_need_more_than_half(spark):
    texts = ["12345678"] * 3 + ["11111111"] * 2 + ["22222222"] * 2 + ["1234567８", "12345678\n", "1234567", None]
    names = ["A", "A", "B", "A", "B", "A", None, "C", "C", "C", "C"]
    rows = [(1, n, 1, name, text, UNDATED, 1, None) for n, (name, text) in enumerate(zip(names, texts))]
    found = [tuple(r) for r in contradicted_names(spark.createDataFrame(rows, LEDGER)).collect()]
    assert found == [(1, 2, "12345678", "B", "A", 2, 3)] == names_by_hand(rows)


def test_both_match_all_pairs(spark):
    rng = random.Random(8)
    money = lambda: rng.choice([None, None, 0, 5, 7, 2**63 - 1])
    rows = [
        (n // 7, n % 7, rng.choice([1, 1, 2, None]), rng.choice(["A", "A", "A", "B", None]), rng.choice(["12345678", "12345679", "", None]),
         rng.choice([UNDATED, *[date(2011, 3, 1) + timedelta(days=rng.randrange(12))] * 6]), money(), money())
        for n in range(700)
    ]
    ledger = spark.createDataFrame(rows, LEDGER)
    assert sorted(tuple(r) for r in contradicted_names(ledger).collect()) == names_by_hand(rows)
    found = sorted(tuple(r) for r in payments_to_donors(ledger).collect())
    assert len(found) > 50 and found == payments_by_hand(rows)


def test_a_transaction_is_no_earlier_donation_of_its_own(spark):
    day = date(2011, 3, 1)
    rows = [(1, 1, 1, "A", None, day, 5, 3), (1, 2, 1, "B", "", day, 5, None), (1, 3, 1, "B", None, day, 6, 3), (1, 4, 2, "B", None, day, None, 3)]
    found = [tuple(r) for r in payments_to_donors(spark.createDataFrame(rows, LEDGER)).collect()]
    assert found == [(1, 3, 1, "B", "", day, 3, day, 1, 2, 1, 5)]
