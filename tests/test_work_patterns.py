"""Sittings and series of unusable answers, against plain loops over made-up submissions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from crowdledger import schemas
from crowdledger.operators.work_patterns import contributor_sessions, unusable_runs
from crowdledger.streaming.jobs import stream_unusable_runs

EPOCH = dt.datetime(1970, 1, 1)


def sessions_by_hand(rows, gap=30):
    """rows: (user_id, time, page)."""
    found = []
    for user, group in groupby(sorted(r for r in rows if r[1] and r[1] > EPOCH), key=lambda r: r[0]):
        sittings = []
        for _, time, page in group:
            if not sittings or time - sittings[-1][-1][0] > dt.timedelta(minutes=gap):
                sittings.append([])
            sittings[-1].append((time, page))
        for number, s in enumerate(sittings, 1):
            minutes = (s[-1][0] - s[0][0]).total_seconds() / 60
            found.append((user, number, s[0][0], s[-1][0], minutes, len(s), len({page for _, page in s})))
    return found


def runs_by_hand(rows, min_run=10):
    """rows: (user_id, txn_no, ans)."""
    found = []
    for user, group in groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]):
        for unusable, run in groupby(group, key=lambda r: r[2] is None):
            numbers = [r[1] for r in run]
            if unusable and len(numbers) >= min_run:
                found.append((user, numbers[0], numbers[-1], len(numbers)))
    return found


def submissions(spark, rows):
    """rows: (txn_no, page, ans, user_id, time)."""
    return spark.createDataFrame([(n, page, 2, 4, ans, ans, user, time) for n, page, ans, user, time in rows], schemas.SUBMISSIONS)


def test_a_session_ends_after_more_than_the_gap(spark):
    start = dt.datetime(2015, 3, 1, 23, 59, 59)
    minutes = [0, 30, 60, 60, 90 + 1 / 60, 119, 400]
    rows = [(n, n % 2, None, 1, start + dt.timedelta(minutes=m)) for n, m in enumerate(minutes)]
    rows += [(90, 1, "a", 1, EPOCH), (91, 1, "a", 2, EPOCH), (92, 1, "a", 3, start), (93, 1, "a", 3, None)]
    found = sorted(tuple(r) for r in contributor_sessions(submissions(spark, rows)).collect())
    assert [(r[0], r[1], r[4], r[5], r[6]) for r in found] == [(1, 1, 60.0, 4, 2), (1, 2, (119 * 60 - 5401) / 60, 2, 2), (1, 3, 0.0, 1, 1), (3, 1, 0.0, 1, 1)]


def test_sessions_match_a_loop(spark):
    rng = random.Random(5)
    start = dt.datetime(2015, 3, 1)
    rows = [(n, rng.randrange(9), "a", rng.choice([1, 1, 1, 2, 3]), start + dt.timedelta(seconds=60 * rng.randrange(6000))) for n in range(900)]
    for gap in (1, 7, 30):
        found = sorted(tuple(r) for r in contributor_sessions(submissions(spark, rows), gap).collect())
        assert found == sessions_by_hand([(user, time, page) for _, page, _, user, time in rows], gap)


def test_runs_match_a_loop(spark):
    rng = random.Random(6)
    rows, ans = [], None
    for n in range(2000):
        ans = rng.choice(["", "x", None]) if rng.random() < 0.1 else ans
        rows.append((n * 3, 1, ans, rng.choice([1, 1, 1, 2, 3]), EPOCH))
    rng.shuffle(rows)
    for least in (1, 10):
        found = sorted(tuple(r) for r in unusable_runs(submissions(spark, rows), least).collect())
        assert found and found == runs_by_hand([(user, n, a) for n, _, a, user, _ in rows], least)
    assert unusable_runs(submissions(spark, [])).count() == 0


def test_a_late_file_joins_and_splits_runs(spark, scratch_dir):
    def arrive(rows):
        # Amounts (field 6); "x" is unusable there.
        raw = [(n, "1", "2", "6", ans, user, "") for n, ans, user in rows]
        spark.createDataFrame(raw, schemas.TRANSCRIPTIONS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/export")
        found = stream_unusable_runs(spark, f"{scratch_dir}/export", f"{scratch_dir}/out", min_run=4)
        return sorted(tuple(r) for r in found.collect())

    assert arrive([(n, "x", "7") for n in (1, 2, 3, 5, 6)] + [(n, "x", "8") for n in (11, 12, 14, 15)]) == [(7, 1, 6, 5), (8, 11, 15, 4)]
    assert arrive([(4, "x", "7"), (7, "5", "7"), (13, "5", "8"), (8, "x", "7")]) == [(7, 1, 6, 6)]
    assert arrive([]) == [(7, 1, 6, 6)]
