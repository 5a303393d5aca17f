"""Shared lines against a plain count, through additions and removals."""

import random
from collections import defaultdict

import numpy as np

from crowdledger.llm.cuckoo import CuckooFilter
from crowdledger.llm.line_dedup import LineStore

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def cleaned(rows, stored, least_docs=3):
    holders = defaultdict(set)
    for doc_id, text in stored:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    keep = lambda doc_id, line: len(holders[key(line)]) < least_docs or doc_id == max(holders[key(line)])
    return {doc_id: "\n".join(x for x in (text or "").split("\n") if keep(doc_id, x)) for doc_id, text in rows}


def test_lines_match_a_plain_count_after_every_change(spark, scratch_dir, words):
    rng = random.Random(3)
    lines = [" ".join(words(4, seed)) for seed in range(40)] + ["short", "", "É" * 19 + "x", "É" * 19]
    texts = [None, "", "\n", "\n\n"] + ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(lines)) for _ in range(rng.randint(1, 9))) for _ in range(80)]
    rows = list(enumerate(texts, 5))
    table = lambda part: spark.createDataFrame([(i, t, "clash", 1) for i, t in part], "doc_id long, text string, drops string, n_lines int")
    store = LineStore(spark, scratch_dir, shards=3)

    def check(stored):
        found = store.clean(table(rows)).collect()
        assert {r.doc_id: r.text or "" for r in found} == cleaned(rows, stored)
        assert all(r.n_lines == (r.text or "").count("\n") + 1 + r.n_dropped - (r.text == "" and r.n_dropped == r.n_lines) for r in found)
        assert found[0].drops == "clash"

    store.add(table(rows[:50]))
    check(rows[:50])
    store.add(table(rows[40:]))  # ten of them are there already
    check(rows)
    store.remove(table(rows[60:]))
    check(rows[:60])
    store.add(table(rows[60:]))
    check(rows)


def test_a_stopped_change_leaves_no_trace(spark, scratch_dir, words, monkeypatch):
    line = " ".join(words(6, seed=1))
    docs = spark.createDataFrame([(i, line) for i in range(4)] + [(None, line), (3, line)], "doc_id long, text string")
    store = LineStore(spark, scratch_dir, shards=2)
    with monkeypatch.context() as patch:
        patch.setattr(LineStore, "_filters", lambda self, step: 1 / 0)
        try:
            store.add(docs)
        except ZeroDivisionError:
            pass
    store.add(docs.where("doc_id < 2"))
    assert store.clean(docs).where("n_dropped > 0").count() == 0
    store.add(docs)
    assert sorted((r.doc_id or -1, r.n_dropped) for r in store.clean(docs).collect()) == [(-1, 0), (-1, 1), (1, 1), (2, 1), (3, 0), (3, 0)]


def test_the_filter_finds_what_it_holds(words):
    hashes = np.random.default_rng(1).integers(0, 2**63, 60_000).astype(np.uint64)
    inside, outside = hashes[:30_000], hashes[30_000:]
    found = CuckooFilter.sized(20_000)
    found.add(inside[:20_000])
    found.add(inside[20_000 : found.capacity])
    inside = inside[: found.capacity]
    assert found.contains(inside).all() and found.contains(outside).mean() < 0.001
    found.remove(inside[::2])
    assert found.contains(inside[1::2]).all() and found.contains(inside[::2]).mean() < 0.001
    found.remove(inside[1::2])
    assert not found.slots.any() and not len(found.overflow)
