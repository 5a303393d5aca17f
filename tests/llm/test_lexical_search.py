"""Ranked search against scores of every document for every item."""

import math
import random
import re

import numpy as np

from crowdledger.llm import lexical_search
from crowdledger.llm.lexical_search import ItemTree, rank_documents


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranked_by_all_scores(items, docs, k):
    found = [(i, terms(t)) for i, t in docs]
    n_docs, length = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    df = lambda term: sum(term in t for _, t in found)
    result = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df(t) + 1))) for t in terms(text)}
        scores = []
        for doc_id, own in found:
            m = 100 - 50 + (50 * len(own) * n_docs) // length
            score = sum(w * ((10**9 * own.count(t)) // (1000 * own.count(t) + 20 * m)) for t, w in weights.items())
            scores.append((-score, doc_id))
        result += [(item_id, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return result


def test_ranks_match_scoring_everything(spark, words, monkeypatch):
    # Small blocks and leaves, so that the trees have several levels; several blocks of items.
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 700)
    rng = random.Random(2)
    pool = words(60, seed=1) + ["Été", "X9", "a-b", "ß"]
    text = lambda n: " ".join(rng.choice(pool[: rng.choice([6, 20, 64])]).capitalize() for _ in range(n))
    items = [(i, text(rng.randint(1, 12))) for i in range(30)] + [(40, None), (41, ""), (42, "unheard-of")]
    docs = [(3 * i, text(rng.choice([1, 5, 60]))) for i in range(300)] + [(1, None), (2, "!?")]
    docs += [(i + 1000, docs[5][1]) for i in range(8)]  # ties
    found = rank_documents(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int"), k=7)
    assert sorted(tuple(r) for r in found.collect()) == ranked_by_all_scores(items, docs, 7)
    assert rank_documents(spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")).count() == 0


def test_bounds_drop_only_what_cannot_count():
    rng = np.random.default_rng(4)
    kinds = np.repeat(np.eye(4), 30, axis=1)  # four kinds of texts with terms of their own
    has = (kinds[rng.integers(0, 4, 50)] * (rng.random((50, 120)) < 0.3)).astype(np.float32)
    docs = np.floor(kinds[rng.integers(0, 4, 3000)] * rng.random((3000, 120)) * (rng.random((3000, 120)) < 0.2) * 1000).astype(np.float32)
    weights = rng.integers(1, 9, 120).astype(float)
    items = ItemTree(has, weights, 5, np.zeros(50))
    for at in range(0, 3000, 1000):
        items.search(docs[at : at + 1000], np.arange(at, at + 1000))
    scores = (has * weights) @ docs.T
    item, score, _ = items.result()
    for i in range(50):
        best = np.sort(scores[i])[::-1][:5]
        assert np.sort(score[item == i])[::-1].tolist() == best[best > 0].tolist()
