"""Runs of repeated words against a search of all periods."""

import random

import numpy as np

from crowdledger.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words, least_length=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least_length, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng):
    """Made-up words with repeated stretches within repeated stretches."""
    words = []
    while len(words) < rng.choice([5, 40, 200, 700]):
        block = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 9, 20, 45, 90]))]
        for _ in range(rng.choice([0, 1, 1])):
            block = block * rng.randint(1, 4) + block[: rng.randint(0, len(block))]
            block += rng.choices("abxy", k=rng.choice([0, 1, 2]))
        words += block * rng.choice([1, 2, 3]) + block[: rng.randint(0, len(block))]
    return words


def test_all_runs_are_found():
    rng = random.Random(7)
    texts = [[], ["a"], ["a"] * 500, list("ababa" * 60), ["a"] * 200 + ["b"] + ["a"] * 200 + ["b"] + ["a"] * 150, list("ab" * 70 + "a" + "ab" * 90)]
    texts += [repetitive(rng) for _ in range(250)]
    codes = np.random.default_rng(1).integers(0, 2**63, 128).astype(np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    start, end, period = find_runs(codes[np.array([ord(w) for t in texts for w in t])], bounds)
    text = np.searchsorted(bounds, start, side="right") - 1
    for k, words in enumerate(texts):
        own = np.flatnonzero(text == k)
        assert list(zip((start[own] - bounds[k]).tolist(), (end - start)[own].tolist(), period[own].tolist())) == all_runs(words)


def test_texts_keep_one_period(spark, words):
    block = words(30, seed=1)
    texts = [None, "", " \n", " ".join(words(50, seed=2)), "x\n" + "  ".join(block * 3 + block[:7]) + "\ty", "no " * 12, "no " * 11]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [found[i].text for i in range(7)] == [None, "", "", texts[3], " ".join(["x", *block, "y"]), "no", "no " * 10 + "no"]
    assert [tuple(r) for r in found[4].runs] == [(1, 97, 30)] and [tuple(r) for r in found[5].runs] == [(0, 12, 1)]
    assert found[0].runs == [] and found[4].n_words == 99 and collapse_runs(docs.limit(0)).count() == 0
