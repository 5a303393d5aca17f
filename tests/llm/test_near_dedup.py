"""Near duplicates against a comparison of all pairs."""

import random

from crowdledger.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups_by_all_pairs(rows, percent):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return {(rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows))}


def edited(words, count, rng):
    """A copy with ``count`` words replaced."""
    copy = list(words)
    for i in rng.sample(range(len(copy)), count):
        copy[i] = "".join(rng.choices("klmnop", k=5))
    return copy


def test_groups_match_all_pairs(spark, words):
    rng = random.Random(5)
    base = words(400, 1)
    texts = [base, base, ["A", *base], [], ["one", "two"], ["One", "two"], ["two"]]
    texts += [edited(base, rng.randint(2, 9), rng) for _ in range(60)]  # many around the limit, linked through the base
    chain = words(300, 2)
    for _ in range(20):
        chain = edited(chain, 3, rng)
        texts.append(chain)
    family = words(300, 3)  # alike but not linked, with a few linked pairs among them
    for _ in range(20):
        member = edited(family, 14, rng)
        texts += [member, edited(member, 1, rng)] if rng.random() < 0.3 else [member]
    texts += [words(60, seed) for seed in range(10, 40)]
    rng.shuffle(texts)
    rows = [(k * 3 + 1, " ".join(t)) for k, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA), percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == groups_by_all_pairs(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    rows = [(1, None, ""), (2, "", ""), (None, "a b c", ""), (3, "a b c", ""), (3, "a b c", ""), (4, " \n\t", "")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.chosen) for r in found) == [
        (0, 1, 3, False), (1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (3, 1, 3, True), (4, 0, 4, True),
    ]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
