"""Training of the language network on made-up words."""

import numpy as np

from crowdledger.llm.language_id import PART, train, training_words, word_scores


def test_long_words_are_learned_from_to_their_end():
    words = [b"x" * PART + end * 10 for end in (b"a", b"b")] * 50
    net = train(words, np.array([0, 1] * 50), 2, steps=100, batch=64)
    scores = word_scores(net, np.frombuffer(b"aaaaaaaaaabbbbbbbbbb", dtype=np.uint8), np.array([0, 10]), np.array([10, 20]))
    assert scores.argmax(axis=1).tolist() == [0, 1] and np.ptp(scores, axis=1).min() > 10


def test_copies_take_one_place_in_the_sample(spark, words):
    # Invented one-word texts; those of the first language have 50 copies each.
    rows = [(w, "aa") for w in words(60, seed=1)] * 50 + [(w, "bb") for w in words(60, seed=2)]
    found, labels, languages = training_words(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", most_docs=40)
    assert languages == ["aa", "bb"] and np.bincount(labels).tolist() == [20, 20]
    assert len(set(zip(found, labels.tolist()))) == 40
