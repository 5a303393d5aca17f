"""Language models on small made-up texts."""

import random

from pyspark.sql import functions as F

from crowdledger.llm.perplexity import judge_perplexity
from crowdledger.llm.suffix_tree import text_log_probabilities


def test_unseen_words_are_spelled_out(spark, words):
    # Texts of invented words; zq and zqzqzqzq occur in no training text.
    known = words(50, seed=1)
    texts = [" ".join(words_of) for words_of in (known[k:] + known[:k] for k in range(40))] + [known[0], "zq", "zqzqzqzq"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {row.doc_id: row.score for row in text_log_probabilities(docs, learn=F.col("doc_id") < 40).collect()}
    assert scores[40] > scores[41] > scores[42] + 6


def test_long_contexts_tell_what_follows(spark):
    # Made-up words whose last letter depends on the first, six letters before.
    texts = ["xabcdef yabcdeg", "yabcdeg xabcdef"] * 40 + ["xabcdef", "xabcdeg"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {row.doc_id: row.score for row in text_log_probabilities(docs, learn=F.col("doc_id") < 80).collect()}
    assert scores[80] > scores[81] + 1


def test_a_language_that_is_mostly_junk_is_judged_by_its_good_texts(spark, words):
    # Invented words, and strings of random signs as junk, made up for the test.
    rng = random.Random(5)
    good = [" ".join(words(40, seed=k)) for k in range(200)]
    junk = ["".join(rng.choices("#%&/()=?+*~<>|@0123456789 ", k=200)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + junk)], "doc_id long, text string, lang string")
    verdicts = judge_perplexity(docs, trusted=docs.where("doc_id < 150"), poor=docs.where("doc_id >= 550"))
    kept = {row.doc_id for row in verdicts.where("kept").collect()}
    assert len(kept & set(range(200))) >= 190 and not kept & set(range(200, 600))
