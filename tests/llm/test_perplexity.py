"""What the perplexity classifier learns from."""

from __future__ import annotations

from pyspark.sql import functions as F

from crowdledger.llm import perplexity


def test_learns_from_three_quarters_of_all_trusted_texts(spark, monkeypatch):
    learned = []
    count = perplexity.count_contexts

    def counted(texts, lower):
        learned.append(texts.count())
        return count(texts, lower)

    monkeypatch.setattr(perplexity, "count_contexts", counted)
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"))
    judged = perplexity.judge_perplexity(docs, docs, docs.limit(0))
    assert 5700 < learned[0] < 6300
    assert judged.count() == 8000
