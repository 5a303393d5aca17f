"""The corpus operators as named jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdledger.llm.language_id import identify_languages
from crowdledger.llm.lexical_search import rank_documents
from crowdledger.llm.line_dedup import LineStore
from crowdledger.llm.mixing import mix_sources
from crowdledger.llm.near_dedup import near_duplicates
from crowdledger.llm.nearest_neighbours import nearest
from crowdledger.llm.packing import pack, token_pieces
from crowdledger.llm.perplexity import judge_perplexity
from crowdledger.llm.quality_rules import judge_quality
from crowdledger.llm.substring_dedup import cut_repeated_passages
from crowdledger.llm.suffix_tree import text_log_probabilities
from crowdledger.llm.token_counts import with_token_counts
from crowdledger.stage_tables import StageTables


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, at a similarity of 0.85 or more."""
    return near_duplicates(_documents(spark, data_dir), percent=85).select("doc_id", "n_shingles", "component_id", "kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack(token_pieces(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    mixed = mix_sources(_documents(spark, data_dir).select("doc_id", "text", "source"), weights=[5, 2, 1])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and whether it exceeds 512."""
    counts = with_token_counts(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    judged = judge_quality(_documents(spark, data_dir).select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages of 35 words, and a digest of the rest."""
    cut = cut_repeated_passages(_documents(spark, data_dir).select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def _remainder(divisor: int) -> Column:
    """crc32 of the document's id as text, modulo ``divisor``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor)), F.lit(-1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    found = identify_languages(_documents(spark, data_dir), learn=_remainder(4) != 2)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every 20th vector by inner product."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), is_query=F.col("vec_id") % 20 == 0, k=20)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10-probability by a suffix tree, beside that of a plain word model."""
    scored = text_log_probabilities(_documents(spark, data_dir).select("doc_id", "text"), learn=_remainder(5) != 1)
    return scored.select("doc_id", (_remainder(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is kept."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    trusted, poor = (docs.join(labels.where(rule), "doc_id", "left_semi") for rule in ("quality = 1 AND toxic = 0", "quality = 0"))
    return judge_perplexity(docs, trusted, poor)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines that two others or more hold as well, and a digest of the text without them."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    store = LineStore(spark, StageTables(spark).path)
    store.add(docs)
    text = F.coalesce("text", F.lit(""))
    return store.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's terms best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/benchmark.parquet"), _documents(spark, data_dir), k=50)
