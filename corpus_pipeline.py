"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes every stage's
result to shared storage and reads it back, so plans stay short and a run that was stopped
goes on after its last complete stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdledger.llm.mixing import mix_sources
from crowdledger.llm.near_dedup import near_duplicates
from crowdledger.llm.packing import pack, token_pieces
from crowdledger.llm.quality_rules import judge_quality
from crowdledger.llm.substring_dedup import cut_repeated_passages
from crowdledger.session import output_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return judge_quality(docs.withColumn("_body", F.col("text")), text="_body").where("kept").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with a shingle similarity of 0.8 or more."""
    chosen = near_duplicates(docs, percent=80).where("chosen").select(F.xxhash64("doc_id", "text_key").alias("_row"))
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))).alias("_row"))
    return keyed.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 words and more that occur elsewhere; documents left without words go."""
    cut = cut_repeated_passages(docs.select(*COLUMNS), window=50)
    return cut.where("n_words = 0 OR n_removed < n_words").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    mixed = mix_sources(docs.select(*COLUMNS), weights=[5, 2, 1])
    return mixed.select(*COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 2048."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed sequences' pieces.

    Results lie under the session's output root, by the documents' content. To go on in another application after a
    stop, set ``crowdledger.output.root`` to the same folder there. A stage's folder goes once the
    next stage is complete; one that a stopped run left behind stays.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows, hashes = docs.agg(F.count("*"), F.sum(F.xxhash64(*docs.columns).cast("decimal(20,0)"))).first()
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{output_root(spark)}/corpus/{rows}-{hashes}")
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def folder(attempt: int, number: int) -> str:
        return f"{root.toString()}/run={attempt}/{number}"

    def complete(attempt: int, number: int) -> bool:
        return files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder(attempt, number)}/_SUCCESS"))

    attempt = 1
    while complete(attempt, len(STAGES) - 1):
        attempt += 1
    done = max((n + 1 for n in range(len(STAGES)) if complete(attempt, n)), default=0)
    if done:
        docs = spark.read.parquet(folder(attempt, done - 1))
    for number in range(done, len(STAGES)):
        STAGES[number][1](spark, docs, data_dir).write.mode("overwrite").parquet(folder(attempt, number))
        docs = spark.read.parquet(folder(attempt, number))
        if number > done:
            files.delete(spark._jvm.org.apache.hadoop.fs.Path(folder(attempt, number - 1)), True)
    return docs
