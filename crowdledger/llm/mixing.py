"""Mixing of sources to target weights by Pareto order sampling.

Each source gets a share of the mix by its weight, up to a number of copies of itself.
Whole copies go to all of its documents. For the rest, documents are ranked by the odds
of a random number divided by their inclusion odds, and taken in this order until the
target is reached, so the sample has a fixed size in words although documents differ in
probability. The random numbers come from the rows, and reruns agree.

The order is never sorted as a whole: rank ranges are summed per source, and only the
range in which the target is reached is looked at document by document. This yields one
limit per source, which every document is compared with in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdledger.operators.numbering import dense_number
from crowdledger.session import checkpoint_dir

# Rank ranges per source.
RANGES = 4096


def count_words(text: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn. They divide ``share``
    of all sizes by weight. No target exceeds ``most`` times its source; what exceeds it is
    divided again among the others."""
    listed = dense_number(sizes, [F.col("source").asc_nulls_last()], "_nr")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    listed = listed.withColumn("_weight", F.get(turn, ((F.col("_nr") - 1) % len(weights)).cast("int"))).withColumn("_cap", most * F.col("source_size")).checkpoint()
    total = share * (listed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = F.col("_weight") * level >= F.col("_cap")
        n, taken, weight = listed.agg(F.count_if(capped), F.sum(F.when(capped, F.col("_cap"))), F.sum(F.when(~capped, F.col("_weight")))).first()
        if n == full or not weight:
            break
        full, level = n, (total - (taken or 0.0)) / weight
    return listed.select("source", "source_size", F.least(F.col("_weight") * level, F.col("_cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with size (words), source_size, target and copies (0 to ``most``) per row.

    Longer texts get higher inclusion odds, by the square root of their length. A text that
    alone exceeds twice what its source still lacks gets no extra copy. Null and empty texts
    have size 0 and get the whole copies only. Equal rows have equal ranks and are taken
    together. Input columns with the names of the result's are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop(*[c for c in ("size", "source_size", "target", "copies") if c != source])
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns if "map<" not in docs.schema[c].dataType.simpleString()]), 11) + 0.5) / float(1 << 53)
    ranked = docs.withColumn("size", count_words(text)).withColumn("_random", random)
    facts = ranked.select(F.col(source).alias("source"), "size", "_random").checkpoint()
    sizes = facts.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("_mean"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most).join(sizes.select(F.col("source").alias("_s"), "_mean"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("_whole", whole.cast("int")).withColumn("_lacks", F.col("target") - F.col("_whole") * F.col("source_size")).checkpoint()

    # Odds of the random number over the inclusion odds, brought to the range from 0 to 1.
    odds = F.col("_random") / (1 - F.col("_random")) / F.sqrt(F.greatest("size", F.lit(1)) / F.greatest("_mean", F.lit(1)))
    rank = odds / (1 + odds)
    fits = (F.col("size") > 0) & (F.col("size") <= 2 * F.col("_lacks"))

    named = targets.withColumnRenamed("source", "_source")
    open_docs = facts.join(named, F.col("source").eqNullSafe(F.col("_source"))).where(fits).select("_source", "size", "_lacks", rank.alias("_rank"))
    open_docs = open_docs.withColumn("_range", F.floor(F.col("_rank") * RANGES))
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        open_docs.groupBy("_source", "_range").agg(F.sum("size").alias("_sum"), F.first("_lacks").alias("_lacks"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).where("_before < _lacks")
    )
    last = ranges.groupBy("_source").agg(F.max_by(F.struct("_range", "_before"), "_range").alias("_last"))
    inside = open_docs.join(last.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_last._range")))
    earlier = Window.partitionBy("_source", "_range").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("_last._before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2
    limits = (
        inside.withColumn("_taken", reached <= F.col("_lacks")).groupBy("_source")
        .agg(F.coalesce(F.max(F.when(F.col("_taken"), F.col("_rank"))), F.first(F.col("_last._range") / RANGES)).alias("_limit"))
    )
    chosen = named.join(limits.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s").checkpoint()
    extra = fits & F.col("_limit").isNotNull() & (rank <= F.col("_limit"))
    return (
        ranked.join(chosen, F.col(f"`{source}`").eqNullSafe(F.col("_source")))
        .select(*[F.col(f"`{c}`") for c in docs.columns], "size", "source_size", "target", (F.col("_whole") + F.when(extra, 1).otherwise(0)).alias("copies"))
    )
