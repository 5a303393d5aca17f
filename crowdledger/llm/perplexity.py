"""Quality classification by the perplexity of a Kneser-Ney n-gram model of trusted text.

The model is interpolated modified Kneser-Ney over bytes. Its counts lie in tables that are
sharded by n-gram; discounts, context weights and probabilities come from joins of these
tables. The model that all tasks receive grows with the number of different byte sequences in trusted texts,
not with the number of texts.

A document is rejected if its perplexity lies far above the quartiles of trusted texts of its
language that the model has not learned from. How far is learned from known good and poor texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdledger.llm.byte_contexts import DEPTH, BackoffModel, count_contexts, mask, score_texts
from crowdledger.session import checkpoint_dir

# Of the trusted texts, this share is learned from. The others set the limits, as they must be new to the model.
LEARNED = 0.75
# A language has quartiles of its own from this number of trusted texts that were not learned from.
LEAST_TEXTS = 20
# Quartile distances above the upper quartile that are tried as the limit.
FENCES = [k / 4 for k in range(49)]


def _discounts(counts: DataFrame) -> list[float]:
    """What counts of 1, 2 and more lose, from the numbers of n-grams seen 1 to 4 times."""
    n = counts.agg(*[F.count_if(F.col("c") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    if not all(n):
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def kneser_ney(grams: DataFrame) -> BackoffModel:
    """The model of (gram, n), the counts of packed contexts with a byte."""
    counts = {DEPTH: grams.select("gram", F.col("n").alias("c"))}
    for k in range(DEPTH - 1, -1, -1):
        # Shorter n-grams count the different bytes that stand before them.
        counts[k] = counts[k + 1].groupBy(F.col("gram").bitwiseAND(F.lit(mask(k + 1))).alias("gram")).agg(F.count("*").alias("c")).checkpoint()
    single, levels, below = np.full(256, -np.log10(256)), [], None
    for k in range(DEPTH + 1):
        lost = _discounts(counts[k])
        held = counts[k].withColumn("context", F.shiftright("gram", 8)).withColumn("lost", F.when(F.col("c") == 1, lost[0]).when(F.col("c") == 2, lost[1]).otherwise(lost[2]))
        contexts = held.groupBy("context").agg(F.sum("c").alias("all"), (F.sum("lost") / F.sum("c")).alias("backoff"))
        lower = F.lit(1 / 256)
        held = held.join(contexts, "context").withColumn("shorter", F.col("gram").bitwiseAND(F.lit(mask(k))))
        if below is not None:
            held, lower = held.join(below, "shorter"), F.col("below")
        known = held.select("gram", ((F.col("c") - F.col("lost")) / F.col("all") + F.col("backoff") * lower).alias("p")).checkpoint()
        below = known.select(F.col("gram").alias("shorter"), F.col("p").alias("below"))
        seen, weight = known.toPandas().sort_values("gram"), contexts.select("context", "backoff").toPandas().sort_values("context")
        if k == 0:
            if len(weight):
                single += np.log10(weight.backoff[0])
                single[seen.gram] = np.log10(seen.p)
        else:
            levels.append((weight.context.to_numpy(np.uint64), np.log10(weight.backoff.to_numpy(float)), seen.gram.to_numpy(np.uint64), np.log10(seen.p.to_numpy(float))))
    return BackoffModel(single, levels)


def judge_perplexity(
    docs: DataFrame, trusted: DataFrame, poor: DataFrame, fence: float = 6.0, text: str = "text", lang: str = "lang", id_col: str = "doc_id"
) -> DataFrame:
    """``id_col``, perplexity (per byte) and kept of every row of ``docs``.

    ``trusted`` and ``poor`` are rows of ``docs`` known to be good and bad. The model learns from
    three quarters of all texts of ``trusted``, drawn by a hash. The others
    give each language's quartiles; languages with few of them take those of all languages.
    kept: the log-perplexity is at most so many quartile distances above the upper quartile as
    judges most of the known texts rightly that were not drawn, or ``fence`` if one kind is missing.
    Null and empty texts are kept, as nothing speaks against them; null languages are a language
    like others. If ``trusted`` is empty, all bytes are equally likely and all texts are kept.
    """
    checkpoint_dir(docs.sparkSession)
    draw = F.shiftrightunsigned(F.xxhash64(F.col(text)), 11) / float(1 << 53)
    texts = trusted.where(F.col(text).isNotNull())
    model = kneser_ney(count_contexts(texts.where(draw < LEARNED).select(F.col(text).alias("text")), lower=False).checkpoint())
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), F.col(lang).alias("lang"), (draw >= LEARNED).alias("held_out")).alias("_row"), F.col(text).alias("text"))
    scored = score_texts(keyed, model, False, "text", "_row").select("_row.*", "n_bytes", (-F.col("log10_probability") / F.col("n_bytes")).alias("bits")).checkpoint()
    good, bad = (scored.where("held_out AND n_bytes > 1").join(known.select(F.col(id_col).alias("id")), "id", "left_semi") for known in (trusted, poor))

    quartiles = F.percentile_approx("bits", [0.25, 0.75], 10000)
    overall = good.agg(quartiles.alias("q")).first().q
    own = good.groupBy(F.col("lang").alias("_lang")).agg(quartiles.alias("q"), F.count("*").alias("_n")).where(F.col("_n") >= LEAST_TEXTS)

    def placed(rows: DataFrame) -> DataFrame:
        """With the quartile distances of each text above the upper quartile."""
        q = F.coalesce("q", F.array(*map(F.lit, overall))) if overall else F.col("q")
        return rows.join(own, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn("distance", (F.col("bits") - q[1]) / F.greatest(q[1] - q[0], F.lit(1e-6)))

    known = placed(good).select("distance", F.lit(True).alias("good")).unionAll(placed(bad).select("distance", F.lit(False)))
    right = [F.count_if((F.col("distance") <= f) == F.col("good")) for f in FENCES]
    n_good, n_bad, *rightly = known.agg(F.count_if(F.col("good")), F.count_if(~F.col("good")), *right).first()
    if n_good and n_bad:
        best = [f for f, n in zip(FENCES, rightly) if n == max(rightly)]
        fence = best[len(best) // 2]
    kept = (F.col("n_bytes") <= 1) | F.coalesce(F.col("distance") <= fence, F.lit(True))
    return placed(scored).select(F.col("id").alias(id_col), F.pow(F.lit(10.0), "bits").alias("perplexity"), kept.alias("kept"))
