"""Quality rules: documents whose text statistics are outliers among their peers.

Every text gets a vector of statistics. Per language and source, the minimum-covariance-
determinant method estimates the centre and covariance of the most concentrated three
quarters of these vectors, by repeated aggregation. Documents far from their group's
centre by Mahalanobis distance are rejected, as are texts with very few words or with
many repeated ones. All steps are built-in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdledger.session import checkpoint_dir

SPACES = r"\x20\x09-\x0D"
RUN = 5
# Words added to every text at ordinary values, so that short texts do not stand out by chance.
PRIOR_WORDS = 30
STATISTICS = ("word_length", "symbols", "capitals", "repeated_lines")
# The least standard deviation of each statistic that counts as ordinary variation.
LEAST_SPREAD = (0.08, 0.03, 0.05, 0.08)
CORE = 0.75
STEPS = 4
# Median of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.357
# Groups smaller than this take their language's estimate.
LEAST_GROUP = 100
# Up to so many groups, their estimates (some 200 bytes each) are sent to every task.
FEW_GROUPS = 20_000


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_upper and
    n_lines in place of the text. A null text counts as empty."""
    given = [F.col(f"`{c}`") for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    first = docs.select(
        *given,
        F.regexp_extract_all(body, F.lit(f"[^{SPACES}]+"), F.lit(0)).alias("_words"),
        F.length(F.regexp_replace(body, f"[{SPACES}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        lines.alias("_lines"),
    )
    names = [F.col(f"`{c}`") for c in docs.columns if c != text]
    facts = ["word_chars", "n_symbols", "n_upper"]
    hashed = first.select(
        *names, *facts,
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    facts += ["n_words", "n_lines", "n_dup_lines"]
    # The hash of each run of words, by the run's first word.
    runs = hashed.select(
        *names, *facts,
        F.when(
            F.col("n_words") >= RUN,
            F.transform(
                F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (RUN - 1), F.lit(0))),
                lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, RUN)]),
            ),
        ).alias("_runs"),
    )
    ordered = runs.select(
        *names, *facts,
        F.when(
            F.size(F.array_distinct("_runs")) < F.size("_runs"),
            F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("_sorted"),
    )
    found = ordered.select(
        *names, *facts,
        F.sort_array(F.transform(
            F.filter("_sorted", lambda x, i: (x["h"] == F.get("_sorted", i + 1)["h"]) | (x["h"] == F.get("_sorted", i - 1)["h"])),
            lambda x: x["i"],
        )).alias("_repeated"),
    )
    # Runs overlap; each adds the words up to the next repeated run.
    covered = F.aggregate(
        F.transform("_repeated", lambda p, k: F.least(F.lit(RUN), F.coalesce(F.get("_repeated", k + 1) - p, F.lit(RUN)))),
        F.lit(0), lambda a, b: a + b,
    )
    return found.select(*names, *facts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def statistic_vector() -> list[Column]:
    """The statistics that are compared, shrunk towards ordinary values for short texts."""
    words = F.col("n_words") + PRIOR_WORDS
    return [
        F.log((F.col("word_chars") + 6.0 * PRIOR_WORDS) / words),
        F.col("n_symbols") / words,
        F.sqrt(F.col("n_upper") / (F.col("word_chars") + 6.0 * PRIOR_WORDS)),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5.0)),
    ]


def _with_root(groups: DataFrame) -> DataFrame:
    """Adds the Cholesky root of the groups' covariances c00, c10, c11, ... as l00, l10, l11, ..."""
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return groups


def squared_distance() -> Column:
    """Squared Mahalanobis distance of x0, x1, ... from the centre m0, m1, ... by the covariance's root."""
    solved: list[Column] = []
    for i in range(len(STATISTICS)):
        value = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}{k}") * solved[k]
        solved.append(value / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def robust_estimates(vectors: DataFrame, send: Callable[[DataFrame], DataFrame] = lambda groups: groups) -> DataFrame:
    """Per ``peers``, centre and covariance root of the most concentrated share of the vectors
    (peers, x0, x1, ...). Starts from medians and median deviations.

    ``send`` prepares a table with one row per group for a join, so that the vectors of a large group
    need not come together while the groups are few.
    """
    p = range(len(STATISTICS))
    groups = vectors.groupBy("peers").agg(*[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in p])
    spread = [F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), 0.5) for i in p]
    cells = [(i, j) for i in p for j in range(i + 1)]
    groups = vectors.join(send(groups), "peers").groupBy("peers").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in p],
        *[((F.pow(1.4826 * spread[i], 2) + LEAST_SPREAD[i] ** 2) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in cells],
    )
    groups = _with_root(groups).checkpoint()
    for _ in range(STEPS):
        far = vectors.join(send(groups), "peers").select("peers", *[f"x{i}" for i in p], squared_distance().alias("far"))
        near = far.groupBy("peers").agg(F.percentile_approx("far", CORE).alias("near"))
        groups = far.join(send(near), "peers").where("far <= near").groupBy("peers").agg(
            *[F.avg(f"x{i}").alias(f"m{i}") for i in p],
            *[(F.covar_pop(f"x{i}", f"x{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in cells],
        )
        groups = _with_root(groups).checkpoint()
    # The core understates the spread of ordinary vectors; their median distance corrects it.
    middle = vectors.join(send(groups), "peers").groupBy("peers").agg(F.greatest(F.percentile_approx(squared_distance(), 0.5) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return groups.join(middle, "peers").checkpoint()


def judge_quality(docs: DataFrame, limit: float = 6.0, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` without the text, with its statistics, base_failed, distance and kept.

    base_failed: under 10 words, or over a fifth of the words in repeated runs of 5. kept: not
    base_failed, and the distance from the peers' centre is at most ``limit``. Sources with few
    documents of a language are judged together, and so are rare languages. Null languages and
    sources are groups like others. Input columns with the names of the result's are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines", "base_failed", "distance", "kept"]
    docs = docs.drop(*[c for c in made if c not in (text, lang, source)])
    # Columns go by their place, whatever their names are.
    places = {c: f"given{i}" for i, c in enumerate(docs.columns)}
    given = docs.toDF(*places.values()).withColumns({"_lang": F.col(places[lang]), "_source": F.col(places[source])})
    facts = text_statistics(given, places[text])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    facts = facts.withColumn("base_failed", failed).withColumns({f"x{i}": x for i, x in enumerate(statistic_vector())}).checkpoint()

    count = facts.where(~F.col("base_failed")).groupBy("_lang", "_source").count()
    by_lang = count.where(F.col("count") < LEAST_GROUP).groupBy("_lang").agg(F.sum("count").alias("small"))
    peers = (
        count.alias("c").join(by_lang.alias("l"), F.col("c._lang").eqNullSafe(F.col("l._lang")), "left")
        .select("c._lang", "c._source", F.when(F.col("count") >= LEAST_GROUP, F.xxhash64(F.lit(2), "c._lang", F.lit(0), "c._source")).when(F.col("small") >= LEAST_GROUP, F.xxhash64(F.lit(1), "c._lang")).otherwise(0).alias("peers"))
        .checkpoint()
    )
    send = F.broadcast if peers.count() <= FEW_GROUPS else lambda groups: groups
    placed = facts.alias("f").join(send(peers).alias("p"), F.col("f._lang").eqNullSafe(F.col("p._lang")) & F.col("f._source").eqNullSafe(F.col("p._source")), "left").select("f.*", "p.peers")
    estimates = robust_estimates(placed.where(~F.col("base_failed")).select("peers", *[f"x{i}" for i in range(len(STATISTICS))]), send)
    distance = F.when(~F.col("base_failed"), F.sqrt(squared_distance() / F.col("scale")))
    names = [F.col(place).alias(c) for c, place in places.items() if c != text]
    return (
        placed.join(send(estimates), "peers", "left").withColumn("distance", distance)
        .select(*names, *made[:8], "distance", (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"))
    )
