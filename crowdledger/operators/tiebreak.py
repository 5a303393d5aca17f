"""Accuracy-weighted tie-break for cells that plurality left undecided, and the
final decision per cell.

Only votes on undecided cells enter this step (a small share of all cells).
The top score per cell comes from aggregations, never a per-cell window, so a
cell with very many competing answers is still spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdledger.schemas import CELL

# Scores are compared after rounding to this many decimals, so ties do not hinge
# on the order in which a distributed sum adds its terms.
SCORE_DECIMALS = 9


def undecided_votes(votes: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Votes (valid and invalid) on cells without a plurality winner. Without ``winners``, ``votes``
    are ``voting.decided_votes``, which know whether their cell has one."""
    if winners is None:
        return votes.where("has_vote AND NOT decided")
    return votes.join(winners.select(*CELL), CELL, "left_anti")


def weight_votes(undecided: DataFrame, users: DataFrame) -> DataFrame:
    """Valid undecided votes with the voter's ``correct_rate`` as weight; voters with
    ``score = 0`` keep their vote with a NULL weight."""
    eligible = users.where(F.col("score") > 0).select("user_id", "correct_rate")
    return undecided.where(F.col("ans").isNotNull()).join(eligible, "user_id", "left").select(
        *CELL, "user_id", "ans", "correct_rate"
    )


def score_answers(weighted: DataFrame, log: str = "log10") -> DataFrame:
    """Per (cell, answer): ``guess_rate = 1 - exp(sum(log(1 - p)))`` over non-NULL
    weights ``p`` and the supporter count.

    ``log='log10'`` pairs a base-10 log with a natural exp, as the published scores
    do (``1 - prod(1 - p) ** 0.4343``); ``log='ln'`` gives ``1 - prod(1 - p)``. The
    score is NULL when every weight is NULL and 1 when some weight is 1. Log terms
    are summed as decimals so the sum does not depend on addition order.
    """
    if log not in ("log10", "ln"):
        raise ValueError("log must be 'log10' or 'ln'")
    p = F.col("correct_rate")
    log_fn = F.log10 if log == "log10" else F.ln
    term = F.when(p.isNotNull() & (p < 1), log_fn(F.lit(1.0) - p)).cast("decimal(30,15)")
    scored = weighted.groupBy(*CELL, "ans").agg(
        F.sum(term).alias("_s"),
        F.count(p).alias("_weights"),
        F.max(F.coalesce(p >= 1, F.lit(False))).alias("_certain"),
        F.count(F.lit(1)).alias("vote_cnt"),
    )
    guess = (
        F.when(F.col("_weights") == 0, F.lit(None).cast("double"))
        .when(F.col("_certain"), F.lit(1.0))
        .otherwise(F.lit(1.0) - F.exp(F.col("_s").cast("double")))
    )
    return scored.select(*CELL, "ans", guess.alias("guess_rate"), F.col("vote_cnt").cast("long").alias("vote_cnt"))


def _rounded() -> F.Column:
    return F.round(F.col("guess_rate"), SCORE_DECIMALS)


def weighted_winners(scores: DataFrame) -> DataFrame:
    """Per cell, the single answer ranked first, NULL scores ranking above every
    number; a tie for first (two NULLs or equal rounded scores) gives no row.

    One aggregation per cell, no window: with NULL scores present the cell is
    decided only by a single NULL-scored answer; otherwise the highest and the
    lowest-ordered ``(rounded score, answer)`` at the top must be the same answer.
    """
    r = _rounded()
    unscored = F.col("guess_rate").isNull()
    per_cell = scores.groupBy(*CELL).agg(
        F.count_if(unscored).alias("_nulls"),
        F.max(F.when(unscored, F.struct("ans", "guess_rate", "vote_cnt"))).alias("_null_top"),
        F.max(F.when(~unscored, F.struct(r.alias("r"), F.col("ans"), F.col("guess_rate"), F.col("vote_cnt")))).alias("_hi"),
        F.min(F.when(~unscored, F.struct((-r).alias("r"), F.col("ans")))).alias("_lo"),
    )
    by_null = F.col("_nulls") == 1
    by_score = (F.col("_nulls") == 0) & (F.col("_hi.ans") == F.col("_lo.ans"))
    decided = per_cell.where(F.coalesce(by_null | by_score, F.lit(False)))
    return decided.select(
        *CELL,
        F.when(by_null, F.col("_null_top.ans")).otherwise(F.col("_hi.ans")).alias("ans"),
        F.when(by_null, F.col("_null_top.guess_rate")).otherwise(F.col("_hi.guess_rate")).alias("guess_rate"),
        F.when(by_null, F.col("_null_top.vote_cnt")).otherwise(F.col("_hi.vote_cnt")).alias("vote_cnt"),
    )


def threshold_winners(scores: DataFrame, min_rate: float = 0.8, nulls_first: bool = False) -> DataFrame:
    """Every answer tied at the cell's top rounded score and at least ``min_rate``.

    With ``nulls_first`` a NULL score ranks first and blocks the cell (it can never
    reach the minimum); otherwise NULL scores are ignored. The cell's top score
    comes from an aggregation joined back, not a window.
    """
    r = _rounded()
    tops = scores.groupBy(*CELL).agg(
        F.max(r).alias("_top"), F.count_if(F.col("guess_rate").isNull()).alias("_nulls")
    )
    keep = (r == F.col("_top")) & (r >= min_rate)
    if nulls_first:
        keep = keep & (F.col("_nulls") == 0)
    return scores.join(tops, CELL).where(F.coalesce(keep, F.lit(False))).select(
        *CELL, "ans", "guess_rate", "vote_cnt"
    )


def resolve_cells(summary: DataFrame, weighted: DataFrame) -> DataFrame:
    """One row per cell (one per tied answer where the weighted step keeps ties):
    plurality decision (type 1), else weighted decision (type 2), else undecided
    (type 0), with ratio and counts.

    ``vote_cnt`` counts all votes for types 0 and 1 but only the winner's
    supporters for type 2; ``vote_correct_cnt`` is 0 unless the type is 1;
    ``vote_error_cnt`` is always the cell's invalid votes. Only cells without a
    plurality winner are joined with the weighted decisions.
    """
    w = weighted.select(
        *CELL, F.col("ans").alias("_w_ans"), F.col("guess_rate").alias("_w_rate"), F.col("vote_cnt").alias("_w_cnt")
    )
    plural = F.col("winner").isNotNull()
    joined = summary.where(~plural).join(w, CELL, "left").unionByName(summary.where(plural), allowMissingColumns=True)
    weighted_win = F.col("_w_ans").isNotNull()
    return joined.select(
        *CELL,
        F.coalesce("winner", "_w_ans").alias("ans"),
        F.when(plural, 1).when(weighted_win, 2).otherwise(0).cast("int").alias("vote_type"),
        F.when(plural, F.col("win_cnt") / F.col("vote_cnt")).when(weighted_win, F.col("_w_rate")).alias("winner_ratio"),
        F.when(plural, F.col("vote_cnt")).when(weighted_win, F.col("_w_cnt")).otherwise(F.col("vote_cnt")).cast("long").alias("vote_cnt"),
        F.when(plural, F.col("win_cnt")).otherwise(F.lit(0)).cast("long").alias("vote_correct_cnt"),
        F.coalesce("vote_error_cnt", F.lit(0)).cast("long").alias("vote_error_cnt"),
    )
