"""Plurality consensus: one vote per contributor and cell, then the strict winner.

Layout of the work:

* ``voter_table`` shuffles the submissions once, by cell. Everything that is keyed by
  the cell, alone or with a contributor or an answer, then happens where the rows are.
* ``decided_votes`` sets each vote beside its cell's decision in that same stage, so
  grading votes and finding the undecided ones needs no join.
* ``answer_tally`` counts votes per (cell, answer), NULL (invalid) included, again
  map-side first. Every per-cell figure used later (total votes, invalid votes,
  winner, winner's support) comes from this small table, so deciding a cell never
  revisits the votes.
* The winner test needs no window: the highest ``(cnt, ans)`` and the lowest
  ``(-cnt, ans)`` name the same answer exactly when one answer alone has the top
  count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdledger.schemas import CELL

VOTER = CELL + ["user_id"]
VOTE_COLUMNS = ["page", "row", "col", "user_id", "ans", "original_ans", "txn_no", "time"]
# Submissions that a task should sort by cell at most; it needs some 200 MB for them.
ROWS_PER_TASK = 500_000


def distinct_cells(submissions: DataFrame) -> DataFrame:
    """Every cell with any submission, even if all its answers are invalid."""
    return submissions.select(*CELL).distinct()


def latest_valid_votes(validated: DataFrame) -> DataFrame:
    """Per cell and contributor, the valid submission with the highest ``txn_no``."""
    latest = (
        validated.where(F.col("ans").isNotNull())
        .groupBy(*VOTER)
        .agg(F.max_by(F.struct("ans", "original_ans", "txn_no", "time"), "txn_no").alias("_v"))
    )
    return latest.select(*VOTER, "_v.*").select(*VOTE_COLUMNS)


def latest_submissions(validated: DataFrame) -> DataFrame:
    """Per cell and contributor, the submission with the highest ``txn_no``, valid or not."""
    latest = validated.groupBy(*VOTER).agg(
        F.max_by(F.struct("ans", "original_ans", "txn_no", "time"), "txn_no").alias("_v")
    )
    return latest.select(*VOTER, "_v.*").select(*VOTE_COLUMNS)


def voter_table(validated: DataFrame, rows: int = 0) -> DataFrame:
    """One row per (cell, contributor) with everything later stages need from the
    submissions, so they are read once.

    ``_v`` is the latest valid submission (NULL if none), ``_l`` the latest
    submission; ``n_inputs``, ``first_time`` and ``last_time`` feed contributor
    activity and work time. "Latest" is the largest struct led by ``txn_no``,
    which is unique, so a plain ``max`` picks the row. Rows are dealt by cell first: few
    contributors answer a cell twice, so aggregating before the shuffle would sort
    all submissions once more and save nothing.

    ``rows`` is the number of submissions, if known. Where the session's shuffle partitions would be
    too large to sort in memory, there are more of them, so that tasks do not spill.
    """
    latest = F.struct("txn_no", "ans", "original_ans", "time")
    tasks = -(-rows // ROWS_PER_TASK)
    usual = int(validated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cleaning changes few answers, so the original is sent only where it differs. It is never NULL.
    sent = validated.withColumn("original_ans", F.nullif("original_ans", "ans"))
    dealt = sent.repartition(tasks, *CELL) if tasks > usual else sent.repartition(*CELL)
    return dealt.withColumn("original_ans", F.coalesce("original_ans", "ans")).groupBy(*VOTER).agg(
        F.max(F.when(F.col("ans").isNotNull(), latest)).alias("_v"),
        F.max(latest).alias("_l"),
        F.count(F.lit(1)).alias("n_inputs"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def votes_from_voters(voters: DataFrame, invalid_votes: bool = True) -> DataFrame:
    """The votes table from ``voter_table`` rows (see ``effective_votes``)."""
    if not invalid_votes:
        return voters.where(F.col("_v").isNotNull()).select(
            *VOTER, "_v.ans", "_v.original_ans", "_v.txn_no", "_v.time"
        )
    return voters.select(
        *VOTER,
        F.coalesce("_v.ans", "_l.ans").alias("ans"),
        F.col("_l.original_ans").alias("original_ans"),
        F.coalesce("_v.txn_no", "_l.txn_no").alias("txn_no"),
        F.coalesce("_v.time", "_l.time").alias("time"),
    )


def effective_votes(validated: DataFrame, invalid_votes: bool = True) -> DataFrame:
    """The votes table: one row per (cell, contributor).

    ``ans``, ``txn_no`` and ``time`` come from the latest valid submission when
    there is one, else from the latest submission (then ``ans`` is NULL: an
    invalid vote). ``original_ans`` always comes from the latest submission, so it
    may belong to another submission than ``ans``. With ``invalid_votes=False`` a
    contributor whose answers on a cell are all invalid has no vote there, and
    each vote is exactly its latest valid submission.
    """
    return votes_from_voters(voter_table(validated), invalid_votes)


def decided_votes(voters: DataFrame, invalid_votes: bool = True, min_votes: int = 1) -> DataFrame:
    """``voter_table`` rows as votes with their cell's plurality decision.

    ``has_vote`` is false for a contributor without a vote on the cell (only without
    ``invalid_votes``). ``decided`` tells whether the cell has a winner, ``correct`` whether the
    vote agrees with it. ``cell`` holds the cell's ``cell_summary`` figures on one of its rows and is
    NULL on the others. ``first_time`` and ``last_time`` are NULL where they equal ``time``.
    """
    latest = F.col("_l") if invalid_votes else F.col("_v")
    votes = voters.select(
        *VOTER,
        F.col("_v.ans").alias("ans"),
        latest["original_ans"].alias("original_ans"),
        *[F.coalesce(f"_v.{c}", latest[c]).alias(c) for c in ("txn_no", "time")],
        (F.lit(True) if invalid_votes else F.col("_v").isNotNull()).alias("has_vote"),
        "n_inputs", "first_time", "last_time",
    )
    cell, valid = Window.partitionBy(*CELL), F.col("ans").isNotNull()
    counted = votes.withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*CELL, "ans")))
    placed = counted.select(
        *votes.columns,
        F.count_if("has_vote").over(cell).alias("_votes"),
        F.count("ans").over(cell).alias("_valid"),
        F.max(F.when(valid, F.struct("_cnt", "ans"))).over(cell).alias("_hi"),
        F.min(F.when(valid, F.struct((-F.col("_cnt")).alias("neg"), F.col("ans").alias("ans")))).over(cell).alias("_lo"),
        F.min("user_id").over(cell).alias("_first_user"),
    )
    decided = F.coalesce((F.col("_hi.ans") == F.col("_lo.ans")) & (F.col("_valid") >= min_votes), F.lit(False))
    figures = F.struct(
        F.nullif("_votes", F.lit(0)).alias("vote_cnt"),
        (F.col("_votes") - F.col("_valid")).alias("vote_error_cnt"),
        F.col("_valid").alias("valid_cnt"),
        F.when(F.col("decided"), F.col("_hi.ans")).alias("winner"),
        F.when(F.col("decided"), F.col("_hi._cnt")).alias("win_cnt"),
    )
    return placed.withColumn("decided", decided).select(
        *VOTER, "ans", "original_ans", "txn_no", "time", "has_vote", "n_inputs",
        *[F.nullif(c, "time").alias(c) for c in ("first_time", "last_time")],
        "decided",
        F.coalesce(F.col("decided") & (F.col("ans") == F.col("_hi.ans")), F.lit(False)).alias("correct"),
        F.when(F.col("user_id").eqNullSafe(F.col("_first_user")), figures).alias("cell"),
    )


def decided_cells(votes: DataFrame) -> DataFrame:
    """The ``cell_summary`` rows that ``decided_votes`` carries."""
    return votes.where(F.col("cell").isNotNull()).select(*CELL, "cell.*")


def answer_tally(votes: DataFrame) -> DataFrame:
    """Votes per (cell, answer), with invalid votes counted under a NULL answer."""
    return votes.groupBy(*CELL, "ans").agg(F.count(F.lit(1)).alias("cnt"))


def tally_answers(votes: DataFrame) -> DataFrame:
    """Valid votes per (cell, answer). Blank is an answer like any other."""
    return answer_tally(votes.where(F.col("ans").isNotNull()))


def cell_summary(tally: DataFrame, min_votes: int = 1) -> DataFrame:
    """Per cell: all votes, invalid votes, valid votes and the plurality winner.

    ``winner`` is the answer with strictly the most valid votes (NULL on a tie, with
    no valid vote, or with fewer than ``min_votes`` valid votes); ``win_cnt`` is its
    support, which is also the number of votes that agree with the decision.
    """
    valid = F.col("ans").isNotNull()
    summary = tally.groupBy(*CELL).agg(
        F.sum("cnt").alias("vote_cnt"),
        F.coalesce(F.sum(F.when(~valid, F.col("cnt"))), F.lit(0)).alias("vote_error_cnt"),
        F.coalesce(F.sum(F.when(valid, F.col("cnt"))), F.lit(0)).alias("valid_cnt"),
        F.max(F.when(valid, F.struct("cnt", "ans"))).alias("_hi"),
        F.min(F.when(valid, F.struct((-F.col("cnt")).alias("neg"), F.col("ans").alias("ans")))).alias("_lo"),
    )
    unique_top = (F.col("_hi.ans") == F.col("_lo.ans")) & (F.col("valid_cnt") >= min_votes)
    decided = F.coalesce(unique_top, F.lit(False))
    return summary.select(
        *CELL,
        F.col("vote_cnt").cast("long").alias("vote_cnt"),
        F.col("vote_error_cnt").cast("long").alias("vote_error_cnt"),
        F.col("valid_cnt").cast("long").alias("valid_cnt"),
        F.when(decided, F.col("_hi.ans")).alias("winner"),
        F.when(decided, F.col("_hi.cnt")).cast("long").alias("win_cnt"),
    )


def require_quorum(tally: DataFrame, min_votes: int = 2) -> DataFrame:
    """Tally rows of cells with at least ``min_votes`` valid votes in total."""
    valid = tally.where(F.col("ans").isNotNull())
    totals = valid.groupBy(*CELL).agg(F.sum("cnt").alias("_total")).where(F.col("_total") >= min_votes)
    return valid.join(totals.select(*CELL), CELL, "left_semi")


def plurality_winners(summary: DataFrame) -> DataFrame:
    """``(cell, ans, cnt)`` for every cell with a plurality winner."""
    return summary.where(F.col("winner").isNotNull()).select(
        *CELL, F.col("winner").alias("ans"), F.col("win_cnt").alias("cnt")
    )


def grade_votes(votes: DataFrame) -> DataFrame:
    """Those of ``decided_votes`` on decided cells, flagged as agreeing with the winner or invalid."""
    return votes.where("has_vote AND decided").select(
        *VOTER,
        "ans",
        F.col("correct").cast("int").alias("correct_ind"),
        F.col("ans").isNull().cast("int").alias("error_ind"),
    )


def plurality_confidence(summary: DataFrame) -> DataFrame:
    """Per decided cell: the winner, type 1, and the share of all its votes (invalid
    ones included) that agree with it."""
    decided = summary.where(F.col("winner").isNotNull())
    return decided.select(
        *CELL,
        F.col("winner").alias("ans"),
        F.lit(1).alias("vote_type"),
        (F.col("win_cnt") / F.col("vote_cnt")).alias("winner_ratio"),
        "vote_cnt",
        F.col("win_cnt").alias("vote_correct_cnt"),
        "vote_error_cnt",
    )
