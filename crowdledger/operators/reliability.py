"""Contributor reliability: activity, accuracy against plurality, rank and score.

All per-contributor tables are aggregations keyed by ``user_id`` with partial
aggregation before the shuffle, so a contributor with a large share of all
answers only adds partial counts. Ranking avoids a single-partition window: users
are grouped by their sort key and each group's position is an ordered running
total over the groups (see ``numbering.running_total``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdledger.operators.numbering import running_total
from crowdledger.schemas import CELL


def user_activity(submissions: DataFrame, votes: DataFrame) -> DataFrame:
    """Per contributor: all submissions, valid votes and invalid votes (0 if none)."""
    inputs = submissions.groupBy("user_id").agg(F.count(F.lit(1)).alias("input_cnt"))
    return _activity(inputs, votes)


def user_activity_from_voters(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """``user_activity`` from the per-(cell, contributor) table of
    ``voting.voter_table``, without reading the submissions again."""
    inputs = voters.groupBy("user_id").agg(F.sum("n_inputs").cast("long").alias("input_cnt"))
    return _activity(inputs, votes)


def _activity(inputs: DataFrame, votes: DataFrame) -> DataFrame:
    kinds = votes.groupBy("user_id").agg(
        F.count_if(F.col("ans").isNotNull()).alias("valid_input_cnt"),
        F.count_if(F.col("ans").isNull()).alias("odd_input_cnt"),
    )
    joined = inputs.join(kinds, "user_id", "left")
    return joined.select(
        "user_id",
        "input_cnt",
        F.coalesce("valid_input_cnt", F.lit(0)).cast("long").alias("valid_input_cnt"),
        F.coalesce("odd_input_cnt", F.lit(0)).cast("long").alias("odd_input_cnt"),
    )


def correct_counts(votes: DataFrame, winners: DataFrame) -> DataFrame:
    """Per contributor, the number of votes equal to their cell's plurality winner."""
    agree = votes.join(winners.select(*CELL, "ans"), CELL + ["ans"], "inner")
    return agree.groupBy("user_id").agg(F.count(F.lit(1)).alias("correct_cnt"))


def user_accuracy(activity: DataFrame, correct: DataFrame) -> DataFrame:
    """``correct_rate = correct_cnt / valid_input_cnt``, or -1 with no valid vote.

    Valid votes on undecided cells count in the denominator."""
    joined = activity.join(correct, "user_id", "left").withColumn(
        "correct_cnt", F.coalesce("correct_cnt", F.lit(0)).cast("long")
    )
    rate = F.when(F.col("valid_input_cnt") == 0, F.lit(-1.0)).otherwise(
        F.col("correct_cnt").cast("double") / F.col("valid_input_cnt").cast("double")
    )
    return joined.select(
        "user_id", "input_cnt", "valid_input_cnt", "correct_cnt", "odd_input_cnt", rate.alias("correct_rate")
    )


def contributor_stats(votes: DataFrame) -> DataFrame:
    """Activity, accuracy and work time per contributor in one aggregation over
    ``voting.decided_votes``, which know whether they agree with their cell's winner.
    The same figures as ``user_accuracy`` and ``user_work_time``.
    """
    per_user = votes.groupBy("user_id").agg(
        F.sum("n_inputs").cast("long").alias("input_cnt"),
        F.count("ans").alias("valid_input_cnt"),
        F.count_if(F.col("has_vote") & F.col("ans").isNull()).alias("odd_input_cnt"),
        F.count_if("correct").alias("correct_cnt"),
        F.min(F.coalesce("first_time", "time")).alias("_first"),
        F.max(F.coalesce("last_time", "time")).alias("_last"),
    )
    rate = F.when(F.col("valid_input_cnt") == 0, F.lit(-1.0)).otherwise(
        F.col("correct_cnt").cast("double") / F.col("valid_input_cnt").cast("double")
    )
    minutes = F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")).cast("double") / 60.0
    return per_user.select(
        "user_id", "input_cnt",
        F.col("valid_input_cnt").cast("long").alias("valid_input_cnt"),
        F.col("correct_cnt").cast("long").alias("correct_cnt"),
        F.col("odd_input_cnt").cast("long").alias("odd_input_cnt"),
        rate.alias("correct_rate"),
        minutes.alias("work_time"),
    )


RANK_KEY = ["correct_rate", "valid_input_cnt", "input_cnt"]


def rank_users(accuracy: DataFrame) -> DataFrame:
    """``rank`` by rate desc, valid votes desc, inputs asc (ties share a rank, gaps
    follow); ``score`` = percent rank in the exact reverse order, so the worst
    group scores 0 and the best 1 (0 for a single user)."""
    groups = accuracy.groupBy(*RANK_KEY).agg(F.count(F.lit(1)).alias("_g"))
    order = [F.col("correct_rate").desc(), F.col("valid_input_cnt").desc(), F.col("input_cnt").asc()]
    placed = running_total(groups, order, "_g", "_before", total_name="_n")
    after = F.col("_n") - F.col("_before") - F.col("_g")
    score = F.when(F.col("_n") > 1, after.cast("double") / (F.col("_n") - 1).cast("double")).otherwise(F.lit(0.0))
    ranks = placed.select(*RANK_KEY, (F.col("_before") + 1).cast("long").alias("rank"), score.alias("score"))
    extra = [c for c in accuracy.columns if c == "work_time"]
    return accuracy.join(ranks, RANK_KEY, "inner").select(
        "user_id", "input_cnt", "valid_input_cnt", "correct_cnt", "odd_input_cnt", "correct_rate", "rank", "score",
        *extra,
    )


def user_work_time(validated: DataFrame) -> DataFrame:
    """Minutes between each contributor's first and last submission (no sessions)."""
    span = validated.groupBy("user_id").agg(F.min("time").alias("_first"), F.max("time").alias("_last"))
    minutes = F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")).cast("double") / 60.0
    return span.select("user_id", minutes.alias("work_time"))
