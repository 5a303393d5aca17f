"""How far contributors agree, how soon they do, and who makes the same mistakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdledger.operators.voting import tally_answers
from crowdledger.schemas import CELL
from crowdledger.stage_tables import stored


def field_agreement(votes: DataFrame) -> DataFrame:
    """Per field (``col``): cells with two valid votes or more, these votes, and Krippendorff's alpha for
    nominal answers.

    alpha is 1 if every cell is unanimous, 0 if votes agree no more than random ones from the same
    field would, and NULL if the field has only one answer. The cells' tallies are added up per answer
    first, so a field or an answer with most of the votes is no large group.
    """
    cell = Window.partitionBy(*CELL)
    tally = (
        tally_answers(votes)
        .withColumn("_n", F.sum("cnt").over(cell))
        .withColumn("_first", F.min("ans").over(cell) == F.col("ans"))
        .where("_n >= 2")
    )
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    answers = tally.groupBy("col", "ans").agg(
        F.sum("cnt").alias("_votes"),
        F.count_if("_first").alias("_cells"),
        # Ordered pairs of one of these votes and a different one on the same cell, per other vote there.
        F.sum(F.col("cnt") * (F.col("_n") - F.col("cnt")) / (F.col("_n") - 1)).alias("_apart"),
    )
    fields = answers.groupBy("col").agg(
        F.sum("_cells").alias("cell_cnt"),
        F.sum("_votes").alias("vote_cnt"),
        F.sum("_apart").alias("_apart"),
        F.sum(whole("_votes") * whole("_votes")).alias("_alike"),
    )
    expected = (whole("vote_cnt") * whole("vote_cnt") - F.col("_alike")).cast("double")
    alpha = F.when(expected > 0, 1 - (F.col("vote_cnt") - 1) * F.col("_apart") / expected)
    return fields.select("col", "cell_cnt", "vote_cnt", alpha.alias("alpha"))


def _pairs(votes: DataFrame, group: list[str], most: int) -> DataFrame:
    """``group``, user_a and user_b of all pairs of contributors (user_a < user_b) in each group.

    A group with more than ``most`` votes is cut into parts; each part meets the whole group in
    a task of its own.
    """
    sized = votes.join(votes.groupBy(*group).agg(F.ceil(F.count("*") / most).alias("_parts")), group)
    left = sized.select(*group, F.col("user_id").alias("user_a"), F.pmod(F.xxhash64("user_id"), "_parts").alias("_part"))
    right = sized.select(*group, F.col("user_id").alias("user_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    return left.join(right, [*group, "_part"]).where("user_a < user_b").select(*group, "user_a", "user_b")


def shared_errors(graded: DataFrame, busy: int = 200) -> DataFrame:
    """Pairs of contributors who gave the same wrong answer on a cell: on how many cells they did, and on how
    many both have a valid vote.

    ``graded`` are votes on decided cells (see ``grade_votes``). Cells with up to ``busy`` votes count all their
    pairs. On busier ones only pairs with a shared mistake are looked up, so the work
    does not grow with the square of a cell's votes.
    """
    valid = stored(graded.where("ans IS NOT NULL").select(*CELL, "user_id", "ans", "correct_ind"))
    pair = ["user_a", "user_b"]
    same = _pairs(valid.where("correct_ind = 0"), [*CELL, "ans"], busy).groupBy(*pair).agg(F.count("*").alias("same_error_cnt"))
    same = stored(same)
    votes = valid.select(*CELL, "user_id", F.count("*").over(Window.partitionBy(*CELL)).alias("_n"))
    # The votes on a cell lie together by now, so its pairs are made there without another shuffle.
    few, many = (votes.where(size).drop("_n") for size in (F.col("_n") <= busy, F.col("_n") > busy))
    met_on_few = few.withColumnRenamed("user_id", "user_a").join(few.withColumnRenamed("user_id", "user_b"), CELL).where("user_a < user_b")
    usual = met_on_few.groupBy(*pair).agg(F.count("*").alias("_both"))
    met = (
        same.select(*pair)
        .join(many.withColumnRenamed("user_id", "user_a"), "user_a")
        .join(many.withColumnRenamed("user_id", "user_b"), [*CELL, "user_b"])
        .groupBy(*pair).agg(F.count("*").alias("_both"))
    )
    both = usual.join(same, pair, "left_semi").union(met.select(*pair, "_both")).groupBy(*pair).agg(F.sum("_both").alias("both_cnt"))
    return same.join(both, pair).select(*pair, "same_error_cnt", "both_cnt")


def answers_needed(votes: DataFrame) -> DataFrame:
    """Per field and number ``n`` of votes: cells with that many, those that their first ``n`` votes decide, and those where
    this is also the decision of all their votes.

    Votes count in export order. Each one raises its answer's support; an answer leads alone from the
    vote that lifts it above all support so far until another draws level. A cell has one vote per
    contributor, and the windows over it pass rows on without holding them all in memory.
    """
    order = Window.partitionBy(*CELL).orderBy("txn_no")
    so_far, before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow), order.rowsBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy(*CELL, "ans").orderBy("txn_no")
    support, most = F.col("_support"), F.coalesce("_most", F.lit(0))
    lead = F.when(support >= most, F.struct((support > most).alias("alone"), "ans"))
    steps = (
        votes.select(*CELL, "txn_no", "ans")
        .repartition(*CELL)
        .withColumn("_support", F.when(F.col("ans").isNotNull(), F.row_number().over(same)))
        .withColumn("_most", F.max("_support").over(before))
        .withColumn("_lead", F.last(lead, ignorenulls=True).over(so_far))
        .withColumn("n", F.row_number().over(order).cast("long"))
        .withColumn("_winner", F.when(F.col("_lead.alone"), F.col("_lead.ans")))
    )
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    final = steps.withColumn("_final", F.last("_winner").over(everything))
    return final.groupBy("col", "n").agg(
        F.count("*").alias("cell_cnt"), F.count("_winner").alias("decided_cnt"), F.count_if(F.col("_winner") == F.col("_final")).alias("final_cnt")
    )
