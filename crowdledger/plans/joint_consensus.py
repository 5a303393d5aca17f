"""Answers and contributor accuracy estimated together, each from the other in turn."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdledger.operators.voting import tally_answers
from crowdledger.schemas import CELL
from crowdledger.stage_tables import stored

# Probabilities closer than this are a tie.
TIE = 1e-9


@dataclass
class JointConsensus:
    cells: DataFrame
    accuracy: DataFrame


def _probabilities(contested: DataFrame, accuracy: DataFrame) -> DataFrame:
    """``contested`` votes with ``p``, their answer's probability given the contributors' accuracies.

    Products are sums of logarithms, so a cell may have any number of votes. What all answers of a
    cell have in common cancels out, which leaves each answer the odds of its own votes.
    """
    answer, cell = Window.partitionBy(*CELL, "ans"), Window.partitionBy(*CELL)
    odds = F.log("accuracy") - F.log(1 - F.col("accuracy")) + F.log(F.col("answer_cnt") - 1)
    return (
        contested.drop("p").join(accuracy.select("user_id", "accuracy"), "user_id")
        .withColumn("_odds", odds)
        .repartition(*CELL)  # One shuffle serves the windows over answers and those over cells.
        .withColumn("_odds", F.sum("_odds").over(answer))
        .withColumn("_odds", F.exp(F.col("_odds") - F.max("_odds").over(cell)))
        .withColumn("p", F.col("_odds") / F.sum(F.col("_odds") / F.col("cnt")).over(cell))
        .drop("_odds", "accuracy")
    )


def joint_consensus(votes: DataFrame, rounds: int = 10) -> JointConsensus:
    """Per cell with a valid vote its most probable answer (NULL on a tie), and per contributor their accuracy.

    An answer starts with its share of the cell's votes. Each round takes a contributor's accuracy from the
    probabilities of the answers they gave, then the probabilities from the accuracies. Cells
    whose votes all agree keep probability 1. They are counted once, and only the others are read again each round.
    """
    cell = Window.partitionBy(*CELL)
    tally = (
        tally_answers(votes)
        .withColumn("answer_cnt", F.count("*").over(cell))
        .withColumn("vote_cnt", F.sum("cnt").over(cell))
        .withColumn("p", F.col("cnt") / F.col("vote_cnt"))
    )
    marked = stored(votes.select(*CELL, "user_id", "ans").join(tally, [*CELL, "ans"]))
    people = stored(marked.groupBy("user_id").agg(F.count("*").alias("_votes"), F.count_if(F.col("answer_cnt") == 1).alias("_agreed")))
    contested = marked.where("answer_cnt > 1")
    current, accuracy = contested, people
    for _ in range(rounds):
        sums = current.groupBy("user_id").agg(F.sum("p").alias("_p"))
        rate = (1 + F.col("_agreed") + F.coalesce("_p", F.lit(0.0))) / (2 + F.col("_votes"))
        accuracy = stored(people.join(sums, "user_id", "left").select("user_id", rate.alias("accuracy"), F.col("_votes").alias("vote_cnt")))
        current = _probabilities(contested, accuracy)
    # Votes of unanimous cells have p = 1 from the start.
    whole = current.unionByName(marked.where("answer_cnt = 1")).withColumn("_best", F.max("p").over(cell))
    best = F.when(F.col("p") >= F.col("_best") - TIE, F.col("ans"))
    cells = whole.groupBy(*CELL).agg(
        F.min(best).alias("_a"), F.max(best).alias("_b"), F.max("p").alias("probability"),
        F.max("answer_cnt").alias("answer_cnt"), F.max("vote_cnt").alias("vote_cnt"),
    )
    answer = F.when(F.col("_a") == F.col("_b"), F.col("_a"))
    return JointConsensus(cells.select(*CELL, answer.alias("ans"), "probability", "answer_cnt", "vote_cnt"), accuracy)
