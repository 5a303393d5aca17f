"""How contributors work: their sittings, and long series of unusable answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdledger.operators.numbering import running_max_by_key
from crowdledger.stage_tables import stored


def contributor_sessions(submissions: DataFrame, gap: int = 30) -> DataFrame:
    """Each contributor's sittings: a submission more than ``gap`` minutes after the one before starts a new one.

    Submissions without a time take no part. Those within one slice of ``gap`` minutes always belong
    together, so they are added up per slice first. Only slices are then put in order, and a contributor has
    no more of them than the calendar has, however much they typed.
    """
    timed = submissions.where("time > TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    pages = stored(
        timed.groupBy("user_id", F.window("time", f"{gap} minutes")["start"].alias("_slice"), "page")
        .agg(F.count("*").alias("_n"), F.min("time").alias("_first"), F.max("time").alias("_last"))
    )
    slices = pages.groupBy("user_id", "_slice").agg(F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    in_turn = Window.partitionBy("user_id").orderBy("_slice")
    starts = F.col("_first") > F.lag("_last").over(in_turn) + F.expr(f"INTERVAL '{gap}' MINUTE")
    numbered = slices.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("long")).withColumn("session_no", F.sum("_starts").over(in_turn))
    numbered = stored(numbered.drop("_starts"))
    session = ["user_id", "session_no"]
    sessions = numbered.groupBy(*session).agg(F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"), F.sum("_n").alias("submission_cnt"))
    seen = pages.join(numbered.select(*session, "_slice"), ["user_id", "_slice"]).select(*session, "page").distinct()
    minutes = F.timestamp_diff("SECOND", "started_at", "ended_at") / F.lit(60.0)
    return sessions.join(seen.groupBy(*session).agg(F.count("*").alias("page_cnt")), session).select(
        *session, "started_at", "ended_at", minutes.alias("minutes"), "submission_cnt", "page_cnt"
    )


def unusable_runs(submissions: DataFrame, min_run: int = 10) -> DataFrame:
    """Unbroken series of at least ``min_run`` unusable (NULL) answers by one contributor, in export order.

    The answers of a series share the contributor's last usable answer before them. That is a running
    maximum over ranges of the export, so a contributor with most of the answers spreads over tasks.
    """
    answers = submissions.select("user_id", "txn_no", F.when(F.col("ans").isNotNull(), F.col("txn_no")).alias("_usable"))
    placed = running_max_by_key(answers, ["user_id"], "txn_no", "_usable", "_after")
    runs = placed.where("_usable IS NULL").groupBy("user_id", "_after").agg(
        F.min("txn_no").alias("first_txn_no"), F.max("txn_no").alias("last_txn_no"), F.count("*").alias("answer_cnt")
    )
    return runs.where(F.col("answer_cnt") >= min_run).drop("_after")
