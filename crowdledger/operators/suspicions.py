"""Ledger transactions that deserve a second look."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdledger.stage_tables import stored

PARTY = ["candidate_no", "user_nm", "id"]


def contradicted_names(ledger: DataFrame) -> DataFrame:
    """Transactions whose name is not the one that more than half of their business number's transactions carry.

    A business number has exactly eight digits. Names are counted per number before anything is
    compared, and only the rare names are then looked up, so a number with most of the ledger is no large group.
    """
    rows = stored(ledger.where(r"user_nm IS NOT NULL AND id RLIKE r'\A[0-9]{8}\z'").select("page", "row", "id", "user_nm"))
    names = rows.groupBy("id", "user_nm").agg(F.count("*").alias("_n"))
    usual = (
        names.groupBy("id")
        .agg(F.max(F.struct("_n", "user_nm")).alias("_top"), F.sum("_n").alias("row_cnt"))
        .where("2 * _top._n > row_cnt AND _top._n < row_cnt")
        .select("id", F.col("_top.user_nm").alias("usual_name"), F.col("_top._n").alias("usual_cnt"), "row_cnt")
    )
    rare = names.join(usual, "id").where("user_nm != usual_name").drop("_n")
    return rows.join(rare, ["id", "user_nm"]).select("page", "row", "id", "user_nm", "usual_name", "usual_cnt", "row_cnt")


def payments_to_donors(ledger: DataFrame) -> DataFrame:
    """Payments from a candidate's account to a party (name and id) that had given the candidate money by that day, with the
    latest of these donations, their number and their sum.

    A transaction that is both a payment and a donation is no earlier donation of its own. Undated
    transactions and those without a name or candidate take no part; a missing id counts as a blank one.

    Donations are added up per party and day, and running figures go over days. A party that has
    most of the ledger thus has no more rows to put in order than the calendar has days.
    """
    rows = stored(
        ledger.where("candidate_no IS NOT NULL AND user_nm IS NOT NULL AND txn_dt != DATE'1970-01-01' AND (pay_money > 0 OR receive_money > 0)")
        .select("page", "row", "candidate_no", "user_nm", F.coalesce("id", F.lit("")).alias("id"), "txn_dt", "pay_money",
                F.when(F.col("receive_money") > 0, F.col("receive_money").cast("decimal(38,0)")).alias("_given"))
    )
    day = [*PARTY, "txn_dt"]
    gift = F.when(F.col("_given").isNotNull(), F.struct("txn_dt", "page", "row", (F.coalesce("pay_money", F.lit(0)) > 0).alias("paid")))
    days = rows.groupBy(*day).agg(F.count("_given").alias("_n"), F.sum("_given").alias("_sum"), F.max(gift).alias("_last"))
    # A day's last donation that is a payment too needs the one before it.
    own_last = days.where("_last.paid").select(*day, "_last")
    second = rows.where("_given IS NOT NULL").join(own_last, day).where("page != _last.page OR row != _last.row").groupBy(*day).agg(F.max(gift).alias("_second"))
    so_far = Window.partitionBy(*PARTY).orderBy("txn_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*PARTY).orderBy("txn_dt").rowsBetween(Window.unboundedPreceding, -1)
    running = days.join(second, day, "left").select(
        *day,
        F.sum("_n").over(so_far).alias("_n"),
        F.sum("_sum").over(so_far).cast("decimal(38,0)").alias("_sum"),
        F.max("_last").over(so_far).alias("_last"),
        F.coalesce("_second", F.max("_last").over(before)).alias("_other"),
    )
    own = F.col("_given").isNotNull()
    is_last = own & (F.col("page") == F.col("_last.page")) & (F.col("row") == F.col("_last.row"))
    found = rows.where("pay_money > 0").join(running, day).withColumn("_gift", F.when(is_last, F.col("_other")).otherwise(F.col("_last")))
    return found.where("_gift IS NOT NULL").select(
        "page", "row", *PARTY, F.col("txn_dt").alias("paid_on"), "pay_money",
        F.col("_gift.txn_dt").alias("donated_on"), F.col("_gift.page").alias("donation_page"), F.col("_gift.row").alias("donation_row"),
        (F.col("_n") - own.cast("long")).alias("donation_cnt"),
        (F.col("_sum") - F.coalesce("_given", F.lit(0))).cast("decimal(38,0)").alias("donated_total"),
    )
