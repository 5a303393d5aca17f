"""Values at the edges of what the cleaning rules accept."""

from pyspark.sql import functions as F

from crowdledger.functions.cleaning import clean_date
from crowdledger.functions.dates import epoch_text_to_time, roc_period_bound
from crowdledger.operators.ingest import accepted_rows
from crowdledger.operators.tiebreak import threshold_winners


def test_long_digit_runs_are_accepted(spark):
    rows = [(1, "0000000000000000000012", "2", "3", "x", "1000000000000000001", "0000000000000000000001"), (2, "1a", "2", "3", "x", "1", "")]
    raw = spark.createDataFrame(rows, "seq long, page string, row string, col string, ans string, user_id string, time string")
    assert [r.seq for r in accepted_rows(raw).collect()] == [1]


def test_padded_dates_and_late_times(spark):
    row = spark.range(1).select(
        clean_date(F.lit("0000000000101/2/29")).alias("day"), clean_date(F.lit("99999999999999999999/1/1")).alias("none"),
        roc_period_bound(F.lit("0000000000100/2/3")).cast("string").alias("bound"),
        epoch_text_to_time(F.lit("1400000000000")).isNotNull().alias("late"),
    ).first()
    assert (row.day, row.none, row.bound, row.late) == ("101/02/29", None, "2011-02-03", True)


def test_score_that_rounds_to_the_minimum_is_kept(spark):
    scores = spark.createDataFrame([(1, 1, 1, "a", 0.7999999999999999, 2)], "page long, row long, col long, ans string, guess_rate double, vote_cnt long")
    assert threshold_winners(scores).count() == 1
