"""Structured Streaming versions of the ingest, voting and activity jobs.

The transcription export is read as an append-only file stream. Each micro-batch
is cleaned with the same expressions as the batch job and written as its own
folder ``batch=<batch id>`` of the load table (accepted and rejected rows). Batch ids
and their input files are logged in the query's checkpoint before a batch runs,
so a restart replays an unfinished batch with the same id and the same rows, and
rewriting that folder makes the write exactly-once. No watermark is set: rows
with old submission times are never dropped.

Cell decisions and contributor activity depend on every answer at once
(contributor accuracy is global, and the rare-category check counts over all
submissions), so after each micro-batch the derived tables are recomputed from
the stored submissions and replaced. Once every row has arrived they equal the
batch results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdledger import schemas
from crowdledger.operators import ingest, reliability, validation, voting, work_patterns
from crowdledger.plans import pipeline
from crowdledger.sources import sinks


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream watches a folder or a glob. A single exported file becomes a
    glob that matches just that file (its last character as a one-letter class)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        is_file = fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
    except Exception:
        return path
    if is_file and path[-1].isalnum():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _source(spark: SparkSession, path: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TRANSCRIPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def _write_micro_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    pipeline.write_load(ingest.classify_rows(batch), root, f"{batch_id:012d}")


def stored_submissions(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.stored_submissions(spark, root)


def run_stream(
    spark: SparkSession,
    source_path: str,
    root: str,
    after_batch: Callable[[SparkSession], None] | None = None,
    files_per_batch: int | None = None,
    name: str = "ingest",
    refresh_every: int = 1,
) -> None:
    """Process every file that has arrived under ``source_path`` (available-now
    trigger) and stop; progress is kept in ``root/_checkpoints/<name>``.

    ``after_batch`` refreshes derived tables after every ``refresh_every``-th
    micro-batch and once more when the run ends, so a long stream of small batches
    need not recompute after each one while the final state is always current. A
    run that finds no new rows still refreshes, which repairs tables left stale by
    a stop between a batch's write and its refresh.
    """
    # Whether the derived tables are known to reflect every stored batch.
    state = {"fresh": False}

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_micro_batch(batch, batch_id, root)
        state["fresh"] = False
        if after_batch is not None and (batch_id + 1) % max(1, refresh_every) == 0:
            after_batch(batch.sparkSession)
            state["fresh"] = True

    query = (
        _source(spark, source_path, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if after_batch is not None and not state["fresh"]:
        after_batch(spark)


def stream_ingest(spark: SparkSession, source_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the export into the load table (submissions and quarantine); returns the
    stored submissions once every arrived row is processed."""
    run_stream(spark, source_path, root, files_per_batch=files_per_batch)
    return stored_submissions(spark, root)


def stream_consensus(
    spark: SparkSession,
    source_path: str,
    page_dim: DataFrame,
    root: str,
    files_per_batch: int | None = None,
    refresh_every: int = 1,
) -> DataFrame:
    """Keep the votes, user_info and cells tables current while the export streams
    in; returns the stored cells."""

    def revote(session: SparkSession) -> None:
        pipeline.publish_consensus(session, stored_submissions(session, root), page_dim, root)

    run_stream(
        spark, source_path, root, after_batch=revote, files_per_batch=files_per_batch, name="consensus",
        refresh_every=refresh_every,
    )
    return spark.read.schema(schemas.CELLS).parquet(f"{root}/cells")


def stream_user_activity(
    spark: SparkSession,
    source_path: str,
    page_dim: DataFrame,
    root: str,
    files_per_batch: int | None = None,
    refresh_every: int = 1,
) -> DataFrame:
    """Keep per-contributor activity counts current while the export streams in;
    returns the stored table."""
    path = f"{root}/user_activity"

    def recount(session: SparkSession) -> None:
        voters = voting.voter_table(validation.validate(stored_submissions(session, root), page_dim))
        activity = reliability.user_activity_from_voters(voters, voting.votes_from_voters(voters))
        activity.write.mode("overwrite").parquet(path)

    run_stream(
        spark, source_path, root, after_batch=recount, files_per_batch=files_per_batch, name="activity",
        refresh_every=refresh_every,
    )
    return spark.read.parquet(path).select(
        "user_id", "input_cnt", "valid_input_cnt", "odd_input_cnt"
    ).withColumn("input_cnt", F.col("input_cnt").cast("long"))


def stream_unusable_runs(
    spark: SparkSession, source_path: str, root: str, files_per_batch: int | None = None, min_run: int = 10
) -> DataFrame:
    """Take in what has arrived of the export, then list each contributor's series of at least ``min_run`` unusable
    answers over all stored rows; returns the stored list.

    A late row can split or join series that were found before, so they are looked for once per
    run of the stream, after its last micro-batch.
    """
    submissions = stream_ingest(spark, source_path, root, files_per_batch)
    return sinks.publish_table(work_patterns.unusable_runs(submissions, min_run), f"{root}/unusable_runs")
