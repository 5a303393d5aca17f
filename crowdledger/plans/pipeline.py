"""End-to-end jobs that publish stage tables and exports under one root folder.

Layout under ``root``::

    page_dim/, candidates/                  catalog dimensions
    loads/batch=<name>/outcome=accepted/    cleaned submissions, one folder per load
    loads/batch=<name>/outcome=rejected/    rejected raw rows, kept apart (quarantine)
    votes/, user_info/, cells/              voting job outputs
    records/, ledger/                       ledger stages
    csv_records/outcome=<...>/              records of CSV exports, broken ones apart
    catalog/version=<n>/                    catalog listing, page_dim and candidates as one set
    exports/<name>/                         CSV exports with headers

Every stage replaces its own output and the next stage reads the stored copy, so a
run that stops part-way and starts again, or runs twice, leaves the same state as
one clean run. A load reads its export once and writes accepted and rejected rows
in the same job, to the two outcome folders. Loads are idempotent per batch
name: writing a batch replaces only that batch's folders (dynamic partition
overwrite), and a merged batch holds only rows whose ``seq`` no other batch
holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crowdledger import schemas
from crowdledger.functions.cleaning import INVALID_MARKER
from crowdledger.operators import dimensions, ingest, ledger, reports
from crowdledger.plans.consensus import consensus
from crowdledger.session import session_setting, single_use_shuffles
from crowdledger.sources import sinks, tables
from crowdledger.sources.csv_records import FIELDS, RECORDS, split_records
from crowdledger.stage_tables import TableSet, passing_tables, stored

BASE_BATCH = "base"


def write_batch(df: DataFrame, path: str, batch: str, replace_table: bool = False, by: list[str] | None = None) -> None:
    """Write ``df`` as batch ``batch`` of the table at ``path`` (further split into
    folders by the ``by`` columns): replacing only that batch, or with
    ``replace_table`` the whole table."""
    # A task keeps a file open per folder, instead of sorting all its rows by folder first.
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "8"), single_use_shuffles(df.sparkSession):
        (
            df.withColumn("batch", F.lit(batch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if replace_table else "dynamic")
            .partitionBy("batch", *(by or []))
            .parquet(path)
        )


def read_batches(spark: SparkSession, path: str, schema: StructType, exclude: str | None = None) -> DataFrame:
    """All rows of a batch-partitioned table, optionally without one batch."""
    with_batch = StructType(list(schema.fields) + [StructField("batch", StringType())])
    df = spark.read.schema(with_batch).parquet(path)
    if exclude is not None:
        df = df.where(F.col("batch") != exclude)
    return df.drop("batch")


def loads_schema() -> StructType:
    """Columns of the load table (without its batch folder column)."""
    text = [StructField(f"raw_{c}", StringType()) for c in ingest.RAW_KEY_COLUMNS]
    return StructType(list(schemas.SUBMISSIONS.fields) + text + [StructField("outcome", StringType())])


def write_load(classified: DataFrame, root: str, batch: str, replace_table: bool = False) -> None:
    """Store ``ingest.classify_rows`` output as batch ``batch`` of the load table."""
    write_batch(classified, f"{root}/loads", batch, replace_table=replace_table, by=["outcome"])


def stored_loads(spark: SparkSession, root: str, exclude: str | None = None) -> DataFrame:
    return read_batches(spark, f"{root}/loads", loads_schema(), exclude=exclude)


def stored_submissions(spark: SparkSession, root: str, exclude: str | None = None) -> DataFrame:
    """The submissions table: accepted rows of every load (folder-pruned read)."""
    return ingest.accepted_of(stored_loads(spark, root, exclude))


def stored_quarantine(spark: SparkSession, root: str, exclude: str | None = None) -> DataFrame:
    """The quarantine table: rejected rows of every load, values as stored."""
    return ingest.rejected_of(stored_loads(spark, root, exclude))


@dataclass
class CatalogTables:
    page_dim: DataFrame
    candidates: DataFrame


def ingest_page_catalog(spark: SparkSession, catalog: DataFrame, root: str) -> CatalogTables:
    """Build, store and export the page dimension and the candidate list."""
    page_dim, candidates = dimensions.build_page_dimension(catalog)
    candidates = sinks.publish_table(candidates, f"{root}/candidates")
    page_dim = sinks.publish_table(page_dim, f"{root}/page_dim")
    sinks.export_csv(page_dim, f"{root}/exports/page_dim", order_by=["page_no"])
    sinks.export_csv(candidates, f"{root}/exports/candidates", order_by=["candidate_no"])
    return CatalogTables(page_dim, candidates)


def ingest_transcriptions(spark: SparkSession, raw: DataFrame, root: str, batch: str = BASE_BATCH) -> DataFrame:
    """Clean a raw export into the submissions table, replacing any earlier one, and
    set its malformed rows aside in the quarantine; returns the stored
    submissions. One scan of the export feeds both. The rows form batch
    ``batch`` for later merges."""
    write_load(ingest.classify_rows(tables.spread(raw, key="seq")), root, batch, replace_table=True)
    return stored_submissions(spark, root)


def load_csv_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Split CSV exports (file_no, body) into records and store those that can be loaded apart from the broken
    ones, in one pass; returns the broken ones with their place and text."""
    records = split_records(files)
    good = (F.col("field_cnt") == len(FIELDS)) & ingest.accepted_condition()
    rows = records.select(
        "file_no", "record_no", "field_cnt",
        F.when(~good, F.col("text")).alias("text"),
        *[F.when(good, F.col(c)).alias(c) for c in FIELDS],
        F.when(good, ingest.ACCEPTED).otherwise(ingest.REJECTED).alias("outcome"),
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/csv_records")
    return stored_csv_records(spark, root).where(F.col("outcome") == ingest.REJECTED).select("file_no", "record_no", "field_cnt", "text")


def stored_csv_records(spark: SparkSession, root: str) -> DataFrame:
    """Records stored by ``load_csv_files``, with their ``outcome``."""
    return spark.read.schema(f"{RECORDS}, outcome string").parquet(f"{root}/csv_records")


def refresh_page_catalog(spark: SparkSession, listing: DataFrame, root: str) -> DataFrame:
    """Replace the stored catalog by a newer ``listing`` and return the pages that this adds, removes or changes.

    The listing, its page dimension and its candidates are stored as one set (``<root>/catalog``), so a
    stop never leaves one of them new and another old. The first listing adds all its pages.
    """
    stored_set = TableSet(spark, f"{root}/catalog")
    newer = stored(tables.read_catalog(listing.where("id IS NOT NULL")))
    older = stored_set.read("listing") if stored_set.version else newer.limit(0)
    changes = stored(dimensions.compare_catalogs(older, newer))
    page_dim, candidates = dimensions.build_page_dimension(newer)
    stored_set.replace({"listing": newer, "page_dim": page_dim, "candidates": candidates})
    return changes


def merge_late_export(spark: SparkSession, late_raw: DataFrame, root: str, batch: str | None = None) -> DataFrame:
    """Upsert a later export into the stored submissions.

    A row of the later export is new only when no other batch holds its ``seq``,
    loaded or quarantined; rows repeated inside it count once (should two rows
    share a ``seq`` but differ, the smallest by content is kept, so the result
    never depends on task order). The batch is written whole, so merging the same
    export again, or after a stop part-way, gives the same table.
    """
    content = [c for c in late_raw.columns if c != "seq"]
    if batch is None:
        # Named by its rows: another export never replaces this one.
        rows = late_raw.distinct().agg(F.count("*"), F.bit_xor(F.xxhash64(*late_raw.columns))).first()
        batch = f"late-{rows[0]}-{(rows[1] or 0) & (1 << 64) - 1:016x}"
    once = late_raw.groupBy("seq").agg(F.min(F.struct(*content)).alias("_row")).select("seq", "_row.*")
    known = stored_loads(spark, root, exclude=batch).select(F.col("txn_no").alias("seq"))
    new = once.join(known, "seq", "left_anti")
    write_load(ingest.classify_rows(new), root, batch)
    return stored_submissions(spark, root)


def votes_export_rows(votes: DataFrame) -> DataFrame:
    """Votes as exported: the invalid marker for an invalid answer, and time as
    ``YYYY-MM-DD HH:MM:SS``; the unmasked ``original_ans`` is left out."""
    return votes.select(
        "page", "row", "col", "user_id",
        F.coalesce(F.col("ans"), F.lit(INVALID_MARKER)).alias("ans"),
        "txn_no",
        F.date_format("time", "yyyy-MM-dd HH:mm:ss").alias("time"),
    )


@dataclass
class PublishedConsensus:
    votes: DataFrame
    user_info: DataFrame
    cells: DataFrame


def publish_consensus(
    spark: SparkSession,
    submissions: DataFrame,
    page_dim: DataFrame | None,
    root: str,
    profile: str = "v4",
) -> PublishedConsensus:
    """Run the voting job, replace the votes, user_info and cells tables, and
    export cells, votes, contributors, the re-entry queue and the histogram."""
    with passing_tables(spark):
        found = consensus(submissions, page_dim, profile=profile)
        result = PublishedConsensus(
            votes=sinks.publish_table(found.votes, f"{root}/votes"),
            user_info=sinks.publish_table(found.user_info, f"{root}/user_info"),
            cells=sinks.publish_table(found.cells, f"{root}/cells"),
        )
    exports = f"{root}/exports"
    sinks.export_csv(result.cells, f"{exports}/cells", single_file=False)
    sinks.export_csv(votes_export_rows(result.votes), f"{exports}/votes", single_file=False)
    sinks.export_csv(result.user_info, f"{exports}/user_info", order_by=["rank", "user_id"])
    sinks.export_csv(reports.reentry_queue(result.cells), f"{exports}/reentry_queue", order_by=["page", "row", "col"])
    sinks.export_csv(reports.decision_histogram(result.cells), f"{exports}/decision_histogram")
    return result


def publish_ledger(spark: SparkSession, cells: DataFrame, page_dim: DataFrame, root: str) -> DataFrame:
    """Build and store the records and ledger tables and export the ledger CSV."""
    records = sinks.publish_table(ledger.build_records(cells), f"{root}/records", sort_within=["page", "row"])
    with passing_tables(spark):
        built = sinks.publish_table(ledger.build_ledger(records, page_dim), f"{root}/ledger", sort_within=["page", "row"])
    sinks.export_ledger(built, f"{root}/exports/ledger")
    return built


def transcriptions_to_ledger(
    spark: SparkSession, transcriptions_path: str, catalog_path: str, root: str
) -> DataFrame:
    """The whole pipeline: catalog, submissions, voting, records and ledger."""
    catalog = tables.read_page_catalog_table(spark, catalog_path)
    dims = ingest_page_catalog(spark, catalog, root)
    raw = tables.read_transcriptions(spark, transcriptions_path, spread_rows=False)
    submissions = ingest_transcriptions(spark, raw, root)
    result = publish_consensus(spark, submissions, dims.page_dim, root)
    return publish_ledger(spark, result.cells, dims.page_dim, root)
