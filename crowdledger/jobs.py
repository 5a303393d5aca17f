"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as Parquet: ``transcriptions.parquet``,
``transcriptions_late.parquet``, ``page_catalog.parquet``, ``catalog_documents.parquet``
(the catalog as JSON texts) and ``export_files.parquet`` (exports as CSV texts). Jobs that publish
tables or files write under ``<output root>/<job name>/`` (see
``crowdledger.session.output_root``), replacing what an earlier run left there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from crowdledger.operators import (
    agreement,
    dimensions,
    ingest,
    ledger,
    reliability,
    reports,
    suspicions,
    tiebreak,
    validation,
    voting,
    work_patterns,
)
from crowdledger.plans import pipeline, republish
from crowdledger.plans.consensus import ConsensusResult, consensus
from crowdledger.plans.joint_consensus import joint_consensus as estimate_jointly
from crowdledger.session import output_root
from crowdledger.sources import sinks, tables
from crowdledger.stage_tables import stored

TRANSCRIPTIONS = "transcriptions.parquet"
TRANSCRIPTIONS_LATE = "transcriptions_late.parquet"
PAGE_CATALOG = "page_catalog.parquet"
CATALOG_DOCUMENTS = "catalog_documents.parquet"
EXPORT_FILES = "export_files.parquet"


# ---------------------------------------------------------------- inputs


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}"


def _raw(spark: SparkSession, data_dir: str, spread_rows: bool = True) -> DataFrame:
    return tables.read_transcriptions(spark, _path(data_dir, TRANSCRIPTIONS), spread_rows=spread_rows)


def _late_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_transcriptions(spark, _path(data_dir, TRANSCRIPTIONS_LATE))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_page_catalog_table(spark, _path(data_dir, PAGE_CATALOG))


def _submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned submissions as a stage table: validation reads them in several
    branches, and the stored copy keeps cleaning to one pass."""
    return stored(ingest.clean_submissions(_raw(spark, data_dir)))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned submissions as a lazy plan, for jobs that read them once."""
    return ingest.clean_submissions(_raw(spark, data_dir))


def _page_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(dimensions.build_pages(_catalog(spark, data_dir)))


def _context(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.attach_page_context(_submissions(spark, data_dir), _page_dim(spark, data_dir))


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate(_submissions(spark, data_dir), _page_dim(spark, data_dir))


def _v4(spark: SparkSession, data_dir: str) -> ConsensusResult:
    return consensus(_submissions(spark, data_dir), _page_dim(spark, data_dir), profile="v4")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    page_dim = _page_dim(spark, data_dir)
    cells = consensus(_submissions(spark, data_dir), page_dim, profile="v4").cells
    return ledger.build_ledger(ledger.build_records(cells), page_dim)


def _root(spark: SparkSession, job: str, data_dir: str) -> str:
    """The job's output folder, separate per input folder so runs over different
    inputs never share stored tables or stream progress."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


# ---------------------------------------------------------------- raw reads and ingest


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_submissions(_raw(spark, data_dir, spread_rows=False))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quarantine_rows(_raw(spark, data_dir, spread_rows=False))


def quarantine_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports' good records and list the broken ones."""
    files = spark.read.parquet(_path(data_dir, EXPORT_FILES))
    return pipeline.load_csv_files(spark, files, _root(spark, "quarantine_csv_records", data_dir))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_catalog(_catalog(spark, data_dir))


def read_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.catalog_listings(spark.read.parquet(_path(data_dir, CATALOG_DOCUMENTS)))


def normalize_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.normalize_answers(_raw(spark, data_dir))


def stamp_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.stamp_times(_raw(spark, data_dir))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.field_answers(_cleaned(spark, data_dir), (2,))


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.field_answers(_cleaned(spark, data_dir), (3,))


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.field_answers(_cleaned(spark, data_dir), (4,))


def mask_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.field_answers(_cleaned(spark, data_dir), (5,))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.field_answers(_cleaned(spark, data_dir), (6, 7))


def clean_cash_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.field_answers(_cleaned(spark, data_dir), (8,))


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.field_answers(_cleaned(spark, data_dir), (9,))


def dense_submission_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dense_submission_numbers(_cleaned(spark, data_dir))


def distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.distinct_cells(_cleaned(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dataset_summary(_cleaned(spark, data_dir))


def dataset_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dataset_summary_approx(_cleaned(spark, data_dir))


def ingest_transcriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export into the stored submissions table and quarantine."""
    return pipeline.ingest_transcriptions(
        spark, _raw(spark, data_dir, spread_rows=False), _root(spark, "ingest_transcriptions", data_dir)
    )


def merge_late_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, then upsert the later export into it."""
    root = _root(spark, "merge_late_export", data_dir)
    pipeline.ingest_transcriptions(spark, _raw(spark, data_dir, spread_rows=False), root)
    return pipeline.merge_late_export(spark, _late_raw(spark, data_dir), root)


# ---------------------------------------------------------------- catalog


def extract_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.extract_accounts(_catalog(spark, data_dir)).select(
        "id", "file_norm", "term", "position1", "position2", "account1", "account2"
    )


def extract_page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.extract_page_categories(_catalog(spark, data_dir))


def extract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.extract_periods(_catalog(spark, data_dir))


def build_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.build_candidates(_catalog(spark, data_dir))


def build_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page_dim(spark, data_dir)


def ingest_page_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export the page dimension and candidate list."""
    return pipeline.ingest_page_catalog(spark, _catalog(spark, data_dir), _root(spark, "ingest_page_catalog", data_dir)).page_dim


def refresh_page_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the page catalog, then replace it by the newer download and list the changes."""
    root = _root(spark, "refresh_page_catalog", data_dir)
    pipeline.refresh_page_catalog(spark, _catalog(spark, data_dir), root)
    return pipeline.refresh_page_catalog(spark, read_catalog_json(spark, data_dir), root)


# ---------------------------------------------------------------- validation


def attach_page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return _context(spark, data_dir).select("txn_no", "page", "col", "ans", "from_txndt", "to_txndt", "txn_code_c")


def check_page_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_page_category(_context(spark, data_dir)).select("txn_no", "col", "ans", "ans1", "txn_code_c")


def suppress_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validated(spark, data_dir)


def check_date_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_date_in_period(_context(spark, data_dir))


def pages_to_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose dates fail the period check; also exported as CSV in page order."""
    pages = validation.pages_to_recheck(validation.check_date_in_period(_context(spark, data_dir)))
    sinks.export_csv(pages, f"{_root(spark, 'pages_to_recheck', data_dir)}/exports/pages_to_recheck", order_by=["page"])
    return pages


def audit_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.audit_category_changes(validation.check_page_category(_context(spark, data_dir)))


# ---------------------------------------------------------------- voting stages (profile v4)


def latest_valid_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.latest_valid_votes(_validated(spark, data_dir))


def latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.latest_submissions(_validated(spark, data_dir))


def effective_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.effective_votes(_validated(spark, data_dir))


def tally_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.tally_answers(voting.effective_votes(_validated(spark, data_dir)))


def require_quorum(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.require_quorum(tally_answers(spark, data_dir), min_votes=2)


def plurality_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    votes = voting.effective_votes(_validated(spark, data_dir))
    return voting.plurality_winners(voting.cell_summary(voting.answer_tally(votes)))


def grade_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _v4(spark, data_dir)
    return voting.grade_votes(res.decided_votes)


def plurality_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    votes = voting.effective_votes(_validated(spark, data_dir))
    return voting.plurality_confidence(voting.cell_summary(voting.answer_tally(votes)))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    voters = voting.voter_table(_validated(spark, data_dir))
    return reliability.user_activity_from_voters(voters, voting.votes_from_voters(voters))


def user_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _v4(spark, data_dir)
    return res.user_info.select(
        "user_id", "input_cnt", "valid_input_cnt", "correct_cnt", "odd_input_cnt", "correct_rate"
    )


def rank_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _v4(spark, data_dir).user_info.select("user_id", "correct_rate", "rank", "score")


def user_work_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.user_work_time(_validated(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contributor table, stored as the user_info table."""
    path = f"{_root(spark, 'user_profiles', data_dir)}/user_info"
    return sinks.publish_table(_v4(spark, data_dir).user_info, path)


def undecided_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _v4(spark, data_dir)
    return tiebreak.undecided_votes(res.decided_votes).select(
        "page", "row", "col", "user_id", "ans", "txn_no"
    )


def weight_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _v4(spark, data_dir)
    return tiebreak.weight_votes(tiebreak.undecided_votes(res.decided_votes), res.user_info)


def score_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _v4(spark, data_dir).scores


def score_answers_ln(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _v4(spark, data_dir)
    weighted = tiebreak.weight_votes(tiebreak.undecided_votes(res.decided_votes), res.user_info)
    return tiebreak.score_answers(weighted, log="ln")


def weighted_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiebreak.weighted_winners(_v4(spark, data_dir).scores)


def threshold_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiebreak.threshold_winners(_v4(spark, data_dir).scores, min_rate=0.8)


def resolve_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _v4(spark, data_dir).cells


def shared_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return agreement.shared_errors(grade_votes(spark, data_dir))


def field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return agreement.field_agreement(effective_votes(spark, data_dir))


def answers_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    return agreement.answers_needed(effective_votes(spark, data_dir))


def contributor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_patterns.contributor_sessions(_cleaned(spark, data_dir))


def joint_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers weighted by accuracies that are estimated with them; the accuracies are stored."""
    result = estimate_jointly(effective_votes(spark, data_dir))
    sinks.publish_table(result.accuracy, f"{_root(spark, 'joint_consensus', data_dir)}/contributor_accuracy")
    return result.cells


# ---------------------------------------------------------------- voting jobs


def consensus_v4(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical voting job; stores votes, user_info and cells and exports
    them with the re-entry queue and the decision histogram."""
    root = _root(spark, "consensus_v4", data_dir)
    return pipeline.publish_consensus(spark, _submissions(spark, data_dir), _page_dim(spark, data_dir), root).cells


def consensus_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    return consensus(_cleaned(spark, data_dir), profile="v3").cells


def consensus_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    return consensus(_cleaned(spark, data_dir), profile="v2").cells


def consensus_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    return consensus(_cleaned(spark, data_dir), profile="v1").cells


def revote_after_late_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-decide every cell over the export merged with the later export."""
    root = _root(spark, "revote_after_late_export", data_dir)
    pipeline.ingest_transcriptions(spark, _raw(spark, data_dir, spread_rows=False), root)
    merged = pipeline.merge_late_export(spark, _late_raw(spark, data_dir), root)
    return pipeline.publish_consensus(spark, merged, _page_dim(spark, data_dir), root).cells


# ---------------------------------------------------------------- ledger


def pivot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.pivot_cells(_v4(spark, data_dir).cells)


def type_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.type_records(ledger.pivot_cells(_v4(spark, data_dir).cells)).select(*ledger.RECORD_COLUMNS)


def record_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.build_records(_v4(spark, data_dir).cells, mode="intended")


def record_confidence_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records scored the way the historical ledger published its confidences."""
    return ledger.build_records(_v4(spark, data_dir).cells, mode="legacy")


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger, also stored with its records table."""
    page_dim = _page_dim(spark, data_dir)
    cells = consensus(_submissions(spark, data_dir), page_dim).cells
    return pipeline.publish_ledger(spark, cells, page_dim, _root(spark, "build_ledger", data_dir))


def transcriptions_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline from raw export and catalog to the published ledger."""
    return pipeline.transcriptions_to_ledger(
        spark, _path(data_dir, TRANSCRIPTIONS), _path(data_dir, PAGE_CATALOG), _root(spark, "transcriptions_to_ledger", data_dir)
    )


def republish_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger, then again with the later export, the CSV exports and the newer catalog; returns
    the corrections."""
    root = _root(spark, "republish_ledger", data_dir)
    first = pipeline.ingest_transcriptions(spark, _raw(spark, data_dir, spread_rows=False), root)
    republish.republish(spark, first, _catalog(spark, data_dir), root)
    pipeline.merge_late_export(spark, _late_raw(spark, data_dir), root)
    merged = republish.add_csv_files(spark, spark.read.parquet(_path(data_dir, EXPORT_FILES)), root)
    return republish.republish(spark, merged, read_catalog_json(spark, data_dir).where("id IS NOT NULL"), root)


def export_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger's 14-column text export, written as one CSV."""
    return sinks.export_ledger(_ledger(spark, data_dir), f"{_root(spark, 'export_ledger_csv', data_dir)}/ledger_csv")


def read_ledger_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger export, then read it back into typed rows."""
    path = f"{_root(spark, 'read_ledger_export', data_dir)}/ledger_csv"
    sinks.export_ledger(_ledger(spark, data_dir), path)
    return sinks.read_ledger_export(spark, path)


def export_votes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The v4 votes as exported, written as one CSV ordered by cell and contributor."""
    rows = pipeline.votes_export_rows(_v4(spark, data_dir).votes)
    sinks.export_csv(
        rows, f"{_root(spark, 'export_votes_csv', data_dir)}/votes", order_by=["page", "row", "col", "user_id"]
    )
    return rows


# ---------------------------------------------------------------- reports


def reentry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecided cells; also exported as CSV."""
    queue = reports.reentry_queue(_v4(spark, data_dir).cells)
    sinks.export_csv(queue, f"{_root(spark, 'reentry_queue', data_dir)}/reentry_queue", order_by=["page", "row", "col"])
    return queue


def decision_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per decision type; also exported as CSV."""
    hist = reports.decision_histogram(_v4(spark, data_dir).cells)
    sinks.export_csv(hist, f"{_root(spark, 'decision_histogram', data_dir)}/decision_histogram")
    return hist


def page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.page_progress(_v4(spark, data_dir).cells)


def candidate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _catalog(spark, data_dir)
    page_dim, candidates = dimensions.build_page_dimension(catalog)
    cells = consensus(_submissions(spark, data_dir), page_dim).cells
    built = ledger.build_ledger(ledger.build_records(cells), page_dim)
    return reports.candidate_totals(built, candidates)


def candidate_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.candidate_balances(_ledger(spark, data_dir))


def donors_across_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.donors_across_candidates(_ledger(spark, data_dir))


def payments_to_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspicions.payments_to_donors(_ledger(spark, data_dir))


def contradicted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspicions.contradicted_names(_ledger(spark, data_dir))


def fixed_amount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _catalog(spark, data_dir)
    page_dim, candidates = dimensions.build_page_dimension(catalog)
    cells = consensus(_submissions(spark, data_dir), page_dim).cells
    built = ledger.build_ledger(ledger.build_records(cells), page_dim)
    return reports.fixed_amount_report(built, candidates)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_statements(_ledger(spark, data_dir), _catalog(spark, data_dir))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_records(_ledger(spark, data_dir), _catalog(spark, data_dir))


def account_statements_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements over the pipeline's ledger, one CSV file per account, with the
    orphan transactions exported separately."""
    root = _root(spark, "account_statements_export", data_dir)
    built = pipeline.transcriptions_to_ledger(
        spark, _path(data_dir, TRANSCRIPTIONS), _path(data_dir, PAGE_CATALOG), root
    )
    catalog = _catalog(spark, data_dir)
    statements = reports.account_statements(built, catalog)
    sinks.export_accounts(statements, f"{root}/exports/accounts")
    sinks.export_csv(reports.orphan_records(built, catalog), f"{root}/exports/orphan_records", order_by=["page", "row"])
    return statements


# ---------------------------------------------------------------- streaming


def stream_ingest_transcriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    from crowdledger.streaming import jobs as streaming_jobs

    return streaming_jobs.stream_ingest(
        spark, _path(data_dir, TRANSCRIPTIONS), _root(spark, "stream_ingest_transcriptions", data_dir)
    )


def stream_cell_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    from crowdledger.streaming import jobs as streaming_jobs

    return streaming_jobs.stream_consensus(
        spark, _path(data_dir, TRANSCRIPTIONS), _page_dim(spark, data_dir), _root(spark, "stream_cell_consensus", data_dir)
    )


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    from crowdledger.streaming import jobs as streaming_jobs

    return streaming_jobs.stream_user_activity(
        spark, _path(data_dir, TRANSCRIPTIONS), _page_dim(spark, data_dir), _root(spark, "stream_user_activity", data_dir)
    )


def stream_bad_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    from crowdledger.streaming import jobs as streaming_jobs

    return streaming_jobs.stream_unusable_runs(
        spark, _path(data_dir, TRANSCRIPTIONS), _root(spark, "stream_bad_runs", data_dir)
    )
