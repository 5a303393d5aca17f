"""Page and candidate dimensions parsed from the catalog's compound titles.

Candidates are found set-wise instead of one lookup per page:

* a title with both a second name and a second office has the *full key*
  ``(account1, account2, term, position1, position2)``; any other matched title
  has the *short key* ``(account1, term, position1)``;
* a full-key title creates a candidate when it is the first title with that full
  key; a short-key title creates one when no title before it has the same short
  key (a full-key title creates a candidate carrying that short key too);
* candidates are numbered in the order of the titles that created them;
* a full-key title links to its own candidate; a short-key title links to the
  highest-numbered candidate with its short key created so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdledger.functions import titles
from crowdledger.operators.numbering import running_max_by_key, running_total
from crowdledger.sources.tables import first_listings

SHORT_KEY = ["account1", "term", "position1"]
FULL_KEY = ["account1", "account2", "term", "position1", "position2"]


def extract_accounts(catalog: DataFrame) -> DataFrame:
    """Per distinct id: the normalized account segment and its parsed fields."""
    first = first_listings(catalog)
    norm = titles.normalized_account(F.col("file"))
    with_norm = first.select("pos", "id", norm.alias("file_norm"))
    fields = titles.account_fields(F.col("file_norm"))
    return with_norm.select(
        "pos", "id", "file_norm",
        fields["term"].alias("term"),
        fields["position1"].alias("position1"),
        fields["position2"].alias("position2"),
        fields["account1"].alias("account1"),
        fields["account2"].alias("account2"),
    )


def extract_page_categories(catalog: DataFrame) -> DataFrame:
    """Per distinct id: the category from the second title segment."""
    return first_listings(catalog).select("id", titles.page_category(F.col("file")).alias("txn_code"))


def extract_periods(catalog: DataFrame) -> DataFrame:
    """Per distinct id: the reporting period from title segments three and four."""
    start, end = titles.period_bounds(F.col("file"))
    return first_listings(catalog).select("id", start.alias("from_txndt"), end.alias("to_txndt"))


def _titles_with_keys(accounts: DataFrame) -> DataFrame:
    full = F.col("account2").isNotNull() & F.col("position2").isNotNull()
    return accounts.where(F.col("term").isNotNull()).withColumn("_full", full)


def _creators(keyed: DataFrame) -> DataFrame:
    """Matched titles with ``_creates``: whether the title creates a candidate.

    The first title of each key comes from a ``min(pos)`` aggregation (partial
    before the shuffle) joined back, so a key with many titles is not one task.
    Full keys only compare among full-key titles; short keys among all titles.
    """
    first_short = keyed.groupBy(*SHORT_KEY).agg(F.min("pos").alias("_first_short"))
    first_full = keyed.where(F.col("_full")).groupBy(*FULL_KEY).agg(F.min("pos").alias("_first_full"))
    joined = keyed.join(first_short, SHORT_KEY, "left").join(first_full, FULL_KEY, "left")
    creates = F.when(F.col("_full"), F.col("pos") == F.col("_first_full")).otherwise(
        F.col("pos") == F.col("_first_short")
    )
    return joined.withColumn("_creates", F.coalesce(creates, F.lit(False))).drop("_first_short", "_first_full")


def _numbered_titles(accounts: DataFrame) -> DataFrame:
    """Every distinct-id title with ``page_no`` (by ``pos``) and, for titles that
    create a candidate, ``_own`` = its candidate number; one bucketing pass
    numbers both."""
    flagged = accounts.join(
        _creators(_titles_with_keys(accounts)).select("id", "_full", "_creates"), "id", "left"
    ).withColumn("_c", F.coalesce(F.col("_creates"), F.lit(False)).cast("long")).withColumn("_one", F.lit(1))
    placed = running_total(flagged, ["pos"], ["_one", "_c"], ["_pages_before", "_cands_before"])
    return placed.select(
        *accounts.columns,
        F.coalesce(F.col("_full"), F.lit(False)).alias("_full"),
        (F.col("_pages_before") + 1).alias("page_no"),
        F.when(F.col("_c") == 1, F.col("_cands_before") + 1).cast("int").alias("_own"),
    )


def build_candidates(catalog: DataFrame) -> DataFrame:
    """The numbered candidate list, one row per candidate."""
    return _candidate_rows(_numbered_titles(extract_accounts(catalog)))


def _candidate_rows(numbered: DataFrame) -> DataFrame:
    return numbered.where(F.col("_own").isNotNull()).select(
        F.col("_own").alias("candidate_no"), "account1", "account2", "position1", "position2", "term"
    )


def link_candidates(numbered: DataFrame) -> DataFrame:
    """``(id, candidate_no)`` for every matched title of ``_numbered_titles``.

    The short-key link is a running maximum of candidate numbers over titles of
    the same short key in ``pos`` order, bucketed so one person with many pages
    does not land in a single task; a full-key title joins its own candidate.
    """
    keyed = numbered.where(F.col("term").isNotNull())
    full_no = keyed.where(F.col("_full") & F.col("_own").isNotNull()).select(
        *FULL_KEY, F.col("_own").alias("_full_no")
    )
    running = running_max_by_key(keyed, SHORT_KEY, "pos", "_own", "_short_no")
    linked = running.join(full_no, FULL_KEY, "left")
    return linked.select(
        "id",
        F.when(F.col("_full"), F.col("_full_no")).otherwise(F.col("_short_no")).cast("int").alias("candidate_no"),
    )


def build_page_dimension(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(page_dim, candidates): one page row per distinct catalog id, numbered by
    ``pos``, with period, category and candidate; plus the candidate list."""
    first = first_listings(catalog)
    numbered = _numbered_titles(extract_accounts(catalog)).checkpoint(eager=True)
    links = link_candidates(numbered)
    start, end = titles.period_bounds(F.col("file"))
    base = first.select(
        "id", "page", "pic_url", "pic_width", "pic_height",
        F.when(F.col("reverse").cast("boolean"), 1).otherwise(0).alias("reverse"),
        "tables_api_url",
        start.alias("from_txndt"),
        end.alias("to_txndt"),
        titles.page_category(F.col("file")).alias("txn_code"),
        titles.normalized_account(F.col("file")).alias("file"),
    )
    page_dim = (
        base.join(numbered.select("id", "page_no"), "id")
        .join(links, "id", "left")
        .select(
            "page_no", "id", "file", "page", "pic_url", "pic_width", "pic_height", "reverse",
            "tables_api_url", "from_txndt", "to_txndt", "txn_code", "candidate_no",
        )
    )
    return page_dim, _candidate_rows(numbered)


def build_pages(catalog: DataFrame) -> DataFrame:
    """The page dimension alone."""
    return build_page_dimension(catalog)[0]


LISTED = ["file", "page", "pic_url", "pic_width", "pic_height", "reverse", "tables_api_url"]


def compare_catalogs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Pages that only one of two listings has, or that differ in them, with both titles.

    A page is its id's first listing. Its place in the listing may change.
    """
    sides = [first_listings(x.where("id IS NOT NULL")).select("id", F.struct(*LISTED).alias(name)) for x, name in ((older, "_old"), (newer, "_new"))]
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (
        sides[0].join(sides[1], "id", "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select("id", change.alias("change"), F.col("_old.file").alias("file_before"), F.col("_new.file").alias("file_after"))
    )
