"""The voting job: from submissions to votes, contributor table and decided cells.

Four historical voting profiles are parameter sets of one job, not four
implementations:

=========================  =======  =======  ==========  ==========
behaviour                  v1       v2       v3          v4
=========================  =======  =======  ==========  ==========
context checks             no       no       no          yes
all-invalid voter votes    no       yes      yes         yes
valid votes for plurality  2        2        1           1
minimum weighted score     0.8      0.8      0.8         none
NULL weighted score        ignored  ignored  blocks      can win
weighted tie               all win  all win  all win     undecided
=========================  =======  =======  ==========  ==========

Stages and their shuffles: the submissions are shuffled once, by cell. The same
stage finds each contributor's vote, the cell's plurality decision and whether the
vote agrees with it, and stores them as one table (Parquet by default) that every
later step reads: cells and undecided votes are filters of it, contributor figures
one aggregation. Only votes on undecided cells are joined with the contributor
table, which is small and stored the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crowdledger.operators import reliability, tiebreak, validation, voting
from crowdledger.stage_tables import stored


@dataclass(frozen=True)
class VotingProfile:
    name: str
    context_checks: bool
    invalid_votes: bool
    min_votes: int
    min_rate: float | None
    null_scores: str  # "win": NULL ranks first and can win; "block": ranks first, fails the minimum; "ignore"
    keep_tied_weighted: bool


PROFILES = {
    "v1": VotingProfile("v1", False, False, 2, 0.8, "ignore", True),
    "v2": VotingProfile("v2", False, True, 2, 0.8, "ignore", True),
    "v3": VotingProfile("v3", False, True, 1, 0.8, "block", True),
    "v4": VotingProfile("v4", True, True, 1, None, "win", False),
}


@dataclass
class ConsensusResult:
    validated: DataFrame
    decided_votes: DataFrame
    votes: DataFrame
    summary: DataFrame
    winners: DataFrame
    user_info: DataFrame
    scores: DataFrame
    weighted: DataFrame
    cells: DataFrame


def consensus(
    submissions: DataFrame,
    page_dim: DataFrame | None = None,
    profile: str | VotingProfile = "v4",
    log: str = "log10",
    materialize: Callable[[DataFrame, str], DataFrame] | None = lambda df, name: stored(df),
    min_support: int = 5,
) -> ConsensusResult:
    """Run the voting job under ``profile``.

    ``materialize(df, name)`` stores an intermediate that several branches read
    (``votes``, one row per cell and contributor with the cell's decision; ``stats`` and ``user_info``, one
    row per contributor) and returns the stored copy; pass ``None`` to keep the whole job one lazy plan.
    """
    prof = PROFILES[profile] if isinstance(profile, str) else profile
    store = materialize or (lambda df, name: df)

    if prof.context_checks:
        if page_dim is None:
            raise ValueError("profile with context checks needs page_dim")
        validated = validation.validate(submissions, page_dim, min_support)
    else:
        validated = submissions.select(*validation.SUBMISSION_COLUMNS)

    # Counting reads no answers, so they are not cleaned for it.
    voters = voting.voter_table(validated, rows=submissions.count() if materialize else 0)
    decided = store(voting.decided_votes(voters, prof.invalid_votes, prof.min_votes), "votes")
    votes = decided.where("has_vote").select(*voting.VOTE_COLUMNS)
    summary = voting.decided_cells(decided)
    winners = voting.plurality_winners(summary)

    # Ranking reads the figures twice.
    stats = store(reliability.contributor_stats(decided), "stats")
    user_info = store(reliability.rank_users(stats), "user_info")

    undecided = tiebreak.undecided_votes(decided)
    scores = tiebreak.score_answers(tiebreak.weight_votes(undecided, user_info), log=log)
    if prof.keep_tied_weighted:
        weighted = tiebreak.threshold_winners(
            scores, min_rate=prof.min_rate if prof.min_rate is not None else float("-inf"),
            nulls_first=prof.null_scores == "block",
        )
    else:
        weighted = tiebreak.weighted_winners(scores)
        if prof.min_rate is not None:
            weighted = weighted.where(weighted["guess_rate"] >= prof.min_rate)

    cells = tiebreak.resolve_cells(summary, weighted)
    return ConsensusResult(validated, decided, votes, summary, winners, user_info, scores, weighted, cells)
