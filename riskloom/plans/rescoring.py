"""Rescoring job: apply the change feed, publish new scores and record why each score changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from riskloom.concurrency import run_concurrently
from riskloom.operators import scorecard
from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.customers import (
    customer_totals,
    features_at,
    totals_without_full_sort,
)
from riskloom.plans.reports import save_report
from riskloom.plans.upkeep import refresh_features
from riskloom.schema import TRANSACTION_TYPES, InputError, require_types
from riskloom.sources.tables import Table
from riskloom.sources.workspace import checkpoint


def run_folder(output: str, snapshot: datetime) -> str:
    """Return the folder for a snapshot's run, which holds its ``scores``, ``scorecard`` and ``report``."""
    return f"{output}/runs/{snapshot:%Y-%m-%dT%H%M%S}"


def _publish_run(
    customers: DataFrame, terms: DataFrame, output: str, snapshot: datetime
) -> DataFrame:
    """Publish a scoring run. Scores are written last, so their presence marks the run as complete."""
    spark = customers.sparkSession
    run_path = run_folder(output, snapshot)
    scorecard_table = Table(spark, f"{run_path}/scorecard")
    terms = scorecard_table.replace(terms)
    save_report(
        spark, run_path, snapshot=snapshot, scorecard=scorecard_table.folders()[0]
    )
    return Table(spark, f"{run_path}/scores").replace(
        scorecard.points_by_feature(customers, terms)
    )


def rescore(
    history: DataFrame,
    feed: DataFrame,
    terms: DataFrame,
    output: str,
    earlier: datetime,
    snapshot: datetime,
) -> DataFrame:
    """Apply the feed to the history, score it at ``snapshot`` and return the changes since ``earlier``.

    The earlier run scores only the history. It is published if missing and is never overwritten.
    The ``change_log`` is written alongside the new scores, and payments and customers are stored by
    ``refresh_features``. Any scorecard change between the two runs is attributed to ageing.
    """
    if snapshot <= earlier:
        raise InputError("the new snapshot must be later than the earlier one")
    require_types(history, TRANSACTION_TYPES)
    spark = history.sparkSession
    clean_df = clean_transactions(history)
    totals = checkpoint(totals_without_full_sort(customer_totals(clean_df), clean_df))

    def score_without_feed() -> tuple[DataFrame, DataFrame]:
        old_scores_table = Table(spark, f"{run_folder(output, earlier)}/scores")
        if not old_scores_table.exists():
            _publish_run(features_at(totals, earlier), terms, output, earlier)
        return old_scores_table.read(), scorecard.scores(
            features_at(totals, snapshot), terms
        )

    def score_with_feed() -> DataFrame:
        return _publish_run(
            refresh_features(history, feed, output, snapshot, totals=totals),
            terms,
            output,
            snapshot,
        )

    (old_scores, aged_scores), new_scores = run_concurrently(
        spark, score_without_feed, score_with_feed
    )
    return Table(spark, f"{run_folder(output, snapshot)}/change_log").replace(
        scorecard.explain_score_changes(old_scores, aged_scores, new_scores)
    )
