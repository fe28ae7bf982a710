"""Forecast customer inactivity, using labels derived from the payment history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numbers import round_to_cents
from riskloom.models.encoding import Encoding, FeatureSpec
from riskloom.models.logistic import LogisticModel
from riskloom.operators.evaluation import discrimination_metrics
from riskloom.operators.history import outcomes_at_snapshots
from riskloom.operators.silence import INACTIVITY_DAYS
from riskloom.plans.reports import collect_records, save_report
from riskloom.schema import CUSTOMER_ID_COL, RFM_COLUMNS, InputError
from riskloom.sources.tables import Table
from riskloom.sources.workspace import checkpoint

INACTIVITY_INPUTS = FeatureSpec(numeric=(*RFM_COLUMNS, "recent_payments"))


def forecast_silence(
    transactions: DataFrame,
    snapshots: Sequence[date],
    output: str,
    horizon_days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Predict each customer's probability of making no payment in the ``horizon_days`` after each snapshot.

    The last snapshot is the ``current`` split, the one before it is ``test``, and the model is trained on
    the earlier ones, whose outcomes must all be known by the test date. Features use only payments before a
    row's snapshot. Writes the ``model``, the current ``scores`` and a ``report`` that compares the model
    with a Recency-only baseline on the test snapshot.
    """
    spark = transactions.sparkSession
    horizon = timedelta(horizon_days)
    snapshots = sorted(set(snapshots))
    if len(snapshots) < 3 or snapshots[-3] + horizon > snapshots[-2]:
        raise InputError(
            f"a forecast needs three snapshots or more, the training ones {horizon_days} days before the test"
        )
    test_date, current_date = snapshots[-2:]
    split_sql = f"CASE snapshot_date WHEN DATE '{current_date}' THEN 'current' WHEN DATE '{test_date}' THEN 'test' ELSE 'train' END"
    dataset = outcomes_at_snapshots(transactions, snapshots, horizon).withColumn(
        "split", F.expr(split_sql)
    )
    column_updates = {
        "went_silent": F.expr("if(split = 'current', NULL, went_silent)"),
        "Monetary": round_to_cents("Monetary"),
    }
    dataset = checkpoint(dataset.withColumns(column_updates))

    train_df = dataset.filter("split = 'train'")
    encoding = Encoding.fit(train_df, "went_silent", INACTIVITY_INPUTS)
    LogisticModel.fit(train_df, "went_silent", encoding).save(spark, f"{output}/model")
    model = LogisticModel.load(spark, f"{output}/model")
    scored_df = model.score(dataset, "silence_probability")
    scored_df = scored_df.select(
        "snapshot_date",
        CUSTOMER_ID_COL,
        "Recency",
        "split",
        "went_silent",
        "silence_probability",
    )
    test_scores, current_scores = (
        scored_df.filter(F.col("split") == name).drop("split")
        for name in ("test", "current")
    )
    test_metrics, _ = run_concurrently(
        spark,
        lambda: collect_records(
            discrimination_metrics(
                test_scores, ["silence_probability", "Recency"], "went_silent"
            )
        ),
        lambda: Table(spark, f"{output}/scores").replace(
            current_scores.drop("went_silent")
        ),
    )
    metrics_by_score = {row.pop("feature"): row for row in test_metrics}
    save_report(
        spark, output, coefficients=model.coefficients, test_quality=metrics_by_score
    )
    return scored_df
