"""Jobs that train and save a model, score all rows with the reloaded model and report evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from threading import Semaphore

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numbers import round_to_cents
from riskloom.functions.times import timestamp_ntz_literal
from riskloom.models.boosted import (
    BoostedModel,
    BoostingSettings,
    max_concurrent_fits,
    load_tree_nodes,
)
from riskloom.models.encoding import Encoding, FeatureSpec
from riskloom.models.explanations import explain
from riskloom.models.logistic import LogisticModel
from riskloom.models.splits import FOLDS, add_folds, add_split
from riskloom.operators.cleaning import add_time_features, clean_transactions
from riskloom.operators.evaluation import precision_and_recall, probability_metrics
from riskloom.operators.evidence import bin_counts_outside_folds, category_counts
from riskloom.operators.labels import LABEL_COL, join_labels
from riskloom.plans.reports import collect_records, save_report
from riskloom.plans.segmentation import fit_with_audit_trail
from riskloom.schema import (
    AMOUNT_STAT_COLUMNS,
    ATTRIBUTE_COLUMNS,
    CUSTOMER_ID_COL,
    FRAUD_COL,
    RFM_COLUMNS,
    TIME_COL,
    TRANSACTION_ID_COL,
)
from riskloom.sources.tables import Table
from riskloom.sources.workspace import checkpoint, columnar_checkpoint

RISK_INPUTS = FeatureSpec(
    numeric=(*RFM_COLUMNS, *AMOUNT_STAT_COLUMNS), categorical=ATTRIBUTE_COLUMNS
)
# The proxy label is derived from RFM, so RFM and the transaction count would cause target leakage.
PROXY_INPUTS = FeatureSpec(numeric=AMOUNT_STAT_COLUMNS, categorical=ATTRIBUTE_COLUMNS)
# Day, month and year are excluded because later payments have values not seen in training.
FRAUD_INPUTS = FeatureSpec(
    numeric=("TransactionHour",),
    categorical=("direction", *ATTRIBUTE_COLUMNS),
    linear=("log_size",),
)

FRAUD_TEST_START = datetime(2019, 1, 15)
FRAUD_THRESHOLDS = (0.01, 0.02, 0.05, 0.1, 0.25, 0.5)


def _round_to_cents(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {name: round_to_cents(name) for name in ("Monetary", *AMOUNT_STAT_COLUMNS)}
    )


def _split(customers: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Return all customers with a ``split`` column, and the training subset."""
    split_df = checkpoint(add_split(_round_to_cents(customers), label_col))
    return split_df, split_df.filter("split = 'train'")


def _publish_scores(
    model: LogisticModel | BoostedModel,
    split_df: DataFrame,
    label_col: str,
    output: str,
    **report_fields,
) -> DataFrame:
    spark = split_df.sparkSession
    scored = model.score(split_df, "risk_probability").select(
        CUSTOMER_ID_COL, label_col, "split", "risk_probability"
    )
    scores = Table(spark, f"{output}/scores").replace(scored)
    metrics = probability_metrics(
        scores.filter("split = 'test'"), ["risk_probability"], label_col
    )
    save_report(spark, output, test_quality=collect_records(metrics), **report_fields)
    return scores


def _train_logistic(
    customers: DataFrame, label_col: str, inputs: FeatureSpec, output: str
) -> DataFrame:
    spark = customers.sparkSession
    split_df, train_df = _split(customers, label_col)
    LogisticModel.fit(
        train_df, label_col, Encoding.fit(train_df, label_col, inputs)
    ).save(spark, f"{output}/model")
    model = LogisticModel.load(spark, f"{output}/model")
    scores, _ = run_concurrently(
        spark,
        lambda: _publish_scores(
            model, split_df, label_col, output, coefficients=model.coefficients
        ),
        lambda: Table(spark, f"{output}/terms").replace(model.terms(spark)),
    )
    return scores


def train_logistic(
    customers: DataFrame,
    labels: DataFrame,
    output: str,
    inputs: FeatureSpec = RISK_INPUTS,
) -> DataFrame:
    """Train a logistic regression model on reviewed labels and return every customer's risk probability.

    Writes the ``model``, its human-readable ``terms``, the ``scores`` and a ``report`` under ``output``.
    """
    return _train_logistic(
        join_labels(customers, labels, "left"), LABEL_COL, inputs, output
    )


def train_on_proxy(
    customers: DataFrame, output: str, inputs: FeatureSpec = PROXY_INPUTS
) -> DataFrame:
    """Train like ``train_logistic``, using proxy labels from an auditable ``segments`` fit instead of external labels."""
    customers = checkpoint(customers)
    segment_model, _ = fit_with_audit_trail(customers, f"{output}/segments")
    return _train_logistic(
        segment_model.label(customers), "is_high_risk", inputs, output
    )


def fit_boosted(
    customers: DataFrame,
    labels: DataFrame,
    output: str,
    inputs: FeatureSpec = RISK_INPUTS,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit boosted trees, save them as ``model`` under ``output`` and return the customers with label and split."""
    split_df, train_df = _split(join_labels(customers, labels, "left"), LABEL_COL)
    model = BoostedModel.fit(
        train_df, LABEL_COL, Encoding.fit(train_df, LABEL_COL, inputs), settings
    )
    model.save(customers.sparkSession, f"{output}/model")
    return split_df


def train_boosted(
    customers: DataFrame,
    labels: DataFrame,
    output: str,
    inputs: FeatureSpec = RISK_INPUTS,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Run ``fit_boosted``, then write and return the ``scores``. The ``report`` includes feature importances."""
    split_df = fit_boosted(customers, labels, output, inputs, settings)
    model = BoostedModel.load(customers.sparkSession, f"{output}/model")
    return _publish_scores(
        model, split_df, LABEL_COL, output, feature_importances=model.importances()
    )


def explain_boosted(customers: DataFrame, output: str) -> DataFrame:
    """Compute feature contributions to each customer's score using the boosted model saved under ``output``."""
    spark = customers.sparkSession
    path = f"{output}/model"
    return explain(
        BoostedModel.load(spark, path),
        load_tree_nodes(spark, path),
        _round_to_cents(customers),
        CUSTOMER_ID_COL,
    )


def cross_validate(
    customers: DataFrame,
    labels: DataFrame,
    output: str,
    inputs: FeatureSpec = RISK_INPUTS,
    settings: BoostingSettings = BoostingSettings(),
    n_folds: int = FOLDS,
) -> DataFrame:
    """Return out-of-fold probabilities from the logistic and boosted models for each labelled customer.

    Writes those ``predictions``, each model's per-fold metrics (``fold_quality``) and a ``report``
    that names the model with the higher mean ROC AUC.
    """
    spark = customers.sparkSession
    labelled = columnar_checkpoint(
        add_folds(_round_to_cents(join_labels(customers, labels)), LABEL_COL, n_folds)
    )
    probability_cols = ["logistic_probability", "boosted_probability"]
    fold_category_counts, bin_counts, n_labelled = run_concurrently(
        spark,
        lambda: checkpoint(
            category_counts(labelled, inputs.categorical, LABEL_COL, by=["fold"])
        ),
        lambda: bin_counts_outside_folds(
            labelled, inputs.numeric, LABEL_COL, n_folds, inputs.bins
        ).collect(),
        labelled.count,
    )
    boosting_semaphore = Semaphore(
        max_concurrent_fits(spark, n_labelled * (n_folds - 1) // n_folds)
    )

    def fit_and_score_fold(fold: int) -> DataFrame:
        train_df = labelled.filter(f"fold != {fold}")
        validation_df = labelled.filter(f"fold = {fold}")
        counts = (
            fold_category_counts.filter(f"fold != {fold}")
            .groupBy("feature", "category")
            .sum("bads", "goods")
        )
        train_bin_counts = [row for row in bin_counts if row["fold"] == fold]
        encoding = Encoding.fit(
            train_df,
            LABEL_COL,
            inputs,
            counts.toDF("feature", "category", "bads", "goods"),
            train_bin_counts,
        )
        logistic = LogisticModel.fit(train_df, LABEL_COL, encoding)
        with boosting_semaphore:
            boosted = BoostedModel.fit(train_df, LABEL_COL, encoding, settings)
        for model, probability_col in zip((logistic, boosted), probability_cols):
            # Scoring both models in one stage would generate a method too large to JIT-compile.
            validation_df = columnar_checkpoint(
                model.score(validation_df, probability_col)
            )
        return validation_df.select(
            CUSTOMER_ID_COL, LABEL_COL, "fold", *probability_cols
        )

    fold_predictions = run_concurrently(
        spark, *(partial(fit_and_score_fold, fold) for fold in range(n_folds))
    )
    predictions = Table(spark, f"{output}/predictions").replace(
        reduce(DataFrame.union, fold_predictions)
    )
    metrics = probability_metrics(predictions, probability_cols, LABEL_COL, by=["fold"])
    metrics = Table(spark, f"{output}/fold_quality").replace(metrics)
    metrics_by_model = metrics.groupBy(
        F.expr("substring_index(score, '_', 1) AS model")
    )
    mean_metrics = collect_records(
        metrics_by_model.agg(
            F.expr("avg(auc) AS auc"), F.expr("avg(log_loss) AS log_loss")
        )
    )
    mean_metrics.sort(key=lambda row: (-(row["auc"] or 0), row["log_loss"]))
    save_report(
        spark, output, mean_quality=mean_metrics, better_model=mean_metrics[0]["model"]
    )
    return predictions


def train_fraud_model(
    transactions: DataFrame,
    output: str,
    test_start: datetime = FRAUD_TEST_START,
    thresholds: Sequence[float] = FRAUD_THRESHOLDS,
) -> DataFrame:
    """Train a fraud classifier on payments before ``test_start`` and return every payment's fraud probability.

    Classes are not rebalanced, so the probabilities stay calibrated to the true fraud rate.
    Writes the ``model``, the ``scores`` and a ``report`` of precision and recall on the out-of-time test set.
    """
    spark = transactions.sparkSession
    is_labelled = F.col(FRAUD_COL).isin(0, 1)
    in_train_period = F.col(TIME_COL) < timestamp_ntz_literal(test_start)
    payments = add_time_features(clean_transactions(transactions)).select(
        TRANSACTION_ID_COL,
        CUSTOMER_ID_COL,
        FRAUD_COL,
        F.when(is_labelled & in_train_period, "train")
        .when(is_labelled & ~in_train_period, "test")
        .otherwise("unused")
        .alias("split"),
        "TransactionHour",
        F.expr("int(signum(Amount)) AS direction"),
        F.expr("log1p(coalesce(abs(Amount), 0)) AS log_size"),
        *ATTRIBUTE_COLUMNS,
    )
    payments = columnar_checkpoint(payments)
    train_df = payments.filter("split = 'train'")
    LogisticModel.fit(
        train_df, FRAUD_COL, Encoding.fit(train_df, FRAUD_COL, FRAUD_INPUTS)
    ).save(spark, f"{output}/model")
    model = LogisticModel.load(spark, f"{output}/model")
    scored = model.score(payments, "fraud_probability").drop(*FRAUD_INPUTS.features)
    scores = Table(spark, f"{output}/scores").replace(scored)
    test_metrics = precision_and_recall(
        scores.filter("split = 'test'"), "fraud_probability", FRAUD_COL, thresholds
    )
    metrics_by_threshold = sorted(
        collect_records(test_metrics), key=lambda row: row["threshold"]
    )
    save_report(
        spark,
        output,
        coefficients=model.coefficients,
        test_precision_and_recall=metrics_by_threshold,
    )
    return scores
