"""Tests for trained models: holdout performance, calibration, leakage, reproducibility and exact explanations."""

import math
from itertools import permutations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.models.boosted import BoostedModel, BoostingSettings, load_tree_nodes
from riskloom.models.encoding import Encoding, FeatureSpec
from riskloom.models.explanations import explain
from riskloom.models.logistic import LogisticModel
from riskloom.models.significance import input_significance
from riskloom.models.splits import add_folds
from riskloom.plans import training
from riskloom.plans.forecast import forecast_silence
from riskloom.plans.reports import load_report
from riskloom.queries import scoring
from riskloom.queries.common import CLEAN_CTE, read_customers, read_transactions
from riskloom.queries.evidence import woe_encoded_customers
from riskloom.queries.history import MONTHLY_SNAPSHOTS, RFM_SNAPSHOT_BACKFILL_SQL
from riskloom.queries.segments import auditable_segments
from riskloom.sources.tables import Table
from tests.support import (
    LARGE_DATA_CONF,
    compute_reference_auc,
    assert_same_rows,
    run_sql,
    session_settings,
    to_pandas,
    collect_sorted_tuples,
)

SMALL_BOOSTING_CONFIG = BoostingSettings(trees=3)


def read_labels(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/risk_labels.parquet")


def held_out(scores, customers_df, label_col):
    """Assert the invariants common to all customer scores and return the test split with its features."""
    features = to_pandas(customers_df)
    scores = to_pandas(scores).merge(features, validate="1:1")
    assert len(scores) == len(features) and scores.risk_probability.between(0, 1).all()
    assert scores[label_col].isna().equals(scores.split == "unlabelled")
    for _, class_scores in scores.groupby(label_col):
        assert abs((class_scores.split == "test").sum() - len(class_scores) / 5) < 1
    train = scores[scores.split == "train"]
    assert train.risk_probability.mean() == pytest.approx(
        train[label_col].mean(), abs=0.02
    )
    return scores[scores.split == "test"]


@pytest.mark.parametrize("train", [training.train_logistic, training.train_boosted])
def test_holdout_auc_is_near_or_above_recency_baseline(
    spark, medium_tables, output, train
):
    customers_df = read_customers(spark, medium_tables)
    test = held_out(
        train(customers_df, read_labels(spark, medium_tables), output),
        customers_df,
        "risk_label",
    )
    auc = compute_reference_auc(test.risk_probability, test.risk_label)
    assert (
        auc >= compute_reference_auc(test.Recency.fillna(-999), test.risk_label) - 0.02
    )
    assert load_report(spark, output)["test_quality"][0]["auc"] == pytest.approx(auc)


@pytest.mark.parametrize(
    "query", [scoring.risk_probability_logistic, scoring.risk_probability_boosted]
)
def test_models_score_edge_case_customers(spark, awkward_tables, query):
    held_out(
        query(spark, awkward_tables),
        read_customers(spark, awkward_tables),
        "risk_label",
    )


def test_proxy_model_learns_auditable_label_without_rfm_features(spark, medium_tables):
    scores_df = scoring.proxy_risk_probability(spark, medium_tables)
    test = held_out(scores_df, read_customers(spark, medium_tables), "is_high_risk")
    auc = compute_reference_auc(test.risk_probability, test.is_high_risk)
    assert compute_reference_auc(-test.total_amount, test.is_high_risk) < auc < 0.95
    label_cols = ("CustomerId", "is_high_risk")
    assert collect_sorted_tuples(
        scores_df.dropna(), *label_cols
    ) == collect_sorted_tuples(auditable_segments(spark, medium_tables), *label_cols)


def test_terms_table_reproduces_scores(spark, medium_tables, output):
    customers_df = read_customers(spark, medium_tables)
    training.train_logistic(customers_df, read_labels(spark, medium_tables), output)
    terms = to_pandas(Table(spark, f"{output}/terms").read())
    scored_df = LogisticModel.load(spark, f"{output}/model").score(customers_df, "p")
    for customer in scored_df.orderBy("Recency", "CustomerId").head(25):
        log_odds = terms[terms.kind == "intercept"].log_odds.sum()
        for feature, feature_terms in terms[terms.kind != "intercept"].groupby(
            "feature"
        ):
            value = customer[feature]
            if feature in training.RISK_INPUTS.categorical:
                category_mask = feature_terms.category == (
                    "(missing)" if value is None else str(value)
                )
                mask = (
                    category_mask
                    if category_mask.any()
                    else feature_terms.kind == "other"
                )
            elif value is None:
                mask = feature_terms.kind == "missing"
            else:
                mask = (
                    (feature_terms.kind == "range")
                    & ~(value < feature_terms.lower_bound)
                    & ~(value >= feature_terms.upper_bound)
                )
            log_odds += feature_terms[mask].log_odds.sum()
        assert customer.p == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_folds_are_stratified_and_independent_of_partitioning(spark, as_if_large):
    customers_df = spark.range(1003).selectExpr(
        "id AS CustomerId", "array(0, 0, 0, 1, NULL)[id % 5] AS label"
    )
    folds_df = add_folds(customers_df, "label")
    assert_same_rows(folds_df, add_folds(customers_df.repartition(11), "label"))
    sizes = to_pandas(folds_df).groupby(["label", "fold"]).size().unstack()
    assert sizes.shape == (2, 5) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


def test_cross_validation_scores_are_out_of_fold(spark, medium_tables, output):
    customers_df = read_customers(spark, medium_tables)
    labels_df = read_labels(spark, medium_tables)
    scores = to_pandas(
        training.cross_validate(
            customers_df, labels_df, output, settings=SMALL_BOOSTING_CONFIG
        )
    )
    recency = scores.merge(to_pandas(customers_df), how="left").Recency.fillna(-999)
    for score_col in ("logistic_probability", "boosted_probability"):
        assert scores[score_col].mean() == pytest.approx(
            scores.risk_label.mean(), abs=0.03
        )
        assert (
            compute_reference_auc(scores[score_col], scores.risk_label)
            >= compute_reference_auc(recency, scores.risk_label) - 0.02
        )
    fold_metrics = to_pandas(Table(spark, f"{output}/fold_quality").read())
    assert len(fold_metrics) == 10
    assert (
        fold_metrics.groupby("score")
        .auc.mean()
        .idxmax()
        .startswith(load_report(spark, output)["better_model"])
    )

    # Modifying half of a fold must not change the other half's scores, regardless of partitioning.
    fold = scores[scores.fold == 0].sort_values("CustomerId")
    is_modified = F.col("CustomerId").isin(fold.CustomerId[::2].tolist())
    modified_df = customers_df.withColumn(
        "Recency", F.when(is_modified, 500).otherwise(F.col("Recency"))
    ).repartition(3)
    rerun_scores = to_pandas(
        training.cross_validate(
            modified_df, labels_df, output, settings=SMALL_BOOSTING_CONFIG
        )
    )
    assert len(fold[1::2].merge(rerun_scores)) == len(fold[1::2])


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_risky_category_keeps_its_weight_in_high_cardinality_feature(
    spark, output, settings
):
    codes_df = spark.range(300, numPartitions=2).selectExpr(
        "id AS code", "explode(sequence(1, 400 - id)) AS x"
    )
    train_df = codes_df.selectExpr(
        "x % 2 AS x", "code", "int(x % 7 = 0 OR (code = 199 AND x % 3 > 0)) AS label"
    )
    test_df = spark.sql("SELECT 0L AS x, explode(array(198L, 199L, 999L)) AS code")
    with session_settings(spark, settings):
        LogisticModel.fit(
            train_df,
            "label",
            Encoding.fit(train_df, "label", FeatureSpec(["x"], ["code"])),
        ).save(spark, output)
        model = LogisticModel.load(spark, output)
        p_typical, p_risky, p_unseen = (
            p for _, p in collect_sorted_tuples(model.score(test_df, "p"), "code", "p")
        )
    assert model.encoding.category_weights().count() == 300
    assert p_risky > 0.5 > 0.2 > max(p_typical, p_unseen)


def test_empty_training_set_predicts_even_odds(spark, small_tables, output):
    customers_df = read_customers(spark, small_tables)
    labels_df = read_labels(spark, small_tables).limit(0)
    for train in (training.train_logistic, training.train_boosted):
        assert (
            collect_sorted_tuples(
                train(customers_df, labels_df, output), "risk_probability"
            )
            == [(0.5,)] * customers_df.count()
        )
    assert set(
        collect_sorted_tuples(
            training.explain_boosted(customers_df, output), "contribution"
        )
    ) == {(0.0,)}


def test_contributions_match_brute_force_shapley_values(spark, output):
    rng = np.random.default_rng(0)
    samples = pd.DataFrame(
        rng.integers(3, size=(1500, 3)), columns=["a", "b", "c"]
    ).rename_axis("CustomerId")
    samples["label"] = (
        rng.random(1500)
        < 0.1 + 0.15 * samples.a * (samples.b > 0) + 0.2 * (samples.c == 1)
    ).astype(int)
    train_df = spark.createDataFrame(samples.reset_index())
    encoding = Encoding.fit(train_df, "label", FeatureSpec(["a", "b"], ["c"]))
    model = BoostedModel.fit(train_df, "label", encoding, SMALL_BOOSTING_CONFIG)
    model.save(spark, output)
    saved_nodes = load_tree_nodes(spark, output)
    nodes = {(node.tree, node.id): node for node in saved_nodes}
    weights = model.trees.treeWeights

    def expected_prediction(node, feature_values, coalition):
        if node.left < 0:
            return node.prediction
        left = nodes[node.tree, node.left]
        right = nodes[node.tree, node.right]
        p_left = (
            feature_values[node.feature] <= node.threshold
            if node.feature in coalition
            else left.rows / node.rows
        )
        return sum(
            p * expected_prediction(child, feature_values, coalition)
            for p, child in ((p_left, left), (1 - p_left, right))
        )

    def log_odds(feature_values, coalition):
        return sum(
            2 * w * expected_prediction(nodes[tree, 0], feature_values, coalition)
            for tree, w in enumerate(weights)
        )

    grid_df = spark.createDataFrame(
        [(i, *abc) for i, abc in enumerate(product(range(3), repeat=3))],
        train_df.columns[:4],
    )
    contributions = (
        to_pandas(explain(model, saved_nodes, grid_df, "CustomerId"))
        .set_index(["CustomerId", "feature"])
        .contribution
    )
    for customer_id, *feature_values in (
        encoding.joined(grid_df).select("CustomerId", *encoding.ordinals()).collect()
    ):
        for feature, name in enumerate("abc"):
            coalitions = [
                order[: order.index(feature)] for order in permutations(range(3))
            ]
            marginal_gains = [
                log_odds(feature_values, (*coalition, feature))
                - log_odds(feature_values, coalition)
                for coalition in coalitions
            ]
            assert contributions[customer_id, name] == pytest.approx(
                np.mean(marginal_gains), abs=1e-12
            )


def test_contributions_sum_to_each_customer_score(spark, small_tables):
    explanations = to_pandas(
        scoring.boosted_score_explanations(spark, small_tables)
    ).sort_values("place")
    per_customer = explanations.groupby("CustomerId")
    assert len(per_customer) == read_customers(spark, small_tables).count()
    assert (per_customer.feature.nunique() == len(training.RISK_INPUTS.features)).all()
    assert per_customer.contribution.is_monotonic_decreasing.all()
    log_odds = per_customer.base_log_odds.first() + per_customer.contribution.sum()
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), per_customer.risk_probability.first()
    )


def test_fraud_model_generalizes_to_out_of_time_split(spark, medium_tables, output):
    raw_df = read_transactions(spark, medium_tables)
    scores = to_pandas(training.train_fraud_model(raw_df, output))
    train = scores[scores.split == "train"]
    assert len(scores) == raw_df.count()
    assert train.fraud_probability.mean() == pytest.approx(
        train.FraudResult.mean(), rel=0.05
    )
    amounts = to_pandas(raw_df).drop_duplicates("TransactionId", keep=False)[
        ["TransactionId", "Amount"]
    ]
    test = scores[scores.split == "test"].merge(amounts)
    baseline_auc = compute_reference_auc(test.Amount.abs().fillna(0), test.FraudResult)
    assert (
        compute_reference_auc(test.fraud_probability, test.FraudResult)
        >= baseline_auc - 0.02
    )
    recalls = [
        row["recall"] for row in load_report(spark, output)["test_precision_and_recall"]
    ]
    assert recalls[0] > 0.5 and recalls == sorted(recalls, reverse=True)


def test_fraud_model_scores_edge_case_transactions(spark, awkward_tables):
    scores = to_pandas(scoring.fraud_probability(spark, awkward_tables))
    assert scores.fraud_probability.between(0, 1).all()
    assert set(scores[~scores.FraudResult.isin([0, 1])].split) == {"unused"}
    assert scores.query("TransactionId == 9001").split.tolist() == ["unused"]


def test_fraud_model_handles_no_positive_labels(spark, small_tables, output):
    non_fraud_df = read_transactions(spark, small_tables).where("FraudResult = 0")
    assert (
        to_pandas(training.train_fraud_model(non_fraud_df, output))
        .fraud_probability.between(0, 0.001)
        .all()
    )


def test_cross_validated_models_beat_recency_baseline_on_large_dataset(
    spark, large_tables
):
    scores = to_pandas(scoring.risk_model_cross_validation(spark, large_tables))
    scores = scores.merge(
        to_pandas(read_customers(spark, large_tables).select("CustomerId", "Recency"))
    ).fillna(-999)
    assert len(scores) >= 20_000
    # ROC AUC increases with the mean rank of the positive class.
    mean_ranks = scores.rank()[scores.risk_label == 1].mean()
    assert (
        min(mean_ranks.logistic_probability, mean_ranks.boosted_probability)
        > mean_ranks.Recency
    )


def test_input_significance_matches_independent_reference_fits(spark, medium_tables):
    labels = to_pandas(read_labels(spark, medium_tables)).dropna()
    samples = to_pandas(woe_encoded_customers(spark, medium_tables)).merge(labels)
    design_matrix = (
        samples.filter(like="woe_")
        .rename(columns=lambda name: name.removeprefix("woe_"))
        .assign(intercept=1.0)
    )

    def fit(columns):
        x = design_matrix[columns].to_numpy()
        y = samples.risk_label.to_numpy()
        ridge = np.diag(columns != "intercept")
        weights = np.zeros(len(columns))
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ weights))
            covariance = np.linalg.inv(x.T * (p * (1 - p)) @ x + ridge)
            weights -= covariance @ (x.T @ (p - y) + ridge @ weights)
        loss = -np.log(np.where(y == 1, p, 1 - p)).sum() + weights @ ridge @ weights / 2
        return loss, weights, np.sqrt(np.diag(covariance))

    loss, weights, std_errors = fit(design_matrix.columns)
    significance = (
        to_pandas(scoring.woe_input_significance(spark, medium_tables))
        .set_index("feature")
        .loc[design_matrix.columns]
    )
    assert len(significance) == 11 and (significance.customers == len(samples)).all()
    stats = significance[["coefficient", "std_error", "z_value"]].T
    np.testing.assert_allclose(
        stats, [weights, std_errors, weights / std_errors], atol=2e-4
    )
    loss_increases = [
        fit(design_matrix.columns.drop(name))[0] - loss
        for name in design_matrix.columns[:-1]
    ]
    np.testing.assert_allclose(
        significance.loss_increase, [*loss_increases, np.nan], atol=1e-6
    )


def test_input_significance_requires_both_classes(spark):
    assert (
        input_significance(
            spark.range(9).selectExpr("id / 2 AS x", "0 AS label"), {"x": "x"}, "label"
        ).count()
        == 0
    )


def test_inactivity_forecast_is_calibrated_without_future_leakage(
    spark, medium_tables, output
):
    forecast_df = scoring.disengagement_forecast(spark, medium_tables)
    outcomes_sql = f"""WITH {CLEAN_CTE}
        SELECT snapshot_date, CustomerId, Recency, if(snapshot_date < DATE '2019-02-05', (NOT EXISTS (
            FROM clean WHERE clean.CustomerId = s.CustomerId AND TransactionStartTime >= snapshot_date
                AND TransactionStartTime < snapshot_date + 30))::BIGINT, NULL) AS went_silent
        FROM ({RFM_SNAPSHOT_BACKFILL_SQL}) s"""
    assert_same_rows(
        forecast_df.drop("split", "silence_probability"),
        run_sql(medium_tables, outcomes_sql),
    )
    scores = to_pandas(forecast_df)
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    assert train.silence_probability.mean() == pytest.approx(
        train.went_silent.mean(), abs=0.01
    )
    baseline_auc = compute_reference_auc(test.Recency, test.went_silent)
    assert (
        compute_reference_auc(test.silence_probability, test.went_silent) > baseline_auc
    )

    pre_cutoff_df = read_transactions(spark, medium_tables).where(
        "trim(TransactionStartTime) < '2019-01-05'"
    )
    pre_cutoff_forecast_df = forecast_silence(pre_cutoff_df, MONTHLY_SNAPSHOTS, output)
    assert_same_rows(
        *(
            df.where("split != 'current'").drop("went_silent")
            for df in (pre_cutoff_forecast_df, forecast_df)
        )
    )
    assert set(load_report(spark, output)["test_quality"]) == {
        "silence_probability",
        "Recency",
    }
    assert Table(spark, f"{output}/scores").read().count() == len(test)
