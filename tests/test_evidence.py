"""Test monotonic WoE binning and classification metrics against their textbook definitions."""

from fractions import Fraction
from random import Random

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.evaluation import precision_and_recall, probability_metrics
from riskloom.operators.evidence import monotonic_woe
from riskloom.plans.scoring import encode_with_saved_weights, publish_encoded_customers
from riskloom.queries import evidence
from riskloom.queries.common import read_customers
from riskloom.queries.customers import customer_feature_table
from tests.support import (
    compute_reference_auc,
    assert_same_rows,
    to_pandas,
    collect_sorted_tuples,
)

BIN_COLUMNS = (
    "feature string, bin int, min_value double, max_value double, bads long, goods long"
)


def pool_adjacent_violators(bins, increasing_features):
    merged = []
    for feature, bin_index, min_value, max_value, bads, goods in sorted(bins):
        first_bin = bin_index
        sign = 1 if feature in increasing_features else -1
        while merged and merged[-1][0] == feature and merged[-1][1] >= 0:
            _, prev_first_bin, _, prev_min_value, _, prev_bads, prev_goods = merged[-1]
            if sign * Fraction(prev_bads, prev_bads + prev_goods) < sign * Fraction(
                bads, bads + goods
            ):
                break
            merged.pop()
            first_bin = prev_first_bin
            min_value = prev_min_value
            bads = bads + prev_bads
            goods = goods + prev_goods
        merged.append(
            (feature, first_bin, bin_index, min_value, max_value, bads, goods)
        )
    return merged


def test_bin_merging_matches_pool_adjacent_violators(spark):
    rng = Random(0)
    features = [f"f{i}" for i in range(400)]
    bins = [
        (
            feature,
            bin_index,
            float(bin_index),
            bin_index + 0.5,
            rng.randint(0, 3),
            rng.randint(1, 3),
        )
        for feature in features
        for bin_index in rng.sample(range(-1, 10), rng.randint(1, 11))
    ]
    merged_df = monotonic_woe(spark.createDataFrame(bins, BIN_COLUMNS), features[::2])
    assert collect_sorted_tuples(merged_df.drop("woe")) == pool_adjacent_violators(
        bins, features[::2]
    )


def test_woe_is_recomputed_for_merged_rfm_bins(spark, awkward_tables):
    bins = collect_sorted_tuples(
        evidence.rfm_woe_bins(spark, awkward_tables).drop("woe")
    )
    merged_df = evidence.monotonic_woe_bins(spark, awkward_tables)
    assert collect_sorted_tuples(merged_df.drop("woe")) == pool_adjacent_violators(
        bins, ["Recency"]
    )
    for _, feature_bins in to_pandas(merged_df).groupby("feature"):
        bads = feature_bins.bads + 0.5
        goods = feature_bins.goods + 0.5
        np.testing.assert_allclose(
            feature_bins.woe,
            np.log(bads / bads.sum() / (goods / goods.sum())),
            atol=1e-12,
        )


def test_proxy_label_woe_matches_reference(spark, awkward_tables):
    features_pdf = to_pandas(customer_feature_table(spark, awkward_tables))
    counts = pd.crosstab(
        features_pdf.ProductCategory.fillna("(missing)"), features_pdf.is_high_risk
    )
    proportions = (counts + 0.5) / (counts + 0.5).sum()
    actual = to_pandas(evidence.proxy_category_woe(spark, awkward_tables)).query(
        "feature == 'ProductCategory'"
    )
    actual = actual.set_index("category").sort_index()
    np.testing.assert_array_equal(actual[["goods", "bads"]], counts)
    np.testing.assert_allclose(actual.woe, np.log(proportions[1] / proportions[0]))


def test_saved_woe_encodes_unseen_customers(
    spark, small_tables, awkward_tables, output
):
    customers_df = read_customers(spark, small_tables)
    published_df = publish_encoded_customers(
        customers_df, spark.read.parquet(f"{small_tables}/risk_labels.parquet"), output
    )
    assert_same_rows(encode_with_saved_weights(customers_df, output), published_df)
    unseen_pdf = to_pandas(
        encode_with_saved_weights(read_customers(spark, awkward_tables), output)
    )
    assert unseen_pdf.notna().all(axis=None) and (unseen_pdf.woe_ProductId == 0).all()


def test_classification_metrics_match_reference(spark, as_if_large):
    rng = np.random.default_rng(0)
    scored_pdf = pd.DataFrame(
        {"fold": rng.integers(2, size=900), "p": rng.uniform(0.01, 0.99, 900).round(2)}
    )
    scored_pdf["label"] = (rng.random(900) < scored_pdf.p).astype(int)
    scored_df = spark.createDataFrame(scored_pdf)
    metrics = probability_metrics(scored_df, ["p"], "label", by=["fold"]).collect()
    assert len(metrics) == 2
    for row in metrics:
        fold_pdf = scored_pdf[scored_pdf.fold == row.fold]
        assert row.auc == pytest.approx(
            compute_reference_auc(fold_pdf.p, fold_pdf.label)
        )
        assert row.log_loss == pytest.approx(
            -np.log(np.where(fold_pdf.label, fold_pdf.p, 1 - fold_pdf.p)).mean()
        )
    flagged_labels = scored_pdf[scored_pdf.p >= 0.5].label
    assert collect_sorted_tuples(
        precision_and_recall(scored_df, "p", "label", [0.5, 1])
    ) == [
        (
            0.5,
            len(flagged_labels),
            flagged_labels.mean(),
            flagged_labels.sum() / scored_pdf.label.sum(),
        ),
        (1, 0, None, 0),
    ]
