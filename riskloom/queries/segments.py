"""Queries that fit, explain and validate customer segments and the proxy high-risk label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import segments
from riskloom.operators.categories import value_shares
from riskloom.operators.labels import proxy_confusion_matrix, join_labels
from riskloom.operators.scaling import SCALED_COLUMNS, RfmScaler, add_log_features
from riskloom.plans.feature_table import publish_risk_labels
from riskloom.plans.segmentation import (
    fit_with_audit_trail,
    label_migration,
    load_segment_model,
)
from riskloom.queries.common import read_rfm, read_transactions
from riskloom.queries.history import LAST_TWO_SNAPSHOTS
from riskloom.schema import CUSTOMER_ID_COL
from riskloom.sources.inputs import read_table
from riskloom.sources.workspace import checkpoint, scratch_folder


def _read_external_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "external_rfm")


def standardized_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-transform and standardize the external RFM table into the three clustering features."""
    rfm_df = _read_external_rfm(spark, sf_dir)
    return (
        RfmScaler.fit(rfm_df)
        .apply(add_log_features(rfm_df))
        .select(CUSTOMER_ID_COL, "LogFrequency", "LogMonetary", *SCALED_COLUMNS)
    )


_Z_SCORE_SQL = "if(min({0}) OVER () = max({0}) OVER (), 0, ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ())"
STANDARDIZED_RFM_SQL = f"""
WITH usable AS (
    SELECT *, ln(1 + Frequency) AS LogFrequency, ln(1 + Monetary) AS LogMonetary FROM external_rfm
    WHERE Recency IS NOT NULL AND Frequency >= 0 AND Monetary >= 0 AND isfinite(Monetary))
SELECT * FROM (SELECT CustomerId FROM external_rfm) LEFT JOIN (
    SELECT CustomerId, LogFrequency, LogMonetary, {_Z_SCORE_SQL.format("Recency")} AS z_recency,
        {_Z_SCORE_SQL.format("LogFrequency")} AS z_frequency, {_Z_SCORE_SQL.format("LogMonetary")} AS z_monetary
    FROM usable) USING (CustomerId)"""


def risk_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the external lenders' RFM table with the proxy high-risk label."""
    return publish_risk_labels(
        _read_external_rfm(spark, sf_dir), scratch_folder(spark, "risk_labels")
    )


def risk_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of customers for each value of the proxy high-risk label."""
    shares_df = value_shares(
        segments.add_risk_label(checkpoint(read_rfm(spark, sf_dir))), ["is_high_risk"]
    )
    return shares_df.selectExpr(
        "bigint(category) AS is_high_risk", "row_count AS customers", "share"
    )


def kmeans_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's k-means segment on standardized RFM and their distance from its centroid."""
    return segments.assign_segments(checkpoint(read_rfm(spark, sf_dir)))


def auditable_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit segments from explicit initial centroids so that an auditor can reproduce every cluster and label."""
    rfm_df = checkpoint(read_rfm(spark, sf_dir))
    model, last_iteration = fit_with_audit_trail(
        rfm_df, scratch_folder(spark, "segments")
    )
    labelled_df = model.assign(rfm_df.filter("Recency IS NOT NULL"))
    return labelled_df.selectExpr(
        CUSTOMER_ID_COL, "Cluster", "is_high_risk", f"{last_iteration.number} AS rounds"
    )


def cluster_risk_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explain the high-risk label with each cluster's means, ranks and scores under both rules."""
    return segments.explain_clusters(_read_external_rfm(spark, sf_dir))


def cluster_count_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare clustering fit for k = 2 through 8 to validate the choice of k = 3."""
    return segments.compare_cluster_counts(_read_external_rfm(spark, sf_dir))


def risk_target_per_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale and label each lender's portfolio independently."""
    labelled_df = segments.label_per_group(
        _read_external_rfm(spark, sf_dir), "Portfolio"
    )
    return labelled_df.select(CUSTOMER_ID_COL, "Portfolio", "Cluster", "is_high_risk")


def label_with_saved_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a model on internal customers, then label external lenders' customers without refitting."""
    output_dir = scratch_folder(spark, "segments")
    fit_with_audit_trail(checkpoint(read_rfm(spark, sf_dir)), output_dir)
    labelled_df = load_segment_model(spark, output_dir).assign(
        _read_external_rfm(spark, sf_dir)
    )
    return labelled_df.select(
        CUSTOMER_ID_COL, "Cluster", "squared_distance", "is_high_risk"
    )


def risk_label_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each customer under five seeds to measure sensitivity to random initialization."""
    return segments.label_per_seed(checkpoint(read_rfm(spark, sf_dir)))


def risk_label_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report customer transitions into and out of the high-risk label between two monthly snapshots."""
    return label_migration(read_transactions(spark, sf_dir), *LAST_TWO_SNAPSHOTS)


def proxy_misalignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the confusion matrix of proxy against reviewed labels, by customer count and monetary value."""
    rfm_df = checkpoint(read_rfm(spark, sf_dir))
    model, _ = segments.fit_deterministic_segments(rfm_df)
    return proxy_confusion_matrix(
        join_labels(model.label(rfm_df), read_table(spark, sf_dir, "risk_labels"))
    )
