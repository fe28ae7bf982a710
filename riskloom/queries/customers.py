"""Customer-level queries: spending statistics, RFM, temporal features and the published feature table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import customers
from riskloom.operators.distributions import correlations, summarize_columns
from riskloom.operators.risk_ranks import disengagement_scores, score_segments
from riskloom.plans.feature_table import (
    PREVIEW_ROWS,
    build_feature_table,
    exports_to_feature_table,
    partner_exports_to_feature_table,
)
from riskloom.queries.common import (
    ATTRIBUTE_COLUMNS_SQL,
    CLEAN_CTE,
    CUSTOMERS_CTE,
    average_rank_sql,
    read_clean,
    read_customers,
    read_rfm,
    read_transactions,
)
from riskloom.queries.ingest import restore_archived_exports
from riskloom.schema import AMOUNT_STAT_COLUMNS, CUSTOMER_ID_COL, RFM_COLUMNS
from riskloom.sources.csv_exports import ExportFormat
from riskloom.sources.workspace import checkpoint, scratch_folder

PARTNER_FORMAT = ExportFormat(
    "string", ("YYYY-MM-DD", "DD/MM/YYYY hh:mm"), text_columns=("Memo",), lossless=True
)

_SUMMARY_FEATURES = (*RFM_COLUMNS, *AMOUNT_STAT_COLUMNS)
_CORRELATION_FEATURES = (*AMOUNT_STAT_COLUMNS, "Recency", "LogFrequency", "LogMonetary")


def customer_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the customer feature table: spending statistics, RFM, proxy risk label and latest attributes."""
    return build_feature_table(
        read_transactions(spark, sf_dir), scratch_folder(spark, "features")
    )


def csv_to_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the customer feature table end to end from raw CSV exports."""
    return exports_to_feature_table(
        spark,
        restore_archived_exports(spark, sf_dir),
        scratch_folder(spark, "features"),
    )


def partner_csv_to_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table, plus the latest Memo, from partner exports with string IDs and two extra timestamp formats."""
    output = scratch_folder(spark, "partner_features")
    return partner_exports_to_feature_table(
        spark, restore_archived_exports(spark, sf_dir), output, PARTNER_FORMAT
    )


def labelled_customer_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five rows of the published feature table by CustomerId, including the label."""
    return (
        customer_feature_table(spark, sf_dir)
        .orderBy(CUSTOMER_ID_COL)
        .limit(PREVIEW_ROWS)
    )


def customer_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return features for the five lowest CustomerIds, to preview the table before publishing."""
    return customers.first_n_customer_features(read_clean(spark, sf_dir), PREVIEW_ROWS)


CUSTOMER_PREVIEW_SQL = (
    f"WITH {CUSTOMERS_CTE} SELECT * FROM customers ORDER BY CustomerId LIMIT 5"
)


def customer_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's transaction count and the sum, mean and standard deviation of signed amounts."""
    return customers.spending_statistics(read_clean(spark, sf_dir))


CUSTOMER_AGGREGATES_SQL = f"""
WITH {CUSTOMERS_CTE} SELECT CustomerId, total_amount, avg_amount, std_amount, transaction_count FROM customers"""


def customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value (RFM) as of the snapshot."""
    return customers.rfm(read_clean(spark, sf_dir))


CUSTOMER_RFM_SQL = f"""
WITH {CUSTOMERS_CTE}
SELECT CustomerId, LastTransactionDate, Recency, Frequency, Monetary
FROM customers JOIN (SELECT CustomerId, max(TransactionStartTime) AS LastTransactionDate FROM clean GROUP BY 1)
    USING (CustomerId)"""


def latest_transaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's latest transaction, with the attributes used as model features."""
    return customers.get_latest_transactions(read_clean(spark, sf_dir))


LATEST_TRANSACTION_SQL = f"""
WITH {CUSTOMERS_CTE}, newest AS (
    SELECT CustomerId, TransactionId, TransactionStartTime FROM clean
    QUALIFY row_number() OVER (
        PARTITION BY CustomerId ORDER BY TransactionStartTime DESC NULLS LAST, TransactionId DESC NULLS LAST) = 1)
SELECT newest.*, {ATTRIBUTE_COLUMNS_SQL} FROM newest JOIN customers USING (CustomerId)"""


def customer_debits_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each customer's debits and credits separately, since Monetary mixes spending with refunds."""
    return customers.debits_and_credits(read_clean(spark, sf_dir))


CUSTOMER_DEBITS_CREDITS_SQL = f"""
WITH {CLEAN_CTE}
SELECT CustomerId, count(*) FILTER (Amount > 0) AS debit_count, count(*) FILTER (Amount < 0) AS credit_count,
    coalesce(sum(Amount) FILTER (Amount > 0), 0) AS debit_total,
    coalesce(sum(-Amount) FILTER (Amount < 0), 0) AS credit_total,
    credit_total / nullif(debit_total + credit_total, 0) AS credit_share
FROM clean WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""


def customer_time_habits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's active days and months, most frequent hour and longest gap between transactions."""
    return customers.temporal_features(read_transactions(spark, sf_dir))


CUSTOMER_TIME_HABITS_SQL = f"""
WITH {CLEAN_CTE}, timed AS (
    SELECT CustomerId, TransactionStartTime AS t,
        epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY CustomerId ORDER BY t) AS gap,
        count(*) OVER (PARTITION BY CustomerId, hour(t)) AS rows_at_hour
    FROM clean WHERE CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL)
SELECT CustomerId, min(t) AS first_time, max(t) AS last_time, count(DISTINCT t::DATE) AS active_days,
    count(DISTINCT (year(t), month(t))) AS active_months,
    first(hour(t) ORDER BY rows_at_hour DESC, hour(t))::INT AS usual_hour,
    max(nullif(gap, 0)) // 1000000 AS longest_gap_seconds
FROM timed GROUP BY CustomerId"""


def customer_feature_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric customer features."""
    return summarize_columns(
        checkpoint(read_customers(spark, sf_dir).select(*_SUMMARY_FEATURES)),
        _SUMMARY_FEATURES,
    )


CUSTOMER_FEATURE_SUMMARY_SQL = f"WITH {CUSTOMERS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
    FROM (SELECT {name}::DOUBLE AS x FROM customers)"""
    for name in _SUMMARY_FEATURES
)


def customer_feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between customer features, to detect redundancy and target leakage."""
    log_features = {
        "LogFrequency": F.log1p("Frequency"),
        "LogMonetary": F.log1p("Monetary"),
    }
    features = read_customers(spark, sf_dir).withColumns(log_features)
    return correlations(features, _CORRELATION_FEATURES).withColumnRenamed(
        "n", "customers"
    )


CUSTOMER_FEATURE_CORRELATIONS_SQL = f"""
WITH {CUSTOMERS_CTE},
logged AS (SELECT *, ln(1 + Frequency) AS LogFrequency, ln(1 + Monetary) AS LogMonetary FROM customers)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS customers,
        CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
    FROM logged WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(_CORRELATION_FEATURES, 2)
)


def customer_disengagement_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a numeric disengagement score from RFM ranks across all customers."""
    return disengagement_scores(read_rfm(spark, sf_dir))


CUSTOMER_DISENGAGEMENT_SCORE_SQL = f"""
WITH {CUSTOMERS_CTE}
SELECT *, recency_rank - frequency_rank - monetary_rank AS disengagement_score FROM (
    SELECT CustomerId, {average_rank_sql("Recency")} AS recency_rank,
        {average_rank_sql("Frequency")} AS frequency_rank, {average_rank_sql("round(Monetary, 2)")} AS monetary_rank
    FROM customers WHERE Recency IS NOT NULL)"""


def category_risk_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the cluster risk ranking rule to customers grouped by their latest product category."""
    return score_segments(read_customers(spark, sf_dir), "ProductCategory")


CATEGORY_RISK_RANKING_SQL = f"""
WITH {CUSTOMERS_CTE}, profile AS (
    SELECT ProductCategory, count(*) AS customers, avg(Recency) AS mean_recency,
        avg(Frequency) AS mean_frequency, avg(Monetary) AS mean_monetary
    FROM customers WHERE Recency IS NOT NULL AND ProductCategory IS NOT NULL GROUP BY ProductCategory),
scored AS (
    SELECT *, {average_rank_sql("-round(mean_recency, 6)")} - {average_rank_sql("round(mean_frequency, 6)")}
        - {average_rank_sql("round(mean_monetary, 6)")} AS risk_score
    FROM profile)
SELECT *, row_number() OVER (ORDER BY risk_score DESC, ProductCategory) = 1 AS is_top FROM scored"""
