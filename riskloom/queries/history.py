"""Historical queries: feed upserts, point-in-time RFM and population drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.history import (
    population_drift,
    rfm_at_requests,
    rfm_at_snapshots,
)
from riskloom.plans.upkeep import merge_feed, refresh_features
from riskloom.queries.common import (
    CLEAN_CTE,
    FEED_SNAPSHOT,
    RAW_COLUMNS_SQL,
    NAN_TO_NULL_SQL,
    clean_sql,
    customers_sql,
    days_between_sql,
    read_transactions,
)
from riskloom.sources.inputs import read_table
from riskloom.sources.workspace import scratch_folder

MONTHLY_SNAPSHOTS = (
    date(2018, 10, 5),
    date(2018, 11, 5),
    date(2018, 12, 5),
    date(2019, 1, 5),
    date(2019, 2, 5),
)
LAST_TWO_SNAPSHOTS = MONTHLY_SNAPSHOTS[-2:]


def merge_feed_into_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert new, redelivered and corrected payments and return the stored transaction table."""
    feed = read_table(spark, sf_dir, "transaction_feed")
    return merge_feed(
        read_transactions(spark, sf_dir), feed, scratch_folder(spark, "merge")
    )


MERGE_FEED_INTO_TRANSACTIONS_SQL = f"""
SELECT * REPLACE ({NAN_TO_NULL_SQL}) FROM (
    SELECT * FROM transactions ANTI JOIN transaction_feed USING (TransactionId)
    UNION ALL
    SELECT {RAW_COLUMNS_SQL} FROM transaction_feed WHERE TransactionId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TransactionId ORDER BY received_at DESC, delivery_id DESC) = 1)"""


def refresh_customer_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally refresh the stored customer features from the feed. The result matches a full rebuild."""
    feed = read_table(spark, sf_dir, "transaction_feed")
    return refresh_features(
        read_transactions(spark, sf_dir),
        feed,
        scratch_folder(spark, "refresh"),
        FEED_SNAPSHOT,
    )


REFRESH_CUSTOMER_FEATURES_SQL = f"""
WITH merged AS ({MERGE_FEED_INTO_TRANSACTIONS_SQL}), clean AS ({clean_sql("merged")})
{customers_sql("clean", FEED_SNAPSHOT)}"""


def rfm_snapshot_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill every customer's RFM for five monthly snapshots, using only transactions before each snapshot."""
    return rfm_at_snapshots(read_transactions(spark, sf_dir), MONTHLY_SNAPSHOTS)


RFM_SNAPSHOT_BACKFILL_SQL = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"""SELECT DATE '{snapshot_date}' AS snapshot_date, CustomerId,
        {days_between_sql("max(TransactionStartTime)", f"TIMESTAMP '{snapshot_date}'")} AS Recency,
        count(TransactionId) AS Frequency, coalesce(sum(abs(Amount)), 0) AS Monetary
    FROM clean WHERE CustomerId IS NOT NULL AND TransactionStartTime < TIMESTAMP '{snapshot_date}' GROUP BY CustomerId"""
    for snapshot_date in MONTHLY_SNAPSHOTS
)


def rfm_at_request_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each score request with the customer's point-in-time RFM, so that past decisions can be audited."""
    return rfm_at_requests(
        read_table(spark, sf_dir, "score_requests"), read_transactions(spark, sf_dir)
    )


RFM_AT_REQUEST_TIME_SQL = f"""
WITH {CLEAN_CTE}
SELECT request_id, asked.CustomerId, requested_at, {days_between_sql("max(TransactionStartTime)", "requested_at")} AS Recency,
    count(TransactionId) AS Frequency, coalesce(sum(abs(Amount)), 0) AS Monetary
FROM (SELECT DISTINCT * FROM score_requests) asked
LEFT JOIN clean ON clean.CustomerId = asked.CustomerId AND TransactionStartTime < requested_at
GROUP BY request_id, asked.CustomerId, requested_at"""


def rfm_population_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RFM population stability index (PSI) over the last month, to detect when models need retraining."""
    snapshots = rfm_at_snapshots(read_transactions(spark, sf_dir), LAST_TWO_SNAPSHOTS)
    return population_drift(snapshots, *LAST_TWO_SNAPSHOTS)


RFM_POPULATION_DRIFT_SQL = f"""
WITH snapshots AS (
    SELECT snapshot_date = DATE '2019-01-05' AS is_base, Recency::DOUBLE AS Recency,
        Frequency::DOUBLE AS Frequency, round(Monetary, 2) AS Monetary
    FROM ({RFM_SNAPSHOT_BACKFILL_SQL}) WHERE snapshot_date >= DATE '2019-01-05'),
binned AS (
    SELECT feature, is_base, least(9,
        10 * count(*) FILTER (is_base) OVER (PARTITION BY feature ORDER BY x RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
        // greatest(1, count(*) FILTER (is_base) OVER (PARTITION BY feature))) AS bin
    FROM snapshots UNPIVOT (x FOR feature IN (Recency, Frequency, Monetary))),
counts AS (
    SELECT feature, bin::INT AS bin, count(*) FILTER (is_base) AS base_customers,
        count(*) FILTER (NOT is_base) AS current_customers
    FROM (SELECT feature, unnest(range(10)) AS bin FROM binned WHERE is_base GROUP BY feature)
    LEFT JOIN binned USING (feature, bin) GROUP BY ALL),
shares AS (
    SELECT *, (base_customers + 0.5) / (sum(base_customers) OVER (PARTITION BY feature) + 5) AS p,
        (current_customers + 0.5) / (sum(current_customers) OVER (PARTITION BY feature) + 5) AS q
    FROM counts)
SELECT * EXCLUDE (p, q), (q - p) * ln(q / p) AS bin_drift,
    sum((q - p) * ln(q / p)) OVER (PARTITION BY feature) AS stability_index
FROM shares"""
