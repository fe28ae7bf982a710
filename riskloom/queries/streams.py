"""Queries that run the streaming jobs over archived input.

The archive is replayed in several batches. The job stops after each batch and resumes from its
checkpoint for the next, as a scheduled job would. Each query returns the job's final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.scoring import publish_scores
from riskloom.queries.common import (
    AMOUNTS_CTE,
    CLEAN_CTE,
    FEED_SNAPSHOT,
    FENCES_SQL,
    RAW_COLUMNS_SQL,
    NAN_TO_NULL_SQL,
    clean_sql,
    customers_sql,
    days_between_sql,
    read_customers,
    read_transactions,
)
from riskloom.queries.ingest import CSV_RECORDS_CTE
from riskloom.queries.scoring import SCORES_CTE
from riskloom.sources.archive import Replay, export_id
from riskloom.sources.inputs import read_table
from riskloom.sources.tables import Table
from riskloom.sources.workspace import scratch_folder
from riskloom.streaming.base import StreamJob
from riskloom.streaming.customers import CustomerFeaturesJob, InactivityPeriodsJob
from riskloom.streaming.dedupe import DeduplicateDeliveriesJob
from riskloom.streaming.ingest import CsvIngestJob, ledger_totals
from riskloom.streaming.monitoring import AmountOutliersJob, HourlyActivityJob
from riskloom.streaming.requests import ScoreRequestsJob

_CLEAN_FEED_CTE = f"clean_feed AS ({clean_sql('transaction_feed')})"


def _create_feed_replay(spark: SparkSession, sf_dir: str) -> Replay:
    return Replay.of_rows(read_table(spark, sf_dir, "transaction_feed"), "received_at")


def _run_replay(replay: Replay, job: StreamJob) -> None:
    for _ in replay:
        job.catch_up()


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each CSV export exactly once on arrival and return per-file totals from the ingestion ledger."""
    replay = Replay.of_exports(read_table(spark, sf_dir, "transaction_lines"))
    job = CsvIngestJob(spark, replay.inbox, scratch_folder(spark, "csv_ingest"))
    _run_replay(replay, job)
    return ledger_totals(job.result(), export_id(F.col("file")).alias("file_id"))


STREAM_CSV_INGEST_SQL = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_id,
    (SELECT count(*) FROM records WHERE file_id = headers.file_id) AS loaded_rows,
    (SELECT count(*) FROM body WHERE file_id = headers.file_id AND status NOT IN ('record', 'blank'))
        AS quarantined_lines,
    (SELECT count(*) FROM body WHERE file_id = headers.file_id AND status = 'blank') AS empty_lines,
    (SELECT count(*) - count(TransactionStartTime) FROM records WHERE file_id = headers.file_id) AS untimed_rows,
    (SELECT coalesce(sum(abs(Amount)), 0) FROM records WHERE file_id = headers.file_id) AS monetary
FROM headers"""


def stream_drop_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the transaction feed, dropping redeliveries and keeping corrections."""
    replay = _create_feed_replay(spark, sf_dir)
    job = DeduplicateDeliveriesJob(
        spark,
        replay.inbox,
        scratch_folder(spark, "redeliveries"),
        partitions=replay.partitions,
    )
    _run_replay(replay, job)
    return job.result().select(
        "delivery_id", "received_at", "TransactionId", "CustomerId", "Amount"
    )


STREAM_DROP_REDELIVERIES_SQL = f"""
SELECT delivery_id, received_at, TransactionId, CustomerId, Amount
FROM (SELECT * REPLACE ({NAN_TO_NULL_SQL}) FROM transaction_feed)
QUALIFY row_number() OVER (PARTITION BY {RAW_COLUMNS_SQL} ORDER BY received_at, delivery_id) = 1
    OR TransactionId IS NULL"""


def stream_customer_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each customer's spending statistics, RFM and latest attributes from the feed."""
    replay = _create_feed_replay(spark, sf_dir)
    job = CustomerFeaturesJob(
        spark,
        replay.inbox,
        scratch_folder(spark, "live_features"),
        partitions=replay.partitions,
    )
    _run_replay(replay, job)
    return job.features(FEED_SNAPSHOT).drop("transaction_count")


STREAM_CUSTOMER_FEATURES_SQL = f"""
WITH {_CLEAN_FEED_CTE} SELECT * EXCLUDE (transaction_count) FROM ({customers_sql("clean_feed", FEED_SNAPSHOT)})"""


def stream_hourly_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate volume, monetary value and fraud by hour and channel, excluding deliveries over 24 hours late."""
    replay = _create_feed_replay(spark, sf_dir)
    job = HourlyActivityJob(
        spark, replay.inbox, scratch_folder(spark, "hourly_activity")
    )
    _run_replay(replay, job)
    return job.result()


STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH {_CLEAN_FEED_CTE}
SELECT date_trunc('hour', TransactionStartTime) AS hour_start, ChannelId, count(*) AS deliveries,
    count(*) FILTER (FraudResult = 1) AS fraud_deliveries, coalesce(sum(abs(Amount)), 0) AS monetary
FROM clean_feed WHERE ChannelId IS NOT NULL AND received_at <= TransactionStartTime + INTERVAL 24 HOURS
GROUP BY ALL"""


def stream_amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incoming transactions whose amount falls outside their category's historical IQR fences."""
    replay = _create_feed_replay(spark, sf_dir)
    job = AmountOutliersJob(
        spark, replay.inbox, scratch_folder(spark, "amount_outliers")
    )
    job.initialize(read_transactions(spark, sf_dir))
    _run_replay(replay, job)
    return job.result()


STREAM_AMOUNT_OUTLIERS_SQL = f"""
WITH {AMOUNTS_CTE}, overall AS (SELECT {FENCES_SQL} FROM amounts),
own AS (SELECT ProductCategory, {FENCES_SQL} FROM amounts GROUP BY ProductCategory)
SELECT * FROM (
    SELECT delivery_id, TransactionId, CustomerId, Amount,
        coalesce(own.lower_fence, (SELECT lower_fence FROM overall)) AS lower_fence,
        coalesce(own.upper_fence, (SELECT upper_fence FROM overall)) AS upper_fence
    FROM transaction_feed LEFT JOIN own USING (ProductCategory))
WHERE NOT isnan(Amount) AND Amount NOT BETWEEN lower_fence AND upper_fence"""


def stream_silent_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customer inactivity periods of at least 30 days, corrected for late-arriving transactions."""
    replay = _create_feed_replay(spark, sf_dir)
    job = InactivityPeriodsJob(
        spark, replay.inbox, scratch_folder(spark, "silent_spells")
    )
    job.initialize(read_transactions(spark, sf_dir))
    _run_replay(replay, job)
    return job.spells(FEED_SNAPSHOT)


STREAM_SILENT_SPELLS_SQL = f"""
WITH {CLEAN_CTE}, {_CLEAN_FEED_CTE}, steps AS (
    SELECT CustomerId, TransactionStartTime AS last_seen,
        lead(TransactionStartTime) OVER (PARTITION BY CustomerId ORDER BY TransactionStartTime) AS returned_at
    FROM (SELECT CustomerId, TransactionStartTime FROM clean
        UNION SELECT CustomerId, TransactionStartTime FROM clean_feed)
    WHERE CustomerId IS NOT NULL AND TransactionStartTime < TIMESTAMP '{FEED_SNAPSHOT}')
SELECT *, {days_between_sql("last_seen", f"coalesce(returned_at, TIMESTAMP '{FEED_SNAPSHOT}')")} AS silent_days
FROM steps WHERE silent_days >= 30"""


def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Respond to each score request once with the customer's published risk probability."""
    output_dir = scratch_folder(spark, "score_requests")
    publish_scores(
        read_customers(spark, sf_dir),
        read_table(spark, sf_dir, "scorecard_terms"),
        output_dir,
    )
    replay = Replay.of_rows(read_table(spark, sf_dir, "score_requests"), "requested_at")
    job = ScoreRequestsJob(
        spark,
        replay.inbox,
        output_dir,
        Table(spark, f"{output_dir}/scores"),
        partitions=replay.partitions,
    )
    _run_replay(replay, job)
    return job.result()


STREAM_SCORE_REQUESTS_SQL = f"""
WITH {SCORES_CTE}
SELECT request_id, CustomerId, requested_at,
    CASE WHEN CustomerId IS NULL THEN 'no_customer' WHEN total_points IS NULL THEN 'no_history'
        ELSE 'scored' END AS status,
    total_points, risk_probability
FROM (SELECT DISTINCT * FROM score_requests) LEFT JOIN scores USING (CustomerId)"""
